-- Whole-number priorities clamped into 0..10, kept as text; words and NULL unchanged.
WITH t AS (
  SELECT source_file, line_no, batch_id, priority,
         CASE WHEN regexp_full_match(trim(priority, ' '), '-?[0-9]+') THEN TRY_CAST(trim(priority, ' ') AS INTEGER) END AS n
  FROM demand_staging
)
SELECT source_file, line_no, batch_id,
       CASE WHEN n < 0 THEN '0' WHEN n > 10 THEN '10' ELSE priority END AS priority
FROM t
