-- Coverage of every day count 0..9999, grouped into runs of equal coverage other than one.
WITH d AS (SELECT unnest(generate_series(0, 9999)) AS d),
c AS (SELECT d, (SELECT count(*) FROM sla_windows w WHERE d BETWEEN w.min_days AND w.max_days) AS cov FROM d),
r AS (SELECT *, d - row_number() OVER (PARTITION BY cov ORDER BY d) AS grp FROM c)
SELECT min(d)::INTEGER AS range_start, max(d)::INTEGER AS range_end, cov::INTEGER AS windows
FROM r WHERE cov <> 1 GROUP BY cov, grp
