-- Staging fields that cannot be read: one row per staging row and failing field.
WITH t AS (
  SELECT source_file, line_no, batch_id,
         start_date, end_date, fnb_adjust_value, hall_adjust_value, allow_bot_discount, is_blackout,
         NULLIF(trim(start_date, ' '), '') AS sd, NULLIF(trim(end_date, ' '), '') AS ed,
         NULLIF(trim(fnb_adjust_value, ' '), '') AS fv, NULLIF(trim(hall_adjust_value, ' '), '') AS hv,
         lower(NULLIF(trim(allow_bot_discount, ' '), '')) AS ab, lower(NULLIF(trim(is_blackout, ' '), '')) AS bo
  FROM demand_staging
), checks AS (
  SELECT source_file, line_no, batch_id, 'start_date' AS column_name, start_date AS raw_value,
         sd IS NULL OR (regexp_full_match(sd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL) AS ok FROM t
  UNION ALL
  SELECT source_file, line_no, batch_id, 'end_date', end_date,
         ed IS NULL OR (regexp_full_match(ed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(ed, '%Y-%m-%d') IS NOT NULL) FROM t
  UNION ALL
  SELECT source_file, line_no, batch_id, 'fnb_adjust_value', fnb_adjust_value,
         fv IS NULL OR regexp_full_match(fv, '[+-]?[0-9]+(\.[0-9]+)?') FROM t
  UNION ALL
  SELECT source_file, line_no, batch_id, 'hall_adjust_value', hall_adjust_value,
         hv IS NULL OR regexp_full_match(hv, '[+-]?[0-9]+(\.[0-9]+)?') FROM t
  UNION ALL
  SELECT source_file, line_no, batch_id, 'allow_bot_discount', allow_bot_discount,
         ab IS NULL OR ab IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0') FROM t
  UNION ALL
  SELECT source_file, line_no, batch_id, 'is_blackout', is_blackout,
         bo IS NULL OR bo IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0') FROM t
)
SELECT source_file, line_no, batch_id, column_name, raw_value FROM checks WHERE NOT ok
