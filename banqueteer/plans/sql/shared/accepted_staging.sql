-- Staging rows whose dates, numbers and flags are all blank or readable, typed; text kept as stored.
WITH t AS (
  SELECT *,
         NULLIF(trim(start_date, ' '), '') AS sd, NULLIF(trim(end_date, ' '), '') AS ed,
         NULLIF(trim(fnb_adjust_value, ' '), '') AS fv, NULLIF(trim(hall_adjust_value, ' '), '') AS hv,
         lower(NULLIF(trim(allow_bot_discount, ' '), '')) AS ab, lower(NULLIF(trim(is_blackout, ' '), '')) AS bo
  FROM demand_staging
)
SELECT source_file, line_no, batch_id, loaded_at, hotel_code, hotel_name, event_name, event_code, event_type,
       try_strptime(sd, '%Y-%m-%d')::DATE AS start_date, try_strptime(ed, '%Y-%m-%d')::DATE AS end_date,
       timing, priority, fnb_adjust_type, TRY_CAST(fv AS DECIMAL(18, 4)) AS fnb_adjust_value,
       hall_adjust_type, TRY_CAST(hv AS DECIMAL(18, 4)) AS hall_adjust_value,
       CASE WHEN ab IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN ab IS NOT NULL THEN false END AS allow_bot_discount,
       CASE WHEN bo IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN bo IS NOT NULL THEN false END AS is_blackout,
       notes
FROM t
WHERE (sd IS NULL OR (regexp_full_match(sd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(sd, '%Y-%m-%d') IS NOT NULL))
  AND (ed IS NULL OR (regexp_full_match(ed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(ed, '%Y-%m-%d') IS NOT NULL))
  AND (fv IS NULL OR regexp_full_match(fv, '[+-]?[0-9]+(\.[0-9]+)?'))
  AND (hv IS NULL OR regexp_full_match(hv, '[+-]?[0-9]+(\.[0-9]+)?'))
  AND (ab IS NULL OR ab IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0'))
  AND (bo IS NULL OR bo IN ('true', 'false', 't', 'f', 'yes', 'no', 'y', 'n', 'on', 'off', '1', '0'))
