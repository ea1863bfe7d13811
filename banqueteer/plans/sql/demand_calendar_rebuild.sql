-- uses: calendar_refresh
-- Every hotel and horizon date; uncovered days are plain LOW days.
WITH grid AS (
  SELECT h.id AS hotel_id, unnest(generate_series(DATE '2026-01-01', DATE '2026-01-01' + INTERVAL 730 DAY, INTERVAL 1 DAY))::DATE AS event_date
  FROM (SELECT DISTINCT id FROM hotels) h
)
SELECT g.hotel_id, g.event_date,
       CASE WHEN c.hotel_id IS NULL THEN 'LOW' ELSE c.demand_tier END AS demand_tier,
       CASE WHEN c.hotel_id IS NULL THEN false ELSE c.is_blackout END AS is_blackout,
       c.fnb_adjust_type, c.fnb_adjust_value, c.hall_adjust_type, c.hall_adjust_value,
       CASE WHEN c.hotel_id IS NULL THEN false ELSE c.allow_bot_discount END AS allow_bot_discount,
       CASE WHEN c.hotel_id IS NULL THEN []::VARCHAR[] ELSE c.source_codes END AS source_codes
FROM grid g LEFT JOIN calendar_refresh c ON c.hotel_id = g.hotel_id AND c.event_date = g.event_date
