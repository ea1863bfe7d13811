-- uses: calendar_days
-- Per hotel day, each adjustment taken whole from its best typed event.
WITH rank_f AS (
  SELECT hotel_id, event_date, fnb_adjust_type, fnb_adjust_value,
         row_number() OVER (PARTITION BY hotel_id, event_date ORDER BY
           CASE demand_tier WHEN 'HIGH' THEN 3 WHEN 'NORMAL' THEN 2 ELSE 1 END DESC,
           fnb_adjust_value DESC NULLS LAST, event_code DESC, fnb_adjust_type DESC) AS rn
  FROM calendar_days WHERE fnb_adjust_type IS NOT NULL
), rank_h AS (
  SELECT hotel_id, event_date, hall_adjust_type, hall_adjust_value,
         row_number() OVER (PARTITION BY hotel_id, event_date ORDER BY
           CASE demand_tier WHEN 'HIGH' THEN 3 WHEN 'NORMAL' THEN 2 ELSE 1 END DESC,
           hall_adjust_value DESC NULLS LAST, event_code DESC, hall_adjust_type DESC) AS rn
  FROM calendar_days WHERE hall_adjust_type IS NOT NULL
), keys AS (SELECT DISTINCT hotel_id, event_date FROM calendar_days)
SELECT k.hotel_id, k.event_date, f.fnb_adjust_type, f.fnb_adjust_value, h.hall_adjust_type, h.hall_adjust_value
FROM keys k
LEFT JOIN rank_f f ON f.hotel_id = k.hotel_id AND f.event_date = k.event_date AND f.rn = 1
LEFT JOIN rank_h h ON h.hotel_id = k.hotel_id AND h.event_date = k.event_date AND h.rn = 1
