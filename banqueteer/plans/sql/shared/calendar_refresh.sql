-- uses: calendar_days
-- The merged policy of each hotel day: highest tier, any-flag, typed maxima taken separately, sorted codes.
SELECT hotel_id, event_date,
       CASE max(CASE demand_tier WHEN 'HIGH' THEN 3 WHEN 'NORMAL' THEN 2 ELSE 1 END)
            WHEN 3 THEN 'HIGH' WHEN 2 THEN 'NORMAL' ELSE 'LOW' END AS demand_tier,
       bool_or(is_blackout) AS is_blackout,
       max(fnb_adjust_type) AS fnb_adjust_type,
       max(fnb_adjust_value) FILTER (WHERE fnb_adjust_type IS NOT NULL) AS fnb_adjust_value,
       max(hall_adjust_type) AS hall_adjust_type,
       max(hall_adjust_value) FILTER (WHERE hall_adjust_type IS NOT NULL) AS hall_adjust_value,
       bool_or(allow_bot_discount) AS allow_bot_discount,
       list_sort(list(event_code)) AS source_codes
FROM calendar_days
GROUP BY hotel_id, event_date
