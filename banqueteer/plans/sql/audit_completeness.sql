-- uses: calendar_horizon
SELECT 'B5_calendar_completeness' AS section, h.id AS hotel_id, h.code AS hotel_code, h.name AS hotel_name, h.city,
       COALESCE(n.days, 0)::BIGINT AS days_present, 731 AS expected_days, (731 - COALESCE(n.days, 0))::BIGINT AS missing_days
FROM hotels h LEFT JOIN (SELECT hotel_id, count(*) AS days FROM calendar_horizon GROUP BY hotel_id) n ON n.hotel_id = h.id
