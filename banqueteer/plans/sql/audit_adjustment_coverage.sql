-- uses: calendar_horizon
SELECT 'B3_calendar_adjust_summary' AS section, hotel_id, hotel_code, hotel_name, city,
       count(*) FILTER (WHERE (fnb_adjust_type IN ('PCT', 'ABS') AND fnb_adjust_value IS NOT NULL AND fnb_adjust_value <> 0)
                           OR (hall_adjust_type IN ('PCT', 'ABS') AND hall_adjust_value IS NOT NULL AND hall_adjust_value <> 0))::BIGINT AS adjusted_days,
       count(*)::BIGINT AS total_days
FROM calendar_horizon GROUP BY hotel_id, hotel_code, hotel_name, city
