-- uses: calendar_horizon
SELECT 'B1_calendar_monthly' AS section, hotel_id, hotel_code, hotel_name, city, date_trunc('month', event_date)::DATE AS month,
       count(*) FILTER (WHERE demand_tier = 'HIGH')::BIGINT AS days_high,
       count(*) FILTER (WHERE demand_tier = 'NORMAL')::BIGINT AS days_normal,
       count(*) FILTER (WHERE demand_tier = 'LOW')::BIGINT AS days_low,
       count(*) FILTER (WHERE is_blackout)::BIGINT AS days_blackout,
       count(*)::BIGINT AS days_total
FROM calendar_horizon
GROUP BY hotel_id, hotel_code, hotel_name, city, date_trunc('month', event_date)::DATE
