-- uses: calendar_horizon
SELECT city, date_trunc('month', event_date)::DATE AS month,
       count(*) FILTER (WHERE demand_tier = 'HIGH')::BIGINT AS hotel_days_high,
       count(*) FILTER (WHERE demand_tier = 'NORMAL')::BIGINT AS hotel_days_normal,
       count(*) FILTER (WHERE demand_tier = 'LOW')::BIGINT AS hotel_days_low,
       count(*) FILTER (WHERE is_blackout)::BIGINT AS hotel_days_blackout,
       count(DISTINCT hotel_id)::BIGINT AS hotels
FROM calendar_horizon GROUP BY city, date_trunc('month', event_date)::DATE
