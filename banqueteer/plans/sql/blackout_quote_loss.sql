-- uses: request_prices, request_tiers
SELECT t.hotel_id, date_trunc('month', t.event_date)::DATE AS month, count(*)::BIGINT AS blocked_requests,
       sum(p.total_quote)::DECIMAL(28, 4) AS blocked_value
FROM request_prices p JOIN request_tiers t ON t.request_id = p.request_id
WHERE NOT p.bookable GROUP BY t.hotel_id, date_trunc('month', t.event_date)::DATE
