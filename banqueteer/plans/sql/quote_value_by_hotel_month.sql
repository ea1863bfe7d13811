-- uses: request_prices, request_tiers, latest_requests
SELECT t.hotel_id, date_trunc('month', t.event_date)::DATE AS month, count(*)::BIGINT AS quotes,
       sum(p.total_quote)::DECIMAL(28, 4) AS total_value,
       COALESCE(sum(p.total_quote) FILTER (WHERE q.outcome = 'confirmed'), 0)::DECIMAL(28, 4) AS confirmed_value
FROM request_prices p JOIN request_tiers t ON t.request_id = p.request_id JOIN latest_requests q ON q.request_id = p.request_id
WHERE p.bookable GROUP BY t.hotel_id, date_trunc('month', t.event_date)::DATE
