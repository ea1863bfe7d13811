-- uses: request_tiers, request_windows, latest_requests
SELECT t.hotel_id, date_trunc('month', q.request_date)::DATE AS month, t.demand_tier, w.window_code,
       count(*)::BIGINT AS requests, count(*) FILTER (WHERE q.outcome = 'confirmed')::BIGINT AS confirmed
FROM request_tiers t JOIN latest_requests q ON q.request_id = t.request_id
LEFT JOIN request_windows w ON w.request_id = t.request_id
GROUP BY t.hotel_id, date_trunc('month', q.request_date)::DATE, t.demand_tier, w.window_code
