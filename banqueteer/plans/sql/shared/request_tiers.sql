-- uses: latest_requests, calendar_refresh
SELECT q.request_id, h.id AS hotel_id, q.event_date,
       CASE WHEN c.hotel_id IS NULL THEN 'LOW' ELSE c.demand_tier END AS demand_tier,
       CASE WHEN c.hotel_id IS NULL THEN false ELSE c.is_blackout END AS is_blackout,
       CASE WHEN c.hotel_id IS NULL THEN false ELSE c.allow_bot_discount END AS allow_bot_discount,
       c.hotel_id IS NOT NULL AS covered
FROM latest_requests q JOIN hotels h ON q.hotel_code = h.code
LEFT JOIN calendar_refresh c ON c.hotel_id = h.id AND c.event_date = q.event_date
WHERE q.event_date IS NOT NULL
