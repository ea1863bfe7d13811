-- uses: request_tiers, latest_requests
SELECT t.hotel_id, t.event_date, count(*)::BIGINT AS requests, COALESCE(sum(q.pax), 0)::BIGINT AS pax
FROM request_tiers t JOIN latest_requests q ON q.request_id = t.request_id
WHERE t.is_blackout GROUP BY t.hotel_id, t.event_date
