-- uses: latest_requests, hall_matches
SELECT q.request_id, h.id AS hotel_id, q.seating_style, q.pax,
       (SELECT max(l.capacity) FROM halls l WHERE l.hotel_id = h.id AND l.seating_style = q.seating_style) AS own_max_capacity
FROM latest_requests q JOIN hotels h ON q.hotel_code = h.code
WHERE q.seating_style IS NOT NULL AND q.pax IS NOT NULL
  AND q.request_id NOT IN (SELECT request_id FROM hall_matches)
