-- uses: latest_requests, hall_matches, request_tiers, request_windows, request_policies, request_prices
WITH own AS (
  SELECT request_id, arg_min(hall_id, struct_pack(c := capacity, h := hall_id)) AS hall_id
  FROM hall_matches WHERE NOT fallback GROUP BY request_id
)
SELECT q.request_id, h.id AS hotel_id, o.hall_id, t.demand_tier, w.window_code, p.hold_expires_at, pr.total_quote,
       CASE WHEN h.id IS NULL THEN 'unknown_hotel'
            WHEN q.event_date IS NULL OR q.pax IS NULL OR q.seating_style IS NULL THEN 'incomplete'
            WHEN o.hall_id IS NULL THEN 'no_hall'
            WHEN COALESCE(t.is_blackout, false) THEN 'blackout'
            ELSE 'quoted' END AS status
FROM latest_requests q
LEFT JOIN hotels h ON q.hotel_code = h.code
LEFT JOIN own o ON o.request_id = q.request_id
LEFT JOIN request_tiers t ON t.request_id = q.request_id
LEFT JOIN request_windows w ON w.request_id = q.request_id
LEFT JOIN request_policies p ON p.request_id = q.request_id
LEFT JOIN request_prices pr ON pr.request_id = q.request_id
