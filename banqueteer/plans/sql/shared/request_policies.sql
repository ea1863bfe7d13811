-- uses: request_tiers, request_windows, latest_requests
WITH p AS (
  SELECT hotel_code, demand_tier, window_code, hold_hours, extension_hours, approval_hours,
         row_number() OVER (PARTITION BY hotel_code, demand_tier, window_code
                            ORDER BY hold_hours IS NULL, hold_hours, extension_hours NULLS FIRST, approval_hours NULLS FIRST) AS rn
  FROM sla_policies
)
SELECT t.request_id, t.demand_tier, w.window_code, p.hold_hours, p.extension_hours, p.approval_hours,
       CASE WHEN p.hold_hours IS NOT NULL THEN q.received_at + p.hold_hours * INTERVAL 1 HOUR END AS hold_expires_at
FROM request_tiers t
JOIN hotels h ON h.id = t.hotel_id
JOIN latest_requests q ON q.request_id = t.request_id
LEFT JOIN request_windows w ON w.request_id = t.request_id
LEFT JOIN p ON p.rn = 1 AND p.hotel_code = h.code AND p.demand_tier = t.demand_tier AND p.window_code = w.window_code
