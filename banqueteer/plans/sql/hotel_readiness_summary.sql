-- uses: calendar_horizon
WITH ev AS (SELECT hotel_id, count(*) AS n FROM demand_events GROUP BY hotel_id),
hd AS (SELECT hotel_id, count(*) AS n FROM calendar_horizon GROUP BY hotel_id),
hl AS (SELECT hotel_id, count(DISTINCT hall_id) AS n, max(capacity) AS cap FROM halls GROUP BY hotel_id),
it AS (SELECT hotel_code, count(*) AS n FROM menu_items WHERE is_available GROUP BY hotel_code),
pc AS (SELECT hotel_code, count(*) AS n FROM (SELECT DISTINCT hotel_code, demand_tier, window_code FROM sla_policies
        WHERE demand_tier IN ('LOW', 'NORMAL', 'HIGH') AND window_code IN (SELECT window_code FROM sla_windows)) GROUP BY hotel_code)
SELECT h.id AS hotel_id, h.code AS hotel_code, COALESCE(ev.n, 0)::BIGINT AS events, COALESCE(hd.n, 0)::BIGINT AS horizon_days,
       COALESCE(hl.n, 0)::BIGINT AS halls, hl.cap AS max_capacity, COALESCE(it.n, 0)::BIGINT AS available_items,
       COALESCE(pc.n, 0)::BIGINT AS policy_combos,
       COALESCE(hl.n, 0) > 0 AND COALESCE(it.n, 0) > 0 AND COALESCE(pc.n, 0) = 3 * (SELECT count(DISTINCT window_code) FROM sla_windows) AS ready
FROM hotels h LEFT JOIN ev ON ev.hotel_id = h.id LEFT JOIN hd ON hd.hotel_id = h.id LEFT JOIN hl ON hl.hotel_id = h.id
LEFT JOIN it ON it.hotel_code = h.code LEFT JOIN pc ON pc.hotel_code = h.code
