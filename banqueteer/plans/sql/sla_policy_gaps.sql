WITH combos AS (
  SELECT h.code AS hotel_code, t.demand_tier, w.window_code
  FROM hotels h CROSS JOIN (VALUES ('LOW'), ('NORMAL'), ('HIGH')) t(demand_tier) CROSS JOIN (SELECT DISTINCT window_code FROM sla_windows) w
), s AS (
  SELECT hotel_code, demand_tier, window_code, count(*) AS n,
         count(DISTINCT struct_pack(a := hold_hours, b := extension_hours, c := approval_hours)) AS variants,
         count(*) FILTER (WHERE hold_hours IS NULL) AS null_hold
  FROM sla_policies GROUP BY hotel_code, demand_tier, window_code
)
SELECT * FROM (
  SELECT c.hotel_code, c.demand_tier, c.window_code,
         CASE WHEN s.n IS NULL THEN 'missing' WHEN s.variants > 1 THEN 'conflicting' WHEN s.null_hold > 0 THEN 'null_hold' END AS problem
  FROM combos c LEFT JOIN s USING (hotel_code, demand_tier, window_code)
) WHERE problem IS NOT NULL
