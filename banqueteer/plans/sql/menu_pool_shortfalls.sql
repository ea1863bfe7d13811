-- uses: menu_slots, menu_pools
WITH sizes AS (
  SELECT hotel_code, outlet, meal_period, category,
         max(n) FILTER (WHERE diet = 'Veg') AS v, max(n) FILTER (WHERE diet = 'Non-Veg') AS nv, max(n) FILTER (WHERE diet = 'Any') AS a
  FROM menu_pools GROUP BY hotel_code, outlet, meal_period, category
), s AS (
  SELECT m.*, COALESCE(z.v, 0) AS v, COALESCE(z.nv, 0) AS nv, COALESCE(z.a, 0) AS a
  FROM menu_slots m LEFT JOIN sizes z USING (hotel_code, outlet, meal_period, category)
), r AS (
  SELECT hotel_code, outlet, meal_period, package, category,
         CASE WHEN veg_count = 0 AND nonveg_count = 0 THEN a ELSE v END::BIGINT AS veg_available,
         CASE WHEN veg_count = 0 AND nonveg_count = 0 THEN a ELSE nv END::BIGINT AS nonveg_available,
         CASE WHEN veg_count = 0 AND nonveg_count = 0 THEN greatest(0, total_required - a)
              ELSE greatest(0, veg_count - v) + greatest(0, nonveg_count - nv) END::BIGINT AS shortfall
  FROM s
)
SELECT * FROM r WHERE shortfall > 0
