-- Catalog categories (smallest display order per key) joined to package quotas (largest counts per key).
WITH cat AS (
  SELECT hotel_code, outlet, meal_period, category,
         arg_min(city, struct_pack(o := display_order, c := city)) AS city, min(display_order) AS display_order
  FROM menu_catalog GROUP BY hotel_code, outlet, meal_period, category
), quo AS (
  SELECT city, outlet, meal_period, package, category,
         max(struct_pack(v := veg_count, n := nonveg_count, t := total_required)) AS q
  FROM package_constructs GROUP BY city, outlet, meal_period, package, category
)
SELECT c.hotel_code, c.outlet, c.meal_period, c.category, c.display_order, q.package,
       q.q.v AS veg_count, q.q.n AS nonveg_count, q.q.t AS total_required
FROM cat c JOIN quo q ON q.city = c.city AND q.outlet = c.outlet AND q.meal_period = c.meal_period AND q.category = c.category
