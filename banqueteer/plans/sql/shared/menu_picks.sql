-- uses: menu_slots, menu_pools
-- For option k and quota q over a list of n dishes: the dishes at positions (k*q + j) mod n, j < min(q, n).
WITH demand AS (
  SELECT hotel_code, outlet, meal_period, category, display_order, package, 'Veg' AS diet, veg_count AS q FROM menu_slots
  WHERE veg_count > 0 OR nonveg_count > 0
  UNION ALL
  SELECT hotel_code, outlet, meal_period, category, display_order, package, 'Non-Veg', nonveg_count FROM menu_slots
  WHERE veg_count > 0 OR nonveg_count > 0
  UNION ALL
  SELECT hotel_code, outlet, meal_period, category, display_order, package, 'Any', total_required FROM menu_slots
  WHERE veg_count = 0 AND nonveg_count = 0
), opts AS (SELECT * FROM (VALUES (0, 'A'), (1, 'B'), (2, 'C')) t(k, option))
SELECT d.hotel_code, d.outlet, d.meal_period, d.package, o.option, d.category, d.display_order, p.dish_id, d.diet
FROM demand d CROSS JOIN opts o
JOIN menu_pools p ON p.hotel_code = d.hotel_code AND p.outlet = d.outlet AND p.meal_period = d.meal_period
 AND p.category = d.category AND p.diet = d.diet
WHERE d.q > 0 AND ((p.pos - o.k * d.q) % p.n + p.n) % p.n < least(d.q, p.n)
