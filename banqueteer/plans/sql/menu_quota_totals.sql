SELECT city, outlet, meal_period, package, category, veg_count, nonveg_count, total_required
FROM package_constructs
WHERE veg_count + nonveg_count <> total_required
  AND NOT (category = 'Breads' AND veg_count = 0 AND nonveg_count = 0)
