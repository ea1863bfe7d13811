SELECT city, outlet, meal_period, package, category, nonveg_count
FROM package_constructs WHERE city IN ('Kumbakonam', 'Guruvayur') AND nonveg_count > 0
