SELECT p.city, p.outlet, p.meal_period, p.category
FROM package_constructs p
WHERE NOT EXISTS (SELECT 1 FROM menu_catalog c WHERE c.city = p.city AND c.outlet = p.outlet
                  AND c.meal_period = p.meal_period AND c.category = p.category)
