SELECT 'demand_events' AS table_name, 'id' AS key_name, CAST(id AS VARCHAR) AS key_value, count(*)::BIGINT AS row_count
FROM demand_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'demand_events', 'hotel_id,event_code', CAST(hotel_id AS VARCHAR) || '|' || event_code, count(*)
FROM demand_events WHERE hotel_id IS NOT NULL AND event_code IS NOT NULL GROUP BY hotel_id, event_code HAVING count(*) > 1
UNION ALL
SELECT 'dishes_master', 'dish_id', dish_id, count(*) FROM dishes_master WHERE dish_id IS NOT NULL GROUP BY dish_id HAVING count(*) > 1
UNION ALL
SELECT 'menu_catalog', 'hotel_code,outlet,meal_period,category', concat_ws('|', hotel_code, outlet, meal_period, category), count(*)
FROM menu_catalog WHERE hotel_code IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL AND category IS NOT NULL
GROUP BY hotel_code, outlet, meal_period, category HAVING count(*) > 1
UNION ALL
SELECT 'package_constructs', 'city,outlet,meal_period,package,category', concat_ws('|', city, outlet, meal_period, package, category), count(*)
FROM package_constructs WHERE city IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL AND package IS NOT NULL AND category IS NOT NULL
GROUP BY city, outlet, meal_period, package, category HAVING count(*) > 1
UNION ALL
SELECT 'menu_items', 'hotel_code,outlet,meal_period,category,dish_id', concat_ws('|', hotel_code, outlet, meal_period, category, dish_id), count(*)
FROM menu_items WHERE hotel_code IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL AND category IS NOT NULL AND dish_id IS NOT NULL
GROUP BY hotel_code, outlet, meal_period, category, dish_id HAVING count(*) > 1
