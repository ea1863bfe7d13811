WITH hh AS (SELECT DISTINCT h.code AS hotel_code, l.outlet FROM halls l JOIN hotels h ON l.hotel_id = h.id),
ch AS (SELECT DISTINCT h.city, l.outlet FROM halls l JOIN hotels h ON l.hotel_id = h.id WHERE h.city IS NOT NULL)
SELECT 'menu_catalog' AS source_table, c.hotel_code, c.city, c.outlet, c.meal_period, c.category
FROM menu_catalog c WHERE NOT EXISTS (SELECT 1 FROM hh WHERE hh.hotel_code = c.hotel_code AND hh.outlet = c.outlet)
UNION ALL
SELECT 'menu_items', i.hotel_code, NULL, i.outlet, i.meal_period, i.category
FROM menu_items i WHERE NOT EXISTS (SELECT 1 FROM hh WHERE hh.hotel_code = i.hotel_code AND hh.outlet = i.outlet)
UNION ALL
SELECT 'package_constructs', NULL, p.city, p.outlet, p.meal_period, p.category
FROM package_constructs p WHERE NOT EXISTS (SELECT 1 FROM ch WHERE ch.city = p.city AND ch.outlet = p.outlet)
