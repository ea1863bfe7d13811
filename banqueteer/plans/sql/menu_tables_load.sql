WITH m AS (
  SELECT 'dishes_master' AS table_name, (SELECT count(*) FROM dishes_master) AS rows_read,
         (SELECT count(*) FROM dishes_master WHERE dish_id IS NULL OR dish_name IS NULL OR category IS NULL OR veg_flag IS NULL
            OR contains_egg IS NULL OR contains_allergens IS NULL OR active IS NULL) AS null_violations,
         (SELECT count(*) FROM (SELECT dish_id FROM dishes_master WHERE dish_id IS NOT NULL GROUP BY dish_id HAVING count(*) > 1)) AS duplicate_keys,
         0 AS orphan_refs, 0 AS domain_violations
  UNION ALL
  SELECT 'menu_catalog', (SELECT count(*) FROM menu_catalog),
         (SELECT count(*) FROM menu_catalog WHERE hotel_code IS NULL OR city IS NULL OR outlet IS NULL OR meal_period IS NULL
            OR category IS NULL OR display_order IS NULL),
         (SELECT count(*) FROM (SELECT 1 FROM menu_catalog WHERE hotel_code IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL
            AND category IS NOT NULL GROUP BY hotel_code, outlet, meal_period, category HAVING count(*) > 1)), 0, 0
  UNION ALL
  SELECT 'package_constructs', (SELECT count(*) FROM package_constructs),
         (SELECT count(*) FROM package_constructs WHERE city IS NULL OR outlet IS NULL OR meal_period IS NULL OR package IS NULL
            OR category IS NULL OR veg_count IS NULL OR nonveg_count IS NULL OR total_required IS NULL),
         (SELECT count(*) FROM (SELECT 1 FROM package_constructs WHERE city IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL
            AND package IS NOT NULL AND category IS NOT NULL GROUP BY city, outlet, meal_period, package, category HAVING count(*) > 1)), 0, 0
  UNION ALL
  SELECT 'menu_items', (SELECT count(*) FROM menu_items),
         (SELECT count(*) FROM menu_items WHERE hotel_code IS NULL OR outlet IS NULL OR meal_period IS NULL OR category IS NULL
            OR dish_id IS NULL OR is_available IS NULL),
         (SELECT count(*) FROM (SELECT 1 FROM menu_items WHERE hotel_code IS NOT NULL AND outlet IS NOT NULL AND meal_period IS NOT NULL
            AND category IS NOT NULL AND dish_id IS NOT NULL GROUP BY hotel_code, outlet, meal_period, category, dish_id HAVING count(*) > 1)),
         (SELECT count(*) FROM menu_items i WHERE NOT EXISTS (SELECT 1 FROM dishes_master d WHERE d.dish_id = i.dish_id)),
         (SELECT count(*) FROM menu_items WHERE veg_or_nonveg IS NOT NULL AND veg_or_nonveg NOT IN ('Veg', 'Non-Veg'))
), own AS (
  SELECT *, null_violations = 0 AND duplicate_keys = 0 AND orphan_refs = 0 AND domain_violations = 0 AS ok FROM m
)
SELECT table_name, rows_read::BIGINT AS rows_read, null_violations::BIGINT AS null_violations, duplicate_keys::BIGINT AS duplicate_keys,
       orphan_refs::BIGINT AS orphan_refs, domain_violations::BIGINT AS domain_violations,
       CASE WHEN table_name = 'menu_items' THEN ok AND (SELECT ok FROM own WHERE table_name = 'dishes_master') ELSE ok END AS loaded
FROM own
