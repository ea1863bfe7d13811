WITH c AS (
  SELECT 'demand_events' AS table_name, unnest(['id', 'hotel_id', 'event_code', 'event_name', 'start_date', 'end_date', 'demand_tier']) AS column_name,
         unnest([count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE hotel_id IS NULL), count(*) FILTER (WHERE event_code IS NULL),
                 count(*) FILTER (WHERE event_name IS NULL), count(*) FILTER (WHERE start_date IS NULL), count(*) FILTER (WHERE end_date IS NULL),
                 count(*) FILTER (WHERE demand_tier IS NULL)]) AS null_rows FROM demand_events
  UNION ALL
  SELECT 'dishes_master', unnest(['dish_id', 'dish_name', 'category', 'veg_flag', 'contains_egg', 'contains_allergens', 'active']),
         unnest([count(*) FILTER (WHERE dish_id IS NULL), count(*) FILTER (WHERE dish_name IS NULL), count(*) FILTER (WHERE category IS NULL),
                 count(*) FILTER (WHERE veg_flag IS NULL), count(*) FILTER (WHERE contains_egg IS NULL),
                 count(*) FILTER (WHERE contains_allergens IS NULL), count(*) FILTER (WHERE active IS NULL)]) FROM dishes_master
  UNION ALL
  SELECT 'menu_catalog', unnest(['hotel_code', 'city', 'outlet', 'meal_period', 'category', 'display_order']),
         unnest([count(*) FILTER (WHERE hotel_code IS NULL), count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE outlet IS NULL),
                 count(*) FILTER (WHERE meal_period IS NULL), count(*) FILTER (WHERE category IS NULL),
                 count(*) FILTER (WHERE display_order IS NULL)]) FROM menu_catalog
  UNION ALL
  SELECT 'package_constructs', unnest(['city', 'outlet', 'meal_period', 'package', 'category', 'veg_count', 'nonveg_count', 'total_required']),
         unnest([count(*) FILTER (WHERE city IS NULL), count(*) FILTER (WHERE outlet IS NULL), count(*) FILTER (WHERE meal_period IS NULL),
                 count(*) FILTER (WHERE package IS NULL), count(*) FILTER (WHERE category IS NULL), count(*) FILTER (WHERE veg_count IS NULL),
                 count(*) FILTER (WHERE nonveg_count IS NULL), count(*) FILTER (WHERE total_required IS NULL)]) FROM package_constructs
  UNION ALL
  SELECT 'menu_items', unnest(['hotel_code', 'outlet', 'meal_period', 'category', 'dish_id', 'is_available']),
         unnest([count(*) FILTER (WHERE hotel_code IS NULL), count(*) FILTER (WHERE outlet IS NULL), count(*) FILTER (WHERE meal_period IS NULL),
                 count(*) FILTER (WHERE category IS NULL), count(*) FILTER (WHERE dish_id IS NULL),
                 count(*) FILTER (WHERE is_available IS NULL)]) FROM menu_items
)
SELECT table_name, column_name, null_rows::BIGINT AS null_rows FROM c WHERE null_rows > 0
