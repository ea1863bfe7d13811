SELECT 'menu_items' AS table_name, 'dish_id' AS column_name, dish_id AS missing_value, count(*)::BIGINT AS row_count
FROM menu_items i WHERE dish_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dishes_master d WHERE d.dish_id = i.dish_id) GROUP BY dish_id
UNION ALL
SELECT 'demand_events', 'hotel_id', CAST(hotel_id AS VARCHAR), count(*)
FROM demand_events e WHERE hotel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.id = e.hotel_id) GROUP BY hotel_id
UNION ALL
SELECT 'halls', 'hotel_id', CAST(hotel_id AS VARCHAR), count(*)
FROM halls l WHERE hotel_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.id = l.hotel_id) GROUP BY hotel_id
