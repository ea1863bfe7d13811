WITH pools AS (
  SELECT dish_id, hotel_code, outlet, meal_period, category, bool_or(is_available) AS avail
  FROM menu_items GROUP BY dish_id, hotel_code, outlet, meal_period, category
), per AS (
  SELECT dish_id, count(*) AS pools, count(*) FILTER (WHERE avail) AS available_pools, count(DISTINCT hotel_code) AS hotels
  FROM pools GROUP BY dish_id
)
SELECT d.dish_id, COALESCE(p.pools, 0)::BIGINT AS pools, COALESCE(p.available_pools, 0)::BIGINT AS available_pools,
       COALESCE(p.hotels, 0)::BIGINT AS hotels
FROM (SELECT DISTINCT dish_id FROM dishes_master) d LEFT JOIN per p ON p.dish_id = d.dish_id
