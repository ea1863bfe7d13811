-- Available items of active dishes, one per pool and dish (smallest label), with positions per diet.
WITH p AS (
  SELECT hotel_code, outlet, meal_period, category, dish_id, min(veg_or_nonveg) AS label
  FROM menu_items
  WHERE is_available AND dish_id IN (SELECT dish_id FROM dishes_master WHERE active)
  GROUP BY hotel_code, outlet, meal_period, category, dish_id
)
SELECT hotel_code, outlet, meal_period, category, dish_id, label AS diet,
       row_number() OVER (PARTITION BY hotel_code, outlet, meal_period, category, label ORDER BY dish_id) - 1 AS pos,
       count(*) OVER (PARTITION BY hotel_code, outlet, meal_period, category, label) AS n
FROM p WHERE label IN ('Veg', 'Non-Veg')
UNION ALL
SELECT hotel_code, outlet, meal_period, category, dish_id, 'Any',
       row_number() OVER (PARTITION BY hotel_code, outlet, meal_period, category ORDER BY dish_id) - 1,
       count(*) OVER (PARTITION BY hotel_code, outlet, meal_period, category)
FROM p
