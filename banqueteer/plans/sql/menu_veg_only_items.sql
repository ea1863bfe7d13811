WITH temple AS (SELECT DISTINCT hotel_code FROM menu_catalog WHERE city IN ('Kumbakonam', 'Guruvayur'))
SELECT * FROM (
  SELECT hotel_code, outlet, meal_period, category, dish_id, veg_or_nonveg,
         CASE WHEN veg_or_nonveg = 'Non-Veg' THEN 'non_veg'
              WHEN category = 'Eggs' AND meal_period = 'BreakfastMeeting' THEN 'breakfast_eggs' END AS reason
  FROM menu_items WHERE hotel_code IN (SELECT hotel_code FROM temple)
) WHERE reason IS NOT NULL
