SELECT hotel_code, outlet, meal_period, category, dish_id, veg_or_nonveg, is_available
FROM menu_items i WHERE NOT EXISTS (SELECT 1 FROM dishes_master d WHERE d.dish_id = i.dish_id)
