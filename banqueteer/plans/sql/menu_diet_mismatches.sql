SELECT i.hotel_code, i.outlet, i.meal_period, i.category, i.dish_id, i.veg_or_nonveg, d.dish_name, d.veg_flag
FROM menu_items i JOIN dishes_master d ON d.dish_id = i.dish_id
WHERE (i.veg_or_nonveg = 'Veg' AND d.veg_flag = false) OR (i.veg_or_nonveg = 'Non-Veg' AND d.veg_flag = true)
