SELECT hotel_code, outlet, meal_period, category, dish_id, veg_or_nonveg
FROM menu_items WHERE outlet = 'Lotus' AND meal_period = 'Evening' AND category = 'Appetizers'
