SELECT 'demand_events' AS table_name, 'demand_tier' AS column_name, demand_tier AS value, count(*)::BIGINT AS row_count
FROM demand_events WHERE demand_tier NOT IN ('LOW', 'NORMAL', 'HIGH') GROUP BY demand_tier
UNION ALL SELECT 'demand_events', 'fnb_adjust_type', fnb_adjust_type, count(*) FROM demand_events WHERE fnb_adjust_type NOT IN ('ABS', 'PCT') GROUP BY fnb_adjust_type
UNION ALL SELECT 'demand_events', 'hall_adjust_type', hall_adjust_type, count(*) FROM demand_events WHERE hall_adjust_type NOT IN ('ABS', 'PCT') GROUP BY hall_adjust_type
UNION ALL SELECT 'menu_items', 'veg_or_nonveg', veg_or_nonveg, count(*) FROM menu_items WHERE veg_or_nonveg NOT IN ('Veg', 'Non-Veg') GROUP BY veg_or_nonveg
UNION ALL SELECT 'menu_items', 'meal_period', meal_period, count(*) FROM menu_items WHERE meal_period NOT IN ('DayDelegate', 'Evening', 'BreakfastMeeting') GROUP BY meal_period
UNION ALL SELECT 'menu_catalog', 'meal_period', meal_period, count(*) FROM menu_catalog WHERE meal_period NOT IN ('DayDelegate', 'Evening', 'BreakfastMeeting') GROUP BY meal_period
UNION ALL SELECT 'package_constructs', 'meal_period', meal_period, count(*) FROM package_constructs WHERE meal_period NOT IN ('DayDelegate', 'Evening', 'BreakfastMeeting') GROUP BY meal_period
UNION ALL SELECT 'package_constructs', 'package', package, count(*) FROM package_constructs WHERE package NOT IN ('Silver', 'Gold', 'Platinum') GROUP BY package
