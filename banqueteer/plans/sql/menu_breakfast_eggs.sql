SELECT city, outlet, package, category
FROM package_constructs WHERE meal_period = 'BreakfastMeeting' AND category = 'Eggs' AND city <> 'Bengaluru'
