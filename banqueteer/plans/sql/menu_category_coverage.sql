SELECT meal_period, package, count(*)::BIGINT AS categories FROM package_constructs GROUP BY meal_period, package
