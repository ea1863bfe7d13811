-- uses: menu_picks
WITH facts AS (
  SELECT dish_id, min(calories_kcal) AS cal, bool_or(contains_allergens) AS allergen, bool_or(contains_egg) AS egg
  FROM dishes_master GROUP BY dish_id
)
SELECT p.hotel_code, p.outlet, p.meal_period, p.package, p.option, count(*)::BIGINT AS dishes,
       sum(f.cal)::BIGINT AS total_calories, count(*) FILTER (WHERE f.cal IS NULL)::BIGINT AS unknown_calories,
       count(*) FILTER (WHERE f.allergen)::BIGINT AS allergen_dishes, count(*) FILTER (WHERE f.egg)::BIGINT AS egg_dishes
FROM menu_picks p LEFT JOIN facts f ON f.dish_id = p.dish_id
GROUP BY p.hotel_code, p.outlet, p.meal_period, p.package, p.option
