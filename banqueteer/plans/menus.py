"""Menu jobs over a folder of tables: validations, option composition and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.config import DISH_POOL, EGG_CITY, VEG_ONLY_CITIES
from banqueteer.operators import menus
from banqueteer.sources.sinks import write_outputs
from banqueteer.sources.tables import Tables


def menu_veg_only_quotas(spark: SparkSession, data_dir: str, veg_cities=VEG_ONLY_CITIES) -> DataFrame:
    """Quotas asking for non-vegetarian dishes in the vegetarian-only temple towns."""
    return menus.veg_only_quotas(Tables(spark, data_dir).package_constructs, veg_cities)


def menu_breakfast_eggs(spark: SparkSession, data_dir: str, egg_city: str = EGG_CITY) -> DataFrame:
    """Egg quotas at breakfast meetings outside the one city that allows them."""
    return menus.breakfast_eggs(Tables(spark, data_dir).package_constructs, egg_city)


def menu_uncatalogued_categories(spark: SparkSession, data_dir: str, match: str = "city") -> DataFrame:
    """Quotas whose category the catalog does not list for that city, hall and period."""
    t = Tables(spark, data_dir)
    return menus.uncatalogued_categories(t.package_constructs, t.menu_catalog, match)


def menu_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items whose dish is not in the dish catalogue."""
    t = Tables(spark, data_dir)
    return menus.orphan_items(t.menu_items, t.dishes_master)


def menu_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quota rows per meal period and package."""
    return menus.category_coverage(Tables(spark, data_dir).package_constructs)


def menu_dish_pool(spark: SparkSession, data_dir: str, outlet: str = DISH_POOL[0],
                   meal_period: str = DISH_POOL[1], category: str = DISH_POOL[2]) -> DataFrame:
    """The dishes on offer for one hall, meal period and category, across all hotels."""
    return menus.dish_pool(Tables(spark, data_dir).menu_items, outlet, meal_period, category)


def menu_veg_only_items(spark: SparkSession, data_dir: str, veg_cities=VEG_ONLY_CITIES) -> DataFrame:
    """Temple-town menu items that are non-vegetarian, or eggs at a breakfast meeting."""
    t = Tables(spark, data_dir)
    return menus.veg_only_items(t.menu_items, t.menu_catalog, veg_cities)


def menu_quota_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotas whose veg and non-veg counts do not add up to the total, bread baskets excepted."""
    return menus.quota_totals(Tables(spark, data_dir).package_constructs)


def menu_unknown_halls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu rows naming a hall their hotel (or, for quotas, their city) does not have."""
    t = Tables(spark, data_dir)
    return menus.unknown_halls(t.menu_catalog, t.menu_items, t.package_constructs, t.halls, t.hotels)


def menu_options_compose(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write menu options A, B and C, filled from each hall's available, active dishes, and the shortfalls."""
    t = Tables(spark, data_dir)
    tables = (t.menu_catalog, t.package_constructs, t.menu_items, t.dishes_master)
    outputs = {"menu_options": menus.compose_options(*tables), "shortfalls": menus.pool_shortfalls(*tables)}
    return write_outputs(spark, "menu-options", outputs, out_dir)["menu_options"]


def menu_pool_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package quotas that a hall's available dishes cannot fill."""
    t = Tables(spark, data_dir)
    return menus.pool_shortfalls(t.menu_catalog, t.package_constructs, t.menu_items, t.dishes_master)


def menu_option_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calories and allergen exposure of each proposed menu option."""
    t = Tables(spark, data_dir)
    picks = menus.compose_options(t.menu_catalog, t.package_constructs, t.menu_items,
                                  t.dishes_master)
    return menus.option_nutrition(picks, t.dishes_master)


def dish_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely each catalogue dish is used across hotels' menu pools."""
    t = Tables(spark, data_dir)
    return menus.dish_usage(t.dishes_master, t.menu_items)


def menu_diet_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menu items whose vegetarian label contradicts the dish catalogue."""
    t = Tables(spark, data_dir)
    return menus.diet_mismatches(t.menu_items, t.dishes_master)


def menu_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per menu table: constraint violations and whether the table may be written."""
    t = Tables(spark, data_dir)
    return menus.load_report({n: getattr(t, n) for n in
                              ("dishes_master", "menu_catalog", "package_constructs", "menu_items")})


# Validations run by ``menu_validation_run``; False marks those a person reads.
VALIDATIONS = (
    ("menu_veg_only_quotas", menu_veg_only_quotas, True),
    ("menu_breakfast_eggs", menu_breakfast_eggs, True),
    ("menu_uncatalogued_categories", menu_uncatalogued_categories, True),
    ("menu_orphan_items", menu_orphan_items, True),
    ("menu_category_coverage", menu_category_coverage, False),
    ("menu_dish_pool", menu_dish_pool, False),
    ("menu_veg_only_items", menu_veg_only_items, True),
    ("menu_quota_totals", menu_quota_totals, True),
    ("menu_unknown_halls", menu_unknown_halls, True),
)


def menu_validation_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: job(spark, data_dir) for name, job, _ in VALIDATIONS}


def menu_validation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows of each menu validation; count them and say whether there must be none."""
    reports = write_outputs(spark, "menu-validations", menu_validation_reports(spark, data_dir), out_dir)
    parts = [
        reports[name].agg(F.count(F.lit(1)).alias("findings")).select(
            F.lit(name).alias("check_name"), "findings", F.lit(must).alias("must_be_empty"))
        for name, _, must in VALIDATIONS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
