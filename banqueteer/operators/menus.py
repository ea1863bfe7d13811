"""Banquet menu validations, menu option composition and menu-table loading.

The validations are filters and anti-joins over the four menu tables. Option
composition turns each hall's dish pool and each package quota into picks with
an equi-join on (pool, diet, position), so it emits exactly the picked rows and
never pairs every dish with every quota.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from banqueteer.config import DIET_LABELS, DISH_POOL, EGG_CITY, MENU_OPTIONS, VEG_ONLY_CITIES
from banqueteer.operators import checks
from banqueteer.schemas import MENU_KEYS, MENU_REQUIRED

POOL_KEY = ("hotel_code", "outlet", "meal_period", "category")
ITEM_COLUMNS = ("hotel_code", "outlet", "meal_period", "category", "dish_id", "veg_or_nonveg",
                "is_available")


def veg_only_quotas(constructs: DataFrame, veg_cities: Iterable[str] = VEG_ONLY_CITIES) -> DataFrame:
    return constructs.filter(F.col("city").isin(*veg_cities) & (F.col("nonveg_count") > 0)).select(
        "city", "outlet", "meal_period", "package", "category", "nonveg_count")


def breakfast_eggs(constructs: DataFrame, egg_city: str = EGG_CITY) -> DataFrame:
    return constructs.filter(
        (F.col("meal_period") == "BreakfastMeeting") & (F.col("category") == "Eggs")
        & (F.col("city") != egg_city)
    ).select("city", "outlet", "package", "category")


def uncatalogued_categories(constructs: DataFrame, catalog: DataFrame, match: str = "city") -> DataFrame:
    """Quotas with no catalog row for their city, hall, period and category.

    ``match='city'`` joins on the catalog's own city column. ``match='code_like_city'``
    keeps the original rule, which wants the hotel code to contain the city name.
    """
    cols = ("city", "outlet", "meal_period", "category")
    if match == "city":
        found = constructs.join(catalog.select(*cols), list(cols), "left_anti")
    elif match == "code_like_city":
        c = catalog.select(F.col("hotel_code").alias("_code"), F.col("outlet").alias("_o"),
                           F.col("meal_period").alias("_m"), F.col("category").alias("_c"))
        cond = ((constructs["outlet"] == c["_o"]) & (constructs["meal_period"] == c["_m"])
                & (constructs["category"] == c["_c"])
                & F.like(c["_code"], F.concat(F.lit("%"), constructs["city"], F.lit("%"))))
        found = constructs.join(c, cond, "left_anti")
    else:
        raise ValueError(f"unknown match rule {match!r}")
    return found.select(*cols)


def orphan_items(items: DataFrame, dishes: DataFrame) -> DataFrame:
    return items.join(dishes.select("dish_id").distinct(), "dish_id", "left_anti").select(*ITEM_COLUMNS)


def category_coverage(constructs: DataFrame) -> DataFrame:
    return constructs.groupBy("meal_period", "package").agg(F.count(F.lit(1)).alias("categories"))


def dish_pool(items: DataFrame, outlet: str = DISH_POOL[0], meal_period: str = DISH_POOL[1],
              category: str = DISH_POOL[2]) -> DataFrame:
    return items.filter(
        (F.col("outlet") == outlet) & (F.col("meal_period") == meal_period)
        & (F.col("category") == category)
    ).select("hotel_code", "outlet", "meal_period", "category", "dish_id", "veg_or_nonveg")


def veg_only_items(items: DataFrame, catalog: DataFrame,
                   veg_cities: Iterable[str] = VEG_ONLY_CITIES) -> DataFrame:
    temple = catalog.filter(F.col("city").isin(*veg_cities)).select("hotel_code").distinct()
    reason = (
        F.when(F.col("veg_or_nonveg") == "Non-Veg", F.lit("non_veg"))
        .when((F.col("category") == "Eggs") & (F.col("meal_period") == "BreakfastMeeting"),
              F.lit("breakfast_eggs"))
    )
    return (
        items.join(temple, "hotel_code", "left_semi")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("hotel_code", "outlet", "meal_period", "category", "dish_id", "veg_or_nonveg",
                "reason")
    )


def quota_totals(constructs: DataFrame) -> DataFrame:
    basket = (F.col("category") == "Breads") & (F.col("veg_count") == 0) & (F.col("nonveg_count") == 0)
    off = (F.col("veg_count") + F.col("nonveg_count")) != F.col("total_required")
    return constructs.filter(off & ~F.coalesce(basket, F.lit(False))).select(
        "city", "outlet", "meal_period", "package", "category", "veg_count", "nonveg_count",
        "total_required")


def unknown_halls(catalog: DataFrame, items: DataFrame, constructs: DataFrame, halls: DataFrame,
                  hotels: DataFrame) -> DataFrame:
    """Menu rows naming a hall their hotel (or, for quotas, their city) does not have."""
    with_hotel = halls.join(hotels.select(F.col("id").alias("hotel_id"), "code", "city"), "hotel_id")
    hotel_halls = with_hotel.select(F.col("code").alias("hotel_code"), "outlet").distinct()
    city_halls = with_hotel.filter(F.col("city").isNotNull()).select("city", "outlet").distinct()
    out_cols = ("source_table", "hotel_code", "city", "outlet", "meal_period", "category")
    cat = catalog.join(hotel_halls, ["hotel_code", "outlet"], "left_anti").select(
        F.lit("menu_catalog").alias("source_table"), "hotel_code", "city", "outlet", "meal_period",
        "category")
    itm = items.join(hotel_halls, ["hotel_code", "outlet"], "left_anti").select(
        F.lit("menu_items").alias("source_table"), "hotel_code", F.lit(None).cast("string").alias(
            "city"), "outlet", "meal_period", "category")
    quo = constructs.join(city_halls, ["city", "outlet"], "left_anti").select(
        F.lit("package_constructs").alias("source_table"), F.lit(None).cast("string").alias(
            "hotel_code"), "city", "outlet", "meal_period", "category")
    return cat.select(*out_cols).unionByName(itm.select(*out_cols)).unionByName(quo.select(*out_cols))


def diet_mismatches(items: DataFrame, dishes: DataFrame) -> DataFrame:
    d = dishes.select("dish_id", "dish_name", "veg_flag")
    label = F.col("veg_or_nonveg")
    return items.join(d, "dish_id").filter(
        ((label == "Veg") & (F.col("veg_flag") == F.lit(False)))
        | ((label == "Non-Veg") & (F.col("veg_flag") == F.lit(True)))
    ).select("hotel_code", "outlet", "meal_period", "category", "dish_id", "veg_or_nonveg",
             "dish_name", "veg_flag")


def dish_usage(dishes: DataFrame, items: DataFrame) -> DataFrame:
    """How many pools, available pools and hotels use each catalogue dish; unused dishes give 0."""
    per_pool = items.groupBy("dish_id", *POOL_KEY).agg(F.bool_or("is_available").alias("_avail"))
    per_dish = per_pool.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("pools"),
        F.count_if(F.col("_avail")).alias("available_pools"),
        F.countDistinct("hotel_code").alias("hotels"),
    )
    ids = dishes.select("dish_id").distinct()
    return ids.join(per_dish, "dish_id", "left").select(
        "dish_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pools", "available_pools",
                                                                   "hotels")],
    )


# ---------------------------------------------------------------- composition

def slots(catalog: DataFrame, constructs: DataFrame) -> DataFrame:
    """Catalog categories of each hall with their package quotas, repeats resolved."""
    cat = catalog.groupBy(*POOL_KEY).agg(
        F.min(F.struct("display_order", "city")).alias("_m")
    ).select(*POOL_KEY, F.col("_m.display_order").alias("display_order"), F.col("_m.city").alias("city"))
    quota_key = ("city", "outlet", "meal_period", "package", "category")
    quo = constructs.groupBy(*quota_key).agg(
        F.max(F.struct("veg_count", "nonveg_count", "total_required")).alias("_q")
    ).select(*quota_key, "_q.veg_count", "_q.nonveg_count", "_q.total_required")
    return cat.join(quo, ["city", "outlet", "meal_period", "category"])


def _pool_dishes(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Available items of active dishes, one row per pool and dish. A repeated dish keeps its smallest label."""
    active = dishes.filter(F.col("active") == F.lit(True)).select("dish_id").distinct()
    return (
        items.filter(F.col("is_available") == F.lit(True))
        .join(active, "dish_id", "left_semi")
        .groupBy(*POOL_KEY, "dish_id")
        .agg(F.min("veg_or_nonveg").alias("label"))
    )


def pools(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """The dishes of each pool with their positions.

    ``pos`` numbers a dish within its pool and diet label, ``pos_any`` within
    the whole pool, both by dish_id.
    """
    pool = _pool_dishes(items, dishes)
    by_label = Window.partitionBy(*POOL_KEY, "label").orderBy("dish_id")
    by_pool = Window.partitionBy(*POOL_KEY).orderBy("dish_id")
    return pool.withColumns({
        "pos": F.row_number().over(by_label) - 1,
        "pos_any": F.row_number().over(by_pool) - 1,
    })


def _positions(pool: DataFrame) -> DataFrame:
    """(pool, diet, pos, dish_id) for diets Veg, Non-Veg and Any."""
    labelled = pool.filter(F.col("label").isin(*DIET_LABELS)).select(
        *POOL_KEY, F.col("label").alias("diet"), "pos", "dish_id")
    anyd = pool.select(*POOL_KEY, F.lit("Any").alias("diet"), F.col("pos_any").alias("pos"), "dish_id")
    return labelled.unionByName(anyd)


def _sizes(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*POOL_KEY, "diet").agg(F.count(F.lit(1)).alias("n"))


def _demands(slot: DataFrame) -> DataFrame:
    """One row per slot, package and diet with its quota q."""
    assorted = (F.col("veg_count") == 0) & (F.col("nonveg_count") == 0)
    parts = F.when(
        assorted, F.array(F.struct(F.lit("Any").alias("diet"), F.col("total_required").alias("q")))
    ).otherwise(F.array(
        F.struct(F.lit("Veg").alias("diet"), F.col("veg_count").alias("q")),
        F.struct(F.lit("Non-Veg").alias("diet"), F.col("nonveg_count").alias("q")),
    ))
    return slot.select(*POOL_KEY, "package", "display_order", F.explode(parts).alias("d")).select(
        *POOL_KEY, "package", "display_order", "d.diet", "d.q").filter(F.col("q") > 0)


def compose_options(catalog: DataFrame, constructs: DataFrame, items: DataFrame,
                    dishes: DataFrame, options: int = len(MENU_OPTIONS)) -> DataFrame:
    """Up to 26 options A, B, C...: option k takes positions (k*q + j) mod n, j < min(q, n)."""
    positions = _positions(pools(items, dishes))
    demand = _demands(slots(catalog, constructs)).join(_sizes(positions), [*POOL_KEY, "diet"])
    if not 1 <= options <= 26:
        raise ValueError("options must lie between 1 and 26")
    labels = F.array(*[F.lit(chr(ord("A") + i)) for i in range(options)])
    picks = (
        demand.select("*", F.posexplode(labels).alias("k", "option"))
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.least("q", "n") - 1)))
        .withColumn("pos", F.pmod(F.col("k") * F.col("q") + F.col("j"), F.col("n")))
    )
    return picks.join(positions, [*POOL_KEY, "diet", "pos"]).select(
        "hotel_code", "outlet", "meal_period", "package", "option", "category", "display_order",
        "dish_id", "diet")


def pool_shortfalls(catalog: DataFrame, constructs: DataFrame, items: DataFrame,
                    dishes: DataFrame) -> DataFrame:
    # One pass over the pools counts every diet; no dish needs its position here.
    wide = _pool_dishes(items, dishes).groupBy(*POOL_KEY).agg(
        F.count_if(F.col("label") == "Veg").alias("_veg"),
        F.count_if(F.col("label") == "Non-Veg").alias("_nonveg"),
        F.count(F.lit(1)).alias("_any"),
    )
    s = slots(catalog, constructs).join(wide, list(POOL_KEY), "left")
    veg_av = F.coalesce("_veg", F.lit(0)).cast("bigint")
    nonveg_av = F.coalesce("_nonveg", F.lit(0)).cast("bigint")
    any_av = F.coalesce("_any", F.lit(0)).cast("bigint")
    assorted = (F.col("veg_count") == 0) & (F.col("nonveg_count") == 0)
    short = F.when(
        assorted, F.greatest(F.lit(0), F.col("total_required") - any_av)
    ).otherwise(
        F.greatest(F.lit(0), F.col("veg_count") - veg_av)
        + F.greatest(F.lit(0), F.col("nonveg_count") - nonveg_av)
    )
    return s.select(
        "hotel_code", "outlet", "meal_period", "package", "category",
        F.when(assorted, any_av).otherwise(veg_av).alias("veg_available"),
        F.when(assorted, any_av).otherwise(nonveg_av).alias("nonveg_available"),
        short.cast("bigint").alias("shortfall"),
    ).filter(F.col("shortfall") > 0)


def option_nutrition(picks: DataFrame, dishes: DataFrame) -> DataFrame:
    facts = dishes.groupBy("dish_id").agg(
        F.min("calories_kcal").alias("cal"),
        F.bool_or("contains_allergens").alias("allergen"),
        F.bool_or("contains_egg").alias("egg"),
    )
    return picks.join(facts, "dish_id", "left").groupBy(
        "hotel_code", "outlet", "meal_period", "package", "option"
    ).agg(
        F.count(F.lit(1)).alias("dishes"),
        F.sum("cal").cast("bigint").alias("total_calories"),
        F.count_if(F.col("cal").isNull()).alias("unknown_calories"),
        F.count_if(F.coalesce("allergen", F.lit(False))).alias("allergen_dishes"),
        F.count_if(F.coalesce("egg", F.lit(False))).alias("egg_dishes"),
    )


def served_menus(seated: DataFrame, requests: DataFrame, picks: DataFrame) -> DataFrame:
    """Each seated request with the dishes picked for its room, meal period and package; ``dishes`` is null without any.

    ``picks`` holds one menu option. A menu is a short list, so a request stays one row.
    """
    menu = ["hotel_code", "outlet", "meal_period", "package"]
    dishes = picks.groupBy(*menu, "dish_id").agg(F.count(F.lit(1)).alias("times"))
    menus = dishes.groupBy(*menu).agg(F.collect_list(F.struct("dish_id", "times")).alias("dishes"))
    served = seated.filter(F.col("status") == "seated").select("request_id", "hotel_id", "event_date", "outlet")
    return served.join(requests.select("request_id", "hotel_code", "meal_period", "package", "pax"), "request_id").join(
        menus, menu, "left")


def kitchen_plan(served: DataFrame, dishes: DataFrame) -> DataFrame:
    """Portions and grams of each dish per hotel, day and meal period: one portion for every guest and pick.

    A dish without a known weight has null grams. Of several weights the smallest counts.
    """
    weights = dishes.groupBy("dish_id").agg(F.min("grammage_g").alias("weight"))
    return (
        served.select("hotel_id", "event_date", "meal_period", "pax", F.inline("dishes"))
        .groupBy("hotel_id", "event_date", "meal_period", "dish_id")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("pax").cast("bigint") * F.col("times")).alias("portions"))
        .join(weights, "dish_id", "left")
        .select("hotel_id", "event_date", "meal_period", "dish_id", "events", "portions",
                (F.col("portions") * F.col("weight")).cast("bigint").alias("grams"))
    )


# ---------------------------------------------------------------- loading

def _metric(df: DataFrame, table: str, name: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(name).alias("metric"),
                     F.col("v").cast("bigint").alias("v"))


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per menu table: constraint violations, and whether the table may be written.

    Each table contributes one-row counts in long form (table, metric, value);
    one grouped aggregate turns them into a row per table. Items load only when
    dishes loaded, because items refer to dishes.
    """
    names = ("dishes_master", "menu_catalog", "package_constructs", "menu_items")
    parts = []
    for name in names:
        df = tables[name]
        nulls = F.lit(False)
        for c in MENU_REQUIRED[name]:
            nulls = nulls | F.col(c).isNull()
        parts.append(_metric(df.agg(F.count(F.lit(1)).alias("v")), name, "rows_read"))
        parts.append(_metric(df.agg(F.count_if(nulls).alias("v")), name, "null_violations"))
        dups = checks.duplicate_keys(df, name, MENU_KEYS[name])
        parts.append(_metric(dups.agg(F.count(F.lit(1)).alias("v")), name, "duplicate_keys"))
    items, dishes = tables["menu_items"], tables["dishes_master"]
    orphans = items.join(dishes.select("dish_id").distinct(), "dish_id", "left_anti")
    parts.append(_metric(orphans.agg(F.count(F.lit(1)).alias("v")), "menu_items", "orphan_refs"))
    label = F.col("veg_or_nonveg")
    bad_label = items.filter(label.isNotNull() & ~label.isin(*DIET_LABELS))
    parts.append(_metric(bad_label.agg(F.count(F.lit(1)).alias("v")), "menu_items",
                         "domain_violations"))
    long = checks.union_all(parts)
    metrics = ("rows_read", "null_violations", "duplicate_keys", "orphan_refs", "domain_violations")
    wide = long.groupBy("table_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("metric") == m, F.col("v"))), F.lit(0)).cast("bigint").alias(m)
        for m in metrics
    ])
    own_ok = ((F.col("null_violations") == 0) & (F.col("duplicate_keys") == 0)
              & (F.col("orphan_refs") == 0) & (F.col("domain_violations") == 0))
    # Four rows: a window over all of them is trivially small.
    dishes_ok = F.max(F.when(F.col("table_name") == "dishes_master", own_ok)).over(Window.partitionBy())
    loaded = F.when(F.col("table_name") == "menu_items", own_ok & F.coalesce(dishes_ok, F.lit(False))
                    ).otherwise(own_ok)
    return wide.withColumn("loaded", loaded).select("table_name", *metrics, "loaded")
