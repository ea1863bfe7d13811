"""Spark schemas of the stored tables.

Parquet reads every column back as nullable, so required columns are enforced
by the jobs in ``operators.checks`` rather than by the schema.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

STAGING_FIELDS = (
    "hotel_code", "hotel_name", "event_name", "event_code", "event_type",
    "start_date", "end_date", "timing", "priority",
    "fnb_adjust_type", "fnb_adjust_value", "hall_adjust_type", "hall_adjust_value",
    "allow_bot_discount", "is_blackout", "notes",
)

# Raw import lines: provenance columns, then every CSV field as text.
DEMAND_STAGING = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in STAGING_FIELDS]
)

# Payload columns that an upsert overwrites, in table order.
EVENT_PAYLOAD = (
    "event_name", "start_date", "end_date", "timing", "priority", "priority_raw",
    "fnb_adjust_type", "fnb_adjust_value", "hall_adjust_type", "hall_adjust_value",
    "allow_bot_discount", "is_blackout", "demand_tier", "notes",
)

DEMAND_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("hotel_id", T.LongType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("timing", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("priority_raw", T.StringType()),
        T.StructField("fnb_adjust_type", T.StringType()),
        T.StructField("fnb_adjust_value", MONEY),
        T.StructField("hall_adjust_type", T.StringType()),
        T.StructField("hall_adjust_value", MONEY),
        T.StructField("allow_bot_discount", T.BooleanType()),
        T.StructField("is_blackout", T.BooleanType()),
        T.StructField("demand_tier", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
EVENT_COLUMNS = tuple(f.name for f in DEMAND_EVENTS.fields)

CALENDAR_PAYLOAD = (
    "demand_tier", "is_blackout", "fnb_adjust_type", "fnb_adjust_value",
    "hall_adjust_type", "hall_adjust_value", "allow_bot_discount", "source_codes",
)
CALENDAR_COLUMNS = ("hotel_id", "event_date") + CALENDAR_PAYLOAD

DEMAND_CALENDAR = T.StructType(
    [
        T.StructField("hotel_id", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("demand_tier", T.StringType()),
        T.StructField("is_blackout", T.BooleanType()),
        T.StructField("fnb_adjust_type", T.StringType()),
        T.StructField("fnb_adjust_value", MONEY),
        T.StructField("hall_adjust_type", T.StringType()),
        T.StructField("hall_adjust_value", MONEY),
        T.StructField("allow_bot_discount", T.BooleanType()),
        T.StructField("source_codes", T.ArrayType(T.StringType())),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

DISHES_MASTER = T.StructType(
    [
        T.StructField("dish_id", T.StringType()),
        T.StructField("dish_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("cuisine", T.StringType()),
        T.StructField("veg_flag", T.BooleanType()),
        T.StructField("contains_egg", T.BooleanType()),
        T.StructField("contains_allergens", T.BooleanType()),
        T.StructField("allergens", T.StringType()),
        T.StructField("grammage_g", T.IntegerType()),
        T.StructField("calories_kcal", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

MENU_CATALOG = T.StructType(
    [
        T.StructField("hotel_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("meal_period", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("display_order", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

PACKAGE_CONSTRUCTS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("meal_period", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("veg_count", T.IntegerType()),
        T.StructField("nonveg_count", T.IntegerType()),
        T.StructField("total_required", T.IntegerType()),
        T.StructField("notes", T.StringType()),
    ]
)

MENU_ITEMS = T.StructType(
    [
        T.StructField("hotel_code", T.StringType()),
        T.StructField("outlet", T.StringType()),
        T.StructField("meal_period", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("dish_id", T.StringType()),
        T.StructField("veg_or_nonveg", T.StringType()),
        T.StructField("is_available", T.BooleanType()),
    ]
)

MENU_SCHEMAS = {
    "dishes_master": DISHES_MASTER,
    "menu_catalog": MENU_CATALOG,
    "package_constructs": PACKAGE_CONSTRUCTS,
    "menu_items": MENU_ITEMS,
}

# Required columns and keys of the menu tables.
MENU_REQUIRED = {
    "dishes_master": ("dish_id", "dish_name", "category", "veg_flag", "contains_egg",
                      "contains_allergens", "active"),
    "menu_catalog": ("hotel_code", "city", "outlet", "meal_period", "category", "display_order"),
    "package_constructs": ("city", "outlet", "meal_period", "package", "category",
                           "veg_count", "nonveg_count", "total_required"),
    "menu_items": ("hotel_code", "outlet", "meal_period", "category", "dish_id", "is_available"),
}
MENU_KEYS = {
    "dishes_master": ("dish_id",),
    "menu_catalog": ("hotel_code", "outlet", "meal_period", "category"),
    "package_constructs": ("city", "outlet", "meal_period", "package", "category"),
    "menu_items": ("hotel_code", "outlet", "meal_period", "category", "dish_id"),
}

# Column defaults that fill a column the input omits (never an explicit NULL).
DEFAULTS = {
    "dishes_master": {"veg_flag": True, "contains_egg": False, "contains_allergens": False,
                      "active": True},
    "package_constructs": {"veg_count": 0, "nonveg_count": 0},
    "menu_items": {"is_available": True},
    "demand_events": {"allow_bot_discount": False, "is_blackout": False, "demand_tier": "LOW"},
    "demand_calendar_by_hotel": {"is_blackout": False, "allow_bot_discount": False},
}

EVENT_REQUIRED = ("id", "hotel_id", "event_code", "event_name", "start_date", "end_date",
                  "demand_tier")

BOOKING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("hotel_code", T.StringType()),
        T.StructField("organizer_id", T.LongType()),
        T.StructField("request_date", T.DateType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("seating_style", T.StringType()),
        T.StructField("pax", T.IntegerType()),
        T.StructField("meal_period", T.StringType()),
        T.StructField("package", T.StringType()),
        T.StructField("fnb_base", MONEY),
        T.StructField("hall_base", MONEY),
        T.StructField("discount_pct", MONEY),
        T.StructField("notes", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)
