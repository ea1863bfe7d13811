"""Constraint jobs: the schema's not-null, key, reference and domain rules as reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banqueteer.config import ADJUST_TYPES, DIET_LABELS, MEAL_PERIODS, PACKAGES, TIERS
from banqueteer.operators import checks
from banqueteer.schemas import EVENT_REQUIRED, MENU_KEYS, MENU_REQUIRED
from banqueteer.sources.tables import Tables

MENU_TABLES = ("dishes_master", "menu_catalog", "package_constructs", "menu_items")


def constraint_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per table and required column, where there are any."""
    t = Tables(spark, data_dir)
    parts = [checks.null_counts(t.demand_events, "demand_events", EVENT_REQUIRED)]
    parts += [checks.null_counts(getattr(t, n), n, MENU_REQUIRED[n]) for n in MENU_TABLES]
    return checks.union_all(parts)


def constraint_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by more than one row, for every primary key and unique index."""
    t = Tables(spark, data_dir)
    parts = [
        checks.duplicate_keys(t.demand_events, "demand_events", ("id",)),
        checks.duplicate_keys(t.demand_events, "demand_events", ("hotel_id", "event_code")),
    ]
    parts += [checks.duplicate_keys(getattr(t, n), n, MENU_KEYS[n]) for n in MENU_TABLES]
    return checks.union_all(parts)


def constraint_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references that point at no parent row."""
    t = Tables(spark, data_dir)
    return checks.union_all([
        checks.orphan_references(t.menu_items, "menu_items", "dish_id", t.dishes_master, "dish_id"),
        checks.orphan_references(t.demand_events, "demand_events", "hotel_id", t.hotels, "id"),
        checks.orphan_references(t.halls, "halls", "hotel_id", t.hotels, "id"),
    ])


def constraint_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets of the schema's checks and stated invariants."""
    t = Tables(spark, data_dir)
    return checks.union_all([
        checks.domain_violations(t.demand_events, "demand_events", {
            "demand_tier": TIERS, "fnb_adjust_type": ADJUST_TYPES, "hall_adjust_type": ADJUST_TYPES}),
        checks.domain_violations(t.menu_items, "menu_items", {
            "veg_or_nonveg": DIET_LABELS, "meal_period": MEAL_PERIODS}),
        checks.domain_violations(t.menu_catalog, "menu_catalog", {"meal_period": MEAL_PERIODS}),
        checks.domain_violations(t.package_constructs, "package_constructs", {
            "meal_period": MEAL_PERIODS, "package": PACKAGES}),
    ])
