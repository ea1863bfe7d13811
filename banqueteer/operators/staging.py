"""Raw staging: parse checks, quarantine, light clean-up and load audits.

Staging holds import lines with every field as text. A line whose date, number
or flag cannot be read is quarantined whole; the rest are the accepted rows
that later steps type and classify. Every step here is a projection or filter
that runs in the scan's stage, plus one small aggregate for the summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banqueteer.config import INT_MAX, PRIORITY_HI, PRIORITY_LO
from banqueteer.functions import (
    blank_to_null,
    digits_of,
    parse_bool,
    parse_date,
    parse_decimal,
    valid_bool_text,
    valid_date_text,
    valid_decimal_text,
    whole_number_int,
)

ROW_KEY = ("source_file", "line_no", "batch_id")

# Typed fields and the check each must pass when not blank.
_CHECKS = (
    ("start_date", valid_date_text),
    ("end_date", valid_date_text),
    ("fnb_adjust_value", valid_decimal_text),
    ("hall_adjust_value", valid_decimal_text),
    ("allow_bot_discount", valid_bool_text),
    ("is_blackout", valid_bool_text),
)


def _all_fields_valid() -> Column:
    ok = F.lit(True)
    for name, check in _CHECKS:
        ok = ok & check(name)
    return ok


def parse_rejects(staging: DataFrame) -> DataFrame:
    """One row per staging row and unreadable field, with the field exactly as stored."""
    bad = F.array_compact(
        F.array(
            *[
                F.when(~check(name), F.struct(F.lit(name).alias("column_name"),
                                              F.col(name).alias("raw_value")))
                for name, check in _CHECKS
            ]
        )
    )
    return (
        staging.filter(~_all_fields_valid())
        .select(*ROW_KEY, F.explode(bad).alias("bad"))
        .select(*ROW_KEY, "bad.column_name", "bad.raw_value")
    )


def accepted_rows(staging: DataFrame) -> DataFrame:
    """Staging rows whose typed fields are all blank or readable."""
    return staging.filter(_all_fields_valid())


def rejected_rows(staging: DataFrame) -> DataFrame:
    """The staging rows that ``accepted_rows`` leaves out."""
    return staging.filter(~F.coalesce(_all_fields_valid(), F.lit(False)))


def typed_staging(staging: DataFrame) -> DataFrame:
    """Accepted rows with dates, numbers and flags typed; text fields left as stored."""
    return accepted_rows(staging).withColumns(
        {
            "start_date": parse_date("start_date"),
            "end_date": parse_date("end_date"),
            "fnb_adjust_value": parse_decimal("fnb_adjust_value"),
            "hall_adjust_value": parse_decimal("hall_adjust_value"),
            "allow_bot_discount": parse_bool("allow_bot_discount"),
            "is_blackout": parse_bool("is_blackout"),
        }
    )


def normalize_staging(staging: DataFrame) -> DataFrame:
    """Trim names and notes (blank to NULL); upper-case timing (NULL to '') and adjust types."""
    return staging.select(
        *ROW_KEY,
        blank_to_null("event_name").alias("event_name"),
        F.upper(F.trim(F.coalesce(F.col("timing"), F.lit("")))).alias("timing"),
        blank_to_null("notes").alias("notes"),
        F.upper(blank_to_null("fnb_adjust_type")).alias("fnb_adjust_type"),
        F.upper(blank_to_null("hall_adjust_type")).alias("hall_adjust_type"),
    )


def clamp_priority(staging: DataFrame, lo: int = PRIORITY_LO, hi: int = PRIORITY_HI) -> DataFrame:
    """Clamp whole-number priorities into lo..hi, kept as text; words and NULL pass through."""
    n = whole_number_int("priority")
    clamped = (
        F.when(n < lo, F.lit(str(lo)))
        .when(n > hi, F.lit(str(hi)))
        .otherwise(F.col("priority"))
    )
    return staging.select(*ROW_KEY, clamped.alias("priority"))


def load_summary(typed: DataFrame) -> DataFrame:
    """Per raw hotel code (NULL its own group): rows, date span and reversed ranges."""
    return typed.groupBy("hotel_code").agg(
        F.count(F.lit(1)).alias("rows_loaded"),
        F.min("start_date").alias("min_start_date"),
        F.max("end_date").alias("max_end_date"),
        F.count_if(F.col("start_date") > F.col("end_date")).alias("bad_ranges"),
    )


def bad_ranges(typed: DataFrame) -> DataFrame:
    """Staged rows whose start date lies after their end date."""
    return typed.filter(F.col("start_date") > F.col("end_date")).select(
        *ROW_KEY, "hotel_code", "event_name", "start_date", "end_date"
    )


def priority_anomalies(staging: DataFrame) -> DataFrame:
    """Priorities mixing digits with other characters, which digit-stripping misreads."""
    raw = F.trim(F.col("priority"))
    parsed = digits_of(raw).try_cast("bigint")
    return (
        accepted_rows(staging)
        .filter(raw.rlike("[0-9]") & raw.rlike("[^0-9]"))
        .select(
            *ROW_KEY,
            raw.alias("priority_raw"),
            parsed.alias("parsed_priority"),
        )
        .withColumn("overflow", F.coalesce(F.col("parsed_priority") > INT_MAX, F.lit(True)))
    )
