"""Event and calendar audits. Each returns its findings as a DataFrame whose
first column is a literal section label, so reports from several audits can be
stacked and counted together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.config import ALLOWED_TIMINGS, PRIORITY_HI, PRIORITY_LO
from banqueteer.operators.intervals import overlap_pairs


def events_with_hotel(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Events of known hotels with code, name and city; NULL or unknown hotel ids drop out."""
    h = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"),
                      F.col("name").alias("hotel_name"), "city")
    return events.join(h, "hotel_id")


def _section(df: DataFrame, label: str, *cols) -> DataFrame:
    return df.select(F.lit(label).alias("section"), *cols)


def audit_bad_ranges(ev: DataFrame) -> DataFrame:
    return _section(
        ev.filter(F.col("start_date") > F.col("end_date")), "A1_events_bad_ranges",
        "id", "hotel_id", "hotel_code", "hotel_name", "city", "event_code", "event_name",
        "start_date", "end_date",
    )


def audit_missing_hotel(events: DataFrame) -> DataFrame:
    return _section(
        events.filter(F.col("hotel_id").isNull()), "A2_events_missing_hotel",
        "id", "event_code", "event_name", "start_date", "end_date",
    )


def audit_priority_bounds(ev: DataFrame, lo: int = PRIORITY_LO, hi: int = PRIORITY_HI) -> DataFrame:
    p = F.col("priority")
    return _section(
        ev.filter(p.isNotNull() & ((p < lo) | (p > hi))), "A3_events_priority_out_of_bounds",
        "id", "hotel_code", "event_code", "priority", "priority_raw", "start_date",
    )


def audit_invalid_timing(ev: DataFrame, allowed=ALLOWED_TIMINGS) -> DataFrame:
    t = F.col("timing")
    return _section(
        ev.filter(t.isNotNull() & ~F.upper(t).isin(*allowed)), "A4_events_timing_invalid",
        "id", "hotel_code", "event_code", "timing", "start_date",
    )


def audit_exact_duplicates(events: DataFrame) -> DataFrame:
    keyed = events.withColumn("timing_key", F.coalesce(F.upper("timing"), F.lit("")))
    groups = (
        keyed.groupBy("hotel_id", "event_name", "start_date", "end_date", "timing_key")
        .agg(F.count(F.lit(1)).alias("dup_count"), F.min("id").alias("sample_id"))
        .filter(F.col("dup_count") > 1)
    )
    return _section(groups, "A5_events_exact_duplicates", "hotel_id", "event_name", "start_date",
                    "end_date", "timing_key", "dup_count", "sample_id")


def audit_overlaps(events: DataFrame, hotels: DataFrame) -> DataFrame:
    known = events.join(hotels.select(F.col("id").alias("hotel_id")), "hotel_id", "left_semi")
    pairs = overlap_pairs(known)
    codes = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"))
    return _section(
        pairs.join(codes, "hotel_id"), "A6_events_overlaps",
        "hotel_id", "hotel_code", F.col("a_id").alias("event_id_a"),
        F.col("b_id").alias("event_id_b"), F.col("a_name").alias("event_a"),
        F.col("b_name").alias("event_b"), "a_start", "a_end", "b_start", "b_end",
    )


def audit_monthly_tiers(cal: DataFrame) -> DataFrame:
    tier = F.col("demand_tier")
    agg = cal.groupBy("hotel_id", "hotel_code", "hotel_name", "city",
                      F.trunc("event_date", "month").alias("month")).agg(
        F.count_if(tier == "HIGH").alias("days_high"),
        F.count_if(tier == "NORMAL").alias("days_normal"),
        F.count_if(tier == "LOW").alias("days_low"),
        F.count_if(F.col("is_blackout")).alias("days_blackout"),
        F.count(F.lit(1)).alias("days_total"),
    )
    return _section(agg, "B1_calendar_monthly", "hotel_id", "hotel_code", "hotel_name", "city",
                    "month", "days_high", "days_normal", "days_low", "days_blackout", "days_total")


def audit_unsourced_days(cal: DataFrame) -> DataFrame:
    flagged = F.coalesce(F.col("is_blackout"), F.lit(False)) | (F.col("demand_tier") != "LOW")
    unsourced = F.col("source_codes").isNull() | (F.size("source_codes") == 0)
    return _section(cal.filter(flagged & unsourced), "B2_calendar_flagged_without_source",
                    "hotel_id", "hotel_code", "event_date", "demand_tier", "is_blackout")


def _has_adjustment(kind: str):
    t, v = F.col(f"{kind}_adjust_type"), F.col(f"{kind}_adjust_value")
    return F.coalesce(t.isin("PCT", "ABS") & v.isNotNull() & (v != 0), F.lit(False))


def audit_adjustment_coverage(cal: DataFrame) -> DataFrame:
    agg = cal.groupBy("hotel_id", "hotel_code", "hotel_name", "city").agg(
        F.count_if(_has_adjustment("fnb") | _has_adjustment("hall")).alias("adjusted_days"),
        F.count(F.lit(1)).alias("total_days"),
    )
    return _section(agg, "B3_calendar_adjust_summary", "hotel_id", "hotel_code", "hotel_name",
                    "city", "adjusted_days", "total_days")


def audit_blackout_discounts(cal: DataFrame) -> DataFrame:
    hit = F.coalesce(F.col("is_blackout"), F.lit(False)) & F.coalesce(
        F.col("allow_bot_discount"), F.lit(True))
    return _section(cal.filter(hit), "B4_calendar_blackout_allows_discount",
                    "hotel_id", "hotel_code", "event_date", "allow_bot_discount", "source_codes")


def audit_completeness(cal: DataFrame, hotels: DataFrame, days: int) -> DataFrame:
    counts = cal.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("days_present"))
    h = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"),
                      F.col("name").alias("hotel_name"), "city")
    expected = days + 1
    out = h.join(counts, "hotel_id", "left").withColumns({
        "days_present": F.coalesce("days_present", F.lit(0)).cast("bigint"),
        "expected_days": F.lit(expected).cast("int"),
    }).withColumn("missing_days", (F.col("expected_days") - F.col("days_present")).cast("bigint"))
    return _section(out, "B5_calendar_completeness", "hotel_id", "hotel_code", "hotel_name", "city",
                    "days_present", "expected_days", "missing_days")


def horizon(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    return as_of, as_of + dt.timedelta(days=days)
