"""Daily demand calendar: expand event ranges and merge them per hotel and day.

Plan shape: scan events -> Generate (one row per covered day) -> partial
aggregate -> shuffle on (hotel_id, event_date) -> final aggregate. The key pairs
the hotel with the date, so a hotel with many events spreads over many
partitions. When only a date window is wanted, ranges are clipped before the
expansion, because Catalyst cannot push a date filter below a Generate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banqueteer.functions import tier_from_rank, tier_rank
from banqueteer.schemas import CALENDAR_COLUMNS, CALENDAR_PAYLOAD


def horizon_bounds(as_of: dt.date, days: int) -> tuple[Column, Column]:
    return F.lit(as_of), F.date_add(F.lit(as_of), days)


def events_of_known_hotels(events: DataFrame, hotels: DataFrame) -> DataFrame:
    """Events whose hotel_id is an id of ``hotels`` (semi join, no columns added)."""
    return events.join(hotels.select(F.col("id").alias("hotel_id")), "hotel_id", "left_semi")


def expand_event_days(
    events: DataFrame,
    window: tuple[dt.date, dt.date] | None = None,
    max_span_days: int | None = None,
) -> DataFrame:
    """One row per event and covered day, both ends included; reversed ranges yield nothing.

    ``window`` clips every range to [lo, hi] first, so only wanted days are generated.
    ``max_span_days`` makes the job fail, never truncate, when an event spans more days.
    """
    start, end = F.col("start_date"), F.col("end_date")
    valid = events.filter(start <= end)
    if max_span_days is not None:
        span = F.datediff(end, start) + 1
        message = F.format_string(f"event %s spans more than {max_span_days} days",
                                  F.col("id").cast("string"))
        valid = valid.filter(F.when(span > max_span_days, F.raise_error(message)).isNull())
    if window is not None:
        lo, hi = F.lit(window[0]), F.lit(window[1])
        valid = valid.filter((start <= hi) & (end >= lo))
        start, end = F.greatest(start, lo), F.least(end, hi)
    return valid.withColumn("event_date", F.explode(F.sequence(start, end)))


def rollup_calendar(days: DataFrame) -> DataFrame:
    """Merge the covering events of each hotel day into one policy.

    Highest tier; a flag is true if any event sets it (NULL only if all are NULL);
    each adjust value is the largest among events with a type, and the type is
    the largest type, taken separately; source codes sorted, repeats kept.
    """
    def typed_value(kind: str) -> Column:
        return F.max(F.when(F.col(f"{kind}_adjust_type").isNotNull(), F.col(f"{kind}_adjust_value")))

    return (
        days.groupBy("hotel_id", "event_date")
        .agg(
            F.max(tier_rank("demand_tier")).alias("_rank"),
            F.bool_or("is_blackout").alias("is_blackout"),
            F.max("fnb_adjust_type").alias("fnb_adjust_type"),
            typed_value("fnb").alias("fnb_adjust_value"),
            F.max("hall_adjust_type").alias("hall_adjust_type"),
            typed_value("hall").alias("hall_adjust_value"),
            F.bool_or("allow_bot_discount").alias("allow_bot_discount"),
            F.array_sort(F.collect_list("event_code")).alias("source_codes"),
        )
        .withColumn("demand_tier", tier_from_rank("_rank"))
        .select(*CALENDAR_COLUMNS)
    )


def refresh_calendar(
    events: DataFrame,
    hotels: DataFrame,
    window: tuple[dt.date, dt.date] | None = None,
    max_span_days: int | None = None,
) -> DataFrame:
    """The calendar of all events of known hotels, optionally only inside a date window."""
    days = expand_event_days(events_of_known_hotels(events, hotels), window, max_span_days)
    return rollup_calendar(days)


def touched_months(before: DataFrame, after: DataFrame, changes: DataFrame) -> DataFrame:
    """The hotel-months that an import's new and changed events cover, before or after it."""
    ids = changes.filter(F.col("change") != "unchanged").select("id")
    span = ("id", "hotel_id", "start_date", "end_date")
    ranges = before.select(*span).unionByName(after.select(*span)).join(ids, "id", "left_semi")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month"))
    return ranges.filter(F.col("start_date") <= F.col("end_date")).select(
        "hotel_id", F.explode(months).alias("month")).distinct()


def refresh_months(events: DataFrame, hotels: DataFrame, months: DataFrame) -> DataFrame:
    """The calendar of some hotel-months only.

    Events are first cut into the months they cover; only wanted months are expanded to days.
    """
    start, end = F.col("start_date"), F.col("end_date")
    covered = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    parts = events_of_known_hotels(events, hotels).filter(start <= end).withColumn("month", F.explode(covered))
    inside = parts.join(months, ["hotel_id", "month"], "left_semi").withColumns(
        {"start_date": F.greatest(start, "month"), "end_date": F.least(end, F.last_day("month"))})
    return rollup_calendar(expand_event_days(inside))


def paired_adjustments(days: DataFrame) -> DataFrame:
    """Per hotel day, each adjustment taken whole from one event.

    Among covering events with a type: highest tier, then largest value (NULL
    lowest), then largest event code, then larger type.
    """
    def pick(kind: str) -> Column:
        t, v = F.col(f"{kind}_adjust_type"), F.col(f"{kind}_adjust_value")
        return F.max(
            F.when(t.isNotNull(), F.struct(tier_rank("demand_tier").alias("r"), v.alias("v"),
                                           F.col("event_code").alias("c"), t.alias("t")))
        )

    return (
        days.groupBy("hotel_id", "event_date")
        .agg(pick("fnb").alias("_f"), pick("hall").alias("_h"))
        .select(
            "hotel_id", "event_date",
            F.col("_f.t").alias("fnb_adjust_type"), F.col("_f.v").alias("fnb_adjust_value"),
            F.col("_h.t").alias("hall_adjust_type"), F.col("_h.v").alias("hall_adjust_value"),
        )
    )


def adjust_type_conflicts(days: DataFrame) -> DataFrame:
    """Hotel days whose covering events bring more than one distinct adjust type."""
    def conflict(kind: str) -> Column:
        t = F.col(f"{kind}_adjust_type")
        return F.coalesce(F.min(t) != F.max(t), F.lit(False))

    return (
        days.groupBy("hotel_id", "event_date")
        .agg(conflict("fnb").alias("fnb_conflict"), conflict("hall").alias("hall_conflict"))
        .filter(F.col("fnb_conflict") | F.col("hall_conflict"))
    )


def with_hotel(calendar: DataFrame, hotels: DataFrame) -> DataFrame:
    h = hotels.select(
        F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"),
        F.col("name").alias("hotel_name"), "city",
    )
    return calendar.join(h, "hotel_id")


def calendar_horizon(calendar: DataFrame, hotels: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Calendar days from as_of to as_of + days inclusive, with hotel code, name and city."""
    lo, hi = horizon_bounds(as_of, days)
    inside = calendar.filter(F.col("event_date").between(lo, hi))
    return with_hotel(inside, hotels).select(
        "hotel_id", "event_date", "hotel_code", "hotel_name", "city", *CALENDAR_PAYLOAD
    )


def upsert_calendar(old: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh days replace old ones by key; days only in old stay, marked stale."""
    stale = old.join(fresh.select("hotel_id", "event_date"), ["hotel_id", "event_date"], "left_anti")
    return stale.withColumn("stale", F.lit(True)).unionByName(fresh.withColumn("stale", F.lit(False)))


def rebuild_calendar(calendar: DataFrame, hotels: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Every hotel day of the horizon; days without events become plain LOW days.

    The dense grid is hotels x horizon dates, generated per hotel row (731 dates
    each), and then left-joined to the covered days on (hotel_id, event_date).
    """
    lo, hi = horizon_bounds(as_of, days)
    grid = hotels.select(F.col("id").alias("hotel_id")).distinct().withColumn(
        "event_date", F.explode(F.sequence(lo, hi))
    )
    covered = calendar.filter(F.col("event_date").between(lo, hi))
    joined = grid.join(covered, ["hotel_id", "event_date"], "left")
    hit = F.col("source_codes").isNotNull()
    return joined.select(
        "hotel_id", "event_date",
        F.when(hit, F.col("demand_tier")).otherwise(F.lit("LOW")).alias("demand_tier"),
        F.when(hit, F.col("is_blackout")).otherwise(F.lit(False)).alias("is_blackout"),
        "fnb_adjust_type", "fnb_adjust_value", "hall_adjust_type", "hall_adjust_value",
        F.when(hit, F.col("allow_bot_discount")).otherwise(F.lit(False)).alias("allow_bot_discount"),
        F.when(hit, F.col("source_codes")).otherwise(F.array().cast("array<string>")).alias(
            "source_codes"),
    )


def calendar_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Hotel days added, removed or changed between two calendars."""
    o = old.select("hotel_id", "event_date", F.lit(True).alias("_o"),
                   *[F.col(c).alias(f"_o_{c}") for c in CALENDAR_PAYLOAD])
    n = new.select("hotel_id", "event_date", F.lit(True).alias("_n"),
                   *[F.col(c).alias(f"_n_{c}") for c in CALENDAR_PAYLOAD])
    j = o.join(n, ["hotel_id", "event_date"], "full_outer")
    differs = F.lit(False)
    for c in CALENDAR_PAYLOAD:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return j.select(
        "hotel_id", "event_date", change.alias("change"),
        F.col("_o_demand_tier").alias("old_tier"), F.col("_n_demand_tier").alias("new_tier"),
    ).filter(F.col("change").isNotNull())


def runs_of_dates(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Group consecutive dates per key into runs (gaps and islands).

    ``df`` must hold each (key, date) once. A run's label is date minus its row
    number, constant along consecutive dates. The window is per key over dates,
    so a partition never holds more rows than there are distinct dates.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    return df.withColumn("_run", F.date_sub(F.col(date_col), F.row_number().over(w)))


def peak_streaks(calendar: DataFrame) -> DataFrame:
    """Maximal runs of consecutive HIGH days per hotel, with their blackout days."""
    high = calendar.filter(F.col("demand_tier") == "HIGH").select("hotel_id", "event_date",
                                                                  "is_blackout")
    return (
        runs_of_dates(high, "hotel_id", "event_date")
        .groupBy("hotel_id", "_run")
        .agg(
            F.min("event_date").alias("streak_start"),
            F.max("event_date").alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.count_if(F.col("is_blackout")).cast("int").alias("blackout_days"),
        )
        .drop("_run")
    )


def gap_ranges(horizon_days: DataFrame, hotels: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Runs of horizon dates without a calendar row, per hotel in ``hotels``.

    Built from the covered days only: the gap before the first covered day, the
    gaps between consecutive covered days, and the gap after the last one. A
    hotel without any covered day gets one run over the whole horizon.
    """
    lo, hi = horizon_bounds(as_of, days)
    present = horizon_days.select("hotel_id", "event_date").distinct()
    w = Window.partitionBy("hotel_id").orderBy("event_date")
    prev = F.lag("event_date").over(w)
    inner = present.select(
        "hotel_id",
        F.coalesce(F.date_add(prev, 1), lo).alias("gap_start"),
        F.date_sub(F.col("event_date"), 1).alias("gap_end"),
    )
    last = present.groupBy("hotel_id").agg(F.max("event_date").alias("_last")).select(
        "hotel_id", F.date_add("_last", 1).alias("gap_start"), hi.alias("gap_end")
    )
    ids = hotels.select(F.col("id").alias("hotel_id")).distinct()
    empty = ids.join(present.select("hotel_id").distinct(), "hotel_id", "left_anti").select(
        "hotel_id", lo.alias("gap_start"), hi.alias("gap_end")
    )
    known = inner.unionByName(last).join(ids, "hotel_id", "left_semi")
    return (
        known.unionByName(empty)
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
    )
