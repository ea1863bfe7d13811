"""Demand jobs over a folder of tables: staging checks, the import, the calendar and audits.

Each public function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected. Clocks and business lists are
keyword arguments with the defaults from ``banqueteer.config``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.config import (
    ALLOWED_TIMINGS,
    AS_OF,
    CRITICAL_SECTIONS,
    HORIZON_DAYS,
    PRIORITY_HI,
    PRIORITY_LO,
)
from banqueteer.operators import audits, calendar, events, intervals, staging, suggestions
from banqueteer.schemas import CALENDAR_COLUMNS
from banqueteer.sources import calendar_store
from banqueteer.sources.sinks import cut_lineage, new_location, write_outputs
from banqueteer.sources.tables import Tables


def _horizon(as_of: dt.date, days: int) -> tuple[dt.date, dt.date]:
    return as_of, as_of + dt.timedelta(days=days)


# ------------------------------------------------------------------ staging

def staging_parse_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine staging lines whose dates, numbers or flags cannot be read, one row per bad field."""
    rejects = staging.parse_rejects(Tables(spark, data_dir).demand_staging)
    return write_outputs(spark, "parse-rejects", {"quarantine_rejects": rejects}, out_dir)["quarantine_rejects"]


def staging_normalize(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write staging anew with names and notes trimmed and timing and adjust types upper-cased."""
    clean = staging.normalize_staging(Tables(spark, data_dir).demand_staging)
    return write_outputs(spark, "clean-staging", {"demand_staging": clean}, out_dir)["demand_staging"]


def staging_priority_clamp(spark: SparkSession, data_dir: str, lo: int = PRIORITY_LO,
                           hi: int = PRIORITY_HI) -> DataFrame:
    """Whole-number priorities clamped into lo..hi; words and NULL unchanged."""
    return staging.clamp_priority(Tables(spark, data_dir).demand_staging, lo, hi)


def staging_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw hotel code: rows loaded, date span and reversed ranges."""
    return staging.load_summary(staging.typed_staging(Tables(spark, data_dir).demand_staging))


def staging_bad_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted staging rows whose start date lies after their end date."""
    return staging.bad_ranges(staging.typed_staging(Tables(spark, data_dir).demand_staging))


def priority_parse_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged priorities mixing digits and other characters, with the digit-stripped reading."""
    return staging.priority_anomalies(Tables(spark, data_dir).demand_staging)


def staging_classified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted staging rows resolved to hotels and classified, as the upsert would write them."""
    t = Tables(spark, data_dir)
    return events.classified_events(t.demand_staging, t.hotels).drop("priority_overflow", "loaded_at")


def unresolved_hotels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine accepted staging rows that match no hotel, with the reason."""
    t = Tables(spark, data_dir)
    rows = events.unresolved_hotels(events.clean_staging(t.demand_staging), t.hotels)
    return write_outputs(spark, "unresolved", {"quarantine_unresolved": rows}, out_dir)["quarantine_unresolved"]


def hotel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely hotels for each import row whose hotel can't be resolved, for the person who corrects the file."""
    t = Tables(spark, data_dir)
    rows = events.unresolved_hotels(events.clean_staging(t.demand_staging), t.hotels)
    return suggestions.suggest_hotels(cut_lineage(rows), events.classified_events(t.demand_staging, t.hotels), t.hotels)


def staging_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event keys repeated inside one import batch."""
    t = Tables(spark, data_dir)
    return events.duplicate_keys(events.classified_events(t.demand_staging, t.hotels))


def tier_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified rows whose documented-rule tier differs from the shipped-code tier."""
    t = Tables(spark, data_dir)
    return events.tier_rule_differences(t.demand_staging, t.hotels)


# ------------------------------------------------------------------ import

def import_plan(spark: SparkSession, data_dir: str) -> events.ImportPlan:
    t = Tables(spark, data_dir)
    return events.plan_import(t.demand_staging, t.demand_events, t.hotels)


def _import_outputs(t: Tables, plan: events.ImportPlan) -> dict[str, DataFrame]:
    """What an import leaves behind: the new events table, both quarantines and each batch's fate."""
    return {
        "demand_events": plan.events,
        "quarantine_rejects": staging.parse_rejects(t.demand_staging),
        "quarantine_unresolved": events.unresolved_hotels(events.clean_staging(t.demand_staging), t.hotels),
        "batch_status": plan.status.select("batch_id", "applied", "reason"),
    }


def demand_events_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every staging batch in order and write the new events table, quarantines and batch fates."""
    t = Tables(spark, data_dir)
    plan = events.plan_import(t.demand_staging, t.demand_events, t.hotels)
    return write_outputs(spark, "import", _import_outputs(t, plan), out_dir)["demand_events"]


def multi_year_events_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The import for files where a yearly event repeats its key: the last row of a batch counts."""
    t = Tables(spark, data_dir)
    plan = events.plan_import(t.demand_staging, t.demand_events, t.hotels, on_duplicate="last")
    outputs = _import_outputs(t, plan) | {"superseded_rows": events.superseded_rows(plan)}
    return write_outputs(spark, "multi-year-import", outputs, out_dir)["demand_events"]


def event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each event has had, from the exported table through all imports."""
    return events.event_history(Tables(spark, data_dir).demand_events, import_plan(spark, data_dir))


def import_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per staging batch: rows read, rejected, unresolved, classified, and its fate."""
    t = Tables(spark, data_dir)
    plan = events.plan_import(t.demand_staging, t.demand_events, t.hotels)
    return events.batch_report(t.demand_staging, t.demand_events, t.hotels, plan)


def event_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event after the import: inserted, updated or unchanged."""
    t = Tables(spark, data_dir)
    after = events.plan_import(t.demand_staging, t.demand_events, t.hotels).events
    return events.change_log(t.demand_events, after)


# ------------------------------------------------------------------ calendar

def _stored_calendar(spark: SparkSession, cal: DataFrame, out_dir: str | None) -> DataFrame:
    return write_outputs(spark, "calendar", {"demand_calendar": cal}, out_dir)["demand_calendar"]


def demand_calendar_refresh(spark: SparkSession, data_dir: str, max_span_days: int | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write one merged policy per hotel and day covered by an event."""
    t = Tables(spark, data_dir)
    cal = calendar.refresh_calendar(t.demand_events, t.hotels, max_span_days=max_span_days)
    return _stored_calendar(spark, cal, out_dir)


def calendar_partition_refresh(spark: SparkSession, data_dir: str, calendar_dir: str | None = None) -> DataFrame:
    """Bring the stored calendar up to date with an import, rewriting only the hotel-months it touched.

    ``calendar_dir`` holds the calendar as it was stored before the import; without
    it, one is first built from the events table in the shared working space.
    Returns the days of the touched hotel-months as they are stored now.
    """
    t = Tables(spark, data_dir)
    after = cut_lineage(import_plan(spark, data_dir).events)
    months = cut_lineage(calendar.touched_months(t.demand_events, after, events.change_log(t.demand_events, after)))
    months = calendar.events_of_known_hotels(months, t.hotels)
    if calendar_dir is None:
        calendar_dir = calendar_store.create_calendar(
            calendar.refresh_calendar(t.demand_events, t.hotels), new_location(spark, "calendar"))
    calendar_store.replace_months(spark, calendar_dir, months, calendar.refresh_months(after, t.hotels, months))
    stored = calendar_store.read_calendar(spark, calendar_dir).join(months, ["hotel_id", "month"], "left_semi")
    return stored.select("hotel_id", "month", *[c for c in CALENDAR_COLUMNS if c != "hotel_id"])


def event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event and covered day, every event included."""
    days = calendar.expand_event_days(Tables(spark, data_dir).demand_events)
    return days.select("id", "hotel_id", "event_code", "event_date", "demand_tier")


def _known_days(t: Tables) -> DataFrame:
    return calendar.expand_event_days(calendar.events_of_known_hotels(t.demand_events, t.hotels))


def calendar_paired_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel day, food and hall adjustments taken whole from one event."""
    return calendar.paired_adjustments(_known_days(Tables(spark, data_dir)))


def adjust_type_conflict_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel days whose covering events bring different adjust types."""
    return calendar.adjust_type_conflicts(_known_days(Tables(spark, data_dir)))


def horizon_calendar(t: Tables, as_of: dt.date = AS_OF, days: int = HORIZON_DAYS,
                     source: DataFrame | None = None) -> DataFrame:
    """Calendar days of the horizon with hotel details; ranges are clipped before expansion."""
    evs = t.demand_events if source is None else source
    cal = calendar.refresh_calendar(evs, t.hotels, window=_horizon(as_of, days))
    return calendar.calendar_horizon(cal, t.hotels, as_of, days)


def calendar_horizon(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                     days: int = HORIZON_DAYS) -> DataFrame:
    """Calendar days from as_of to as_of + days, with hotel code, name and city."""
    return horizon_calendar(Tables(spark, data_dir), as_of, days)


def demand_calendar_rebuild(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                            days: int = HORIZON_DAYS, out_dir: str | None = None) -> DataFrame:
    """Write every hotel day of the horizon from current events, uncovered days as plain LOW."""
    t = Tables(spark, data_dir)
    cal = calendar.refresh_calendar(t.demand_events, t.hotels, window=_horizon(as_of, days))
    return _stored_calendar(spark, calendar.rebuild_calendar(cal, t.hotels, as_of, days), out_dir)


def calendar_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calendar after the import, upserted onto the old one; stale days stay and are marked."""
    t = Tables(spark, data_dir)
    old = calendar.refresh_calendar(t.demand_events, t.hotels)
    new_events = events.plan_import(t.demand_staging, t.demand_events, t.hotels).events
    fresh = calendar.refresh_calendar(new_events, t.hotels)
    return _stored_calendar(spark, calendar.upsert_calendar(old, fresh), out_dir)


def calendar_change_after_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel days added, removed or changed when the calendar is rebuilt after the import."""
    t = Tables(spark, data_dir)
    old = calendar.refresh_calendar(t.demand_events, t.hotels)
    new_events = events.plan_import(t.demand_staging, t.demand_events, t.hotels).events
    return calendar.calendar_changes(old, calendar.refresh_calendar(new_events, t.hotels))


def calendar_city_monthly(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                          days: int = HORIZON_DAYS) -> DataFrame:
    """Per city and month of the horizon: hotel days by tier and blackout, and hotels present."""
    cal = horizon_calendar(Tables(spark, data_dir), as_of, days)
    tier = F.col("demand_tier")
    return cal.groupBy("city", F.trunc("event_date", "month").alias("month")).agg(
        F.count_if(tier == "HIGH").alias("hotel_days_high"),
        F.count_if(tier == "NORMAL").alias("hotel_days_normal"),
        F.count_if(tier == "LOW").alias("hotel_days_low"),
        F.count_if(F.col("is_blackout")).alias("hotel_days_blackout"),
        F.countDistinct("hotel_id").alias("hotels"),
    )


def demand_peak_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive HIGH days per hotel, over all dates."""
    t = Tables(spark, data_dir)
    return calendar.peak_streaks(calendar.refresh_calendar(t.demand_events, t.hotels))


def calendar_gap_ranges(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        days: int = HORIZON_DAYS) -> DataFrame:
    """Per hotel, the date ranges of the horizon the calendar does not cover."""
    t = Tables(spark, data_dir)
    return calendar.gap_ranges(horizon_calendar(t, as_of, days), t.hotels, as_of, days)


# ------------------------------------------------------------------ audits

def _ev(t: Tables) -> DataFrame:
    return audits.events_with_hotel(t.demand_events, t.hotels)


def audit_bad_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_bad_ranges(_ev(Tables(spark, data_dir)))


def audit_missing_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_missing_hotel(Tables(spark, data_dir).demand_events)


def audit_priority_bounds(spark: SparkSession, data_dir: str, lo: int = PRIORITY_LO,
                          hi: int = PRIORITY_HI) -> DataFrame:
    return audits.audit_priority_bounds(_ev(Tables(spark, data_dir)), lo, hi)


def audit_invalid_timing(spark: SparkSession, data_dir: str, allowed=ALLOWED_TIMINGS) -> DataFrame:
    return audits.audit_invalid_timing(_ev(Tables(spark, data_dir)), allowed)


def audit_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_exact_duplicates(Tables(spark, data_dir).demand_events)


def audit_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.audit_overlaps(t.demand_events, t.hotels)


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of each hotel's events linked by chains of overlapping ranges."""
    evs = Tables(spark, data_dir).demand_events.filter(F.col("hotel_id").isNotNull())
    return intervals.overlap_clusters(evs)


def audit_monthly_tiers(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                        days: int = HORIZON_DAYS) -> DataFrame:
    return audits.audit_monthly_tiers(horizon_calendar(Tables(spark, data_dir), as_of, days))


def audit_unsourced_days(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                         days: int = HORIZON_DAYS) -> DataFrame:
    return audits.audit_unsourced_days(horizon_calendar(Tables(spark, data_dir), as_of, days))


def audit_adjustment_coverage(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                              days: int = HORIZON_DAYS) -> DataFrame:
    return audits.audit_adjustment_coverage(horizon_calendar(Tables(spark, data_dir), as_of, days))


def audit_blackout_discounts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                             days: int = HORIZON_DAYS) -> DataFrame:
    return audits.audit_blackout_discounts(horizon_calendar(Tables(spark, data_dir), as_of, days))


def audit_completeness(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       days: int = HORIZON_DAYS) -> DataFrame:
    t = Tables(spark, data_dir)
    return audits.audit_completeness(horizon_calendar(t, as_of, days), t.hotels, days)


# ------------------------------------------------------------------ runbook

def audit_reports(evs: DataFrame, hotels: DataFrame, cal: DataFrame,
                  days: int = HORIZON_DAYS) -> dict[str, DataFrame]:
    """The eleven audits by section label, A1 to A6 on events and B1 to B5 on the horizon calendar."""
    ev = audits.events_with_hotel(evs, hotels)
    return {
        "A1_events_bad_ranges": audits.audit_bad_ranges(ev),
        "A2_events_missing_hotel": audits.audit_missing_hotel(evs),
        "A3_events_priority_out_of_bounds": audits.audit_priority_bounds(ev),
        "A4_events_timing_invalid": audits.audit_invalid_timing(ev),
        "A5_events_exact_duplicates": audits.audit_exact_duplicates(evs),
        "A6_events_overlaps": audits.audit_overlaps(evs, hotels),
        "B1_calendar_monthly": audits.audit_monthly_tiers(cal),
        "B2_calendar_flagged_without_source": audits.audit_unsourced_days(cal),
        "B3_calendar_adjust_summary": audits.audit_adjustment_coverage(cal),
        "B4_calendar_blackout_allows_discount": audits.audit_blackout_discounts(cal),
        "B5_calendar_completeness": audits.audit_completeness(cal, hotels, days),
    }


def findings_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per audit: its finding count (B5: hotels with missing days) and whether it is critical."""
    parts = []
    for section, df in reports.items():
        rows = df.filter(F.col("missing_days") > 0) if section.startswith("B5") else df
        parts.append(rows.agg(F.count(F.lit(1)).alias("findings")).select(
            F.lit(section).alias("section"), "findings",
            F.lit(section in CRITICAL_SECTIONS).alias("critical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def demand_refresh_run(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
                       days: int = HORIZON_DAYS, out_dir: str | None = None) -> DataFrame:
    """Import staging, refresh the calendar, run the eleven audits and count their findings.

    The import's tables, the whole calendar and each audit's rows are written.
    """
    t = Tables(spark, data_dir)
    root = out_dir or new_location(spark, "refresh-run")
    plan = events.plan_import(t.demand_staging, t.demand_events, t.hotels)
    new_events = write_outputs(spark, "import", _import_outputs(t, plan), root)["demand_events"]
    whole = _stored_calendar(spark, calendar.refresh_calendar(new_events, t.hotels), root)
    cal = calendar.calendar_horizon(whole, t.hotels, as_of, days)
    reports = audit_reports(new_events, t.hotels, cal, days)
    return findings_summary(write_outputs(spark, "audits", reports, root))
