"""Worked demand cases: a small import run end to end, with one case per rule.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from banqueteer.operators import audits, calendar, events, staging
from banqueteer.schemas import DEMAND_EVENTS
from banqueteer.sources.csv import load_demand_csv

HOTELS = [(1, "BLR3", "Hotel A", "Bengaluru"), (2, "BLR5", "Hotel B", "Bengaluru"),
          (3, "GUR", "Hotel C", "Guruvayur"), (4, "KUM", "Hotel D", "Kumbakonam")]

HEADER = ("hotel_code,hotel_name,event_name,event_code,start_date,end_date,timing,priority,"
          "fnb_adjust_type,fnb_adjust_value,hall_adjust_type,hall_adjust_value,allow_bot_discount,is_blackout")
BATCH_1 = """BLR3,,Wedding Week,,2025-11-01,2025-11-03,evening,4,percent,10,,,yes,no
BLR3,,Tech Expo!,,2025-11-03,2025-11-04,DAY,P-6,flat,500,ABS,2000,0,0
BLR3,,Maintenance,MAINT-1,2025-11-03,2025-11-03,,1,,,,,false,true
,Hotel C,Temple Fest,,2025-11-30,2025-12-01,night,Peak,bogus,99,,,,
KUM,,Reversed,,2025-11-10,2025-11-08,DAY,7.5,,,,,,
blr3,Hotel A,Wrong Case,,2025-11-05,2025-11-05,DAY,9,,,,,,
KUM,,Quiet Day,Q-1,2025-11-20,2025-11-20,DAY,-3,,,,,,
KUM,,Quiet Day,Q-2,2025-11-20,2025-11-20,day,8,,,,,,"""
T1 = dt.datetime(2025, 10, 1, 9, 0)
T2 = dt.datetime(2025, 10, 2, 9, 0)


def _csv(body: str) -> str:
    folder = tempfile.mkdtemp(prefix="golden-")
    path = os.path.join(folder, "BLR3_demand_events.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + body + "\n")
    return path


@pytest.fixture(scope="module")
def hotels(spark):
    return spark.createDataFrame(HOTELS, "id bigint, code string, name string, city string")


@pytest.fixture(scope="module")
def empty_events(spark):
    return spark.createDataFrame([], DEMAND_EVENTS)


@pytest.fixture(scope="module")
def batch1(spark):
    return load_demand_csv(spark, _csv(BATCH_1), 1, T1)


@pytest.fixture(scope="module")
def imported(batch1, empty_events, hotels):
    return events.plan_import(batch1, empty_events, hotels).events


def test_csv_loader_keeps_raw_text_and_line_numbers(batch1):
    rows = {r.line_no: r for r in batch1.collect()}
    assert sorted(rows) == list(range(2, 10))
    assert rows[2].event_code is None and rows[2].hotel_name is None
    assert rows[5].hotel_code is None and rows[5].hotel_name == "Hotel C"
    assert rows[3].priority == "P-6"
    assert staging.parse_rejects(batch1).count() == 0


def test_events_after_import(imported):
    got = {(r.id, r.hotel_id, r.event_code, r.priority, r.demand_tier) for r in imported.collect()}
    assert got == {
        (1, 1, "MAINT-1", 1, "HIGH"),
        (2, 1, "tech-expo-", 6, "NORMAL"),
        (3, 1, "wedding-week", 4, "LOW"),
        (4, 3, "temple-fest", None, "HIGH"),
        (5, 4, "Q-1", 3, "LOW"),
        (6, 4, "Q-2", 8, "HIGH"),
        (7, 4, "reversed", 75, "HIGH"),
    }
    assert {r.created_at for r in imported.collect()} == {T1}


def test_unresolved_rows(batch1, hotels):
    rows = events.unresolved_hotels(events.clean_staging(batch1), hotels).collect()
    assert [(r.hotel_code, r.reason) for r in rows] == [("blr3", "unknown_code")]


def test_calendar_after_import(imported, hotels):
    cal = {(r.hotel_id, r.event_date.isoformat()): r for r in
           calendar.refresh_calendar(imported, hotels).collect()}
    assert len(cal) == 7
    d3 = cal[(1, "2025-11-03")]
    assert (d3.demand_tier, d3.is_blackout, d3.fnb_adjust_type, float(d3.fnb_adjust_value),
            d3.hall_adjust_type, float(d3.hall_adjust_value), d3.allow_bot_discount) == (
        "HIGH", True, "PCT", 500.0, "ABS", 2000.0, True)
    assert d3.source_codes == ["MAINT-1", "tech-expo-", "wedding-week"]
    d4 = cal[(1, "2025-11-04")]
    assert (d4.demand_tier, d4.fnb_adjust_type, float(d4.fnb_adjust_value), d4.allow_bot_discount) == (
        "NORMAL", "ABS", 500.0, False)
    assert cal[(4, "2025-11-20")].source_codes == ["Q-1", "Q-2"]
    assert cal[(3, "2025-11-30")].fnb_adjust_type is None

    days = calendar.expand_event_days(calendar.events_of_known_hotels(imported, hotels))
    paired = {(r.hotel_id, r.event_date.isoformat()): r for r in
              calendar.paired_adjustments(days).collect()}
    p3 = paired[(1, "2025-11-03")]
    assert (p3.fnb_adjust_type, float(p3.fnb_adjust_value)) == ("ABS", 500.0)


def test_event_audits(imported, hotels):
    ev = audits.events_with_hotel(imported, hotels)
    assert [r.id for r in audits.audit_bad_ranges(ev).collect()] == [7]
    assert [r.id for r in audits.audit_priority_bounds(ev).collect()] == [7]
    assert [r.id for r in audits.audit_invalid_timing(ev).collect()] == [4]
    assert audits.audit_missing_hotel(imported).count() == 0
    dup = audits.audit_exact_duplicates(imported).collect()
    assert [(r.hotel_id, r.event_name, r.timing_key, r.dup_count, r.sample_id) for r in dup] == [
        (4, "Quiet Day", "DAY", 2, 5)]
    pairs = {(r.event_id_a, r.event_id_b) for r in audits.audit_overlaps(imported, hotels).collect()}
    assert pairs == {(1, 2), (1, 3), (2, 3), (5, 6)}


def test_calendar_audits(imported, hotels):
    as_of = dt.date(2025, 11, 1)
    cal = calendar.calendar_horizon(calendar.refresh_calendar(imported, hotels), hotels, as_of, 730)
    monthly = {(r.hotel_code, r.month.isoformat()): (r.days_high, r.days_normal, r.days_low,
                                                      r.days_blackout, r.days_total)
               for r in audits.audit_monthly_tiers(cal).collect()}
    assert monthly == {("BLR3", "2025-11-01"): (1, 1, 2, 1, 4), ("GUR", "2025-11-01"): (1, 0, 0, 0, 1),
                       ("GUR", "2025-12-01"): (1, 0, 0, 0, 1), ("KUM", "2025-11-01"): (1, 0, 0, 0, 1)}
    cover = {r.hotel_code: (r.adjusted_days, r.total_days)
             for r in audits.audit_adjustment_coverage(cal).collect()}
    assert cover == {"BLR3": (4, 4), "GUR": (0, 2), "KUM": (0, 1)}
    assert [(r.hotel_code, r.event_date.isoformat()) for r in
            audits.audit_blackout_discounts(cal).collect()] == [("BLR3", "2025-11-03")]
    assert audits.audit_unsourced_days(cal).count() == 0
    done = {r.hotel_code: (r.days_present, r.missing_days)
            for r in audits.audit_completeness(cal, hotels, 730).collect()}
    assert done == {"BLR3": (4, 727), "BLR5": (0, 731), "GUR": (2, 729), "KUM": (1, 730)}


def test_second_batch_moves_an_event(spark, batch1, empty_events, hotels, imported):
    moved = load_demand_csv(spark, _csv("BLR3,,Tech Expo!,,2025-11-10,2025-11-10,DAY,P-6,flat,500,ABS,2000,0,0"), 2, T2)
    after = events.plan_import(batch1.unionByName(moved), empty_events, hotels).events
    tech = after.filter(F.col("event_code") == "tech-expo-").collect()
    assert [(r.id, r.created_at, r.updated_at, r.start_date.isoformat()) for r in tech] == [
        (2, T1, T2, "2025-11-10")]
    old = calendar.refresh_calendar(imported, hotels)
    fresh = calendar.refresh_calendar(after, hotels)
    d3 = fresh.filter((F.col("hotel_id") == 1) & (F.col("event_date") == "2025-11-03")).first()
    assert (d3.fnb_adjust_type, float(d3.fnb_adjust_value), d3.hall_adjust_type) == ("PCT", 10.0, None)
    upserted = calendar.upsert_calendar(old, fresh)
    assert upserted.count() == 8
    assert [r.event_date.isoformat() for r in upserted.filter("stale").collect()] == ["2025-11-04"]
    assert fresh.count() == 7


@pytest.mark.parametrize("body,reason", [
    ("BLR3,,Tech Expo!,,2025-11-03,2025-11-04,DAY,6,,,,,,\nBLR3,,Tech Expo!,,2025-11-05,2025-11-05,DAY,6,,,,,,",
     "duplicate_key"),
    ("BLR3,,  ,X-1,2025-11-03,2025-11-04,DAY,6,,,,,,", "null_required"),
    ("BLR3,,Gala,,,2025-11-04,DAY,6,,,,,,", "null_required"),
    ("BLR3,,Gala,,2025-11-03,2025-11-04,DAY,99999999999,,,,,,", "priority_overflow"),
])
def test_faulty_batch_is_rejected_whole(spark, batch1, empty_events, hotels, imported, body, reason):
    bad = load_demand_csv(spark, _csv(body + "\nBLR3,,Fine Event,,2025-12-01,2025-12-01,DAY,5,,,,,,"), 2, T2)
    plan = events.plan_import(batch1.unionByName(bad), empty_events, hotels)
    status = {r.batch_id: r for r in plan.status.collect()}
    assert (status[2].applied, status[2].reason) == (False, reason)
    assert plan.events.exceptAll(imported).count() == 0 and imported.exceptAll(plan.events).count() == 0


def test_span_limit_fails_instead_of_truncating(imported):
    with pytest.raises(Exception, match="spans more than"):
        calendar.expand_event_days(imported, max_span_days=1).count()
