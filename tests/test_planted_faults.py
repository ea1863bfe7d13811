"""Checks that stay empty on clean pipeline output, run on inputs with planted faults.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from banqueteer.operators import audits, checks, quotes
from banqueteer.schemas import DEMAND_CALENDAR

D = dt.date


def test_sla_window_gaps_and_overlaps(spark):
    windows = spark.createDataFrame(
        [("D_2_TRANSFER", 0, 2), ("D_3_29", 3, 29), ("D_30_89", 35, 89), ("D_90_119", 80, 119),
         ("D_120_PLUS", 120, 9000)], "window_code string, min_days int, max_days int")
    got = sorted(tuple(r) for r in quotes.sla_window_coverage(windows).collect())
    assert got == [(30, 34, 0), (80, 89, 2), (9001, 9999, 0)]


def test_tiled_windows_report_nothing(spark):
    windows = spark.createDataFrame([("A", 0, 9), ("B", 10, 9999)], "window_code string, min_days int, max_days int")
    assert quotes.sla_window_coverage(windows).count() == 0


def test_unsourced_and_blackout_days(spark):
    hotels = spark.createDataFrame([(1, "H1", "Hotel", "Town")], "id bigint, code string, name string, city string")
    cal = spark.createDataFrame([
        (1, D(2026, 2, 1), "HIGH", False, None, None, None, None, None, []),
        (1, D(2026, 2, 2), "LOW", True, None, None, None, None, False, None),
        (1, D(2026, 2, 3), "LOW", False, None, None, None, None, None, []),
        (1, D(2026, 2, 4), "NORMAL", True, None, None, None, None, None, ["E1"]),
    ], DEMAND_CALENDAR)
    horizon = cal.join(hotels.selectExpr("id AS hotel_id", "code AS hotel_code", "name AS hotel_name", "city"),
                       "hotel_id")
    unsourced = sorted(r.event_date.day for r in audits.audit_unsourced_days(horizon).collect())
    assert unsourced == [1, 2]
    blackout = sorted(r.event_date.day for r in audits.audit_blackout_discounts(horizon).collect())
    assert blackout == [4]


def test_missing_hotel_and_constraints(spark):
    events = spark.createDataFrame(
        [(1, None, "E1", "A"), (2, 5, "E2", "B"), (2, 5, "E2", None)],
        "id bigint, hotel_id bigint, event_code string, event_name string")
    assert [r.id for r in audits.audit_missing_hotel(
        events.selectExpr("*", "CAST(NULL AS DATE) AS start_date", "CAST(NULL AS DATE) AS end_date")).collect()] == [1]
    nulls = {(r.column_name, r.null_rows) for r in checks.null_counts(events, "t", ["hotel_id", "event_name"]).collect()}
    assert nulls == {("hotel_id", 1), ("event_name", 1)}
    dups = [(r.key_name, r.key_value, r.row_count) for r in checks.duplicate_keys(events, "t", ["id"]).collect()]
    assert dups == [("id", "2", 2)]
    hotels = spark.createDataFrame([(9,)], "id bigint")
    orphans = [(r.missing_value, r.row_count) for r in
               checks.orphan_references(events, "t", "hotel_id", hotels, "id").collect()]
    assert orphans == [("5", 2)]


def test_resend_conflicts_name_the_changed_fields(spark):
    from banqueteer.schemas import BOOKING_REQUESTS

    t0 = dt.datetime(2026, 1, 1, 9, 0)
    base = dict(request_id=1, received_at=t0, ingested_at=t0, hotel_code="H1", organizer_id=7,
                request_date=D(2026, 1, 1), event_date=D(2026, 3, 1), seating_style="Theatre", pax=50,
                meal_period="Evening", package="Gold", fnb_base=None, hall_base=None, discount_pct=None,
                notes=None, outcome=None)
    rows = [
        base,
        {**base, "ingested_at": t0 + dt.timedelta(hours=1), "pax": 60},
        {**base, "request_id": 2},
        {**base, "request_id": 2, "ingested_at": t0 + dt.timedelta(days=2), "notes": "sent again"},
        {**base, "request_id": 3, "seating_style": None},
        {**base, "request_id": 3, "ingested_at": t0 + dt.timedelta(days=1)},
        {**base, "request_id": 4},
    ]
    cols = [f.name for f in BOOKING_REQUESTS.fields]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], BOOKING_REQUESTS)
    got = {r.request_id: (r.copies, r.fields_changed) for r in quotes.resend_conflicts(df).collect()}
    assert got == {1: (2, ["pax"]), 3: (2, ["seating_style"])}
