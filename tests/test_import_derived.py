"""Jobs built on the import result, checked against DuckDB over the replayed events table."""

from __future__ import annotations

import pytest

from banqueteer.plans import demand, reference_sql, streams
from tests.conftest import duck_views
from tests.import_replay import replay
from tests.rows import assert_same_rows, duck_table

AUDITS = {
    "A1_events_bad_ranges": "audit_bad_ranges",
    "A2_events_missing_hotel": "audit_missing_hotel",
    "A3_events_priority_out_of_bounds": "audit_priority_bounds",
    "A4_events_timing_invalid": "audit_invalid_timing",
    "A5_events_exact_duplicates": "audit_exact_duplicates",
    "A6_events_overlaps": "audit_overlaps",
    "B1_calendar_monthly": "audit_monthly_tiers",
    "B2_calendar_flagged_without_source": "audit_unsourced_days",
    "B3_calendar_adjust_summary": "audit_adjustment_coverage",
    "B4_calendar_blackout_allows_discount": "audit_blackout_discounts",
    "B5_calendar_completeness": "audit_completeness",
}
CRITICAL = {"A1_events_bad_ranges", "A2_events_missing_hotel", "A6_events_overlaps",
            "B2_calendar_flagged_without_source", "B4_calendar_blackout_allows_discount",
            "B5_calendar_completeness"}


@pytest.fixture(scope="module")
def after(sf001):
    """DuckDB with the old calendar saved, then ``demand_events`` pointing at the replayed events."""
    con = duck_views(sf001)
    cal = reference_sql.compose("-- uses: calendar_refresh\nSELECT * FROM calendar_refresh")
    con.execute(f"CREATE TEMP TABLE old_cal AS {cal}")
    replay(con)
    con.execute("DROP VIEW demand_events")
    con.execute("CREATE VIEW demand_events AS SELECT * FROM ev")
    con.execute(f"CREATE TEMP TABLE new_cal AS {cal}")
    return con


def test_calendar_upsert(spark, sf001, after):
    sql = """
      SELECT *, false AS stale FROM new_cal
      UNION ALL
      SELECT o.*, true FROM old_cal o
      WHERE NOT EXISTS (SELECT 1 FROM new_cal n WHERE n.hotel_id = o.hotel_id AND n.event_date = o.event_date)"""
    got = demand.calendar_upsert(spark, sf001)
    assert_same_rows(got, duck_table(after, sql), "calendar_upsert")
    assert got.filter("stale").count() > 0


def test_calendar_change_after_import(spark, sf001, after):
    sql = """
      SELECT COALESCE(n.hotel_id, o.hotel_id) AS hotel_id, COALESCE(n.event_date, o.event_date) AS event_date,
             CASE WHEN o.hotel_id IS NULL THEN 'added' WHEN n.hotel_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
             o.demand_tier AS old_tier, n.demand_tier AS new_tier
      FROM old_cal o FULL JOIN new_cal n ON o.hotel_id = n.hotel_id AND o.event_date = n.event_date
      WHERE o.hotel_id IS NULL OR n.hotel_id IS NULL
         OR o.demand_tier IS DISTINCT FROM n.demand_tier OR o.is_blackout IS DISTINCT FROM n.is_blackout
         OR o.allow_bot_discount IS DISTINCT FROM n.allow_bot_discount
         OR o.fnb_adjust_type IS DISTINCT FROM n.fnb_adjust_type OR o.fnb_adjust_value IS DISTINCT FROM n.fnb_adjust_value
         OR o.hall_adjust_type IS DISTINCT FROM n.hall_adjust_type OR o.hall_adjust_value IS DISTINCT FROM n.hall_adjust_value
         OR o.source_codes IS DISTINCT FROM n.source_codes"""
    got = demand.calendar_change_after_import(spark, sf001)
    assert_same_rows(got, duck_table(after, sql), "calendar_change_after_import")
    assert {r.change for r in got.select("change").distinct().collect()} == {"added", "removed", "changed"}


def test_demand_refresh_run(spark, sf001, after):
    got = {r.section: (r.findings, r.critical) for r in demand.demand_refresh_run(spark, sf001).collect()}
    assert set(got) == set(AUDITS)
    for section, job in AUDITS.items():
        sql = reference_sql.statement(job)
        if section.startswith("B5"):
            sql = f"SELECT * FROM ({sql}) WHERE missing_days > 0"
        want = after.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
        assert got[section] == (want, section in CRITICAL), section


def test_staging_stream_equals_batch_import(spark, sf001):
    streamed = streams.demand_staging_stream(spark, sf001)
    batch = demand.demand_events_import(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
