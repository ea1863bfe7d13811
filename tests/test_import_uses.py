"""Jobs that build on an import: history, partial refresh, repeated keys, policies at receipt, requotes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from banqueteer.operators import calendar, events
from banqueteer.plans import booking, demand
from banqueteer.schemas import EVENT_PAYLOAD
from banqueteer.sources.tables import Tables


def _same(a, b):
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def imported(spark, sf0001):
    return demand.demand_events_import(spark, sf0001)


def test_latest_versions_are_the_imported_events(spark, sf0001, imported):
    history = demand.event_history(spark, sf0001).cache()
    columns = ["id", "hotel_id", "event_code", *EVENT_PAYLOAD]
    _same(history.filter("valid_to is null").select(columns), imported.select(columns))
    assert history.filter("version > 1").count() > 0


def test_refreshed_months_complete_the_old_calendar(spark, sf0001, imported):
    t = Tables(spark, sf0001)
    part = demand.calendar_partition_refresh(spark, sf0001)
    months = calendar.touched_months(t.demand_events, imported, events.change_log(t.demand_events, imported))
    old = calendar.refresh_calendar(t.demand_events, t.hotels).withColumn("month", F.trunc("event_date", "month"))
    kept = old.join(months, ["hotel_id", "month"], "left_anti")
    _same(kept.unionByName(part).drop("month"), calendar.refresh_calendar(imported, t.hotels).select(
        *kept.unionByName(part).drop("month").columns))


def test_the_last_row_of_a_repeated_key_counts(spark, sf0001):
    t = Tables(spark, sf0001)
    plain = events.plan_import(t.demand_staging, t.demand_events, t.hotels)
    line = plain.classified.join(plain.status.filter("applied"), "batch_id").orderBy("batch_id", "line_no").first()
    chosen = (F.col("batch_id") == line.batch_id) & (F.col("line_no") == line.line_no) & (
        F.col("source_file") == line.source_file)
    # A later line with the same key, made up for the test.
    later = t.demand_staging.filter(chosen).withColumn("line_no", F.lit(1_000_000)).withColumn("notes", F.lit("moved"))
    repeated = t.demand_staging.unionByName(later)
    replaced = t.demand_staging.filter(~chosen).unionByName(later)
    got = events.plan_import(repeated, t.demand_events, t.hotels, on_duplicate="last")
    _same(got.events, events.plan_import(replaced, t.demand_events, t.hotels, on_duplicate="last").events)
    assert (line.line_no,) in [tuple(r) for r in events.superseded_rows(got).select("line_no").collect()]
    rejected = events.plan_import(repeated, t.demand_events, t.hotels).status.filter(~F.col("applied"))
    assert line.batch_id in [r.batch_id for r in rejected.collect()]


def test_policies_at_receipt_agree_after_the_last_import(spark, sf0001):
    t = Tables(spark, sf0001)
    last = t.demand_staging.agg(F.max("loaded_at")).first()[0]
    got = booking.request_tier_at_receipt(spark, sf0001).cache()
    reqs = booking.QuoteInputs.of(spark, sf0001).requests
    assert got.count() == booking.lookup_demand_tier(spark, sf0001).count()
    late = got.join(reqs.filter(F.col("received_at") > last).select("request_id"), "request_id")
    assert late.filter("not (tier_then <=> tier_now and blackout_then <=> blackout_now)").isEmpty()


def test_requotes_list_open_requests_that_changed(spark, sf0001):
    got = booking.requotes_after_import(spark, sf0001).cache()
    reqs = booking.QuoteInputs.of(spark, sf0001).requests
    assert got.join(reqs.filter("outcome is not null"), "request_id").isEmpty()
    told = got.select("request_id", "hotel_id", F.col("old_status").alias("status"), F.col("old_tier").alias("demand_tier"))
    assert told.exceptAll(booking.booking_quotes(spark, sf0001).select(told.columns)).isEmpty()
