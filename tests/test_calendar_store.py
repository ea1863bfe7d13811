"""The stored calendar: an import swaps the folders it touched and no others."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from banqueteer.operators import calendar
from banqueteer.plans import demand
from banqueteer.schemas import CALENDAR_COLUMNS
from banqueteer.sources import calendar_store
from banqueteer.sources.tables import Tables


def _files(path: str) -> dict[str, set[str]]:
    return {os.path.relpath(root, path): {f for f in names if f.endswith(".parquet")} for root, _, names in os.walk(path)
            if any(f.endswith(".parquet") for f in names)}


def _days(df) -> set:
    return {tuple(map(str, r)) for r in df.select(*CALENDAR_COLUMNS).collect()}


@pytest.fixture
def stored(spark, sf0001, tmp_path):
    t = Tables(spark, sf0001)
    whole = calendar.refresh_calendar(t.demand_events, t.hotels).cache()
    return whole, calendar_store.create_calendar(whole, str(tmp_path / "calendar"))


def test_only_touched_folders_change(spark, stored):
    whole, path = stored
    before = _files(path)
    hotel, month = whole.filter("event_date >= '2026-01-01'").select("hotel_id", F.trunc("event_date", "month")).first()
    months = spark.createDataFrame([(hotel, month), (hotel, dt.date(1999, 1, 1))], "hotel_id long, month date")
    inside = (F.col("hotel_id") == hotel) & (F.trunc("event_date", "month") == month)
    fresh = whole.filter(inside).limit(1).withColumn("demand_tier", F.lit("CHANGED"))
    for _ in range(2):  # a second run changes nothing
        calendar_store.replace_months(spark, path, months, fresh)
        assert _days(calendar_store.read_calendar(spark, path)) == _days(whole.filter(~inside).unionByName(fresh))
    after = _files(path)
    changed = {folder for folder in before.keys() | after.keys() if before.get(folder) != after.get(folder)}
    assert {folder.split("/")[0] for folder in changed} == {f"month={month}", "month=1999-01-01"} and len(changed) == 2


def test_emptied_folders_hold_no_days(spark, stored):
    whole, path = stored
    months = whole.select("hotel_id", F.trunc("event_date", "month").alias("month")).distinct()
    calendar_store.replace_months(spark, path, months, whole.limit(0))
    assert calendar_store.read_calendar(spark, path).count() == 0
    calendar_store.replace_months(spark, path, months, whole)
    assert _days(calendar_store.read_calendar(spark, path)) == _days(whole)


def test_an_import_brings_the_stored_calendar_up_to_date(spark, sf0001, stored):
    _, path = stored
    t = Tables(spark, sf0001)
    first = _days(demand.calendar_partition_refresh(spark, sf0001, path))
    fresh = calendar.refresh_calendar(demand.demand_events_import(spark, sf0001), t.hotels)
    assert _days(calendar_store.read_calendar(spark, path)) == _days(fresh)
    assert first == _days(demand.calendar_partition_refresh(spark, sf0001, path)) <= _days(fresh)
