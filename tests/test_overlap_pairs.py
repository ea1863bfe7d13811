"""Overlap pairs where one hotel holds half of all events. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from banqueteer.operators.intervals import overlap_pairs

SCHEMA = "hotel_id long, id long, start_date date, end_date date, event_name string"


def _events(n: int) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        start = dt.date(2026, 1, 1) + dt.timedelta(days=rng.randrange(90))
        hotel = 1 if i % 2 else rng.randrange(2, 20)
        rows.append((hotel, i, start, start + dt.timedelta(days=rng.randrange(-1, 40)), f"e{i}"))
    return rows


@pytest.mark.parametrize("piece_rows", [10, 2_000])
def test_busy_hotel_gives_the_same_pairs_in_pieces(spark, piece_rows):
    rows = _events(300)
    expected = sorted(
        (a[1], b[1]) for a in rows for b in rows
        if a[0] == b[0] and a[1] < b[1] and a[2] <= a[3] and b[2] <= b[3] and a[2] <= b[3] and b[2] <= a[3])
    got = overlap_pairs(spark.createDataFrame(rows, SCHEMA), piece_rows=piece_rows)
    assert sorted((r.a_id, r.b_id) for r in got.collect()) == expected


def test_pairs_of_a_busy_hotel_spread_over_tasks(spark):
    kept = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        day = dt.date(2026, 1, 5)
        busy = spark.createDataFrame([(1, i, day, day, "e") for i in range(200)], SCHEMA)
        tasks = overlap_pairs(busy, piece_rows=10).groupBy(F.spark_partition_id()).count()
        assert tasks.count() > 3
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)


def test_span_limit_fails_instead_of_cutting(spark):
    long = spark.createDataFrame([(1, 7, dt.date(2026, 1, 1), dt.date(2066, 1, 1), "e")], SCHEMA)
    assert overlap_pairs(long).count() == 0
    # Where several tasks fail at once, Spark hands the error on in its Java form.
    with pytest.raises((PySparkException, Py4JJavaError), match="event 7 spans more than 3660 days"):
        overlap_pairs(long, max_span_days=3_660).collect()
