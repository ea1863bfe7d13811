"""Streams over tables that are stored as folders of part files, as Spark writes them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from banqueteer import schemas
from banqueteer.plans import booking, streams


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A made-up hotel with one hall and three requests, each table in several files."""
    path = str(tmp_path_factory.mktemp("tables"))
    at, day = dt.datetime(2026, 1, 5, 9, 30), dt.date(2026, 2, 1)
    request = {"received_at": at, "ingested_at": at, "hotel_code": "H1", "organizer_id": 7, "request_date": at.date(), "event_date": day,
               "seating_style": "Theatre", "pax": 20, "fnb_base": Decimal(1000), "hall_base": Decimal(500)}
    staged = {"batch_id": 1, "line_no": 1, "source_file": "fair.csv", "loaded_at": at, "hotel_code": "H1", "event_name": "Fair",
              "start_date": "2026-02-01", "end_date": "2026-02-02", "priority": "3"}
    fields = schemas.BOOKING_REQUESTS.fieldNames()
    tables = {
        "hotels": ([(1, "H1", "Hotel", "Town")], "id long, code string, name string, city string"),
        "halls": ([(1, 1, "Lotus", "Theatre", 50)], "hall_id long, hotel_id long, outlet string, seating_style string, capacity int"),
        "booking_requests": ([tuple((request | {"request_id": i}).get(f) for f in fields) for i in (1, 2, 3)], schemas.BOOKING_REQUESTS),
        "demand_events": ([], schemas.DEMAND_EVENTS),
        "demand_staging": ([tuple(staged.get(f) for f in schemas.DEMAND_STAGING.fieldNames())], schemas.DEMAND_STAGING),
        "sla_windows": ([("W", 0, 9999)], "window_code string, min_days int, max_days int"),
        "sla_policies": ([("H1", "LOW", "W", 24, 12, 6)], "hotel_code string, demand_tier string, window_code string, "
                                                          "hold_hours int, extension_hours int, approval_hours int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def test_quote_stream_reads_part_files(spark, folder):
    got = streams.request_stream_quotes(spark, folder).collect()
    assert sorted(got) == sorted(booking.booking_quotes(spark, folder).collect())
    assert [r.status for r in got] == ["quoted"] * 3


def test_intake_stream_reads_part_files(spark, folder):
    got = streams.request_stream_tier_counts(spark, folder).collect()
    assert [(r.hotel_id, r.requests, r.pax) for r in got] == [(1, 3, 60)]


def test_staging_stream_reads_part_files(spark, folder):
    assert [(r.hotel_id, r.event_name) for r in streams.demand_staging_stream(spark, folder).collect()] == [(1, "Fair")]
