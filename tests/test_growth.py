"""Jobs whose work must grow with their tables, not with pairs of rows or repeated passes. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from banqueteer import schemas
from banqueteer.operators import events, menus, outcome, quotes
from banqueteer.plans import models
from banqueteer.sources.sinks import cut_lineage

HOTELS = "id long, code string, name string, city string"


def _requests(spark, rows: list[dict]):
    at = dt.datetime(2026, 1, 5, 9, 30)
    usual = {"received_at": at, "ingested_at": at, "hotel_code": "H1", "organizer_id": 7, "request_date": at.date(),
             "event_date": dt.date(2026, 2, 1), "seating_style": "Theatre", "pax": 20, "fnb_base": Decimal(1000), "hall_base": Decimal(500)}
    return spark.createDataFrame([tuple((usual | r).get(f) for f in schemas.BOOKING_REQUESTS.fieldNames()) for r in rows],
                                 schemas.BOOKING_REQUESTS)


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_unplaceable_requests_are_not_paired_with_halls(spark):
    hotels = spark.createDataFrame([(1, "H1", "A", "Town"), (2, "H2", "B", "Town"), (3, "H3", "C", None), (4, "H3", "D", "Town")], HOTELS)
    halls = spark.createDataFrame([(1, 1, "Lotus", "Theatre", 50), (2, 2, "Lotus", "Theatre", 90), (3, 3, "Lotus", "Theatre", 200),
                                   (4, 1, "Lotus", "Cluster", None)],
                                  "hall_id long, hotel_id long, outlet string, seating_style string, capacity int")
    asked = [("H1", "Theatre", 50), ("H1", "Theatre", 90), ("H1", "Theatre", 91), ("H1", "Cluster", 1), ("H2", "Theatre", 91),
             ("H3", "Theatre", 150), ("H3", "Theatre", 201)]
    requests = _requests(spark, [{"request_id": i, "hotel_code": h, "seating_style": s, "pax": n} for i, (h, s, n) in enumerate(asked)])
    found = quotes.unplaceable_requests(requests, hotels, halls)
    matched = {r.request_id for r in quotes.match_halls(requests, hotels, halls).collect()}
    assert matched == {0, 1, 5}
    assert {(r.request_id, r.hotel_id, r.own_max_capacity) for r in found.collect()} == {
        (2, 1, 50), (3, 1, None), (4, 2, 90), (6, 3, 200), (6, 4, None)}
    assert not [line for line in _plan(found).splitlines() if "Join" in line and ">=" in line]


def test_outcome_features_are_derived_once(spark, tmp_path, monkeypatch):
    rows = [{"request_id": i, "pax": 10 + i, "outcome": (None, "confirmed", "lapsed", "confirmed", "lapsed")[i % 5],
             "received_at": dt.datetime(2026, 5 + i % 4, 1)} for i in range(80)]
    _requests(spark, rows).write.parquet(f"{tmp_path}/booking_requests.parquet")
    spark.createDataFrame([(1, "H1", "A", "Town")], HOTELS).write.parquet(f"{tmp_path}/hotels.parquet")
    calls, derive = [], outcome.features
    monkeypatch.setattr(outcome, "features", lambda *a: calls.append(a) or derive(*a))
    assert models.request_outcome_model(spark, str(tmp_path)).count() == 16
    assert len(calls) == 1


def test_steps_are_read_back_by_column(spark):
    step = cut_lineage(spark.range(5).selectExpr("id", "cast(id as string) as text"))
    kept = step.select("id")
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert "ReadSchema: struct<id:bigint>" in kept._jdf.queryExecution().executedPlan().toString()


def test_shortfalls_count_a_pool_in_one_pass(spark):
    pool = ("H1", "Lotus", "Evening", "Mains")
    items = spark.createDataFrame([(*pool, d, v, True) for d, v in (("a", "Veg"), ("b", "Non-Veg"), ("b", "Veg"), ("c", None))],
                                  ", ".join(f"{c} string" for c in menus.ITEM_COLUMNS[:-1]) + ", is_available boolean")
    dishes = spark.createDataFrame([(d, True) for d in "abc"], "dish_id string, active boolean")
    catalog = spark.createDataFrame([(*pool, "Town", 1)], "hotel_code string, outlet string, meal_period string, category string, "
                                                          "city string, display_order int")
    quotas = spark.createDataFrame([("Town", *pool[1:3], "Gold", pool[3], 2, 2, 4), ("Town", *pool[1:3], "Silver", pool[3], 0, 0, 5)],
                                   "city string, outlet string, meal_period string, package string, category string, "
                                   "veg_count int, nonveg_count int, total_required int")
    found = menus.pool_shortfalls(catalog, quotas, items, dishes)
    assert {(r.package, r.veg_available, r.nonveg_available, r.shortfall) for r in found.collect()} == {("Gold", 1, 1, 2), ("Silver", 3, 3, 2)}
    assert "Union" not in _plan(found)


def test_batch_report_counts_rejected_rows_without_a_join(spark):
    at = dt.datetime(2026, 1, 5)
    lines = [{"line_no": i, "batch_id": 1 + i // 3, "start_date": day, "end_date": "2026-02-01", "is_blackout": flag}
             for i, (day, flag) in enumerate([("2026-02-01", None), ("soon", "perhaps"), ("2026-02-30", None), ("2026-02-01", "no"), (None, "yes")])]
    usual = {"source_file": "a.csv", "loaded_at": at, "hotel_code": "H1", "event_name": "Fair"}
    staging = spark.createDataFrame([tuple((usual | r | {"event_code": f"E{r['line_no']}"}).get(f) for f in schemas.DEMAND_STAGING.fieldNames())
                                     for r in lines], schemas.DEMAND_STAGING)
    hotels = spark.createDataFrame([(1, "H1", "A", "Town")], HOTELS)
    report = events.batch_report(staging, spark.createDataFrame([], schemas.DEMAND_EVENTS), hotels)
    assert {(r.batch_id, r.rows_read, r.rows_rejected, r.rows_classified, r.reason) for r in report.collect()} == {
        (1, 3, 2, 1, None), (2, 2, 0, 2, "null_required")}
    assert "LeftAnti" not in _plan(report)


def test_hall_matching_shuffles_only_what_picks_a_request(spark):
    # Copies that arrived together: the largest row counts, here by its event date, whatever columns are asked for.
    copies = [{"request_id": 1, "event_date": dt.date(2026, 2, day), "pax": pax, "notes": "made up"} for day, pax in ((3, 10), (5, 5), (4, 30))]
    requests = _requests(spark, [*copies, {"request_id": 2, "seating_style": None}])
    found = quotes.latest_requests(requests, quotes.HALL_COLUMNS)
    assert sorted(map(tuple, found.collect())) == [(1, "H1", "Theatre", 5), (2, "H1", None, 20)]
    assert found.collect() == quotes.latest_requests(requests).select(*quotes.HALL_COLUMNS).collect()
    assert "notes" not in _plan(found).split("Aggregate")[1].splitlines()[0]
