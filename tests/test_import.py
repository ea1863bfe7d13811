"""The single-pass Spark import equals a batch-by-batch replay, and re-running it changes only clocks."""

from __future__ import annotations

import os

import pytest

from banqueteer.operators import events
from banqueteer.plans import demand
from banqueteer.sources.tables import Tables
from tests.conftest import duck_views
from tests.import_replay import CLASSIFIED, classify, replay
from tests.rows import assert_same_rows, duck_table


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lines_are_classified_one_by_one(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    want = [row[:-1] for row in classify(duck_views(data_dir))]
    assert_same_rows(demand.staging_classified_events(spark, data_dir), (list(CLASSIFIED), want), "staging_classified_events")


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_import_equals_sequential_replay(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    con = duck_views(data_dir)
    outcomes = replay(con)
    got = demand.demand_events_import(spark, data_dir)
    assert_same_rows(got, duck_table(con, "SELECT * FROM ev"), "demand_events_import")

    report = {r.batch_id: r for r in demand.import_batch_report(spark, data_dir).collect()}
    assert set(report) == set(outcomes)
    for batch_id, want in outcomes.items():
        row = report[batch_id]
        assert (row.status, row.reason, row.new_keys, row.updated_keys) == (
            want["status"], want["reason"], want["new_keys"], want["updated_keys"]), batch_id
    if dataset == "sf0.01":
        assert any(o["status"] == "rejected" for o in outcomes.values())
        assert any(o["status"] == "applied" and o["new_keys"] for o in outcomes.values())


def test_batch_report_counts_every_row(spark, sf001):
    rep = demand.import_batch_report(spark, sf001)
    total = rep.groupBy().sum("rows_read").first()[0]
    assert total == Tables(spark, sf001).demand_staging.count()
    for r in rep.collect():
        assert r.rows_rejected + r.rows_unresolved <= r.rows_read


def test_rerun_changes_only_updated_at(spark, sf001):
    t = Tables(spark, sf001)
    once = events.plan_import(t.demand_staging, t.demand_events, t.hotels).events
    twice = events.plan_import(t.demand_staging, once, t.hotels).events
    cols = [c for c in once.columns if c != "updated_at"]
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    assert twice.select(*cols).exceptAll(once.select(*cols)).count() == 0


def test_change_log_accounts_for_every_event(spark, sf001):
    log = demand.event_change_log(spark, sf001)
    after = demand.demand_events_import(spark, sf001)
    assert log.count() == after.count()
    kinds = {r.change for r in log.select("change").distinct().collect()}
    assert kinds == {"inserted", "updated", "unchanged"}
