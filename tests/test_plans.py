"""Plan shape: no Python UDFs, no nested-loop joins on fact data, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from banqueteer.operators import events
from banqueteer.plans.registry import JOBS, STATEFUL
from banqueteer.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STATEFUL))
def test_no_python_udf(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


@pytest.mark.parametrize("name", ["staging_classified_events", "audit_overlaps",
                                  "match_halls", "lookup_demand_tier", "price_quotes"])
def test_no_nested_loop_join(spark, sf0001, name):
    assert "NestedLoopJoin" not in _plan(JOBS[name](spark, sf0001)), name


def test_hotels_resolve_without_a_nested_loop_join(spark, sf0001):
    t = Tables(spark, sf0001)
    assert "NestedLoopJoin" not in _plan(events.unresolved_hotels(events.clean_staging(t.demand_staging), t.hotels))


def test_sla_window_join_is_an_equi_join_on_the_day_count(spark, sf0001):
    plan = _plan(JOBS["assign_sla_window"](spark, sf0001))
    assert "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = _plan(JOBS["menu_dish_pool"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(outlet), IsNotNull(meal_period), IsNotNull(category)" in plan
    assert "ReadSchema: struct<hotel_code:string,outlet:string,meal_period:string,category:string," \
           "dish_id:string,veg_or_nonveg:string>" in plan


def test_horizon_clips_ranges_before_expanding(spark, sf0001):
    plan = _plan(JOBS["calendar_horizon"](spark, sf0001))
    assert "PushedFilters" in plan and "LessThanOrEqual(start_date,2028-01-01)" in plan
