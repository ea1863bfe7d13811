"""The kitchens' day plan against plain Python over the seated requests and their menus."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from banqueteer.operators import quotes
from banqueteer.plans import booking, menus
from banqueteer.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_guest_gets_every_pick(spark, data_root, tmp_path, folder):
    path, out = os.path.join(data_root, folder), str(tmp_path / "out")
    t = Tables(spark, path)
    requests = {r.request_id: r for r in quotes.latest_requests(t.booking_requests).collect()}
    picks, weight = defaultdict(list), {}
    for p in menus.menu_options_compose(spark, path).filter("option = 'A'").collect():
        picks[p.hotel_code, p.outlet, p.meal_period, p.package].append(p.dish_id)
    for d in t.dishes_master.filter("grammage_g is not null").collect():
        weight[d.dish_id] = min(d.grammage_g, weight.get(d.dish_id, d.grammage_g))

    events, portions, without = defaultdict(set), defaultdict(int), set()
    for s in booking.hall_day_allocation(spark, path).filter("status = 'seated'").collect():
        r = requests[s.request_id]
        dishes = picks.get((r.hotel_code, s.outlet, r.meal_period, r.package), [])
        for dish in dishes:
            events[s.hotel_id, s.event_date, r.meal_period, dish].add(s.request_id)
            portions[s.hotel_id, s.event_date, r.meal_period, dish] += r.pax
        if not dishes:
            without.add(s.request_id)
    wanted = {(*k, len(events[k]), n, n * weight[k[3]] if k[3] in weight else None) for k, n in portions.items()}

    got = [tuple(r) for r in booking.kitchen_day_plan(spark, path, out_dir=out).collect()]
    assert len(got) == len(wanted) > 0 and set(got) == wanted
    assert {r.request_id for r in spark.read.parquet(f"{out}/without_menu").collect()} == without
