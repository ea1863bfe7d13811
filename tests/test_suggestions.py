"""Hotel suggestions against comparing every row with every hotel."""

from __future__ import annotations

from collections import Counter

from banqueteer.operators import events, suggestions
from banqueteer.plans import demand
from banqueteer.sources.tables import Tables


def _grams(text: str) -> set[str]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return {low[i:i + 3] for i in range(max(1, len(low) - 2))}


def _alike(a: str | None, b: str | None) -> float:
    if a is None or b is None:
        return 0.0
    return len(_grams(a) & _grams(b)) / len(_grams(a) | _grams(b))


def test_suggestions_equal_comparing_all_pairs(spark, sf0001):
    t = Tables(spark, sf0001)
    hotels = t.hotels.collect()
    rows = events.unresolved_hotels(events.clean_staging(t.demand_staging), t.hotels).collect()
    filed = Counter((r.batch_id, r.source_file, r.hotel_id) for r in events.classified_events(t.demand_staging, t.hotels).collect())
    expected = []
    for r in rows:
        text, column = {"unknown_code": (r.hotel_code, "code"), "unknown_name": (r.hotel_name, "name")}.get(r.reason, (None, "name"))
        found = [(-filed[r.batch_id, r.source_file, h.id], -_alike(text, h[column]), h.id) for h in hotels]
        found = sorted(f for f in found if f[0] < 0 or f[1] <= -0.5)
        expected += [(r.source_file, r.line_no, r.batch_id, h, i, -n, round(-s, 9)) for i, (n, s, h) in enumerate(found, 1)]
    got = [(*r[:6], round(r.similarity, 9)) for r in demand.hotel_suggestions(spark, sf0001).select(
        "source_file", "line_no", "batch_id", "hotel_id", "rank", "file_rows", "similarity").collect()]
    assert sorted(got) == sorted(expected) and expected


def test_similar_texts_equal_comparing_all_pairs(spark):
    """Short texts, equal ones, other case, other scripts; made up for the test."""
    left = ["BGL1", "bgl1", "bg", "", "Grand Hotel Aurora", "Grand Hotel", "Hôtel É", "hôtel é", "aaaaaa", "aa"]
    right = ["BGL1", "BGL12", "BG", "", "Grand Hotel Aurore", "Grand Motel Aurora", "The Grand Hotel", "Hôtel É", "aaa", "XAA"]
    a, b = (spark.createDataFrame([("k", x) for x in side], "kind string, text string") for side in (left, right))
    for least in (0.3, 0.5, 0.8, 1.0):
        got = {(r.left, r.right) for r in suggestions.similar_texts(a, b, least).collect()}
        assert got == {(x, y) for x in left for y in right if _alike(x, y) >= least}


def test_names_meet_on_rare_sequences_alone(spark, sf0001):
    plan = demand.hotel_suggestions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
