"""Approximate jobs stay within their stated error; the outcome model beats its quality bar."""

from __future__ import annotations

from banqueteer.operators import outcome
from banqueteer.plans import booking, models
from banqueteer.sources.tables import Tables
from tests.conftest import duck_views


def test_organizer_counts_within_five_percent(spark, sf001):
    exact = dict(
        ((h, m.isoformat()), n) for h, m, n in duck_views(sf001).execute("""
          SELECT h.id, date_trunc('month', r.request_date)::DATE, count(DISTINCT r.organizer_id)
          FROM booking_requests r JOIN hotels h ON r.hotel_code = h.code
          GROUP BY 1, 2""").fetchall())
    got = {(r.hotel_id, r.month.isoformat()): r.organizers
           for r in booking.approx_organizers_by_hotel_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= -(-5 * n // 100), key


def test_lead_time_quantiles_within_rank_bound(spark, sf001):
    con = duck_views(sf001)
    con.execute("""
      CREATE TEMP TABLE d AS
      WITH q AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ingested_at DESC) AS rn FROM booking_requests)
      SELECT h.id AS hotel_id, (q.event_date - q.request_date) AS days
      FROM q JOIN hotels h ON q.hotel_code = h.code
      WHERE q.rn = 1 AND q.event_date - q.request_date >= 0""")
    got = booking.request_lead_time_quantiles(spark, sf001).collect()
    assert got
    for r in got:
        n = con.execute("SELECT count(*) FROM d WHERE hotel_id = ?", [r.hotel_id]).fetchone()[0]
        assert r.requests == n
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            lo, hi = con.execute("SELECT count(*) FILTER (WHERE days < ?), count(*) FILTER (WHERE days <= ?) "
                                 "FROM d WHERE hotel_id = ?", [v, v, r.hotel_id]).fetchone()
            assert lo - 1 <= q * n + 0.01 * n and hi + 1 >= q * n - 0.01 * n, (r.hotel_id, q, v)


def test_outcome_model_quality_and_scores(spark, sf001):
    t = Tables(spark, sf001)
    assert outcome.holdout_auc(t.booking_requests, t.hotels) >= 0.62
    scored = models.request_outcome_model(spark, sf001)
    open_ids = t.booking_requests.filter("outcome IS NULL").select("request_id").distinct()
    assert scored.count() == scored.select("request_id").distinct().count()
    assert scored.filter("p_confirmed < 0 OR p_confirmed > 1 OR p_confirmed IS NULL").count() == 0
    assert scored.select("request_id").subtract(open_ids).count() == 0
