"""Streams end where the batch jobs end, and resume after a stop without losing or doubling work."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from banqueteer.plans import booking, demand, streams
from banqueteer.sources.tables import Tables
from banqueteer.streaming import request_streams, staging_stream
from tests.conftest import duck_views
from tests.rows import assert_same_rows, duck_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quote_stream_equals_batch_quotes(spark, sf001):
    _same(streams.request_stream_quotes(spark, sf001), booking.booking_quotes(spark, sf001))


def _land(df, src: str, wave: str) -> None:
    """Write ``df`` as one Parquet file and move it into the watched folder in one step."""
    out = tempfile.mkdtemp(prefix="wave-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "w"))
    part = next(f for f in os.listdir(os.path.join(out, "w")) if f.endswith(".parquet"))
    os.rename(os.path.join(out, "w", part), os.path.join(src, f"{wave}.parquet"))


INTAKE = """
  WITH ok AS (
    SELECT r.request_id, r.hotel_code, r.received_at, r.pax,
           row_number() OVER (PARTITION BY r.request_id
                              ORDER BY r.ingested_at, r.received_at, r.hotel_code, r.pax NULLS LAST) AS rn
    FROM booking_requests r SEMI JOIN hotels h ON r.hotel_code = h.code
    WHERE r.ingested_at <= r.received_at + INTERVAL 72 HOUR
  )
  SELECT h.id AS hotel_id, date_trunc('hour', received_at) AS hour, count(*)::BIGINT AS requests,
         COALESCE(sum(pax), 0)::BIGINT AS pax
  FROM ok JOIN hotels h ON ok.hotel_code = h.code WHERE rn = 1 GROUP BY ALL"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intake_counts_match_a_direct_count(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = streams.request_stream_tier_counts(spark, path)
    assert_same_rows(got, duck_table(duck_views(path), INTAKE), "request_stream_tier_counts")


def test_intake_counts_survive_a_stop_between_copies(spark, data_root):
    path = os.path.join(data_root, "odd")
    t = Tables(spark, path)
    src, state = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="intake-state-")
    stamp = F.unix_micros("ingested_at")
    mid = t.booking_requests.select(F.percentile_approx(stamp, 0.5)).first()[0]
    for wave, cond in (("wave1", stamp <= mid), ("wave2", stamp > mid)):
        _land(t.booking_requests.filter(cond), src, wave)
        st = request_streams.run_intake_stream(spark, src, "*.parquet", t.hotels, state)
    assert_same_rows(request_streams.current_counts(spark, st), duck_table(duck_views(path), INTAKE), "two runs")


def test_an_intake_micro_batch_reads_its_own_rows_only(spark, sf0001):
    """A repeat of the last micro-batch, as after a crash, changes nothing; later ones log only what they add."""
    t = Tables(spark, sf0001)
    src, state = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="intake-state-")
    _land(t.booking_requests, src, "wave1")
    st = request_streams.run_intake_stream(spark, src, "*.parquet", t.hotels, state)
    counts = request_streams.current_counts(spark, st).collect()
    for name in (f"{st.last_epoch()}", f".{st.last_epoch()}.crc"):  # as if the stream had stopped just before writing these
        os.rename(os.path.join(state, "_checkpoint", "commits", name), os.path.join(state, f"moved{name}"))
    st = request_streams.run_intake_stream(spark, src, "*.parquet", t.hotels, state)
    assert sorted(request_streams.current_counts(spark, st).collect()) == sorted(counts)
    _land(t.booking_requests.limit(50), src, "wave2")
    st = request_streams.run_intake_stream(spark, src, "*.parquet", t.hotels, state)
    assert spark.read.parquet(st.path("counts_log", st.last_epoch())).isEmpty()
    assert sorted(request_streams.current_counts(spark, st).collect()) == sorted(counts)


def test_a_batch_that_lands_in_two_files_is_applied_whole(spark, sf0001):
    t = Tables(spark, sf0001)
    src, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-state-")
    half = F.col("line_no") % 2 == 0
    for name, cond in (("even", half), ("odd", ~half)):
        _land(t.demand_staging.filter(cond), src, name)
    run = (spark, src, "*.parquet", t.demand_events, t.hotels, state)
    st = staging_stream.run_staging_stream(*run, max_files_per_trigger=1)
    _same(staging_stream.final_events(spark, st, t.demand_events), demand.demand_events_import(spark, sf0001))
    # Rows of a batch that was applied in an earlier run are set aside, not lost.
    _land(t.demand_staging.limit(5), src, "late")
    st = staging_stream.run_staging_stream(*run)
    assert spark.read.parquet(st.path("quarantine_late", st.last_epoch())).count() == 5


def test_staging_stream_resumes_after_a_stop(spark, sf001):
    t = Tables(spark, sf001)
    order = (t.demand_staging.groupBy("batch_id").agg(F.min("loaded_at").alias("first"))
             .orderBy("first", "batch_id").collect())
    batches = [r.batch_id for r in order]
    first, rest = batches[: len(batches) // 2], batches[len(batches) // 2:]
    src = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    _land(t.demand_staging.filter(F.col("batch_id").isin(first)), src, "wave1")
    staging_stream.run_staging_stream(spark, src, "*.parquet", t.demand_events, t.hotels, state)
    # A second start with nothing new applies nothing twice.
    staging_stream.run_staging_stream(spark, src, "*.parquet", t.demand_events, t.hotels, state)
    _land(t.demand_staging.filter(F.col("batch_id").isin(rest)), src, "wave2")
    st = staging_stream.run_staging_stream(spark, src, "*.parquet", t.demand_events, t.hotels, state)
    _same(staging_stream.final_events(spark, st, t.demand_events), demand.demand_events_import(spark, sf001))
    applied = [b for _, bs in st.committed() for b in bs]
    assert sorted(applied) == sorted(batches)


def test_quote_stream_resumes_after_a_stop(spark, sf001):
    t = Tables(spark, sf001)
    src = tempfile.mkdtemp(prefix="requests-")
    state = tempfile.mkdtemp(prefix="quote-state-")
    # Split by landing time, so re-sent requests can arrive in the second wave after their first copy.
    mid = t.booking_requests.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    ts = F.unix_micros("ingested_at")
    for wave, cond in (("wave1", ts <= mid), ("wave2", ts > mid)):
        _land(t.booking_requests.filter(cond), src, wave)
        st = request_streams.run_quote_stream(spark, src, "*.parquet", t.hotels, t.halls,
                                              t.demand_events, t.sla_windows, t.sla_policies, state)
    _same(request_streams.current_quotes(spark, st), booking.booking_quotes(spark, sf001))


def test_staging_stream_keeps_calendar_and_rewrites_only_touched_buckets(spark, sf001):
    from banqueteer.operators import calendar

    t = Tables(spark, sf001)
    order = (t.demand_staging.groupBy("batch_id").agg(F.min("loaded_at").alias("first"))
             .orderBy("first", "batch_id").collect())
    src = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    _land(t.demand_staging.filter(F.col("batch_id") == order[0].batch_id), src, "wave1")
    st = staging_stream.run_staging_stream(spark, src, "*.parquet", t.demand_events, t.hotels, state)
    manifest, _ = st.manifest()
    assert 0 < len(manifest) < staging_stream.BUCKETS
    written = {int(d.split("=")[1]) for e in set(manifest.values())
               for d in os.listdir(st.path("events", e)) if d.startswith("bucket=")}
    assert written == set(manifest)
    final = staging_stream.final_events(spark, st, t.demand_events)
    kept = staging_stream.current_calendar(spark, st, t.demand_events, t.hotels)
    _same(kept, calendar.refresh_calendar(final, t.hotels))
