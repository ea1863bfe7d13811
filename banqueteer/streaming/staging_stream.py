"""Apply demand-staging imports as they land, as a file stream.

An import batch may land in several files. The stream therefore first takes in
every file that is there, and then applies the batches that have landed, whole
and in order of ``loaded_at``, with the same declarative upsert as the batch
job. Rows that land for a batch applied in an earlier run can't change it any
more; they go to the ``quarantine_late`` table.

State is bucketed by hotel. The events and calendar rows of a hotel live in
one of a fixed number of hash buckets; a micro-batch reads and rewrites only
the buckets of the hotels that its imports touched, and rebuilds those buckets'
calendar days from their events alone (a hotel's calendar depends only on its
own events). The commit records which epoch holds each bucket and the largest
event id so far, so new ids stay global without scanning untouched buckets.

Exactly-once: a replayed micro-batch lands its rows again under the same epoch.
A run applies what landed after the last commit, writes under the newest of
those epochs and then commits, so a run that stopped half-way is done again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banqueteer.operators import calendar, events, staging
from banqueteer.schemas import DEMAND_CALENDAR, DEMAND_EVENTS, DEMAND_STAGING
from banqueteer.sources.sinks import cut_lineage, write_table
from banqueteer.sources.tables import stream_table
from banqueteer.streaming.state import (
    VersionedState,
    batch_ids,
    bucket_of,
    read_bucketed,
    write_bucketed,
)

BUCKETS = 64
KEY = "hotel_id"


def current_events(spark: SparkSession, state: VersionedState, initial_events: DataFrame,
                   manifest: dict[int, int] | None = None, buckets: int = BUCKETS) -> DataFrame:
    manifest = state.manifest()[0] if manifest is None else manifest
    return read_bucketed(spark, state, "events", DEMAND_EVENTS, initial_events, manifest, KEY, buckets)


def current_calendar(spark: SparkSession, state: VersionedState, initial_events: DataFrame,
                     hotels: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The calendar kept by the stream: rebuilt buckets, and the initial events' days elsewhere."""
    initial = calendar.refresh_calendar(initial_events, hotels)
    return read_bucketed(spark, state, "calendar", DEMAND_CALENDAR, initial, state.manifest()[0],
                         KEY, buckets)


def _apply_landed(spark: SparkSession, state: VersionedState, initial_events: DataFrame,
                  hotels: DataFrame, buckets: int) -> None:
    """Apply the import batches whose rows landed since the last commit."""
    landed = state.log("landed", T.StructType(DEMAND_STAGING.fields + [T.StructField("epoch", T.LongType())]))
    if landed is None:
        return
    last = state.last_epoch()
    pending = landed if last is None else landed.filter(F.col("epoch") > last)
    epoch = pending.select(F.max("epoch")).first()[0]
    if epoch is None:
        return
    pending, done = pending.drop("epoch"), state.applied_batches()
    write_table(pending.join(done, "batch_id", "left_semi"), state.path("quarantine_late", epoch), mode="overwrite")
    rows = pending.join(done, "batch_id", "left_anti").select(*DEMAND_STAGING.fieldNames())
    fresh_ids = batch_ids(rows)
    manifest, max_id = state.manifest()
    if not fresh_ids:
        state.commit(epoch, [], manifest, max_id)
        return
    if max_id is None:
        max_id = initial_events.agg(F.max("id")).first()[0] or 0

    # Read for the touched buckets, the import and the status table: materialise once.
    classified = cut_lineage(events.classified_events(rows, hotels))
    status = cut_lineage(events.batch_status(rows, classified))
    applied = classified.join(status.filter("applied").select("batch_id"), "batch_id")
    touched = sorted(r.b for r in applied.select(bucket_of(KEY, buckets).alias("b")).distinct().collect())

    if touched:
        in_touched = bucket_of(KEY, buckets).isin(touched)
        current = current_events(spark, state, initial_events, manifest, buckets)
        plan = events.plan_import(rows, current.filter(in_touched), hotels, max_id=max_id,
                                  classified=classified, status=status)
        write_bucketed(plan.events, state, "events", epoch, KEY, buckets)
        written = spark.read.parquet(state.path("events", epoch)).drop("bucket")
        rebuilt = calendar.refresh_calendar(written, hotels)
        write_bucketed(rebuilt, state, "calendar", epoch, KEY, buckets)
        top = written.agg(F.max("id")).first()[0]
        max_id = max(max_id, top or 0)
        manifest = {**manifest, **{b: epoch for b in touched}}

    write_table(staging.parse_rejects(rows), state.path("quarantine_rejects", epoch), mode="overwrite")
    unresolved = events.unresolved_hotels(events.clean_staging(rows), hotels)
    write_table(unresolved, state.path("quarantine_unresolved", epoch), mode="overwrite")
    write_table(status.select("batch_id", "applied", "reason"), state.path("batch_status", epoch),
                mode="overwrite")
    state.commit(epoch, fresh_ids, manifest, max_id)


def run_staging_stream(spark: SparkSession, source_dir: str, file_glob: str,
                       initial_events: DataFrame, hotels: DataFrame, state_root: str,
                       max_files_per_trigger: int | None = None,
                       buckets: int = BUCKETS) -> VersionedState:
    """Consume every staging file available now; resume from ``state_root`` after a stop."""
    state = VersionedState(spark, state_root)
    rows = stream_table(spark, source_dir, file_glob, DEMAND_STAGING, max_files_per_trigger)
    query = (
        rows.writeStream.foreachBatch(
            lambda df, epoch: write_table(df, state.path("landed", epoch), mode="overwrite") and None)
        .option("checkpointLocation", os.path.join(state_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    _apply_landed(spark, state, initial_events, hotels, buckets)
    return state


def final_events(spark: SparkSession, state: VersionedState, initial_events: DataFrame,
                 buckets: int = BUCKETS) -> DataFrame:
    return current_events(spark, state, initial_events, buckets=buckets)
