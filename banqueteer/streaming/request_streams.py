"""Booking requests as a stream: continuous quoting and hourly intake counts.

Quoting: each micro-batch quotes its requests against the calendar, halls and
policies, which are fixed for the run and materialised once at the start. The
quotes go to an append-only log partitioned by epoch; the current quotes
table is the log reduced to the latest-ingested quote per request_id, which is
an upsert by request_id that never rewrites old rows.

Intake counts: rows that land more than the lateness limit after they were
received are dropped. Spark's keyed state remembers each request, so copies
count once however far apart they arrive. A micro-batch looks up its own requests
only and logs what the new ones add to each hour; no hour is held open between
micro-batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.config import INTAKE_LATENESS_HOURS
from banqueteer.operators import calendar, quotes
from banqueteer.schemas import BOOKING_REQUESTS
from banqueteer.sources.sinks import write_table
from banqueteer.sources.tables import stream_table
from banqueteer.streaming.state import VersionedState

#: Keyed state on disk, of which a checkpoint stores the changes.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_quote_stream(spark: SparkSession, source_dir: str, file_glob: str, hotels: DataFrame,
                     halls: DataFrame, events: DataFrame, windows: DataFrame,
                     policies: DataFrame, state_root: str,
                     max_files_per_trigger: int | None = None) -> VersionedState:
    """Quote every request file available now; resume from ``state_root`` after a stop."""
    from banqueteer.plans.booking import QuoteInputs

    state = VersionedState(spark, state_root)
    fixed = os.path.join(state_root, "_fixed")
    cal_path, paired_path = os.path.join(fixed, "calendar"), os.path.join(fixed, "paired")
    # The fixed inputs are rebuilt from the same tables on every (re)start.
    write_table(calendar.refresh_calendar(events, hotels), cal_path, mode="overwrite")
    days = calendar.expand_event_days(calendar.events_of_known_hotels(events, hotels))
    write_table(calendar.paired_adjustments(days), paired_path, mode="overwrite")

    class Fixed(QuoteInputs):
        def calendar(self) -> DataFrame:
            return spark.read.parquet(cal_path)

        def paired(self) -> DataFrame:
            return spark.read.parquet(paired_path)

    def apply(batch: DataFrame, epoch: int) -> None:
        if state.is_committed(epoch):
            return
        q = Fixed(batch, hotels, halls, events, windows, policies)
        stamps = quotes.latest_requests(batch).select("request_id", "ingested_at")
        out = q.quotes().join(stamps, "request_id").withColumn("epoch", F.lit(epoch))
        write_table(out, state.path("quotes_log", epoch), mode="overwrite")
        state.commit(epoch, [])

    query = (
        stream_table(spark, source_dir, file_glob, BOOKING_REQUESTS, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", os.path.join(state_root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state


def current_quotes(spark: SparkSession, state: VersionedState) -> DataFrame:
    """The quote log reduced to one row per request_id: latest ingested_at, then latest epoch."""
    log = _log(spark, state, "quotes_log")
    cols = ("hotel_id", "hall_id", "demand_tier", "window_code", "hold_expires_at", "total_quote",
            "status")
    best = log.groupBy("request_id").agg(F.max(F.struct("ingested_at", "epoch", *cols)).alias("_q"))
    return best.select("request_id", *[F.col(f"_q.{c}").alias(c) for c in cols])


def first_copies(requests: DataFrame, hotels: DataFrame, hours: int = INTAKE_LATENESS_HOURS) -> DataFrame:
    """Per request that landed in time for a known hotel: the copy that landed first, and whether all came at once.

    Copies that landed together are told apart by the time of receipt, then the
    hotel code, then the guests, with unknown numbers last. In a stream,
    ``current_timestamp`` is the time of the micro-batch, also when it is repeated,
    so ``is_new`` marks the requests that no earlier micro-batch has seen.
    """
    codes = hotels.select(F.col("code").alias("hotel_code"))
    counted = quotes.intake_filter(requests, hours).join(codes, "hotel_code", "left_semi").withColumn("batch", F.current_timestamp())
    first = F.min(F.struct("ingested_at", "received_at", "hotel_code", F.col("pax").isNull().alias("no_pax"), "pax"))
    return (
        counted.groupBy("request_id")
        .agg(first.alias("first"), (F.min("batch") == F.max("batch")).alias("is_new"))
        .select("request_id", "first.hotel_code", "first.received_at", "first.pax", "is_new")
    )


def hourly_counts(copies: DataFrame, hotels: DataFrame) -> DataFrame:
    """Requests and guests per hotel and hour of receipt."""
    codes = hotels.select(F.col("id").alias("hotel_id"), F.col("code").alias("hotel_code"))
    return copies.join(codes, "hotel_code").groupBy(
        "hotel_id", F.date_trunc("hour", "received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("pax"), F.lit(0)).cast("bigint").alias("pax"))


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that starts inside the block; a running query keeps its own copy."""
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_intake_stream(spark: SparkSession, source_dir: str, file_glob: str, hotels: DataFrame,
                      state_root: str, max_files_per_trigger: int | None = None) -> VersionedState:
    """Count every request file available now; resume from ``state_root`` after a stop.

    Files are expected to land in order of ``ingested_at``.
    """
    state = VersionedState(spark, state_root)

    def apply(batch: DataFrame, epoch: int) -> None:
        # A repeated epoch runs again in full, as keyed state moves on with it, and writes the same rows.
        hourly_counts(batch.where("is_new"), hotels).write.mode("overwrite").parquet(state.path("counts_log", epoch))
        state.commit(epoch, [])

    copies = first_copies(stream_table(spark, source_dir, file_glob, BOOKING_REQUESTS, max_files_per_trigger), hotels)
    with _settings(spark, _STATE_STORE):
        query = (
            copies.writeStream.foreachBatch(apply)
            .outputMode("update")
            .option("checkpointLocation", os.path.join(state_root, "_checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    return state


def current_counts(spark: SparkSession, state: VersionedState) -> DataFrame:
    """Each (hotel, hour) as the sum of what the micro-batches added to it."""
    return _log(spark, state, "counts_log").groupBy("hotel_id", "hour").agg(
        F.sum("requests").alias("requests"), F.sum("pax").alias("pax"))


def _log(spark: SparkSession, state: VersionedState, table: str) -> DataFrame:
    epochs = [e for e, _ in state.committed()]
    if not epochs:
        raise RuntimeError(f"no committed micro-batch has written {table} under {state.root}")
    return spark.read.parquet(*[state.path(table, e) for e in epochs])
