"""Streaming jobs over a folder of tables: each consumes the table's files as a stream.

State (stream checkpoints, versioned tables, logs) lives in a fresh folder
under the session's shared working space, so a run never collides with an
earlier one. Each job returns the table the stream leaves behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from banqueteer.sources.sinks import new_location
from banqueteer.sources.tables import Tables
from banqueteer.streaming import request_streams, staging_stream


def demand_staging_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events table after streaming every staging import into it."""
    t = Tables(spark, data_dir)
    state = staging_stream.run_staging_stream(
        spark, data_dir, "demand_staging.parquet", t.demand_events, t.hotels,
        new_location(spark, "staging-stream"))
    return staging_stream.final_events(spark, state, t.demand_events)


def request_stream_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes after streaming every booking request; a re-sent request replaces its quote."""
    t = Tables(spark, data_dir)
    state = request_streams.run_quote_stream(
        spark, data_dir, "booking_requests.parquet", t.hotels, t.halls, t.demand_events,
        t.sla_windows, t.sla_policies, new_location(spark, "quote-stream"))
    return request_streams.current_quotes(spark, state)


def request_stream_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly request intake per hotel after streaming every booking request."""
    t = Tables(spark, data_dir)
    state = request_streams.run_intake_stream(
        spark, data_dir, "booking_requests.parquet", t.hotels, new_location(spark, "intake-stream"))
    return request_streams.current_counts(spark, state)
