"""Interval operators over closed date ranges: overlap pairs and overlap clusters.

Both avoid a per-hotel nested loop and any window spanning all of one hotel's
events, since a single hotel may hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of the date bins of the overlap join, in days.
BIN_DAYS = 32
# Ranges of one key and bin that one piece of the join compares with the others.
PIECE_ROWS = 2_000


def _bins(df: DataFrame, start: str, end: str) -> DataFrame:
    first = F.floor(F.unix_date(F.col(start)) / BIN_DAYS)
    last = F.floor(F.unix_date(F.col(end)) / BIN_DAYS)
    return df.withColumn("_bin", F.explode(F.sequence(first, last)))


def overlap_pairs(events: DataFrame, key: str = "hotel_id", id_col: str = "id",
                  start: str = "start_date", end: str = "end_date",
                  piece_rows: int = PIECE_ROWS, max_span_days: int | None = None) -> DataFrame:
    """Pairs (a, b) of one key with a.id < b.id whose closed ranges share a day.

    Each range is exploded into 32-day bins and the two sides join on
    (key, bin), so only ranges near each other in time are compared. A pair is
    kept only in the bin of its later start, which lies in both ranges, so no
    pair appears twice and no ``distinct`` is needed. Reversed ranges are skipped.

    The comparisons in a bin grow with the square of its ranges. A bin of more
    than ``piece_rows`` ranges is therefore shared out: each piece compares some
    of them with all of them. ``max_span_days`` makes the job fail when a range
    spans more days, since a mistyped year would fill thousands of bins.
    """
    valid = events.filter(F.col(start) <= F.col(end)).select(key, id_col, start, end, "event_name")
    if max_span_days is not None:
        message = F.format_string(f"event %s spans more than {max_span_days} days", F.col(id_col).cast("string"))
        too_long = F.datediff(end, start) + 1 > max_span_days
        valid = valid.filter(F.when(too_long, F.raise_error(message)).isNull())
    binned = _bins(valid, start, end)
    crowded = binned.groupBy(key, "_bin").agg(F.ceil(F.count("*") / piece_rows).alias("_pieces")).filter("_pieces > 1")
    pieces = F.coalesce("_pieces", F.lit(1))
    dealt = binned.join(crowded, [key, "_bin"], "left")
    a = dealt.select(key, "_bin", F.pmod(F.xxhash64(id_col), pieces).alias("_piece"), F.col(id_col).alias("a_id"),
                     F.col(start).alias("a_start"), F.col(end).alias("a_end"), F.col("event_name").alias("a_name"))
    b = dealt.select(key, "_bin", F.explode(F.sequence(F.lit(0).cast("bigint"), pieces - 1)).alias("_piece"),
                     F.col(id_col).alias("b_id"), F.col(start).alias("b_start"), F.col(end).alias("b_end"),
                     F.col("event_name").alias("b_name"))
    later_start_bin = F.floor(F.unix_date(F.greatest("a_start", "b_start")) / BIN_DAYS)
    return a.join(b, [key, "_bin", "_piece"]).filter(
        (F.col("a_id") < F.col("b_id"))
        & (F.col("a_start") <= F.col("b_end"))
        & (F.col("b_start") <= F.col("a_end"))
        & (F.col("_bin") == later_start_bin)
    ).drop("_bin", "_piece")


def overlap_clusters(events: DataFrame, key: str = "hotel_id", id_col: str = "id",
                     start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Connected groups of ranges linked by chains of overlaps, per key.

    Ranges overlap when they share a day; touching ranges do not. Each range
    s..e is mapped to the points 2s..2e, where even points are days and odd
    points join two consecutive days of one range. Ranges are then linked
    exactly when their point sets meet, and a cluster is a maximal run of
    consecutive covered points. The run search works on the distinct covered
    points of a key, which are bounded by its date span, not by its row count.
    """
    valid = events.filter(F.col(start) <= F.col(end)).select(key, id_col, start, end)
    p0 = F.unix_date(F.col(start)) * 2
    p1 = F.unix_date(F.col(end)) * 2
    points = valid.select(key, F.explode(F.sequence(p0, p1)).alias("_p")).distinct()
    w = Window.partitionBy(key).orderBy("_p")
    runs = points.withColumn("_run", F.col("_p") - F.row_number().over(w))
    run_of = runs.select(key, "_p", "_run")
    tagged = valid.withColumn("_p", p0).join(run_of, [key, "_p"]).drop("_p")
    stats = tagged.groupBy(key, "_run").agg(
        F.min(id_col).alias("cluster_id"),
        F.count(F.lit(1)).alias("cluster_size"),
        F.min(start).alias("cluster_start"),
        F.max(end).alias("cluster_end"),
    )
    return tagged.join(stats, [key, "_run"]).select(
        id_col, key, "cluster_id", "cluster_size", "cluster_start", "cluster_end"
    )
