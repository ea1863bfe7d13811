"""Versioned, replay-safe table state for ``foreachBatch`` sinks.

Each micro-batch writes its output under a folder named for its epoch and then
records the epoch in a commit table. A replayed epoch finds its commit and
does nothing, and readers take only committed versions, so a crash between the
two writes leaves only an ignored, uncommitted folder behind.

Bucketed tables go further: rows are split into hash buckets of a key column,
an epoch rewrites only the buckets it touched, and each commit records, per
bucket, the epoch that holds its current rows. Untouched buckets keep pointing
at older epochs, or at the initial table, so a micro-batch writes in proportion
to what it changed rather than to the whole table.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_ROW = T.StructType([
    T.StructField("batches", T.ArrayType(T.LongType())),
    T.StructField("buckets", T.MapType(T.IntegerType(), T.LongType())),
    T.StructField("max_id", T.LongType()),
])
# As read back: the epoch comes from the partition folder name.
_COMMIT_READ = T.StructType(_COMMIT_ROW.fields + [T.StructField("epoch", T.LongType())])


def bucket_of(column: str, buckets: int) -> Column:
    """The hash bucket of a key column; NULL keys share one bucket."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


class VersionedState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, table: str, epoch: int) -> str:
        return os.path.join(self.root, table, f"epoch={epoch}")

    def log(self, table: str, schema: T.StructType | str) -> DataFrame | None:
        """All epochs of a table, committed or not, with ``epoch`` as a column; None before the first write."""
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.root, table))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _commits(self) -> DataFrame | None:
        return self.log("_commits", _COMMIT_READ)

    def committed(self) -> list[tuple[int, list[int]]]:
        """Committed epochs with the import batches each applied; one small row per epoch."""
        return [(e, b) for e, b, _, _ in self._rows()]

    def _rows(self) -> list[tuple[int, list[int], dict[int, int], int | None]]:
        commits = self._commits()
        if commits is None:
            return []
        return [(r.epoch, list(r.batches or []), dict(r.buckets or {}), r.max_id)
                for r in commits.orderBy("epoch").collect()]

    def last_epoch(self) -> int | None:
        commits = self._commits()
        return None if commits is None else commits.select(F.max("epoch")).first()[0]

    def commit(self, epoch: int, batches: list[int], buckets: dict[int, int] | None = None,
               max_id: int | None = None) -> None:
        row = self.spark.createDataFrame([(batches, buckets, max_id)], _COMMIT_ROW)
        row.write.mode("overwrite").parquet(os.path.join(self.root, "_commits", f"epoch={epoch}"))

    def applied_batches(self) -> DataFrame:
        """The import batches applied so far, one ``batch_id`` each."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], "batch_id long")
        return commits.select(F.explode("batches").alias("batch_id"))

    def is_committed(self, epoch: int) -> bool:
        commits = self._commits()
        return commits is not None and not commits.filter(F.col("epoch") == epoch).isEmpty()

    def manifest(self) -> tuple[dict[int, int], int | None]:
        """The bucket-to-epoch map and largest id of the latest commit."""
        last = self.last_epoch()
        if last is None:
            return {}, None
        row = self._commits().filter(F.col("epoch") == last).first()
        return dict(row.buckets or {}), row.max_id


def read_bucketed(spark: SparkSession, state: VersionedState, table: str, schema: T.StructType,
                  initial: DataFrame, manifest: dict[int, int], key: str, buckets: int) -> DataFrame:
    """The current rows of a bucketed table: each bucket from the epoch that last wrote it."""
    written = sorted(manifest)
    parts = [initial.filter(~bucket_of(key, buckets).isin(written)) if written else initial]
    by_epoch: dict[int, list[int]] = {}
    for b, e in manifest.items():
        by_epoch.setdefault(e, []).append(b)
    stored = T.StructType(schema.fields + [T.StructField("bucket", T.IntegerType())])
    for epoch, bs in sorted(by_epoch.items()):
        part = spark.read.schema(stored).parquet(state.path(table, epoch))
        parts.append(part.filter(F.col("bucket").isin(bs)).drop("bucket"))
    out = parts[0].select(*schema.fieldNames())
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_bucketed(df: DataFrame, state: VersionedState, table: str, epoch: int, key: str,
                   buckets: int) -> None:
    """Write rows of the touched buckets under the epoch, one folder per bucket.

    The rebalance hint lets adaptive execution pack small buckets into one
    task each and split a hot bucket over several, instead of every input task
    writing a small file into every bucket it holds.
    """
    (df.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", "bucket").write
     .mode("overwrite").partitionBy("bucket").parquet(state.path(table, epoch)))


def batch_ids(df: DataFrame) -> list[int]:
    """The distinct import batch ids of one micro-batch (one small row per batch)."""
    return [r.batch_id for r in df.select("batch_id").distinct().collect()]
