"""Writers that never overwrite a table while it is being read.

Spark deletes the target of an overwrite before the job that reads it runs, so
an upserted table always goes to a new location. Shared working space comes
from the session's ``spark.checkpoint.dir``, which on a cluster names a folder
that every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor reaches. Only a
    local-mode session, where driver and executors share one machine, gets a
    fresh local folder when the setting is absent.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; it must name a folder shared by the cluster"
        )
    path = tempfile.mkdtemp(prefix="banqueteer-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_location(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the shared working space."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and host, as Spark names the files it reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(target).toUri().toString()


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> str:
    """Write ``df`` as Parquet at ``path``; raises ValueError if that would overwrite a table ``df`` reads."""
    if mode == "overwrite":
        target = _qualified(df.sparkSession, path).replace("file:///", "file:/").rstrip("/") + "/"
        if any(f"{source}/".replace("file:///", "file:/").startswith(target) for source in df.inputFiles()):
            raise ValueError(f"refusing to write {path}: the result reads from it")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_outputs(spark: SparkSession, label: str, tables: dict[str, DataFrame],
                  out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write a job's tables under ``out_dir`` and return them as read back from there.

    Each table gets a folder of its own name, which must not exist yet. Without
    ``out_dir`` a fresh folder in the shared working space is taken.
    """
    root = out_dir or new_location(spark, label)
    return {name: spark.read.schema(df.schema).parquet(write_table(df, os.path.join(root, name)))
            for name, df in tables.items()}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it as a table read from there.

    Later steps then reuse the rows instead of computing them again, and a lost
    executor costs a re-read. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = new_location(spark, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a plan that later steps read several times.

    Rows are kept as Parquet: compressed, and later steps read the columns they need
    only, where a checkpoint holds whole rows as they lie in memory.
    """
    return stored(df, "step")
