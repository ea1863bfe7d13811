"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from banqueteer import schemas

# Tables read with a fixed schema, so a drifted file fails loudly instead of
# silently changing column types.
FIXED_SCHEMAS = {
    "demand_staging": schemas.DEMAND_STAGING,
    "booking_requests": schemas.BOOKING_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in FIXED_SCHEMAS:
        reader = reader.schema(FIXED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, source_dir: str, file_glob: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The tables of a folder whose names match ``file_glob``, as a stream; each is a file or a folder of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make a plain name a pattern as well: Spark streams a path without one only if it is a folder.
    return reader.parquet(os.path.join(source_dir, f"{{{file_glob}}}"))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, d).hotels``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
