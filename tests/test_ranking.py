"""Ranking inside groups without sorting a whole group in one task.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from banqueteer.operators.events import rank_in_groups


def _skewed(spark):
    # Group (1, 7) holds about half of all rows; the rest spread over small groups.
    hot = spark.range(6000).select(F.lit(1).alias("batch"), F.lit(7).alias("hotel"),
                                   F.format_string("E%05d", (F.col("id") * 7919) % 6000).alias("code"))
    rest = spark.range(6000).select((F.col("id") % 5).alias("batch"), (F.col("id") % 40).alias("hotel"),
                                    F.format_string("C%05d", "id").alias("code"))
    return hot.unionByName(rest)


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_rank_equals_row_number(spark, coalesce):
    # With coalescing off, the range shuffle keeps all its partitions, so the
    # hot group is split and ranks must carry over between partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        df = _skewed(spark)
        want = df.withColumn("_rank", F.row_number().over(
            Window.partitionBy("batch", "hotel").orderBy("code")))
        got = rank_in_groups(df, ["batch", "hotel"], "code")
        assert got.count() == df.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    finally:
        spark.conf.set(key, before)


def test_hot_group_spreads_over_partitions(spark):
    df = _skewed(spark)
    placed = (df.repartitionByRange(8, "batch", "hotel", "code")
              .select(F.spark_partition_id().alias("p"), "batch", "hotel"))
    spans = placed.filter((F.col("batch") == 1) & (F.col("hotel") == 7)).select("p").distinct().count()
    assert spans > 1
