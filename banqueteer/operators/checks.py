"""Table constraints as data-quality jobs.

Parquet enforces no key, check or not-null constraint, so each constraint is a
job that returns what violates it. Each is one scan with a grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, required: Iterable[str]) -> DataFrame:
    """Per required column holding NULLs: the count of such rows. One pass over the table."""
    cols = list(required)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                      for c in cols])
    return (
        counts.select(F.explode(pairs).alias("p"))
        .select(F.lit(table).alias("table_name"), "p.column_name", "p.null_rows")
        .filter(F.col("null_rows") > 0)
    )


def rows_with_nulls(df: DataFrame, required: Iterable[str]) -> DataFrame:
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def duplicate_keys(df: DataFrame, table: str, key: Iterable[str]) -> DataFrame:
    """Key values without a NULL part that more than one row holds."""
    cols = list(key)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        df.filter(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(cols)).alias("key_name"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
            "row_count",
        )
    )


def orphan_references(child: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_column: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, and how many child rows hold each."""
    parents = parent.select(F.col(parent_column).alias(column))
    return (
        child.filter(F.col(column).isNotNull())
        .join(parents, column, "left_anti")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("missing_value"),
            "row_count",
        )
    )


def domain_violations(df: DataFrame, table: str, domains: Mapping[str, Iterable[str]]) -> DataFrame:
    """Distinct values outside each column's allowed set (NULL passes), with row counts.

    All columns of one table are checked in a single scan: each row emits one
    (column, value) pair per failing column, then one aggregate counts them.
    """
    bad = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        for c, allowed in domains.items()
    ]))
    return (
        df.select(F.explode(bad).alias("b"))
        .groupBy("b.column_name", "b.value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "column_name", "value", "row_count")
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
