"""CSV loaders for demand-event imports and the four menu tables.

Every field is read as text first, so nothing is silently turned into NULL by
a typed read; typing happens afterwards with explicit parsers. An unquoted
empty field loads as NULL and a quoted empty field ``""`` as the empty string.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from banqueteer.functions import parse_bool
from banqueteer.schemas import DEFAULTS, MENU_SCHEMAS, STAGING_FIELDS
from banqueteer.sources.sinks import cut_lineage, write_table

# A null marker that never occurs in text, so only truly empty fields are NULL.
_NO_NULL_MARKER = "\u0000"


def _quotes(line: str) -> Column:
    """The line without doubled quotes, which stand for a quote inside a field."""
    return F.replace(F.col(line), F.lit('""'), F.lit(""))


def _breaks_field(line: str) -> Column:
    """True when a quoted field of the line is still open at its end."""
    closed = F.regexp_replace(_quotes(line), '(^|,)"[^"]*"', "$1")
    return closed.rlike('(^|,)"')


def _numbered_lines(spark: SparkSession, paths: Sequence[str] | str) -> tuple[DataFrame, int, bool]:
    """Every line with its file, line number and the file's header line.

    Also returns the most fields a header can have, and whether any file breaks
    a line inside a field. Long files are read in several tasks: a first pass
    counts the lines of each part, and the counts give the line numbers.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("nth"), F.col("value").alias("line"))
    parts = cut_lineage(lines.groupBy("source_file", "part").agg(
        F.min("nth").alias("first"), F.count("*").alias("n"),
        F.regexp_replace(F.min_by("line", "nth"), "^\ufeff", "").alias("header"),
        F.max(_breaks_field("line")).alias("broken")))
    file = Window.partitionBy("source_file")
    before = F.sum("n").over(file.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    places = parts.select(
        "source_file", "part", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.min_by("header", "part").over(file).alias("header"), F.max("broken").over(file).alias("broken"))
    seen = parts.filter("part = 0").agg(F.max(F.size(F.split("header", ","))).alias("width")).first()
    numbered = lines.join(places, ["source_file", "part"]).select(
        "source_file", (F.col("nth") + F.col("shift")).alias("line_no"), "line", "header", "broken")
    return numbered, seen.width or 1, not parts.filter("broken").isEmpty()


def _joined_records(lines: DataFrame) -> DataFrame:
    """Records of files that break lines inside quoted fields, each numbered by its first line.

    A line starts a record when the quotes before it are balanced. Quotes in the
    middle of an unquoted field don't count. Such a file's lines are put in order
    by one task.
    """
    marks = F.regexp_replace(_quotes("line"), '(?<=[^,])"(?=[^,])', "")
    order = Window.partitionBy("source_file").orderBy("line_no")
    turns = F.sum(F.length(marks) - F.length(F.replace(marks, F.lit('"'), F.lit(""))))
    open_before = F.coalesce(turns.over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 1
    starts = lines.withColumn("start", F.when(~open_before, F.col("line_no")))
    held = starts.withColumn("record", F.last("start", ignorenulls=True).over(order))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    return held.groupBy("source_file", "record", "header").agg(text.alias("line")).select(
        "source_file", F.col("record").alias("line_no"), "line", "header")


def load_demand_csv(spark: SparkSession, paths: Sequence[str] | str, batch_id: int,
                    loaded_at: dt.datetime) -> DataFrame:
    """Per-hotel demand CSVs in the staging shape, columns matched by header name.

    Each record is parsed against its own file's header (line 1), so files with
    different header layouts load in one pass. Names may be quoted and in any
    case; of a repeated name the first column counts. Columns a file lacks are
    NULL, and blank lines are passed over. A quoted field may hold line breaks;
    its record has the number of its first line.
    """
    numbered, width, broken = _numbered_lines(spark, paths)
    records = numbered.drop("broken")
    if broken:
        records = numbered.filter(~F.col("broken")).drop("broken").unionByName(_joined_records(numbered.filter("broken")))
    body = records.filter((F.col("line_no") > 1) & (F.length(F.trim("line")) > 0))
    wide = ", ".join(f"c{i} string" for i in range(width))

    def fields(text: str) -> Column:
        return F.from_csv(text, wide, {"nullValue": _NO_NULL_MARKER, "escape": '"'})

    def listed(parsed: str) -> Column:
        return F.array(*[F.col(f"{parsed}.c{i}") for i in range(width)])

    parsed = body.withColumns({"f": fields("line"), "h": fields("header")}).select(
        "source_file", "line_no", listed("f").alias("values"),
        F.transform(listed("h"), lambda h: F.lower(F.trim(h))).alias("names"))
    return parsed.select(
        "source_file",
        F.col("line_no").cast("int").alias("line_no"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        *[F.get("values", F.array_position("names", F.lit(name)).cast("int") - 1).alias(name) for name in STAGING_FIELDS],
    )


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return parse_bool(c)
    if isinstance(dtype, T.StringType):
        return c
    return F.trim(c).try_cast(dtype)


def apply_defaults(df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Add the columns the input omits, with their defaults (or NULL), in schema order.

    Only absent columns are filled; an explicit NULL in a present column stays NULL.
    """
    defaults = DEFAULTS.get(table, {})
    missing = {f.name: F.lit(defaults.get(f.name)).cast(f.dataType)
               for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing).select(*[f.name for f in schema.fields])


def load_menu_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One menu table from a CSV with a header; columns are taken by position."""
    schema = MENU_SCHEMAS[table]
    raw = spark.read.options(header=True, multiLine=True, escape='"',
                             nullValue=_NO_NULL_MARKER).csv(path)
    present = schema.fields[: len(raw.columns)]
    typed = raw.select(*[_typed(F.col(f"`{src}`"), f.dataType).alias(f.name)
                         for src, f in zip(raw.columns, present)])
    return apply_defaults(typed, table, schema)


def write_staging(df: DataFrame, path: str, reset: bool) -> str:
    """Replace the staging table with a new import (reset) or append the import to it.

    Raises ValueError if ``df`` reads the table that it would replace.
    """
    return write_table(df, path, "overwrite" if reset else "append")


def load_menu_tables(spark: SparkSession, csv_paths: dict[str, str], out_dir: str) -> DataFrame:
    """Load the four menu CSVs, report violations, and write each table that loads cleanly.

    Dishes come first, since items refer to them. The report has four rows, so
    deciding which tables to write reads only those rows on the driver.
    """
    from banqueteer.operators.menus import load_report

    order = ("dishes_master", "menu_catalog", "package_constructs", "menu_items")
    tables = {name: load_menu_csv(spark, csv_paths[name], name) for name in order}
    report = load_report(tables)
    loaded = {r.table_name for r in report.filter("loaded").select("table_name").collect()}
    for name in order:
        if name in loaded:
            write_table(tables[name], f"{out_dir}/{name}")
    return report

