"""A stored demand calendar of which an import rewrites only the hotel-months it touched.

The calendar lies in Parquet folders by month and group of hotels. Spark swaps
whole folders through its dynamic partition overwrite; all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.schemas import CALENDAR_COLUMNS
from banqueteer.sources.sinks import write_outputs

#: Folders a month is split into, so that a few busy hotels don't rewrite all others' days.
GROUPS = 16
_FOLDER = ["month", "hotel_group"]


def _group(hotel_id: str = "hotel_id") -> Column:
    return F.pmod(F.hash(hotel_id), F.lit(GROUPS)).alias("hotel_group")


def _in_folders(days: DataFrame) -> DataFrame:
    return days.select(*CALENDAR_COLUMNS, F.trunc("event_date", "month").alias("month"), _group())


def create_calendar(calendar: DataFrame, path: str) -> str:
    """Store a whole calendar at ``path``, which must not exist yet."""
    _in_folders(calendar).repartition(*_FOLDER).write.partitionBy(*_FOLDER).parquet(path)
    return path


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    """The stored days with their ``month``; a filter on ``month`` reads its folders alone."""
    return spark.read.parquet(path).filter(F.col("event_date").isNotNull()).select(*CALENDAR_COLUMNS, "month")


def replace_months(spark: SparkSession, path: str, months: DataFrame, fresh: DataFrame) -> None:
    """Replace the days of some hotel-months of the calendar at ``path``.

    ``months`` (hotel_id, month) names them and ``fresh`` holds their new days;
    a hotel-month without new days loses its old ones. The new content of each
    folder is first written elsewhere, so an interrupted swap can be repeated.
    Running it twice gives the same calendar.
    """
    wanted = months.select("hotel_id", "month").distinct()
    folders = wanted.select("month", _group()).distinct()
    stored = spark.read.parquet(path).filter(F.col("event_date").isNotNull())
    others = stored.join(folders, _FOLDER, "left_semi").join(wanted, ["hotel_id", "month"], "left_anti")
    days = others.select(*CALENDAR_COLUMNS, *_FOLDER).unionByName(_in_folders(fresh))
    # Spark leaves a folder alone when no row goes there, so an emptied one gets a row without a date.
    emptied = folders.join(days.select(*_FOLDER).distinct(), _FOLDER, "left_anti")
    new = write_outputs(spark, "calendar-months", {"days": days.unionByName(emptied, allowMissingColumns=True)})["days"]
    new.repartition(*_FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_FOLDER).parquet(path)
