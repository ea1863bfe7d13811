"""Suggest hotels for import rows whose hotel can't be resolved, by spelling and by the rest of their file."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from banqueteer.operators.events import ROW_KEY

_FILE = ("batch_id", "source_file")


def trigrams(text: Column) -> Column:
    """The distinct sequences of three characters of a text, A to Z in lower case; a shorter text is one itself."""
    low = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(low) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(low, i, F.lit(3))))


def _share(a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def similar_texts(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """Pairs of texts that share at least ``least`` of their trigrams.

    Both sides have ``kind``, within which texts are compared, and ``text``.
    Sequences are put in order from rare to common. Two texts that are alike
    enough share one of their first few, so only those are joined on, and the
    common ones, which nearly every name holds, never meet.
    """
    def grams(rows: DataFrame) -> DataFrame:
        return rows.select("kind", "text").distinct().withColumn("grams", trigrams(F.col("text")))

    a, b = grams(left), grams(right)
    common = b.select("kind", F.explode("grams").alias("gram")).groupBy("kind", "gram").agg(F.count("*").alias("uses"))

    def first_grams(rows: DataFrame, side: str) -> DataFrame:
        each = rows.select("*", F.explode("grams").alias("gram")).join(common, ["kind", "gram"], "left")
        order = F.array_sort(F.collect_list(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "gram")))
        needed = F.size(order) - F.ceil(F.size(order) * least - 1e-9).cast("int") + 1
        found = each.groupBy("kind", "text").agg(F.first("grams").alias(f"{side}_grams"), F.slice(order, 1, needed).alias("first"))
        return found.select("kind", F.col("text").alias(side), f"{side}_grams", F.explode("first.gram").alias("gram"))

    pairs = first_grams(a, "left").join(first_grams(b, "right"), ["kind", "gram"])
    return pairs.filter(_share(F.col("left_grams"), F.col("right_grams")) >= least).select("kind", "left", "right").distinct()


def suggest_hotels(unresolved: DataFrame, classified: DataFrame, hotels: DataFrame, least: float = 0.5) -> DataFrame:
    """Likely hotels of each unresolved row, best first.

    A hotel is suggested if other rows of the same file resolve to it, or if its
    code (for an unknown code) or name (for an unknown name) is spelled alike.
    ``file_rows`` counts those rows and ``similarity`` is the share of common
    trigrams; ``rank`` follows both, then the hotel's id.
    """
    by_code, by_name = F.col("reason") == "unknown_code", F.col("reason") == "unknown_name"
    rows = unresolved.select(*ROW_KEY, "reason", F.when(by_code, F.col("hotel_code")).when(by_name, F.col("hotel_name")).alias("text"))
    kinds = F.inline(F.array(F.struct(F.lit("unknown_code").alias("reason"), F.col("code").alias("name")),
                             F.struct(F.lit("unknown_name").alias("reason"), F.col("name").alias("name"))))
    names = hotels.select(F.col("id").alias("hotel_id"), kinds).filter(F.col("name").isNotNull())
    alike = similar_texts(rows.filter(F.col("text").isNotNull()).select(F.col("reason").alias("kind"), "text"),
                          names.select(F.col("reason").alias("kind"), F.col("name").alias("text")), least)
    alike = alike.select(F.col("kind").alias("reason"), F.col("left").alias("text"), F.col("right").alias("name"))
    spelled = rows.join(alike.join(names, ["reason", "name"]), ["reason", "text"]).select(*ROW_KEY, "hotel_id")
    of_file = classified.groupBy(*_FILE, "hotel_id").agg(F.count("*").alias("file_rows"))
    filed = rows.join(of_file, list(_FILE)).select(*ROW_KEY, "hotel_id")
    both = (
        spelled.unionByName(filed).distinct().join(rows, list(ROW_KEY))
        .join(of_file, [*_FILE, "hotel_id"], "left").join(names, ["hotel_id", "reason"], "left")
    )
    spelled_out = F.col("text").isNotNull() & F.col("name").isNotNull()
    similarity = F.when(spelled_out, _share(trigrams(F.col("text")), trigrams(F.col("name")))).otherwise(0.0)
    scored = both.select(*ROW_KEY, "hotel_id", F.coalesce("file_rows", F.lit(0)).alias("file_rows"), similarity.alias("similarity"))
    best = Window.partitionBy(*ROW_KEY).orderBy(F.desc("file_rows"), F.desc("similarity"), "hotel_id")
    return scored.select(*ROW_KEY, "hotel_id", F.row_number().over(best).alias("rank"), "file_rows", "similarity")
