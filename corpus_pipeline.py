"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one reads.
All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.llm import decontamination, language, packing, simhash, suffix_dedup
from banqueteer.llm.shared import stored
from banqueteer.sources.tables import read_table

#: Shortest text, in bytes, that may not occur twice: about fifty short words.
REPEAT_BYTES = 220


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told.

    Languages are learned from the documents that name theirs. If none does, all
    documents stay.
    """
    languages = language.learn_languages(docs)
    return docs.where(language.language_column(languages)["accepted"]) if languages else docs


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id and its text leave one row. Where texts differ under
    one doc_id, all of them stay if one does, so none is lost. Rows without a
    doc_id stay.
    """
    groups = simhash.near_duplicate_groups(docs)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).unionByName(docs.where("doc_id is null"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once from the texts; ``n_chars`` follows the text."""
    cut = suffix_dedup.without_repeats(docs, min_bytes=REPEAT_BYTES)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    Documents are told apart by a hash of their text, so those without a doc_id,
    or with one that others share, are judged by their own text too.
    """
    text_hash = F.xxhash64("text")
    texts = docs.select(text_hash.alias("text_hash"), "text")
    leaks = decontamination.find_leaks(texts, read_table(spark, data_dir, "benchmark"), id_col="text_hash")
    return docs.join(leaks.select("doc_id").distinct().toDF("leaking"), text_hash == F.col("leaking"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeated_passages),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents table; each result is stored and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
