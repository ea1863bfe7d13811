"""The corpus jobs over the stored tables: each takes (spark, data_dir) and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from banqueteer.llm import (
    decontamination,
    language,
    language_model,
    licences,
    packing,
    phrases,
    quality,
    simhash,
    suffix_dedup,
    token_files,
    unigram,
    vectors,
)
from banqueteer.sources.tables import read_table


def _remainder(parts: int) -> Column:
    """A fixed split of the documents: the CRC-32 of the doc_id's text, by its remainder."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents of four fifths of the ids."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    model = quality.learn_quality(labelled.where(_remainder(5) != 0))
    return quality.score_quality(docs, model).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the known languages of two thirds of the ids."""
    docs = read_table(spark, data_dir, "documents")
    known = language.learn_languages(docs.where(_remainder(3) != 1))
    return language.identify_language(docs, known).select("doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the group of near-duplicates each belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    folder = token_files.token_file_folder(spark)
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), folder)
    return token_files.read_token_files(files, folder)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that occur more than once."""
    return suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many vectors of its label each embedding nearly equals, and the group it belongs to."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def licence_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document states."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many unigram tokens each document has."""
    return unigram.count_tokens(read_table(spark, data_dir, "documents"), unigram.ranked_vocabulary())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return decontamination.find_leaks(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.mine_phrases(read_table(spark, data_dir, "documents"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is, under a model learned from nine tenths of the ids and under word frequencies."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.learn_language_model(docs.where(_remainder(10) != 0))
    return language_model.score_texts(docs, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
