"""Find benchmark passages in training documents, also where words were replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Five words that must agree, by their places; the words between them may differ.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
#: The same for items too short for these: three words, which find any one replaced word of five to eight.
SHORT_SEEDS = ((0, 1, 2), (0, 1, 3))
#: Bytes of benchmark seeds and items that are sent to every executor at most.
MOST_SENT = 128 << 20


def word_hashes(text: Column) -> Column:
    """A hash for each word of a text: lower-case runs of letters and digits."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeded(rows: DataFrame, words: str, place: str, seeds: tuple[tuple[int, ...], ...]) -> DataFrame:
    """One row for each place and seed of a text, with the hash of the words that the seed looks at."""
    span = max(map(max, seeds)) + 1
    n = F.size(words)
    shifted = [F.slice(words, F.lit(i + 1), F.greatest(n - i, F.lit(0))).alias(f"w{i}") for i in range(span)]
    at = rows.select("*", F.posexplode(F.arrays_zip(*shifted)).alias(place, "near"))
    keys = [
        F.when(F.col(f"near.w{max(seed)}").isNotNull(), F.xxhash64(F.lit(str(seed)), *(F.col(f"near.w{j}") for j in seed)))
        for seed in seeds
    ]
    return at.select(*rows.columns, place, F.explode(F.array(*keys)).alias("seed")).where("seed is not null")


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.8, least_words: int = 3,
               seeds: tuple[tuple[int, ...], ...] = SEEDS, most_sent: int = MOST_SENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``least_share`` of the words in place.

    Every place of every text is hashed under each seed; equal hashes line a
    document up with an item. There the item's words are compared one by one with
    the document's, so replaced words cost only themselves. Words that agree at
    different alignments add up, which bridges added and missing words. Returns
    ``doc_id``, ``item_id``, ``n_equal`` (words of the item found) and ``share``.

    Items no longer than the seeds reach (eight words) have seeds of their own.
    They must be found at one alignment, as their few words are common.

    A benchmark of up to ``most_sent`` bytes goes to every executor, and documents
    aren't shuffled. Beyond that, seeds are joined by shuffles without the texts,
    which follow to the hits only.

    Null and empty texts match nothing, nor do items of fewer than ``least_words``
    words (three or more). Rows that repeat an id count as one document or item.
    Null ids are reported as such.
    """
    reach = max(map(max, seeds)) + 1
    items = (
        benchmark.select(F.col(item_col).alias("item_id"), word_hashes(F.col(item_text_col)).alias("item"))
        .where(F.size("item") >= least_words)
        .withColumn("item_key", F.xxhash64("item_id", "item"))  # where two items share a key, both are compared
        .distinct()
    )
    short = items.where(F.size("item") <= reach)
    marks = _seeded(items.where(F.size("item") > reach), "item", "item_at", seeds)
    if not short.isEmpty():
        marks = marks.unionByName(_seeded(short, "item", "item_at", SHORT_SEEDS))
        seeds += SHORT_SEEDS
    marks = marks.select("seed", "item_key", "item_at", F.size("item").alias("size"))
    texts = docs.select(F.col(id_col).alias("doc_id"), word_hashes(F.col(text_col)).alias("words"))
    n_words = items.agg(F.sum(F.size("item"))).first()[0] or 0
    sendable = n_words * (8 + 50 * len(seeds)) <= most_sent  # a word takes 8 bytes, each seed at its place about 50
    if sendable:
        hits = _seeded(texts, "words", "doc_at", seeds).join(F.broadcast(marks), "seed")
    else:
        texts = texts.withColumn("text_key", F.xxhash64("doc_id", "words"))
        places = _seeded(texts, "words", "doc_at", seeds).select("text_key", "doc_at", "seed")
        hits = places.join(marks, "seed").join(texts, "text_key")
    # A hit keeps the words beside the item only: a long text with many hits would take memory for a copy of itself each time.
    begin = F.col("doc_at") - F.col("item_at")
    near = F.slice("words", F.greatest(begin, F.lit(0)) + 1, F.col("size"))
    hits = hits.select("doc_id", "item_key", F.least(begin, F.lit(0)).alias("shift"), near.alias("near"))
    hits = hits.join(F.broadcast(items) if sendable else items, "item_key")
    equal = F.filter(
        F.sequence(F.lit(0), F.size("item") - 1),
        lambda i: F.get("near", F.col("shift") + i) == F.get("item", i),
    )
    return (
        hits.select("doc_id", "item_id", F.size("item").alias("size"), equal.alias("equal"))
        .where((F.col("size") > reach) | (F.size("equal") >= least_share * F.col("size")))
        .groupBy("doc_id", "item_id", "size")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_set("equal")))).alias("n_equal"))
        .select("doc_id", "item_id", "n_equal", (F.col("n_equal") / F.col("size")).alias("share"))
        .where(F.col("share") >= least_share)
    )
