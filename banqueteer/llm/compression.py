"""Classify text by how small it gets with a zstandard dictionary made from each class."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import text_batches

#: Texts are compressed in chunks of this size, so that the dictionary counts more than the text's own repetition.
CHUNK = 512


@lru_cache(maxsize=64)
def _compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    shared.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False)


def compressed_sizes(data: bytes, dictionaries: tuple[bytes, ...], level: int, chunk: int = CHUNK) -> np.ndarray:
    """Bytes that the whole of ``data`` takes with each raw-content dictionary."""
    parts = [data[i:i + chunk] for i in range(0, len(data), chunk)]
    return np.array([sum(len(c.compress(p)) for p in parts) for c in (_compressor(d, level) for d in dictionaries)], float)


def training_sample(rows: DataFrame, label: str, text: str, per_label: int, excerpt: int) -> dict:
    """For each label, its row count and about ``per_label`` excerpts of different texts.

    Rows are chosen by the hash of their text and excerpts begin anywhere in it,
    so the sample is the same on every run. At most twice ``per_label`` excerpts
    of ``excerpt`` characters a label reach the driver.
    """
    rows = text_batches(rows).where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).agg(F.count("*")).collect()}
    if not counts:
        return {}
    shares = {k: min(1.0, per_label / n) for k, n in counts.items()}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    spot: Column = F.pmod(F.xxhash64(text), F.lit(1 << 40))
    # Looks at the text alone, so where labels were joined to texts it is applied before the join moves them.
    rows = rows.where(spot / float(1 << 40) < max(shares.values()))
    span = F.greatest(F.char_length(text) - excerpt, F.lit(0)) + 1
    kept = rows.where(spot / float(1 << 40) < share[F.col(label)]).select(
        F.col(label).alias("label"), F.substr(F.col(text), (spot % span + 1).cast("int"), F.lit(excerpt)).alias("excerpt"))
    found = kept.distinct().orderBy(F.xxhash64("excerpt")).limit(2 * per_label * len(counts)).collect()
    return {k: (n, [r["excerpt"] for r in found if r["label"] == k]) for k, n in counts.items()}


def dictionary(texts: list[bytes], most: int) -> bytes:
    """The start of the joined texts, up to ``most`` bytes."""
    return b"\n".join(texts)[:most]
