"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import connected_components, local_roots, stored, text_batches

BITS = 64
SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 if it has no word.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Each
    occurrence of a ``width``-word shingle votes with its XXH64; a bit is set if
    more than half the votes set it. A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[min(width, len(words)) - 1:].tolist(), strict=True)
    votes = np.zeros(BITS, np.int64)
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[s:e], SEED) for s, e in spans), np.uint64, n)
    for i in range(0, n, 1 << 16):  # bounds the memory that a very long text takes
        block = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view(np.int64)[0])


def flips(bits: int, most: int) -> list[int]:
    """Masks that flip up to ``most`` of the lowest ``bits`` bits."""
    return [sum(1 << i for i in chosen) for k in range(most + 1) for chosen in combinations(range(bits), k)]


def _colliding(prefix_bits: int, half: int):
    """Links between the fingerprints of one group that share a variant starting with the group's prefix."""
    rest = BITS - prefix_bits
    masks = [np.array(flips(rest, k), np.uint64) for k in range(half + 1)]

    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first_id", ignore_index=True)
        prints = group["print"].to_numpy().view(np.uint64)
        spent = np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(group["prefix"].iat[0]))
        low = prints & np.uint64((1 << rest) - 1)
        variants, owners = [], []
        for k in range(half + 1):
            own = np.flatnonzero(spent == k)
            variants.append((low[own, None] ^ masks[half - k][None, :]).ravel())
            owners.append(np.repeat(own.astype(np.int32), len(masks[half - k])))
        variant, owner = np.concatenate(variants), np.concatenate(owners)
        order = np.argsort(variant)
        variant, owner = variant[order], owner[order]
        same = variant[1:] == variant[:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        variant, owner = variant[shared], owner[shared]
        if not len(variant):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        begins = np.flatnonzero(np.insert(variant[1:] != variant[:-1], 0, True))
        first = np.repeat(np.minimum.reduceat(owner, begins), np.diff(np.append(begins, len(variant))))
        near = np.bitwise_count(prints[owner] ^ prints[first]) <= 2 * half
        root = local_roots(len(group), owner[near], first[near])
        moved = root != np.arange(len(group))
        ids = group["first_id"].to_numpy()
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint every document and group those whose fingerprints lie within ``max_bits`` of each other.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest doc_id reachable over links. ``max_bits`` is even.

    Two fingerprints within ``max_bits`` share a variant at half that distance
    from both. Variants are dealt out by their leading bits: a fingerprint
    travels once to each prefix its variants start with, and the task that holds
    a prefix makes the variants there and finds the shared ones. All owners of a
    variant lie within ``max_bits`` of each other, so each links to the smallest
    of them only, and a big group never becomes all its pairs. Copies count once.

    Null and empty texts have fingerprint zero and link like any other. A
    repeated doc_id gives a row for each of its rows. A null doc_id keeps its row
    and takes the component of the documents it equals or is near, or null where
    they have no doc_id either. An empty table gives no rows.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    half = max_bits // 2
    simhash = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, width) for t in texts], dtype="int64"), "long")
    prints = stored(
        text_batches(docs).select(F.col(id_col).cast("long").alias("doc_id"), simhash(F.col(text_col)).alias("print")), "prints"
    )
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "first-prints")
    # So many groups that the variants of one, about a million, stay in memory.
    prefix_bits = max(10, ceil(log2(firsts.count() + 1)) - 9)
    prefixes = F.transform(
        F.array(*(F.lit(m) for m in flips(prefix_bits, half))),
        lambda m: F.shiftrightunsigned("print", BITS - prefix_bits).bitwiseXOR(m),
    )
    links = (
        firsts.where("first_id is not null")
        .select("first_id", "print", F.explode(prefixes).alias("prefix"))
        .groupBy("prefix")
        .applyInPandas(_colliding(prefix_bits, half), "a long, b long")
    )
    groups = connected_components(links)
    named = firsts.join(groups, firsts["first_id"] == groups["node"], "left").select(
        "print", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
