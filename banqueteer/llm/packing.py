"""Pack tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banqueteer.llm.shared import stored, text_batches
from banqueteer.llm.tokens import encoder, tokenizer_json

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("part", pa.int32()), ("nth", pa.int64())])


class _Stock:
    """How many pieces of each length are left, with lookups of what fills a gap exactly."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n

    def filling(self, gap: int, most: int) -> tuple[int, ...] | None:
        """At most ``most`` (one to three) available lengths that sum to ``gap``.

        Even ones are preferred, as short pieces can still fill small gaps later.
        """
        if self.left[gap]:
            return (gap,)
        if most > 1 and (pair := self._pair(gap, self.left)):
            return pair
        lengths = np.flatnonzero(self.left[:gap])
        for first in lengths[3 * lengths >= gap] if most > 2 else ():
            rest = self.left.copy()
            rest[first] -= 1
            if pair := self._pair(gap - first, rest):
                return (int(first), *pair)
        return None

    @staticmethod
    def _pair(gap: int, left: np.ndarray) -> tuple[int, int] | None:
        low = np.arange(1, gap // 2 + 1)
        fits = (left[low] > 0) & (left[gap - low] > (low * 2 == gap))
        return (gap - int(low[fits][-1]), int(low[fits][-1])) if fits.any() else None

    def take(self, lengths: list[int]) -> int:
        """Use up ``lengths`` together as often as the stock allows; returns how often."""
        kinds, each = np.unique(lengths, return_counts=True)
        times = int((self.left[kinds] // each).min())
        self.left[kinds] -= times * each
        return times


def _exact_fits(stock: _Stock, size: int, most: int) -> list[tuple[list[int], int]]:
    """Use up pieces that fill a sequence together with at most ``most`` others, from the longest down."""
    plan = []
    for longest in range(size, 0, -1):
        while stock.left[longest]:
            stock.left[longest] -= 1
            rest = stock.filling(size - longest, most) if longest < size else ()
            stock.left[longest] += 1
            if rest is None:
                break
            plan.append(([longest, *rest], stock.take([longest, *rest])))
    return plan


def _best_fits(stock: _Stock, size: int) -> list[tuple[list[int], int]]:
    """Put each piece, from the longest down, where it leaves the smallest gap; equal sequences are filled together."""
    open_: dict[int, list[tuple[list[int], int]]] = {}
    for length in np.flatnonzero(stock.left)[::-1].tolist():
        n = int(stock.left[length])
        while n:
            gap = min((g for g in open_ if g >= length), default=size)
            lengths, times = open_[gap].pop() if gap in open_ else ([], n)
            each = min(gap // length, n)
            filled = min(times, n // each)
            for group, left_gap, count in ((lengths, gap, times - filled if lengths else 0),
                                           (lengths + [length] * each, gap - each * length, filled)):
                if count:
                    open_.setdefault(left_gap, []).append((group, count))
            if not open_.get(gap, True):
                del open_[gap]
            n -= filled * each
    return [group for groups in open_.values() for group in groups]


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """Which lengths share a sequence of ``size`` and how many such sequences there are.

    Gaps that available pieces fill exactly are filled first, the rest is packed
    best fit. Filling gaps with pairs and triples can use up short pieces that
    later gaps need, so plans with up to three, two, one and no such complements
    are drawn up and the shortest is kept; it is never longer than best fit alone.
    The work depends on the number of distinct lengths, at most ``size``, not on
    the pieces.
    """
    plans = []
    for most in (3, 2, 1, 0):
        stock = _Stock(counts, size)
        exact = _exact_fits(stock, size, most) if most else []
        plans.append(exact + _best_fits(stock, size))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _placing(plan: list[tuple[list[int], int]]):
    """A lookup from (length, rank among the pieces of that length) to a sequence and an offset in it."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length << 48 | used.get(length, 0), sequence, offset))
            used[length] = used.get(length, 0) + times
            offset += length
        sequence += times
    key, first, offset = np.array(sorted(rows) or [(0, 0, 0)], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 48) | rank.to_numpy(np.int64)
        at = np.searchsorted(key, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + wanted - key[at], "offset": offset[at]})

    return place


def _cutting(definition: str, size: int, end_id: int):
    """Tokenise documents and cut those over ``size``; pieces of one length are numbered within their task."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encode = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64), encoder(definition).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                ids = encode(text) + end
                n = len(ids) // 4
                begin = 0
                for piece, stop in enumerate(range((n - 1) % size + 1, n + 1, size)):
                    length = stop - begin
                    rows.append((doc_id, piece, begin, length, zlib.crc32(ids[4 * begin:4 * stop]), part, seen[length]))
                    seen[length] += 1
                    begin = stop
            columns = zip(*rows, strict=True) if rows else [[]] * len(_PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECES.types, strict=True)],
                                             schema=_PIECES)

    return cut


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
                   end_id: int = 2, tokenizer: str | None = None) -> DataFrame:
    """Place every document, tokenised and closed with ``end_id``, in sequences of at most ``size`` tokens.

    Returns a row for each piece: ``doc_id``, ``piece`` from 0, ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` of its little-endian
    32-bit ids, ``sequence_id`` and ``offset``. Only documents over ``size`` are
    cut; all their pieces but the first are full.

    The driver sees the number of pieces of each length, at most ``size``
    figures, and plans with them; each piece then finds its place by its length
    and its rank within that length. Ranks come
    from counts per task, so a length that many documents share isn't sorted.

    A null or empty text is a document of ``end_id`` alone. Null and repeated
    doc_ids are packed row by row. An empty table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
    cut = _cutting(tokenizer_json(tokenizer), size, end_id)
    pieces = stored(text_batches(docs).select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, schema), "pieces")
    tally = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in tally.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = tally.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    place = _placing(plan_sequences(counts, size))
    return (
        pieces.join(bases, ["part", "length"])
        .withColumn("place", place("length", F.col("base") + F.col("nth")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    )
