"""Find stretches of text that repeat themselves over and over, such as a phrase stuck in a loop.

A run is a stretch of words that keeps a period and can't be made longer. Every
run holds a Lyndon word, one smaller than all its own endings, of exactly that
period, under the order of the words or under its reverse. So the longest Lyndon
word at each place, for both orders, gives all the periods there are to try; how
far each one reaches follows from hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import text_batches
from banqueteer.llm.suffix_dedup import PrefixHash

#: Bytes of text looked at together; a longer text is looked at alone.
_TOGETHER = 1 << 22


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    The first phase of Baier's suffix sorter: suffixes are grouped by a common
    beginning, at first one symbol. From the highest group down, the nearest
    earlier suffix of a lower group takes on the group's beginning, as many times
    as members follow it, and moves up to a group of its own. What a suffix has
    taken on when its group comes up is its longest Lyndon word.
    """
    n = len(codes)
    ordered = np.argsort(codes, kind="stable")
    place = np.empty(n, np.int64)
    place[ordered] = np.arange(n)
    first = np.searchsorted(codes[ordered], codes)  # a group is named by where it starts in the order
    order, place, group = ordered.tolist(), place.tolist(), first.tolist()
    end = dict(zip(group, np.searchsorted(codes[ordered], codes, "right").tolist(), strict=True))
    length, earlier, top = [1] * n, [-1] * n, n
    while top:
        start = group[order[top - 1]]
        members = sorted(order[start:top])
        taken_on, hits = length[members[0]], {}
        for i in members:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = earlier[j]
            earlier[i] = j
            if j >= 0:
                hits[j] = hits.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in hits.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            last = end[old]
            for j in moves[times, old]:
                last -= 1
                other, at = order[last], place[j]
                order[at], order[last], place[other], place[j] = other, j, at, last
                length[j] += times * taken_on
            for j in moves[times, old]:
                group[j] = last
            if last > old:
                end[last], end[old] = end[old], last
        top = start
    return np.array(length, np.int64)


def find_runs(codes: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """The runs of a sequence of symbols as (start, length, period), in order."""
    n, found = len(codes), set()
    ahead, back = PrefixHash(codes), PrefixHash(codes[::-1])
    for ranks in (codes, codes.max(initial=0) - codes):
        root = np.arange(n)
        period = lyndon_lengths(ranks)
        inside = root + period < n
        root, period = root[inside], period[inside]
        after = root + period
        right = ahead.common(root, after, n - after)
        left = back.common(n - root, n - after, root)
        length = left + period + right
        kept = (length >= least_words) & (length >= least_periods * period)
        found.update(zip((root - left)[kept].tolist(), length[kept].tolist(), period[kept].tolist(), strict=True))
    return sorted(((start, length, period) for start, length, period in found
                   if (codes[start:start + length - period] == codes[start + period:start + length]).all()),
                  key=lambda run: (run[0], run[2]))


def _stretches(codes: np.ndarray, text: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[int, int]]:
    """Where runs can be: a run's words all occur in it once a period, so words met less often part the stretches."""
    at, part = np.arange(len(codes)), text
    while True:
        _, kind, times = np.unique(part * (codes.max(initial=0) + 1) + codes[at], return_inverse=True, return_counts=True)
        kept = times[kind] >= least_periods
        at, old = at[kept], part[kept]
        new = np.append(True, (np.diff(at) > 1) | (np.diff(old) != 0))[:len(at)]
        part = np.cumsum(new)
        sizes = np.bincount(part)
        wide = sizes[part] >= least_words
        at, part = at[wide], part[wide]
        if wide.all() and kept.all():
            break
    starts = np.flatnonzero(np.append(True, np.diff(part) != 0)[:len(part)])
    return zip(at[starts].tolist(), sizes[part[starts]].tolist(), strict=True)


def runs_of_texts(texts: list[list[bytes]], least_words: int = 6, least_periods: int = 4) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: (start, length, period) by start and period."""
    different = dict.fromkeys(chain.from_iterable(texts))
    numbers = dict(zip(different, range(len(different)), strict=True))
    sizes = [len(words) for words in texts]
    codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sum(sizes))
    begins = np.cumsum([0, *sizes])
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for at, size in _stretches(codes, np.repeat(np.arange(len(texts)), sizes), least_words, least_periods):
        text = int(np.searchsorted(begins, at, "right")) - 1
        ranks = np.unique(codes[at:at + size], return_inverse=True)[1]
        shift = at - int(begins[text])
        out[text] += [(start + shift, length, period) for start, length, period in find_runs(ranks, least_words, least_periods)]
    return out


def without_repetition(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run repeats: each run leaves its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


_RUNS = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                   ("collapsed", pa.string())])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 6,
                  least_periods: int = 4) -> DataFrame:
    """The runs of repeated words in each text, and the text with every run cut to its first period.

    Words are what stands between ASCII white space. A run has at least
    ``least_words`` words and ``least_periods`` periods. Returns ``doc_id``,
    ``runs`` (start, length and smallest period in words, by start and period)
    and ``collapsed``, the words left, joined by one space.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Null and
    repeated ids keep a row each. An empty table gives no rows.
    """
    if least_periods < 2:
        raise ValueError("least_periods must be at least 2")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
            found = runs_of_texts(texts, least_words, least_periods)
            left = [b" ".join(without_repetition(t, r)).decode() for t, r in zip(texts, found, strict=True)]
            spans = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in r] for r in found]
            columns = zip((ids, spans, left), _RUNS.types, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], schema=_RUNS)

        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                data = (text.as_py() or "").encode()
                ids.append(doc_id)
                texts.append(data.split())
                held += len(data)
                if held >= _TOGETHER:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
            yield rows(ids, texts)

    return text_batches(docs).select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        find, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row of figures for each row of ``periodic_runs``.

    ``n_runs``; ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths
    of a period) of the longest run, the first by start and period among equals,
    null if there is none; ``runs_sha256`` over a line ``start,length,period`` for
    each run; ``collapsed_sha256`` over the words left.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
