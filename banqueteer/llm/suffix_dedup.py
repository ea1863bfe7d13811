"""Remove long passages that occur more than once in a corpus, byte for byte.

Whether a byte goes depends on the windows of ``min_bytes`` bytes that cover it:
a window that occurs twice marks all its bytes. Sorting every suffix of a corpus
would show the repeats side by side; this does so for the suffixes that can have
one. Each window is led by an anchor inside it, chosen by content alone, so equal
windows have equal anchors. Anchors are counted first. Only the surroundings of
repeated anchors travel, and they are suffix-sorted where equal anchors meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import stored, text_batches

#: Bytes of text looked at together, and surroundings of one anchor that one task sorts together.
_CHUNK = 1 << 20
_TOGETHER = 6_000
_BASE = 0x9E3779B97F4A7C15
_LINE = (1 << 24) - 1


class PrefixHash:
    """Polynomial hashes of any stretch of a text in constant time, modulo 2**64."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        self.undo = self._powers(pow(_BASE, -1, 1 << 64), n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self._powers(_BASE, n), out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[:1] = 1
        return np.cumprod(out)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.undo[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, up to ``most``: a binary search over hashes."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=1)).bit_length()
        while step := step >> 1:
            on = np.flatnonzero(shared + step <= most)
            i, j = a[on] + shared[on], b[on] + shared[on]
            shared[on[self.of(i, step) == self.of(j, step)]] += step
        return shared


def suffix_order(text: np.ndarray, hashes: PrefixHash, start: np.ndarray, end: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Mergesort of the suffixes text[start:end] within ascending groups.

    All runs of one level are merged at once: each suffix finds its place in the
    neighbouring run by binary search, and two suffixes are compared at the first
    byte after their common extension.
    """

    def before(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as suffix x sorts before, with or after suffix y."""
        out = np.sign(group[x] - group[y])
        same = np.flatnonzero(out == 0)
        a, b = x[same], y[same]
        most = np.minimum(end[a] - start[a], end[b] - start[b])
        shared = hashes.common(start[a], start[b], most)
        over = shared == most
        i, j = np.where(over, 0, start[a] + shared), np.where(over, 0, start[b] + shared)
        last = np.where(over, (end[a] - start[a]) - (end[b] - start[b]), text[i].astype(np.int64) - text[j])
        out[same] = np.sign(last)
        return out

    order, n, run = np.arange(len(start)), len(start), 1
    slot = np.arange(n)
    while run < n:
        left = slot // run % 2 == 0
        other = np.where(left, slot - slot % run + run, slot - slot % run - run)
        low, high = np.minimum(other, n), np.minimum(other + run, n)
        first = low.copy()
        while (open_ := np.flatnonzero(low < high)).size:
            mid = (low[open_] + high[open_]) // 2
            side = before(order[mid], order[open_])
            passed = side < np.where(left[open_], 0, 1)
            low[open_[passed]] = mid[passed] + 1
            high[open_[~passed]] = mid[~passed]
        place = slot - slot % run - np.where(left, 0, run) + slot % run + low - first
        merged = np.empty_like(order)
        merged[place] = order
        order, run = merged, 2 * run
    return order


def repeated_starts(texts: list[bytes], group: np.ndarray, at: np.ndarray, own: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its windows at 0..own occur in another text of its group, at the same anchor.

    ``at`` is where a text's anchor stands; texts come in ascending groups. The
    suffixes at the anchors are sorted; those that begin a byte earlier follow
    from that order and the byte before, and so on to the left. Equal windows
    are then neighbours, found by hash and checked byte by byte.
    """
    text = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    end = np.cumsum(sizes)
    begin = end - sizes
    hashes, anchor = PrefixHash(text), begin + at
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    cells = np.append(np.arange(0, length - 8, 8), length - 8)
    order = suffix_order(text, hashes, anchor, end, group)
    found = np.zeros(len(text), bool)
    for back in range(int(at.max(initial=0)) + 1):
        order = order[at[order] >= back]
        if back:
            order = order[np.argsort(group[order] << 8 | text[anchor[order] - back], kind="stable")]
        here = order[at[order] - back <= own[order]]
        start, same = anchor[here] - back, group[here]
        code = hashes.of(start, length)
        pair = np.flatnonzero((same[1:] == same[:-1]) & (code[1:] == code[:-1]))
        a, b = start[pair], start[pair + 1]
        equal = (words[a[:, None] + cells] == words[b[:, None] + cells]).all(axis=1)
        found[a[equal]] = found[b[equal]] = True
    return [found[b:b + n + 1] for b, n in zip(begin.tolist(), own.tolist(), strict=True)]


def _runs(flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True)


def anchored_windows(texts: list[bytes], length: int) -> Iterator[tuple]:
    """The windows of each text, in runs that share an anchor.

    Yields (text number, anchor hash, surroundings hash, times, first start, last
    start, own, at). The anchor is the smallest-hashed stretch of 3/8 of a window.
    ``own`` counts the starts after the first in one run. Equal runs that follow
    each other, as in periodic text, are yielded once with how many ``times``.
    """
    width = length * 5 // 8
    stretch = length - width + 1
    line = b"".join(texts)
    if len(line) < length:
        return
    key = PrefixHash(np.frombuffer(line, np.uint8)).of(np.arange(len(line) - stretch + 1), stretch)
    key ^= key >> np.uint64(32)
    key *= np.uint64(_BASE)
    key = key & np.uint64(~_LINE & (1 << 64) - 1) | np.arange(len(key), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        key, done = np.minimum(key[:-step], key[step:]), done + step
    anchor = (key & np.uint64(_LINE)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, np.arange(len(anchor)), "right")
    inside = np.arange(len(anchor)) + length <= ends[owner]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & inside)
    edge = np.flatnonzero(np.append(new[1:] | ~inside[1:], True) & inside)
    whole, last = memoryview(line), None
    begins = ends - [len(t) for t in texts]
    rows = zip(owner[first].tolist(), first.tolist(), edge.tolist(), anchor[first].tolist(), begins[owner[first]].tolist(), strict=True)
    for doc, lo, hi, at, begin in rows:
        h = xxhash.xxh3_64_intdigest(whole[at:at + stretch]) - (1 << 63)
        u = xxhash.xxh3_64_intdigest(whole[lo:hi + length], at - lo) - (1 << 63)
        if last and last[:3] == [doc, h, u] and last[5] + 1 == lo - begin:
            last[3], last[5] = last[3] + 1, hi - begin
            continue
        if last:
            yield last
        last = [doc, h, u, 1, lo - begin, hi - begin, hi - lo, at - lo]
    if last:
        yield last


def _rows_out(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


_WINDOWS = pa.schema([(c, pa.int64()) for c in ("id0", "key", "h", "u", "times", "lo", "hi", "own", "at")])
_AROUND = pa.schema([(c, pa.int64()) for c in ("id0", "key", "h", "lo", "own", "at", "known", "piece")] + [("around", pa.binary())])
_FOUND = pa.schema([(c, pa.int64()) for c in ("id0", "key", "h", "lo", "hi", "window", "n")])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if pa.types.is_binary(f.type) else 'long'}" for f in schema)


def _anchoring(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(keys: list, texts: list[bytes]) -> pa.RecordBatch:
            return _rows_out([(*keys[doc][:2], h, u, n, lo + keys[doc][2], hi + keys[doc][2], own, at)
                              for doc, h, u, n, lo, hi, own, at in anchored_windows(texts, length)], _WINDOWS)

        keys, texts, held = [], [], 0
        for batch in batches:
            for id0, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for begin in range(0, max(1, len(data) - length + 1), _CHUNK):  # windows of a long text, in turns
                    texts.append(data[begin:begin + _CHUNK + length - 1])
                    keys.append((id0, key, begin))
                    held += len(texts[-1])
                    if held >= _CHUNK:
                        yield rows(keys, texts)
                        keys, texts, held = [], [], 0
        yield rows(keys, texts)

    return anchors


def _cutting_out(length: int):
    """The text around each wanted anchor of a document."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id0, key, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                for w in wanted:
                    around = data[w["lo"]:w["lo"] + w["own"] + length]
                    rows.append((id0, key, w["h"], w["lo"], w["own"], w["at"], w["known"], w["piece"], around))
                    if len(rows) >= 10_000:
                        yield _rows_out(rows, _AROUND)
                        rows = []
            yield _rows_out(rows, _AROUND)

    return cut


def _comparing(length: int):
    """Repeated windows among surroundings that arrive sorted by anchor, whole anchors at a time."""

    def sort(rows: list[dict]) -> pa.RecordBatch:
        group = np.cumsum([0, *(a["h"] != b["h"] or a["piece"] != b["piece"] for a, b in zip(rows[1:], rows, strict=False))])
        own, at = (np.array([r[c] for r in rows]) for c in ("own", "at"))
        out, shared = [], set()
        for r, flags in zip(rows, repeated_starts([r["around"] for r in rows], group, at, own, length), strict=True):
            here = r["id0"], r["key"], r["h"]
            if not r["known"]:
                out += [(*here, r["lo"] + a, r["lo"] + b, None, None) for a, b in _runs(flags)]
            if r["piece"] >= 0:  # the anchor has more surroundings elsewhere
                for i, repeated in enumerate(flags.tolist()):
                    window = xxhash.xxh3_64_intdigest(r["around"][i:i + length]) - (1 << 63)
                    repeated = repeated or bool(r["known"])
                    if not repeated or (r["h"], window) not in shared:
                        out.append((*here, r["lo"] + i, r["lo"] + i, window, 1 + repeated))
                        if repeated:
                            shared.add((r["h"], window))
        return _rows_out(out, _FOUND)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for begin in range(0, len(batch), 2_000):
                held += batch.slice(begin, 2_000).to_pylist()
                last = held[-1]["h"], held[-1]["piece"]
                whole = len(held)
                while whole and (held[whole - 1]["h"], held[whole - 1]["piece"]) == last:
                    whole -= 1
                if whole >= 2_000:
                    yield sort(held[:whole])
                    held = held[whole:]
        if held:
            yield sort(held)

    return compare


def repeated_spans(docs: DataFrame, min_bytes: int, together: int = _TOGETHER) -> DataFrame:
    """Where windows of ``min_bytes`` that occur more than once start, by document.

    ``docs`` has ``id0``, ``key`` and ``text``. Returns ``id0``, ``key`` and
    ``starts``, an array of (lo, hi), both ends included; documents without
    repeats are absent.
    """
    windows = stored(docs.mapInArrow(_anchoring(min_bytes), _ddl(_WINDOWS)), "windows")
    anchors = windows.groupBy("h").agg(F.sum("times").alias("n"), (F.min("u") != F.max("u")).alias("mixed"))
    repeated = stored(windows.join(anchors.where("n > 1").select("h", "mixed"), "h"), "repeated-anchors")
    kinds = stored(
        repeated.groupBy("h", "u", "mixed").agg(
            F.sum("times").alias("n"), F.min(F.struct("id0", "key", "lo", "own", "at")).alias("one")),
        "surroundings",
    )
    # Equal surroundings repeat as a whole; one of each kind is compared with the anchor's others.
    whole = repeated.join(kinds.where("n > 1").select("h", "u"), ["h", "u"]).select("id0", "key", "lo", "hi")
    mixed = kinds.where("mixed")
    crowded = mixed.groupBy("h").agg(F.count("*").alias("kinds")).where(F.col("kinds") > together)
    pieces = F.pmod("u", F.ceil(F.col("kinds") / together).cast("long"))
    wanted = (
        mixed.join(crowded, "h", "left")
        .select("one.*", "h", (F.col("n") > 1).cast("long").alias("known"), F.coalesce(pieces, F.lit(-1)).alias("piece"))
        .groupBy("id0", "key")
        .agg(F.collect_list(F.struct("h", "lo", "own", "at", "known", "piece")).alias("wanted"))
    )
    around = docs.join(wanted, ["id0", "key"]).select("id0", "key", "text", "wanted").mapInArrow(
        _cutting_out(min_bytes), _ddl(_AROUND))
    found = stored(
        around.repartition("h", "piece").sortWithinPartitions("h", "piece").mapInArrow(_comparing(min_bytes), _ddl(_FOUND)),
        "found-windows",
    )
    # Windows of an anchor whose surroundings were split over tasks meet by their hash.
    split = found.where("window is not null")
    again = split.groupBy("h", "window").agg(F.sum("n").alias("all")).where("all > 1").select("h", "window")
    spans = whole.unionByName(found.where("window is null").select("id0", "key", "lo", "hi")).unionByName(
        split.join(again, ["h", "window"]).select("id0", "key", "lo", "hi"))
    return spans.groupBy("id0", "key").agg(F.collect_list(F.struct("lo", "hi")).alias("starts"))


def cut_spans(data: bytes, starts: Iterable[dict] | None, length: int) -> tuple[bytes, int]:
    """What is left of ``data`` without the windows that start at ``starts``, and how many runs were removed."""
    kept, at, spans = [], 0, 0
    for lo, hi in sorted((s["lo"], s["hi"]) for s in (() if starts is None else starts)):
        if lo > at or not spans:
            kept.append(data[at:lo])
            spans += 1
        at = max(at, hi + length)
    return b"".join([*kept, data[at:]]), spans


def _with_spans(docs: DataFrame, id_col: str, text_col: str, min_bytes: int, together: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its text and the starts of its repeated windows."""
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = text_batches(docs).select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumns({"id0": F.coalesce("doc_id", F.lit(0)), "key": F.xxhash64("doc_id", "text")})
    long_enough = rows.where(F.octet_length("text") >= min_bytes).select("id0", "key", "text")
    return rows.join(repeated_spans(long_enough, min_bytes, together), ["id0", "key"], "left")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400,
                   together: int = _TOGETHER) -> DataFrame:
    """Remove every byte that a string of ``min_bytes`` covers which also starts anywhere else.

    Texts count as UTF-8 bytes; matches stay within a document and may overlap,
    and all copies go. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the remaining bytes.

    ``together`` bounds how many different surroundings of one anchor a task
    sorts; beyond it they are split, and windows that stay alone in their part
    are matched by hash over all parts.

    A null text is empty. A row that repeats another in id and text is a copy
    like any other. Null doc_ids keep their rows. An empty table gives no rows.
    """
    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, starts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = text.encode()
                rest, spans = cut_spans(data, starts, min_bytes)
                rows.append((doc_id, len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
            yield _rows_out(rows, out)

    marked = _with_spans(docs.select(id_col, text_col), id_col, text_col, min_bytes, together)
    return marked.select("doc_id", "text", "starts").mapInArrow(
        measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = 400) -> DataFrame:
    """``docs`` with the bytes that ``remove_repeats`` removes cut from their text; other columns stay as they are.

    A character that a cut divides goes whole. Null texts stay null.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_spans(t.encode(), s, min_bytes)[0].decode(errors="ignore")
                          for t, s in zip(texts, starts, strict=True)], dtype=object)

    marked = _with_spans(docs, id_col, text_col, min_bytes, _TOGETHER)
    text = F.when(F.col(f"row.{text_col}").isNotNull(), cut("text", "starts")).alias(text_col)
    return marked.select(*(text if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))
