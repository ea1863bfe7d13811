"""Mine phrases: words that stand together far more often than their frequencies explain.

Phrases of every length are counted from the longest alone. Each word leads a
window of the words after it, padded where its piece of text ends; a rollup over
the window's columns then sums the counts of all shorter phrases, down to single
words and the number of words in the language.

Most windows can't matter: a phrase is at most as frequent as the rarest pair in
it. Words and pairs are counted first, then the longer phrases made of frequent
pairs, and a window ends where its phrase would become rare.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banqueteer.llm.shared import stored, text_batches

#: Bytes of text looked at together; a longer piece without a break is looked at alone. The more, the fewer counts to add up.
_TOGETHER = 1 << 23
#: Bytes of text that a task keeps waiting, over all languages.
_HELD = 1 << 24
#: Windows that a task keeps to add up their counts; each takes about 100 bytes.
_KEPT = 500_000
#: Signs and line breaks that no phrase crosses.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = _BREAKS[:1]
#: Words and phrases are counted by a key of 32 bits, in 1024 ranges of keys; 64 neighbouring keys share
#: a bit that tells whether one is frequent. Sharing makes windows longer than needed, not counts wrong.
_RANGES, _LOW, _SHARED = 1 << 10, 22, 64
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, joined over batches until they are long enough to be looked at together."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch[0].to_pylist(), batch[1], strict=True):
            data = (text.as_py() or "").encode()
            if sizes.get(lang, 0) + len(data) > _TOGETHER and lang in held:
                yield lang, _BREAK.join(held.pop(lang))
                del sizes[lang]
            held.setdefault(lang, []).append(data)
            sizes[lang] = sizes.get(lang, 0) + len(data) + 1
        while sum(sizes.values()) > _HELD:
            lang = max(sizes, key=sizes.get)
            yield lang, _BREAK.join(held.pop(lang))
            del sizes[lang]
    for lang, texts in held.items():
        yield lang, _BREAK.join(texts)


def word_stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts by language as (language, different words, number of each word in turn); number 0 is a break."""
    for lang, data in _by_language(batches):
        data = data.lower().translate(bytes.maketrans(_BREAKS, _BREAK * len(_BREAKS)))
        begin = 0
        while begin < len(data):
            end = data.find(_BREAK, begin + _TOGETHER) if len(data) > begin + _TOGETHER else -1
            end = len(data) if end < 0 else end
            # What stands first makes the break number 0 and the empty word number 1.
            piece = _BREAK + b"  " + data[begin:end].replace(_BREAK, b" %s " % _BREAK).replace(b"\t", b" ")
            begin = end + 1
            words = pc.split_pattern(pa.array([piece], pa.large_binary()), b" ").flatten().dictionary_encode()
            codes = words.indices.to_numpy()[1:]
            yield lang, words.dictionary.to_numpy(zero_copy_only=False).tolist(), codes[codes != 1].astype(np.int64)


def _hashes(lang: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh3_64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _keys(hashes: np.ndarray, after: np.ndarray | None = None) -> np.ndarray:
    """A number of 32 bits for each word, or for each word with the one after it."""
    return _short(hashes * _MIX * _MIX if after is None else _with(hashes * _MIX, after))


def _with(mixed: np.ndarray, after: np.ndarray) -> np.ndarray:
    return ((mixed ^ after) + np.uint64(1)) * _MIX


def _short(mixed: np.ndarray) -> np.ndarray:
    return (mixed >> np.uint64(32)).astype(np.uint32)


def _by_range(key: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Counts of keys, one row for each range of keys."""
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order].astype(np.uint32)
    cuts = np.searchsorted(key, np.arange(_RANGES + 1, dtype=np.uint64) << np.uint64(_LOW)).tolist()
    filled = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
    return pa.RecordBatch.from_arrays([pa.array([i for i, _, _ in filled], pa.int32()),
                                       *(pa.array([c[a:b].tobytes() for _, a, b in filled], pa.binary()) for c in (key, n))],
                                      ["range", "keys", "counts"])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the words and pairs of each stretch of text occur, by key."""
    for lang, words, codes in word_stream(batches):
        hashes = _hashes(lang, words)
        paired = (codes[:-1] > 0) & (codes[1:] > 0)
        pairs = np.unique(_keys(hashes[codes[:-1][paired]], hashes[codes[1:][paired]]), return_counts=True)
        single = _keys(hashes), np.bincount(codes, minlength=len(words))
        yield _by_range(*(np.concatenate(both) for both in zip(pairs, single, strict=True)))


def _joined(bits: np.ndarray, hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each word and the one after it may be a frequent pair."""
    joined = (codes[:-1] > 0) & (codes[1:] > 0)
    joined[joined] = _frequent(bits, _keys(hashes[codes[:-1][joined]], hashes[codes[1:][joined]]))
    return np.append(joined, False)


def _longer(joined: np.ndarray, hashes: np.ndarray, codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from three words on, where phrases made of joined pairs begin, and their keys."""
    at = np.flatnonzero(joined)
    mixed = _with(hashes[codes[at]] * _MIX, hashes[codes[at + 1]])
    for i in range(2, longest):
        on = joined[at + i - 1]
        at = at[on]
        mixed = _with(mixed[on], hashes[codes[at + i]])
        yield at, _short(mixed)


def _count_longer(pairs, longest: int) -> Callable:
    """How often the phrases of three words or more made of frequent pairs occur in each stretch of text, by key."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in word_stream(batches):
            hashes = _hashes(lang, words)
            keys = [k for _, k in _longer(_joined(pairs.value, hashes, codes), hashes, codes, longest)]
            yield _by_range(*np.unique(np.concatenate([np.empty(0, np.uint32), *keys]), return_counts=True))

    return count


def _add_up(least_count: int) -> Callable:
    """For each range of keys, a bit for every few neighbouring keys, set if one of them is frequent."""

    def bits(part: int, sums: np.ndarray) -> pa.RecordBatch:
        frequent = np.zeros(len(sums) // _SHARED, bool)
        frequent[np.flatnonzero(sums >= least_count) // _SHARED] = True
        packed = np.packbits(frequent, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], ["range", "bits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sums = None, np.zeros(1 << _LOW, np.float32)  # never overflows, and exact where it matters
        for batch in batches:
            for here, keys, counts in zip(batch[0].to_pylist(), batch[1], batch[2], strict=True):
                if part is not None and here != part:
                    yield bits(part, sums)
                    sums[:] = 0
                part = here
                low = np.frombuffer(keys.as_buffer(), np.uint32) & np.uint32((1 << _LOW) - 1)
                np.add.at(sums, low, np.frombuffer(counts.as_buffer(), np.uint32).astype(np.float32))
        if part is not None:
            yield bits(part, sums)

    return add


def frequent_keys(texts: DataFrame, least_count: int, count: Callable = _count_keys) -> np.ndarray:
    """Which of the keys that ``count`` counts may occur ``least_count`` times.

    Returns a bit for every few keys, 8 MB at any size of the corpus.
    """
    counts = texts.mapInArrow(count, "range int, keys binary, counts binary")
    # A fixed number of tasks: by size alone Spark would merge them, but each range costs time however few its rows.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartition(tasks, "range").sortWithinPartitions("range")
    found = dealt.mapInArrow(_add_up(least_count), "range int, bits binary")
    out = np.zeros((_RANGES, (1 << _LOW) // _SHARED // 8), np.uint8)
    for row in found.collect():
        out[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _frequent(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    spot = keys // np.uint32(_SHARED)
    return (bits[spot >> np.uint32(3)] >> (spot & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


def _added_up(windows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal windows over a task's stretches of text, as far as they can be kept."""
    kept, rows = [], 0

    def total() -> list[pa.RecordBatch]:
        names = kept[0].schema.names
        sums = pa.Table.from_batches(kept).group_by(names[:-1], use_threads=False).aggregate([("n", "sum")])
        return sums.rename_columns(names).combine_chunks().to_batches(max_chunksize=100_000)

    for batch in windows:
        kept.append(batch)
        rows += len(batch)
        if rows > _KEPT:
            kept = total()
            rows = sum(map(len, kept))
            if rows > _KEPT // 2:  # most are new, so keeping them would save little
                yield from kept
                kept, rows = [], 0
    if kept:
        yield from total()


def _count_windows(pairs, longer, longest: int) -> Callable:
    """Windows of up to ``longest`` words with their counts; shorter ones end in nulls.

    Rare words are counted together, in a window of nulls alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in word_stream(batches):
            hashes, total = _hashes(lang, words), np.count_nonzero(codes)
            codes = np.where(_frequent(pairs.value, _keys(hashes))[codes], codes, 0)
            joined = _joined(pairs.value, hashes, codes)
            more = joined.astype(np.int8)  # how many words follow in each word's window
            for i, (at, keys) in enumerate(_longer(joined, hashes, codes, longest), 2):
                more[at[(more[at] == i - 1) & _frequent(longer.value, keys)]] = i
            rows = np.flatnonzero(codes)
            columns, key = [codes[rows]], codes[rows]
            for i in range(1, longest):
                on = np.flatnonzero(more[rows] >= i)
                column = np.zeros(len(rows), np.int64)  # 0 pads
                column[on] = codes[rows[on] + i]
                columns.append(column)
                if len(on):
                    key = np.unique(key * len(words) + column, return_inverse=True)[1]
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            kinds = pa.array(words, pa.binary()).cast(pa.string())
            picked = [np.append(column[first], 0) for column in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang), len(n) + 1), *(kinds.take(pa.array(c, mask=c == 0)) for c in picked),
                 pa.array(np.append(n, total - len(rows)))],
                ["lang", *(f"w{i}" for i in range(longest)), "n"])

    return lambda batches: _added_up(count(batches))


def count_phrases(docs: DataFrame, lang_col: str, text_col: str, longest: int, least_count: int) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in its language, if at least ``least_count`` times.

    Returns ``lang``, ``words`` (an array) and ``f``; the row without words holds
    the number of all words in the language.
    """
    texts = text_batches(docs).select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                                      F.col(text_col).alias("text"))
    send = docs.sparkSession.sparkContext.broadcast
    pairs = send(frequent_keys(texts, least_count))
    longer = send(frequent_keys(texts, least_count, _count_longer(pairs, longest)))
    names = [f"w{i}" for i in range(longest)]
    windows = texts.mapInArrow(_count_windows(pairs, longer, longest), f"lang string, {', '.join(f'{c} string' for c in names)}, n long")
    # Grouping by k columns leaves longest - k low bits set; padded windows have no phrase of that length.
    depth = longest - F.bit_count(F.grouping_id())
    words = F.array_compact(F.array(*names))
    rolled = windows.rollup("lang", *names).agg(F.sum("n").alias("f"), depth.alias("depth"), F.grouping("lang").alias("all"))
    return rolled.where("all = 0").select("lang", words.alias("words"), "f", "depth").where(
        (F.size("words") == F.col("depth")) & ((F.col("f") >= least_count) | (F.col("depth") == 0))).drop("depth")


def rank_phrases(found: DataFrame, most: int) -> DataFrame:
    """Score the phrases that ``count_phrases`` found and keep the ``most`` best of each language."""
    totals = found.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    phrases = found.where(F.size("words") > 0).select("lang", F.array_join("words", " ").alias("phrase"), "words", "f")

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    candidates = phrases.where(size > 1)
    cuts = candidates.select("lang", "phrase", F.col("f").alias("a"), size.alias("size"), "words",
                             F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counts = phrases.select("lang", "phrase", "f")
    scored = (
        cuts.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(totals, "lang")
        .withColumn("score", F.expr("cast(1000 * cast(a as decimal(19, 0)) as decimal(19, 0)) * cast(n as decimal(19, 0))"
                                    " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"))
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = candidates.where(size > 2).select("lang", "f", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("lang", "f", F.explode(F.transform(
        F.sequence(F.lit(1), size - F.col("length") + 1), lambda i: part(i, F.col("length")))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where("longer is null or longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 5, least_count: int = 100,
                 most: int = 2_000) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words in each language.

    Texts are lower-cased (A to Z), cut at punctuation and line breaks, and split
    at spaces and tabs. A phrase that occurs ``a`` times, cut in two parts that
    occur ``l`` and ``r`` times among the language's ``n`` words, scores
    floor(1000 * a * n / (l * r)); of all cuts the lowest score counts, at equal
    scores the first cut. Phrases under ``least_count`` are left out, as are those
    found inside a longer phrase that is as frequent.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``, ranked by score, then ``a``, both descending, then phrase.

    Texts without a language count as language ``und``. Null and empty texts hold
    no words; repeated rows count as often as they are there. An empty table
    gives no rows.
    """
    return rank_phrases(stored(count_phrases(docs, lang_col, text_col, longest, least_count), "phrases"), most)
