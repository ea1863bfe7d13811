"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model predicts a frequent word, or the spelling class of a rare one, from the
last two words and the average of all words before. Each of these adds a learned
vector; its products with the vectors of all outputs, normalised, are the
probabilities. Within its class a rare word counts by its frequency. So the
probabilities of all words, and of one more for whatever was never seen, sum to 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from banqueteer.llm.shared import stored, text_batches

#: Closes every text and counts as a word; no word holds white space.
END = b"\n"
#: Added to each word's count, and given to a word never seen.
_EXTRA = 0.1
#: Figures that describe the words further back.
_TRAITS = 16
#: Bytes of text looked at together; a longer text is looked at whole.
_TOGETHER = 1 << 22


def words_of(text: str | None) -> list[bytes]:
    """The lower-case (A to Z) words between ASCII white space, and the end."""
    return [*(text or "").encode().lower().split(), END]


@dataclass
class Outputs:
    """What the model predicts: frequent words first, then classes of rare words by their first two letters.

    ``counts`` holds how often each occurs; ``kinds`` how many different words a class has.
    """

    words: list[str]
    starts: list[str]
    counts: np.ndarray
    kinds: np.ndarray

    def codes(self, words: list[bytes]) -> np.ndarray:
        """The output of each word."""
        frequent = {w.encode(): i for i, w in enumerate(self.words)}
        classes, other = {s: len(self.words) + i for i, s in enumerate(self.starts)}, len(self.counts) - 1
        return np.array([frequent[w] if w in frequent else classes.get(w.decode()[:2], other) for w in words], np.int64)


def _added(rows: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``rows`` by the number in ``at``."""
    width = rows.shape[1]
    cells = (at[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, rows.ravel(), size * width).astype(np.float32).reshape(size, width)


class LogBilinear:
    """Weights of the model: vectors of the outputs and of what stands before them."""

    def __init__(self, counts: np.ndarray, width: int, seed: int = 1):
        random = np.random.default_rng(seed)
        n = len(counts)
        self.usual = np.log((counts + _EXTRA) / (counts + _EXTRA).sum()).astype(np.float32)
        self.traits = random.normal(size=(_TRAITS, n)).astype(np.float32)  # of words further back; fixed
        out = random.normal(scale=0.3, size=(n, width + 1))
        self.weights = [out, np.zeros((n + 1, width)), np.zeros((n + 1, width)), np.zeros((_TRAITS, width))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def before(self, codes: np.ndarray, text: np.ndarray, block: int = 2_048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word, the last word, the one before that, and the average traits of all earlier words of its text."""
        n, none = len(codes), len(self.usual)
        starts = np.append(True, text[1:] != text[:-1])[:n]
        begins, text = np.flatnonzero(starts), np.cumsum(starts) - 1
        place = np.arange(n) - begins[text]
        last = np.where(place > 0, np.roll(codes, 1), none)
        second = np.where(place > 1, np.roll(codes, 2), none)
        far, traits = np.empty((n, _TRAITS), np.float32), np.ascontiguousarray(self.traits.T)
        total, at_start = np.zeros(_TRAITS), np.empty((len(begins), _TRAITS))
        for i in range(0, n, block):  # a block and its sums stay in the processor's cache
            rows = slice(i, i + block)
            here = traits[codes[rows]]
            sums = np.cumsum(here, axis=0, dtype=float)
            sums += total
            total = sums[-1].copy()
            sums -= here
            at_start[text[rows][starts[rows]]] = sums[starts[rows]]
            sums -= at_start[text[rows]]
            sums /= place[rows, None] + 3.0
            far[rows] = sums
        return last, second, far

    def _expected(self, last: np.ndarray, second: np.ndarray, far: np.ndarray) -> np.ndarray:
        _, one, two, rest = self.weights
        return one[last] + two[second] + far @ rest

    def learn(self, codes: np.ndarray, text: np.ndarray, state: list, random: np.random.Generator, batch: int = 512,
              noise: int = 64, rate: float = 0.1) -> None:
        """Noise-contrastive estimation: tell each word from ``noise`` words drawn by frequency, in AdaGrad steps."""
        last, second, far = self.before(codes, text)
        order, share = random.permutation(len(codes)), np.cumsum(np.exp(self.usual.astype(float)))
        odds = np.float32(np.log(noise))  # a double would turn all that follows into doubles
        for begin in range(0, len(order), batch):
            rows = order[begin:begin + batch]
            word, a, b, c = codes[rows], last[rows], second[rows], far[rows]
            drawn = np.minimum(np.searchsorted(share, random.random(noise) * share[-1]), len(share) - 1)
            out = self.weights[0]
            hidden = np.ones((len(rows), out.shape[1]), np.float32)
            hidden[:, :-1] = self._expected(a, b, c)
            own, others = out[word], out[drawn]
            # A word's usual log-probability is part of its score, so it cancels against the noise's.
            true = 1 / (1 + np.exp(np.einsum("ij,ij->i", hidden, own) - odds))
            false = hidden @ others.T
            np.exp(np.subtract(odds, false, out=false), out=false)
            false += 1
            np.divide(-1, false, out=false)
            back = true[:, None] * own + false @ others
            n = len(out)
            steps = [_added(np.concatenate([true[:, None] * hidden, false.T @ hidden]), np.concatenate([word, drawn]), n),
                     _added(back[:, :-1], a, n + 1), _added(back[:, :-1], b, n + 1), c.T @ back[:, :-1]]
            for weight, step, past in zip(self.weights, steps, state, strict=True):
                past += step * step
                weight += rate * step / np.sqrt(past + 1e-2)

    def log_probabilities(self, codes: np.ndarray, text: np.ndarray, block: int = 1_024) -> np.ndarray:
        """The natural logarithm of each word's probability, normalised over all outputs."""
        last, second, far = self.before(codes, text)
        out, found = self.weights[0], np.empty(len(codes))
        outputs = np.concatenate([out[:, :-1].T, (self.usual + out[:, -1])[None]])
        expected = np.ones((block, len(outputs)), np.float32)  # the last column carries the usual log-probability
        scores, every = np.empty((block, len(out)), np.float32), np.ones(len(out), np.float32)
        for i in range(0, len(codes), block):
            here = slice(i, min(i + block, len(codes)))
            n = here.stop - i
            expected[:n, :-1] = self._expected(last[here], second[here], far[here])
            np.matmul(expected[:n], outputs, out=scores[:n])
            own = scores[np.arange(n), codes[here]]
            np.exp(scores[:n], out=scores[:n])
            found[here] = own - np.log(scores[:n] @ every)
        return found


@dataclass
class Model:
    """A trained model with the word counts it rests on.

    ``vocabulary`` (word, n) holds every word of the training texts; ``common``
    the counts of the most frequent ones, as sent to the executors.
    """

    outputs: Outputs
    network: LogBilinear
    vocabulary: DataFrame
    common: dict[bytes, int]
    tokens: int
    kinds: int


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (id, text), a few megabytes of text together."""
    for batch in batches:
        group = np.cumsum(pc.fill_null(pc.binary_length(batch[1]), 0).to_numpy(), dtype=np.int64) // _TOGETHER
        for begin, end in pairwise([0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]):
            if begin < end:
                yield batch.slice(begin, end - begin)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words, and for each word of all texts in turn which one it is and its text; as ``words_of`` splits them."""
    # With a space behind it, every text has an empty last part: that one is its end, other empty parts are dropped.
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")))
    coded, sizes = parts.flatten().dictionary_encode(), parts.value_lengths().to_numpy()
    blank, word = pc.equal(coded.dictionary, ""), coded.indices.to_numpy()
    used = word != pc.index(blank, True).as_py()
    used[np.cumsum(sizes) - 1] = True
    return pc.if_else(blank, END.decode(), coded.dictionary), word[used], np.repeat(np.arange(len(texts)), sizes)[used]


def _as_bytes(words: pa.Array) -> list[bytes]:
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _in_groups(batches):
        words, word, _ = _split(rows[1])
        yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(word))], ["word", "n"])


#: Parts in which weights travel, so that averaging them is shared out over tasks.
_PARTS = 32


def _training(outputs: Outputs, network: LogBilinear, seed: int) -> Callable:
    """Train on every word of a task's texts; returns the weights in parts, times the words they were trained on."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, used = [np.zeros_like(w) for w in network.weights], 0
        random = np.random.default_rng((seed, TaskContext.get().partitionId()))
        for rows in _in_groups(batches):
            words, word, text = _split(rows[1])
            network.learn(outputs.codes(_as_bytes(words))[word], text, state, random)
            used += len(word)
        if used:
            parts = np.array_split(np.concatenate([w.ravel() for w in network.weights]).astype(float) * used, _PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([used] * _PARTS, pa.int64()),
                                              pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "used", "weights"])

    return train


def _sum_weights(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.sum([np.frombuffer(w) for w in rows["weights"]], axis=0)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "used": [rows["used"].sum()], "weights": [total.tobytes()]})


def _most_frequent(vocabulary: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words reach.

    The count comes from a tally by magnitude, so no task sorts or sends more than it holds of them.
    """
    magnitude = F.floor(F.log2("n") * 16)
    tally = vocabulary.groupBy(magnitude.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).collect()
    least, words = float("inf"), 0
    for row in tally:
        words += row["words"]
        if words > most:
            break
        least = row["size"]
    return vocabulary.where(magnitude >= least)


def learn_language_model(docs: DataFrame, text_col: str = "text", frequent: int = 192, classes: int = 64, width: int = 16,
                         rounds: int = 1, sent: int = 100_000) -> Model:
    """Count all words of ``docs`` and train a log-bilinear model on all of them.

    The model has ``frequent`` words and ``classes`` spelling classes as outputs.
    In each of ``rounds`` every task trains on all words of its texts, starting from
    the same weights; the tasks' weights are then averaged. What reaches the driver
    is a model of fixed size and the counts of ``sent`` words.

    Null texts are empty, and an empty text still has its end to learn from. An
    empty table gives a model under which every word is as if never seen.
    """
    texts = text_batches(docs).select(F.lit(0).alias("row"), F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counted, "vocabulary")
    tokens, kinds = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = vocabulary.orderBy(F.desc("n"), "word").limit(frequent).toPandas()
    rare = vocabulary.where(~F.col("word").isin(top["word"].to_list())).groupBy(F.substring("word", 1, 2).alias("start"))
    starts = rare.agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    starts = starts.orderBy(F.desc("n"), "start").limit(classes - 1).toPandas()
    counts, different = [*top["n"], *starts["n"]], [1] * len(top) + [*starts["kinds"]]
    outputs = Outputs(top["word"].to_list(), starts["start"].to_list(), np.array([*counts, tokens - sum(counts)], float),
                      np.array([*different, kinds - sum(different)], float))
    network = LogBilinear(outputs.counts, width)
    for turn in range(rounds):
        trained = texts.mapInArrow(_training(outputs, network, turn), "part int, used long, weights binary")
        parts = trained.groupBy("part").applyInPandas(_sum_weights, "part int, used long, weights binary").collect()
        if parts:
            flat = np.concatenate([np.frombuffer(p["weights"]) / p["used"] for p in sorted(parts, key=lambda p: p["part"])])
            ends = np.cumsum([w.size for w in network.weights])[:-1]
            network.weights = [part.reshape(w.shape).astype(np.float32)
                               for part, w in zip(np.split(flat, ends), network.weights, strict=True)]
    common = {r["word"].encode(): r["n"] for r in _most_frequent(vocabulary, sent).collect()}
    common |= {w.encode(): n for w, n in zip(top["word"], top["n"].to_list(), strict=True)}
    return Model(outputs, network, vocabulary, common, tokens, kinds)


_SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in ("n_tokens", "n_known")),
                     *((c, pa.float64()) for c in ("base_score", "score")),
                     ("rare", pa.list_(pa.struct([("word", pa.string()), ("times", pa.int32())])))])


def _scoring(sent, total: float) -> Callable:
    """Score texts as far as the words sent to the executors go; the others are listed with their number."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outputs, network, common = sent.value
        frequent, row = len(outputs.words), TaskContext.get().partitionId() << 40
        spread = np.log10(outputs.counts + _EXTRA * (outputs.kinds + 1))
        spread[:frequent] = 0
        for rows in _in_groups(batches):
            ids, (words, word, text) = rows[0], _split(rows[1])
            known = _as_bytes(words)
            codes = outputs.codes(known)[word]
            counts = np.array([common.get(w, 0) for w in known])
            n, weight = counts[word], np.where(counts > 0, np.log10(counts + _EXTRA), 0)[word]
            chance = network.log_probabilities(codes, text) / np.log(10) - spread[codes] + np.where(codes >= frequent, weight, 0)
            pairs, times = np.unique((text * len(words) + word)[n == 0], return_counts=True)
            others = words.take(pa.array(pairs % len(words)))
            ends = np.searchsorted(pairs, np.arange(len(ids) + 1) * len(words)).astype(np.int32)
            rare = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([others, pa.array(times, pa.int32())], ["word", "times"]))
            sizes = np.bincount(text, minlength=len(ids))
            columns = [
                np.arange(row, row + len(ids)), ids, sizes, np.bincount(text, n > 0, len(ids)).astype(int),
                np.bincount(text, weight, len(ids)) - sizes * np.log10(total), np.bincount(text, chance, len(ids)),
            ]
            row += len(ids)
            figures = [pa.array(c, t) for c, t in zip(columns, _SCORED.types, strict=False)]
            yield pa.RecordBatch.from_arrays([*figures, rare], schema=_SCORED)

    return score


def score_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text under the model, and under word frequencies alone.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` by frequencies and ``score`` by the
    model. Words beyond those sent to the executors are joined to their counts.

    A null text is empty: it has its end alone. Null and repeated ids keep a row
    each. An empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.outputs, model.network, model.common))
    rows = text_batches(docs).select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    schema = ("row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
              "rare array<struct<word:string,times:int>>")
    scored = stored(rows.mapInArrow(_scoring(sent, model.tokens + _EXTRA * (model.kinds + 1)), schema), "scored-texts")
    met = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.inline("rare")).join(model.vocabulary, "word", "left").groupBy("row")
        .agg(F.sum(F.col("times") * F.log10(met + _EXTRA)).alias("more"), F.sum(F.when(met > 0, F.col("times"))).alias("met"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
