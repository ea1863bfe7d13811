"""The language model: exact counts, probabilities that sum to 1, and a gain on texts it hasn't seen.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from banqueteer.llm import language_model as lm


@pytest.fixture(scope="module")
def docs(spark):
    """Texts in two made-up languages of a few hundred words; null, empty, blank and long ones, repeated and null ids."""
    rng = random.Random(5)
    tongues = [["".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(300)] for letters in ("abcde", "vwxyzÉ")]
    texts = [" ".join(t[min(int(rng.expovariate(0.03)), 299)] for _ in range(rng.randint(1, 150))) for t in tongues for _ in range(150)]
    texts += [None, "", " \t\n", "A a\x0bA a", "zz " * 20_000]
    rows = [(i, t, 1.0, "w") for i, t in enumerate(texts)] + [(None, "a b", None, None), (3, texts[3], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, word string").cache()


@pytest.mark.parametrize("sent", [5, 100_000])
def test_counts_and_base_scores_equal_counting_every_word(docs, sent):
    learned = docs.where("doc_id % 3 != 0")
    model = lm.learn_language_model(learned, frequent=20, classes=8, sent=sent)
    counts = Counter(w for r in learned.collect() for w in lm.words_of(r["text"]))
    total = sum(counts.values())
    expected = []
    for r in docs.collect():
        words = lm.words_of(r["text"])
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        expected.append((r["doc_id"], len(words), sum(counts[w] > 0 for w in words), total, round(base, 5)))
    found = lm.score_texts(docs, model).collect()
    assert Counter((*r[:4], round(r["base_score"], 5)) for r in found) == Counter(expected)
    unseen = [r for r in found if r["doc_id"] is not None and r["doc_id"] % 3 == 0 and r["doc_id"] < 300]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) * 0.97


def test_probabilities_of_all_words_sum_to_one(docs):
    """The outputs that may follow a word sum to 1, and so do the words of each spelling class with one never seen."""
    model = lm.learn_language_model(docs, frequent=10, classes=4)
    outputs = model.outputs
    pairs = np.array([[11, code] for code in range(len(outputs.counts))])
    after = model.network.log_probabilities(pairs.ravel(), np.repeat(np.arange(len(pairs)), 2))[1::2]
    assert np.exp(after).sum() == pytest.approx(1, abs=1e-4)
    counts = {r["word"].encode(): r["n"] for r in model.vocabulary.collect()}
    codes = outputs.codes(list(counts))
    assert np.bincount(codes, list(counts.values())).tolist() == outputs.counts.tolist()
    assert np.bincount(codes).tolist() == outputs.kinds.tolist()


def test_many_texts_are_split_like_one():
    """Splitting texts together gives the words of each, with its end, whatever white space they hold."""
    texts = [None, "", " \t\n", "A a\x0bA\x1c a", "  É b\x85c\u2003D ", "x", "\x0c y  z\r\n"]
    words, word, text = lm._split(pa.array(texts))
    words = lm._as_bytes(words)
    assert [[words[i] for i in word[text == row]] for row in range(len(texts))] == [lm.words_of(t) for t in texts]


def test_every_word_is_learned_from(docs):
    learned = docs.select("doc_id", "text")
    model = lm.learn_language_model(learned, frequent=10, classes=4)
    train = lm._training(model.outputs, model.network, 0)
    used = learned.mapInArrow(train, "part int, used long, weights binary").where("part = 0").selectExpr("sum(used)").first()[0]
    assert used == model.tokens


def test_empty_tables(docs):
    nothing = lm.learn_language_model(docs.where("false"))
    found = lm.score_texts(docs, nothing)
    assert found.count() == docs.count() and found.where("n_known > 0 or score > 1e-3").count() == 0
    assert lm.score_texts(docs.where("false"), nothing).count() == 0
