"""Runs of repeated words against trying every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from banqueteer.llm import periodic_runs as runs


def every_run(words: list, least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            shorter = any(words[at:at + length - q] == words[at + q:at + length] for q in range(1, period))
            if end > at and length >= max(least_words, least_periods * period) and not shorter:
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(rng: random.Random) -> list[bytes]:
    return [w for _ in range(rng.randint(0, 5)) for w in rng.choices([b"a", b"b", b"c"], k=rng.randint(1, 5)) * rng.randint(1, 7)]


def test_lyndon_lengths_equal_comparing_every_ending():
    rng = random.Random(1)
    for _ in range(300):
        codes = rng.choices(range(rng.randint(1, 4)), k=rng.randint(1, 25))
        longest = [max(k for k in range(1, len(codes) - i + 1)
                       if all(codes[i:i + k] < codes[i + j:i + k] for j in range(1, k))) for i in range(len(codes))]
        assert runs.lyndon_lengths(np.array(codes)).tolist() == longest, codes


@pytest.mark.parametrize(("least_words", "least_periods"), [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_trying_every_period(least_words, least_periods):
    rng = random.Random(least_words)
    for _ in range(400):
        texts = [looping_words(rng) for _ in range(3)]
        found = runs.runs_of_texts(texts, least_words, least_periods)
        assert found == [every_run(t, least_words, least_periods) for t in texts], texts


def test_odd_rows(spark):
    """Null, blank and empty texts, repeated and null ids, other white space, a long text and extra columns."""
    loop = "so it goes " * 5
    long = " ".join(f"w{i % 70}" for i in range(40_000))
    texts = [(1, None), (2, ""), (3, " \n\t"), (4, loop + "on"), (4, loop + "on"), (None, "x " * 6), (5, long),
             (6, "a\u00a0b " * 8), (7, "x x x x x")]
    docs = spark.createDataFrame([(*t, "r", "s") for t in texts], "doc_id long, text string, runs string, collapsed string")
    found = {r["doc_id"]: r for r in runs.periodic_runs(docs).collect()}
    spans = {k: [tuple(run) for run in r["runs"]] for k, r in found.items()}
    assert spans == {1: [], 2: [], 3: [], 4: [(0, 15, 3)], None: [(0, 6, 1)], 5: [(0, 40_000, 70)], 6: [(0, 8, 1)], 7: []}
    assert found[4]["collapsed"] == "so it goes on" and found[None]["collapsed"] == "x" and found[1]["collapsed"] == ""
    figures = runs.summarise_runs(runs.periodic_runs(docs))
    assert figures.count() == len(texts)
    assert figures.where("doc_id = 4").first()["exponent_milli"] == 5000
    assert figures.where("doc_id = 1").first()["start"] is None
    assert runs.periodic_runs(docs.where("false")).count() == 0
