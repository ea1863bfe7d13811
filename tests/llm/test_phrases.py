"""Mined phrases against counting every n-gram. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest

from banqueteer.llm import phrases

DOCS = "phrase string, lang string, text string, n long"


def every_phrase(docs: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, min(longest, len(words) - i) + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if a >= f[p[i:i + k]]}
        rows = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, rest, totals[lang], -score)
                for i, (score, a, p, left, rest) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs(spark):
    """Set phrases among loose words; null, empty and long texts, odd white space, no language, repeated rows."""
    rng = random.Random(3)
    parts = ["New York", "as well as", "in the long run", "the", "a", "É été", "of", "x y", "in the", "on the other hand now"]
    texts = [(rng.choice(["en", "fr", None]), "".join(rng.choice(parts) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "])
                                                      for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    texts += [("en", None), (None, None), ("de", ""), ("en", " \t."), ("en", "go on " * 30_000), texts[0], texts[0]]
    return spark.createDataFrame([(None, *t, 1) for t in texts], DOCS)


@pytest.mark.parametrize(("longest", "least", "most"), [(5, 4, 2_000), (3, 10, 7), (2, 1, 50)])
def test_phrases_equal_counting_every_ngram(docs, longest, least, most):
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, longest=longest, least_count=least, most=most).collect())
    assert found == every_phrase([(r["lang"], r["text"]) for r in docs.collect()], longest, least, most)
    assert found


def test_scores_beyond_64_bits(spark):
    """The product behind a score may be far larger than the score."""
    big = 4_000_000_000
    counts = spark.createDataFrame([("en", [], 10 * big), ("en", ["a"], big), ("en", ["b"], big), ("en", ["a", "b"], big)],
                                   "lang string, words array<string>, f long")
    assert [tuple(r)[-5:] for r in phrases.rank_phrases(counts, 5).collect()] == [(big, big, big, 10 * big, 10_000)]


def test_empty_table(docs):
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_windows_end_where_phrases_become_rare(spark):
    """Ten words in random order: every pair is frequent, hardly any triple is, so few different windows are left."""
    words = random.Random(1).choices("abcdefghij", k=5_000)
    rows = [("en", " ".join(words))]
    texts = spark.createDataFrame(rows, "lang string, text string")
    pairs = SimpleNamespace(value=phrases.frequent_keys(texts, 20))
    longer = SimpleNamespace(value=phrases.frequent_keys(texts, 20, phrases._count_longer(pairs, 5)))
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["lang", "text"])
    (windows,) = phrases._count_windows(pairs, longer, 5)(iter([batch]))
    assert sum(windows["n"].to_pylist()) == len(words)
    assert windows.num_rows < 200


def test_equal_windows_of_a_task_are_added_up(monkeypatch):
    names = ["lang", "w0", "w1", "n"]

    def windows(*rows: tuple) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    given = [windows(("en", "go", "on", 2), ("en", "go", None, 1), (None, "go", "on", 1)), windows(("en", "go", "on", 3), ("fr", "go", "on", 5))]
    added = [tuple(r.values()) for b in phrases._added_up(iter(given)) for r in b.to_pylist()]
    assert sorted(added, key=str) == sorted([("en", "go", "on", 5), ("en", "go", None, 1), (None, "go", "on", 1), ("fr", "go", "on", 5)], key=str)
    monkeypatch.setattr(phrases, "_KEPT", 2)  # too little room: nothing is lost, equal windows may come twice
    assert sum(r["n"] for b in phrases._added_up(iter(given * 3)) for r in b.to_pylist()) == 36
    assert not list(phrases._added_up(iter([])))
