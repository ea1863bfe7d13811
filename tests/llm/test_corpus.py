"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import bisect
import hashlib
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from banqueteer.llm import (
    decontamination,
    language,
    licences,
    packing,
    quality,
    queries,
    shared,
    simhash,
    suffix_dedup,
    token_files,
    tokens,
    unigram,
    vectors,
)

DOCS = "doc_id long, text string, lang string, print string, label string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null, blank and very long texts, a null and a repeated id, and extra columns."""
    base = [words(i, 90) for i in range(12)]
    texts = [*base, base[0], base[0], base[1].replace(" ", "  ", 3), base[2] + " end", None, "", " \n\t", "a", "é漢<|endoftext|> x",
             words(99, 9_000), base[3][:200] + base[4][:220]]
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts)] + [(None, base[5], None, None, None), (3, base[3], "en", "x", "y")]
    return spark.createDataFrame(rows, DOCS).cache()


def rows_of(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def empty(docs):
    return docs.where("false")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = dict(rows_of(shared.connected_components(spark.createDataFrame(links, "a long, b long")), "node"))
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def test_simhash_groups_equal_all_pairs(docs, spark):
    found = [r for r in rows_of(simhash.near_duplicate_groups(docs), "doc_id") if r[0] is not None]
    prints = np.array([int(r[1], 16) for r in found], np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)
    assert [r[2] for r in found] == [found[i][0] for i in shared.local_roots(len(found), a, b)]
    assert simhash.near_duplicate_groups(docs).count() == docs.count()
    assert simhash.near_duplicate_groups(empty(docs)).count() == 0
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_simhash_links_prints_that_differ_in_four_bits():
    import pandas as pd

    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), k)) for p in prints[:40] for k in (3, 4, 5)]
    frame = pd.DataFrame({"print": np.array(prints, np.uint64).view(np.int64), "first_id": range(len(prints))})
    links, masks = set(), simhash.flips(4, 2)
    for prefix in range(16):
        near = [any((p >> 60) ^ m == prefix for m in masks) for p in prints]
        found = simhash._colliding(4, 2)(frame[near].assign(prefix=prefix)) if any(near) else frame[:0]
        links |= set(zip(found["a"], found["b"], strict=True)) if len(found) else set()
    x = np.array(prints, np.uint64)
    a, b = np.nonzero(np.bitwise_count(x[:, None] ^ x[None]) <= 4)
    ends = np.array(sorted(links)).T
    assert (shared.local_roots(len(x), *ends) == shared.local_roots(len(x), a, b)).all()


def removed(texts: list[bytes], length: int) -> list[tuple]:
    """What removing repeated windows leaves, by counting every window."""
    seen, out = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1)), []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            gone[i + 1:i + 1 + length] |= seen[t[i:i + length]] > 1
        rest = bytes(np.frombuffer(t, np.uint8)[~gone[1:-1]])
        out.append((len(t), len(t) - len(rest), int((gone[1:] > gone[:-1]).sum()), hashlib.sha256(rest).hexdigest()))
    return out


@pytest.mark.parametrize(("length", "together"), [(16, 6_000), (24, 2), (40, 1)])
def test_repeats_equal_counting_every_window(spark, length, together):
    rng = random.Random(length)
    parts = ["".join(rng.choice("ab") for _ in range(rng.randint(10, 80))) for _ in range(8)] + ["a" * 60, "ab" * 30, "é" * 20]
    texts = ["".join(rng.choice(parts)[rng.randint(0, 4):] + rng.choice(["", "x", str(rng.random())])
                     for _ in range(rng.randint(0, 7))) for _ in range(90)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_of(suffix_dedup.remove_repeats(table, min_bytes=length, together=together), "doc_id")
    assert [r[1:] for r in found] == removed([t.encode() for t in texts], length)


def test_repeats_of_odd_rows(docs):
    given = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    want = sorted(zip([i for i, _ in given], removed([t for _, t in given], 64), strict=True), key=str)
    found = suffix_dedup.remove_repeats(docs, min_bytes=64).collect()
    assert sorted(((r[0], tuple(r[1:])) for r in found), key=str) == want
    assert suffix_dedup.remove_repeats(empty(docs)).count() == 0
    cut = suffix_dedup.without_repeats(docs, min_bytes=64)
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(tokens.tokenizer_json())


def ids(text: str | None, end: int) -> np.ndarray:
    return np.array([*library().encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_encoder_equals_the_library():
    rng, code = random.Random(2), tokens.encoder(tokens.tokenizer_json())
    for _ in range(5_000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "ab", "é", "½", "5", ",", "'s", "漢", "́", "\xa0", "\x1c", "<|endoftext|>"])
                       for _ in range(rng.randint(0, 9)))
        assert np.frombuffer(code.encode(text), "<u4").tolist() == ids(text, 0)[:-1].tolist(), repr(text)


def test_encoder_tokenises_a_word_once_whatever_mark_follows():
    code, asked = tokens.Encoder(tokens.tokenizer_json()), []
    model = code.model
    code.model = type("Counting", (), {"tokenize": lambda _, unit: asked.append(unit) or model.tokenize(unit)})()
    text = "Überall\nsind Häuser, Häuser. Häuser; sind!?\nÜberall\nÜberall 漢字, l'eau (5) 漢字."
    assert np.frombuffer(code.encode(text), "<u4").tolist() == ids(text, 0)[:-1].tolist()
    assert len(asked) == len(set(asked))


def test_packing_places_every_token_once(docs):
    found = packing.pack_documents(docs, size=128).collect()
    texts = {r["doc_id"]: ids(r["text"], 2) for r in docs.collect()}
    assert sum(r["length"] for r in found) == sum(len(ids(r["text"], 2)) for r in docs.collect())
    for r in found:
        piece = texts[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert len(piece) == r["length"] <= 128 and zlib.crc32(piece) == r["ids_crc32"]
        assert r["piece"] == 0 or r["length"] == 128
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 128
    assert packing.pack_documents(empty(docs)).count() == 0


def test_plan_uses_the_stock_and_fills_sequences():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 256) for _ in range(20_000)) + Counter({200: 5_000, 20: 9_000})
    plan, used = packing.plan_sequences(dict(counts), 256), Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 256
        used.update({k: n * times for k, n in Counter(lengths).items()})
    assert used == counts
    # No two pieces over half a sequence share one.
    least = max(sum(k * n for k, n in counts.items()) / 256, sum(n for k, n in counts.items() if k > 128))
    assert sum(times for _, times in plan) <= 1.02 * least + 1


def best_fit_decreasing(counts: Counter, size: int) -> int:
    gaps: list[int] = []
    for length in sorted(counts.elements(), reverse=True):
        at = bisect.bisect_left(gaps, length)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else size) - length)
    return len(gaps)


@pytest.mark.parametrize("seed", range(12))
def test_plans_are_never_longer_than_best_fit(seed):
    rng = random.Random(seed)
    size = rng.choice([8, 100, 1024])
    counts = Counter(min(size, max(1, int(rng.lognormvariate(rng.uniform(1, 7), 1)))) for _ in range(rng.choice([1, 40, 3_000])))
    plan = packing.plan_sequences(dict(counts), size)
    assert sum((Counter({k: n * times for k, n in Counter(lengths).items()}) for lengths, times in plan), Counter()) == counts
    assert all(sum(lengths) <= size for lengths, _ in plan)
    assert sum(times for _, times in plan) <= best_fit_decreasing(counts, size)


def test_token_files_round_trip(docs, spark, tmp_path):
    folder = str(tmp_path / "tokens")
    files = token_files.write_token_files(docs, folder, length=64)
    found = token_files.read_token_files(files, folder).orderBy("start").collect()
    start = 0
    for r, given in zip(found, docs.orderBy("doc_id", "text").collect(), strict=True):
        want = ids(given["text"], 0)
        assert tuple(r) == (given["doc_id"], start, len(want), zlib.crc32(want))
        start += len(want)
    with pa.memory_map(files.first()["path"] + ".ids") as source:
        batch = next(iter(pa.ipc.open_stream(source)))
        assert batch.schema == token_files.sequence_schema(64, np.dtype("u2")) and len(batch["ids"][0]) == 64
    assert token_files.read_token_files(token_files.write_token_files(empty(docs), folder + "0"), folder + "0").count() == 0


def test_unigram_counts_equal_the_library(docs):
    rng, vocabulary = random.Random(4), unigram.ranked_vocabulary()
    whole = Tokenizer(models.Unigram(list(vocabulary), 0, True))
    few = (("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("ab", -2.0), ("b", -1.0), ("bab", -3.0), ("▁a", -3.0))
    small = Tokenizer(models.Unigram(list(few), 0, False))
    for tokenizer, pieces in ((whole, vocabulary), (small, few)):
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = unigram.PieceCounter(pieces)
        for _ in range(2_000):
            text = "".join(rng.choice("aabb ▁\n漢é the") for _ in range(rng.randint(0, 14)))
            assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False).ids), repr(text)
    found = Counter(map(tuple, unigram.count_tokens(docs, vocabulary).collect()))
    assert found == Counter((r["doc_id"], len(whole.encode(r["text"] or "").ids)) for r in docs.collect())


def test_leaks_survive_replaced_words_and_spare_clean_texts(spark):
    item = words(1, 30).split()
    swapped = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [words(2, 50) + " " + " ".join(item).upper() + "! " + words(3, 9), words(4, 300) + " " + " ".join(swapped),
             " ".join([*item[:15], "inserted", *item[15:]]), " ".join(item[:12]) + " " + words(5, 40), words(6, 500), None, "", "a b"]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b"), (10, words(8, 20))], "item_id long, text string")
    found = rows_of(decontamination.find_leaks(table, bench), "doc_id")
    assert found == [(0, 7, 30, 1.0), (1, 7, 25, 25 / 30), (2, 7, 30, 1.0)]
    assert decontamination.find_leaks(empty(table), bench).count() == decontamination.find_leaks(table, empty(bench)).count() == 0


@pytest.mark.parametrize("most_sent", [decontamination.MOST_SENT, 0])
def test_leaks_equal_sliding_every_item_over_every_text(spark, most_sent):
    """Items of every length from one word on, with up to a quarter of their words replaced, in texts of few words."""
    rng = random.Random(5)
    items = [(n, [f"w{rng.randrange(400)}" for _ in range(n)]) for n in range(1, 24)]
    texts = [(None, []), (500, [])]
    for key, item in items:
        for i in range(6):
            copy = list(item)
            for at in rng.sample(range(key), min(i, key // 4 + 1)):
                copy[at] = "replaced"
            pad = [[f"w{rng.randrange(400)}" for _ in range(rng.randrange(12))] for _ in "ab"]
            texts.append((key * 10 + i, pad[0] + copy + pad[1]))
    texts += [texts[-1], (None, items[9][1]), (600, [f"w{rng.randrange(400)}" for _ in range(20_000)])]
    wanted = set()
    for doc_id, words_ in texts:
        for item_id, item in items[2:]:
            best = max((sum(a == b for a, b in zip(item, words_[at:], strict=False)) for at in range(len(words_))), default=0)
            if best >= 0.8 * len(item):
                wanted.add((doc_id, item_id))
    table = spark.createDataFrame([(d, " ".join(w), "x") for d, w in texts], "doc_id long, text string, item string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items + items[:5]], "item_id long, text string")
    found = decontamination.find_leaks(table, bench, most_sent=most_sent).collect()
    assert len(found) == len({(r["doc_id"], r["item_id"]) for r in found})
    assert {(r["doc_id"], r["item_id"]) for r in found} == wanted and (None, 10) in wanted


@pytest.mark.parametrize("most_sent", [decontamination.MOST_SENT, 0])
def test_leaks_do_not_copy_the_text_for_each_hit(spark, most_sent):
    """A long text may have thousands of hits; what is compared with an item must not hold all its words."""
    item = words(1, 30)
    table = spark.createDataFrame([(1, " ".join([item] * 40))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_leaks(table, bench, most_sent=most_sent)
    assert [tuple(r) for r in found.collect()] == [(1, 7, 30, 1.0)]
    node = found._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    sides = [node.children().apply(i).output() for i in range(2)]
    assert "words" not in {side.apply(i).name() for side in sides for i in range(side.size())}


def pairs(text: str) -> set:
    found = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return set(zip(found, found[1:], strict=False))


def test_licences_equal_comparing_every_line(spark):
    statements = [t for _, t in licences.TEMPLATES]
    texts = [words(1, 40) + "\n" + statements[0], "released under the mit license\nReleased under the MIT License", statements[2].replace(": ", ":\n"),
             "This text is licensed under the GNU General Public License, version 3!", words(2, 2_000), "licensed under", None, "", "a"]
    want = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        for passage in lines + [text] * (len(lines) > 1):
            mine = pairs(passage)
            best = max((2 * len(mine & pairs(t)) / max(1, len(mine) + len(pairs(t))), n) for n, t in licences.TEMPLATES)
            if best[0] >= 0.8:
                n, top = want.get((i, best[1]), (0, 0))
                want[i, best[1]] = n + 1, max(top, best[0])
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    assert {(r[0], r[1]): tuple(r[2:]) for r in licences.scan_licences(table).collect()} == want
    assert licences.scan_licences(empty(table)).count() == 0


def test_licences_inside_lines_and_over_several(spark):
    notice = next(t for n, t in licences.TEMPLATES if n == "MIT" and t.startswith("Permission")).split()
    wrapped = "\n".join(" ".join(notice[i:i + 9]) for i in range(0, len(notice), 9))
    texts = [wrapped + "\n" + "\n".join(words(i, 8) for i in range(50)), wrapped,
             "Copyright 2020 Jane Doe. Licensed under the MIT License. See the file LICENSE for details.",
             words(60, 30) + " Licensed under the\nApache License, Version 2.0. " + words(61, 30) + "\nReleased under the MIT License."]
    found = rows_of(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")), "doc_id", "licence")
    assert found == [(0, "MIT", 1, 1.0), (1, "MIT", 1, 1.0), (2, "MIT", 1, 1.0), (3, "Apache-2.0", 1, 1.0), (3, "MIT", 1, 1.0)]


def test_licences_of_neighbouring_versions(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
           "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.\n")
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    cases = [
        ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("GPL-2.0", gnu.format("General Public License", 2)), ("GPL-3.0", gnu.format("General Public License", 3)),
        ("LGPL-2.1", gnu.format("Lesser General Public License", 2.1)), ("LGPL-3.0", gnu.format("Lesser General Public License", 3)),
        ("CC-BY-4.0", creative.format("Attribution")), ("CC-BY-SA-4.0", creative.format("Attribution-ShareAlike")),
        ("CC-BY-NC-4.0", creative.format("Attribution-NonCommercial")),
        ("MPL-2.0", "This file is licensed under the Mozilla Public License 2.0."),
        *((n, t) for n, t in licences.TEMPLATES if n in ("MIT", "BSD-2-Clause", "BSD-3-Clause")),
    ]
    table = spark.createDataFrame([(i, text + "\n" + words(i, 30)) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = rows_of(licences.scan_licences(table).select("doc_id", "licence"), "doc_id", "licence")
    assert found == [(i, name) for i, (name, _) in enumerate(cases)]


def test_language_and_quality_on_held_out_documents(spark, sf001, docs):
    found = queries.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = queries.quality_scores(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    good, bad = (scores[scores["quality"] == k]["score"].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95 and scores["score"].between(0, 1).all()
    nothing = language.identify_language(docs, {})
    assert {tuple(r)[1:] for r in nothing.collect()} == {("und", 0.0, False)}
    found = language.identify_language(docs, language.learn_languages(docs)).where("not accepted").select("lang_pred").distinct()
    assert [r[0] for r in found.collect()] == ["und"]
    untrained = quality.learn_quality(empty(docs).withColumn("quality", F.lit(1)))
    assert quality.score_quality(docs, untrained).where("score = 0.5").count() == docs.count()


def test_documents_in_an_unlearned_language_are_rejected(spark, sf001):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    learned = language.learn_languages(table.where(~held_out & (F.col("lang") != "fr")))
    found = language.identify_language(table.where(held_out), learned).join(table.select("doc_id", "lang"), "doc_id")
    rejected = dict(found.groupBy(F.col("lang") == "fr").agg(F.avg((~F.col("accepted")).cast("int"))).collect())
    assert rejected[True] > 0.3 and rejected[False] < 0.01


def test_vector_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    rows = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.04, base[:5] * 3, base[:5]]).astype(np.float32)
    labels = [i % 3 for i in range(60)] + [i % 3 for i in range(30)] + [i % 3 for i in range(5)] * 2
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, [None] * 16, 1), (204, rows[0].tolist(), None),
           (205, [1.0], 1)]
    table = spark.createDataFrame([(i, r.tolist(), k) for i, (r, k) in enumerate(zip(rows, labels, strict=True))] + odd,
                                  "vec_id long, embedding array<float>, label int")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)) & ~np.eye(len(rows), dtype=bool)
    root = shared.local_roots(len(rows), *np.nonzero(near))
    want = [(i, int(near[i].sum()), int(root[i]), int(root[i]) == i) for i in range(len(rows))]
    for leaf_size in (1_000, 4):  # small leaves are also compared in blocks
        found = rows_of(vectors.near_duplicate_vectors(table, leaf_size=leaf_size, trees=8, spill=0.08), "vec_id")
        assert found == want + [(i, 0, i, True) for i in range(200, 206)]
    assert vectors.near_duplicate_vectors(empty(table)).count() == 0


def test_vectors_of_every_length_link(spark):
    """Links stay within a length, also for vectors longer or shorter than most."""
    rows = [[1.0, i / 50] for i in range(0, 200, 20)] + [[1.0, 2.0, 3.0], [2.0, 4.0, 6.01], [1.0], [5.0], [1.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, r, "a") for i, r in enumerate(rows)], "vec_id long, embedding array<double>, label string")
    for leaf_size in (1_000, 2):
        found = {r[0]: r[1:] for r in rows_of(vectors.near_duplicate_vectors(table, leaf_size=leaf_size), "vec_id")}
        assert [found[i] for i in range(10, 15)] == [(1, 10, True), (1, 10, False), (1, 12, True), (1, 12, False), (0, 14, True)]
