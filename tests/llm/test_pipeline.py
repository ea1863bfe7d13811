"""The pipeline's stages on small tables. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, words string"
ITEM = "which of these seven metals melts at the lowest temperature when heated slowly in dry air"


def table(spark, rows: list[tuple]):
    """Documents of (doc_id, text, lang), with a further column whose name the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), "w") for i, t, lang in rows], COLUMNS)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    items.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left(df) -> list[tuple]:
    assert df.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


def short_words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=3 + i % 2)) for i in range(n))


def test_repeated_passages_of_fifty_one_short_words_go(spark):
    passage = short_words(0, 51)
    assert len(passage) < 230
    texts = [f"{short_words(i, 80)} {passage} {short_words(10 + i, 80)}" for i in (1, 2)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = corpus_pipeline.without_repeated_passages(spark, docs, "").collect()
    assert len(left) == 2 and not any(passage in r["text"] for r in left)
    assert all(r["n_chars"] == len(r["text"]) < len(texts[0]) - 200 for r in left)


def test_one_of_each_group_stays_and_no_text_is_lost(spark, data_dir):
    a, b, c = (short_words(i, 120) for i in (1, 2, 3))
    docs = table(spark, [(4, a, "en"), (2, a, "en"), (2, a, "en"), (7, b, None), (7, c, "en"), (9, b, "en"), (None, a, "en"),
                         (10, None, "en"), (11, "", "en")])
    kept = left(corpus_pipeline.one_of_each(spark, docs, data_dir))
    assert kept == sorted([(2, a), (7, b), (7, c), (None, a), (10, None)], key=repr)


def test_benchmark_leaks_go_whatever_their_ids(spark, data_dir):
    clean, leak = short_words(4, 200), f"{short_words(5, 50)} {ITEM.replace('metals', 'solids')}! {short_words(6, 50)}"
    docs = table(spark, [(1, clean, "en"), (1, leak, "en"), (None, leak, "en"), (None, clean, "en"), (3, None, "en"), (4, "", None)])
    kept = left(corpus_pipeline.without_benchmark(spark, docs, data_dir))
    assert kept == sorted([(1, clean), (None, clean), (3, None), (4, "")], key=repr)


def test_documents_of_no_known_language_go(spark, data_dir):
    english = ["the cat sat on the mat and looked at the other cats in the house", "where do you want to go with all of those people today"]
    german = ["der Hund und die Katze sind nicht in dem Haus, sondern auf der Wiese", "wir wollen heute mit allen Leuten an das Meer fahren und schwimmen"]
    rows = [(i, f"{english[i % 2]} {i} {english[1 - i % 2]}", "en") for i in range(40)]
    rows += [(100 + i, f"{german[i % 2]} {i} {german[1 - i % 2]}", "de") for i in range(40)]
    odd = [(200, None, "en"), (201, "", None), (202, "12 34 !?", "en"), (None, rows[0][1], None), (0, rows[1][1], None)]
    kept = left(corpus_pipeline.known_language(spark, table(spark, rows + odd), data_dir))
    assert kept == sorted([r[:2] for r in rows + odd[3:]], key=repr)


def test_packing_takes_every_row(spark, data_dir):
    docs = table(spark, [(1, "a b", "en"), (1, "a b", "en"), (None, "c", None), (3, None, "en"), (4, short_words(7, 2_000), "en")])
    pieces = corpus_pipeline.packed(spark, docs, data_dir).collect()
    assert sorted(r["doc_id"] or 0 for r in pieces if r["piece"] == 0) == [0, 1, 1, 3, 4]


def test_empty_tables_pass_every_stage(spark, data_dir):
    none = table(spark, [(1, "a", "en")]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, data_dir).count() == 0


def test_all_stages_in_a_row(spark, data_dir):
    a, b = short_words(8, 150), short_words(9, 150)
    docs = table(spark, [(1, a, None), (2, a, None), (3, b, None), (4, f"{short_words(10, 60)} {ITEM}", None), (5, None, None)])
    docs.write.mode("overwrite").parquet(f"{data_dir}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, data_dir).collect()} == {1, 3, 5}
