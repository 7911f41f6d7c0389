"""Each stage of the corpus pipeline on small rows, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, key string, print string"


def prose(seed: int, n: int = 80) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["th", "ing", "er", "an", "ou", "wh"], k=pick.randint(2, 5))) for _ in range(n))


def table(spark, rows):
    """Documents with columns whose names are also used inside the stages."""
    return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "f", "k", "p") for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    items = [(1, prose(900, 30)), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, prose(i)) for i in range(20)] + [(30, prose(3)), (31, None), (32, "12 34"), (33, prose(900, 30)), (5, prose(5))]
    table(spark, rows).write.parquet(f"{path}/documents.parquet")
    return path


def test_texts_without_letters_go(spark, folder):
    rows = [(1, prose(1)), (2, None), (3, ""), (4, "12 #"), (None, prose(2)), (1, prose(1))]
    want = sorted([rows[0], rows[4], rows[5]], key=repr)
    assert kept(corpus_pipeline.known_language(spark, table(spark, rows), folder)) == want
    unlabelled = table(spark, rows).selectExpr("* except (lang)", "cast(null as string) lang").select(*table(spark, []).columns)
    assert kept(corpus_pipeline.known_language(spark, unlabelled, folder)) == want


def test_a_missing_language_is_filled_in(spark, folder):
    rows = [(i, prose(i), "en" if i % 2 else None, "a", 1, "f", "k", "p") for i in range(10)]
    assert {r["lang"] for r in corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), folder).collect()} == {"en"}


def test_a_mix_can_be_mixed_again(spark, folder):
    docs = table(spark, [(i, prose(i)) for i in range(6)])
    once = corpus_pipeline.training_order(spark, docs, folder)
    assert corpus_pipeline.training_order(spark, once.dropDuplicates(["doc_id"]), folder).columns == once.columns


def test_one_document_of_each_group_stays(spark, folder):
    """Copies, repeated rows, one id for two texts, and rows without an id."""
    rows = [(1, prose(1)), (2, prose(1)), (None, prose(1)), (3, prose(3)), (3, prose(3)), (4, prose(4)), (4, prose(1)), (None, prose(5)), (None, prose(6)), (None, prose(6)), (7, None), (8, "")]
    want = [(1, prose(1)), (3, prose(3)), (4, prose(4)), (None, prose(5)), (None, prose(6)), (7, None)]
    assert kept(corpus_pipeline.one_of_each(spark, table(spark, rows), folder)) == sorted(want, key=repr)


def test_only_benchmark_text_goes(spark, folder):
    rows = [(1, prose(1)), (2, prose(900, 30)), (None, prose(2)), (None, prose(900, 30)), (3, None), (4, prose(4)), (4, prose(900, 30) + " x"), (5, "")]
    want = [rows[0], rows[2], rows[4], rows[5], rows[7]]
    assert kept(corpus_pipeline.free_of_benchmarks(spark, table(spark, rows), folder)) == sorted(want, key=repr)


def test_secrets_are_replaced_and_every_row_stays(spark, folder):
    """The password is made up."""
    rows = [(1, prose(1)), (2, "password: abc12345 " + prose(2)), (None, None), (3, ""), (1, prose(1))]
    clean = corpus_pipeline.free_of_secrets(spark, table(spark, rows), folder)
    assert kept(clean) == sorted([rows[0], (2, "password: [secret] " + prose(2)), *rows[2:]], key=repr)
    assert all(r["n_chars"] == len(r["text"] or "") for r in clean.collect())


def test_all_stages_in_order(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(range(20))
    used = {}
    for r in rows:
        used[r["doc_id"]] = used.get(r["doc_id"], 0) + r["mix_words"]
    assert sum(used.values()) == 1.5 * 20 * 80 and max(used.values()) <= 160


def test_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).count() == 0
