"""The corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline
from kestrel.llm import queries

SCHEMA = "doc_id long, text string, source string"


def text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    def store(rows):
        spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)
    return store


def test_repeated_rows_count_once(spark, folder):
    rows = [(k, text(k), "s") for k in range(6)]
    root = folder(rows + rows[:1] * 30 + [(1, text(1).replace(" ", "  "), "s")])
    # One source is taken in one whole pass, so each document comes out once.
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, root).collect()) == list(range(6))


def test_one_identifier_with_two_texts(spark):
    docs = spark.createDataFrame([(0, "a b", "s"), (1, "ab", "s"), (1, "c", "s")], SCHEMA)
    got = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(0, "a b"), (1, "c")]


def test_the_mix_takes_equal_rows_one_by_one(spark):
    docs = spark.createDataFrame([(0, "a b c", "s")] * 20, SCHEMA)
    assert corpus_pipeline.mix(spark, docs, "").count() == 20


def test_clean_documents_are_mixed_in_more_often(spark, folder):
    # Made-up texts: every second document is full of symbols. Source c is taken for 3/8 of a pass.
    rows = [(k, text(k, 20) if k % 2 else text(k, 20).replace(" ", "#|$ "), "abc"[k % 3]) for k in range(1200)]
    root = folder(rows)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for taken in (queries.mixed_documents(spark, root).where("copies > 0"), corpus_pipeline.mix(spark, docs, root)):
        found = [r.doc_id % 2 for r in taken.where("source = 'c'").select("doc_id").collect()]
        assert len(found) == 150 and found.count(1) > 2 * found.count(0)


def test_documents_without_an_identifier_stay(spark, folder):
    rows = [(k if k % 2 else None, text(k), "s") for k in range(8)]
    root = folder(rows + rows[:1] * 3)
    got = corpus_pipeline.run(spark, root).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 0, 0, 0, 1, 3, 5, 7]
    assert len({tuple(r.token_ids) for r in got}) == 8


def test_documents_without_an_identifier_are_drawn_apart(spark):
    docs = spark.createDataFrame([(None, text(k, 10), "abc"[k % 3]) for k in range(90)], SCHEMA)
    taken = [sorted(r.text for r in corpus_pipeline.mix(spark, d, "").collect()) for d in (docs, docs.repartition(5, "text"))]
    assert taken[0] == taken[1]
