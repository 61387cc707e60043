"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from kestrel.llm import lexical_index, lexical_search

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def plain_reading(docs, items, k=10):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    out = {}
    for item_id, text in items:
        found = []
        for doc_id, c in counts:
            m = 100 - 75 + (75 * sum(c.values()) * n_docs) // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text) if t in c)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        for rank, (score, _, _, doc_id) in enumerate(sorted(found)[:k], 1):
            out[item_id, rank] = (doc_id, -score)
    return out


@pytest.mark.parametrize("segment_bytes", [2000, 1 << 25])
def test_equals_scoring_every_document(spark, monkeypatch, segment_bytes):
    rng = random.Random(segment_bytes)
    vocabulary = [f"{rng.choice(['w', 'Ä', 'é日', '7'])}{k}" for k in range(400)]
    word = lambda: vocabulary[min(int(rng.paretovariate(0.6)), 400) - 1]
    texts = [None, "", " .\0-", "W1 w1\tw1", "w" * 70000, "a\x7fb_c"] + [
        rng.choice([" ", ", ", "\n"]).join(word() for _ in range(rng.choice([3, 40, 400]))) for _ in range(1500)]
    docs = [(k, t) for k, t in enumerate(texts)] + [(9000 + k, texts[20]) for k in range(30)] + [(7, texts[7])] * 3 + [(None, texts[9])]
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 3, 30])))) for k in range(40)]
    items += [(100, None), (101, "absent"), (102, texts[20]), (103, "A B c"), (104, "w" * 70000)]
    # One local task, so that the patched segment size reaches the function that builds them.
    segments = lexical_index.build_segments

    def small(batches):
        lexical_index.SEGMENT_BYTES = segment_bytes
        return segments(batches)

    monkeypatch.setattr(lexical_index, "build_segments", small)
    index = lexical_index.build_index(spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(2))
    got = lexical_search.search(index, spark.createDataFrame(items + items[:2], "item_id long, text string"))
    rows = got.collect()
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows} == plain_reading(docs, items)
    assert len(rows) == len({(r.item_id, r.rank) for r in rows})


def test_each_segment_is_written_and_read_alone(spark, tmp_path):
    docs = spark.range(0, 6, 1, 1).selectExpr("id AS doc_id", "concat('word', id) AS text")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        lexical_index.build_index(docs, str(tmp_path / "index"))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    (stored,) = (tmp_path / "index").glob("*.parquet")
    held = pq.ParquetFile(stored).metadata
    assert [held.row_group(k).num_rows for k in range(held.num_row_groups)] == [1, 1, 1]


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 300, 16383, 16384, 2**31 - 1, 5])
    data, ends = lexical_index.pack(numbers)
    assert lexical_index.unpack(data).tolist() == numbers.tolist() and ends[-1] == len(data)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    index = lexical_index.build_index(docs)
    assert lexical_search.search(index, items).count() == 0
    assert lexical_search.search(index, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    full = lexical_index.build_index(spark.createDataFrame([(1, "a"), (2, None)], docs.schema))
    assert lexical_search.search(full, items).count() == 0
