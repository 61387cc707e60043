"""Jobs with no SQL statement, checked against plain-Python readings of the same rules."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from kestrel.operators import patterns as pt
from kestrel.plans import corpus, learning, patterns


def python_corpus(docs):
    """Vocabulary, encoded lines and the id stream of a list of (doc_id, text), read in plain Python."""
    lines = []
    for doc_id, text in sorted(docs):
        parts = (text or "").split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        lines += [(doc_id, i, line.split()) for i, line in enumerate(parts)]
    count, first = {}, {}
    for doc_id, i, toks in lines:
        for p, t in enumerate(toks):
            count[t] = count.get(t, 0) + 1
            first.setdefault(t, (doc_id, i, p))
    eos = count.pop("<eos>", 0) + len(lines)
    first.pop("<eos>", None)
    order = sorted(count, key=lambda t: (-count[t], first[t]))
    vocab = {"<eos>": (0, eos), **{t: (i + 1, count[t]) for i, t in enumerate(order)}}
    if "<unk>" not in vocab:
        vocab["<unk>"] = (len(vocab), 0)
    encoded = {(d, i): [vocab[t][0] for t in toks] + [0] for d, i, toks in lines}
    return vocab, encoded


@pytest.fixture(scope="module")
def small_corpus(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_vocabulary_and_encoding_equal_a_plain_reading(spark, small_corpus):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()]
    vocab, encoded = python_corpus(docs)
    got = {r["token"]: (r["id"], r["count"]) for r in corpus.vocabulary(spark, small_corpus).collect()}
    assert got == vocab
    enc = {(r["doc_id"], r["line_no"]): list(r["ids"]) for r in corpus.token_encode(spark, small_corpus).collect()}
    assert enc == encoded


def test_token_batches_equal_a_plain_reading(spark, small_corpus):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small_corpus}/documents.parquet").collect()]
    _, encoded = python_corpus(docs)
    stream = [i for key in sorted(encoded) for i in encoded[key]]
    batch, steps = 20, 35
    nb = (len(stream) - 1) // (batch * steps)
    length = nb * steps
    want = {}
    for j in range(batch):
        lane = stream[j * length:(j + 1) * length + 1]
        for b in range(nb):
            want[(b, j)] = (lane[b * steps:(b + 1) * steps], lane[b * steps + 1:(b + 1) * steps + 1])
    got = {(r["batch_no"], r["lane"]): (list(r["inputs"]), list(r["labels"]))
           for r in corpus.token_batches(spark, small_corpus, batch, steps).collect()}
    assert got == want


def simulate_fill(order, ticks, horizon=20):
    """One buy order queued at its price over the next ticks, step by step."""
    start = next((i for i, t in enumerate(ticks) if t["time_ms"] == order["time_ms"]), None)
    if start is None:
        return None, None, None
    price, qty = order["price"], order["qty"]
    t0 = ticks[start]
    queue = t0["bid_qty"] - qty if t0["bid_price"] == price else 0
    last_ms = t0["time_ms"]
    for k in range(1, horizon + 1):
        if start + k >= len(ticks):
            break
        t, prev = ticks[start + k], ticks[start + k - 1]
        last_ms = t["time_ms"]
        change = t["cum_volume"] - prev["cum_volume"]
        fall = (prev["bid_qty"] - t["bid_qty"] if t["bid_price"] == prev["bid_price"] == price
                and t["bid_qty"] < prev["bid_qty"] else 0)
        if t["last"] < price:
            return t["last"], qty, t["time_ms"]
        if t["last"] == price and change > 0 and change > queue:
            return price, min(qty, change - queue), t["time_ms"]
        if t["last"] > price or (t["last"] == price and change == 0):
            queue -= fall
        elif t["last"] == price and change > 0:
            queue -= change
    return 0.0, 0, last_ms


def test_best_shape_is_the_top_score_with_ties_to_the_higher_number(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    prices = spark.read.parquet(f"{root}/prices.parquet")
    rng = np.random.default_rng(11)
    shapes = [[float(v) for v in np.cumsum(rng.normal(size=20)) + 50] for _ in range(6)]
    shapes.append(list(shapes[0]))  # a copy ties with template 1 everywhere
    templates = spark.createDataFrame([(i + 1, s) for i, s in enumerate(shapes)], "shape_no int, points array<double>")
    scores = patterns.shape_similarity(prices, templates).collect()
    best = {}
    for r in scores:
        if r["score"] is not None:
            cur = best.get(r["symbol"])
            if cur is None or (r["score"], r["shape_no"]) > cur:
                best[r["symbol"]] = (r["score"], r["shape_no"])
    got = {r["symbol"]: (r["score"], r["shape_no"]) for r in patterns.best_shape(prices, templates).collect()}
    assert got == best and got
    assert all(no != 1 for _, no in got.values())


def exact_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    return float(((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum())
                 / (len(pos) * len(neg)))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_vectors_are_classed_by_their_first_elements(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where("label is not null and embedding is not null").collect()
    first = {r.vec_id: [v or 0.0 for v in [*r.embedding, 0, 0, 0, 0][:4]] for r in rows}
    classes = {k: v.index(max(v)) for k, v in first.items()}
    got = {r.vec_id: r.predicted for r in learning.mlp_classify(spark, root).collect()}
    held_out = [classes[k] for k in got]
    assert set(got.values()) <= set(classes.values())
    assert np.mean([classes[k] == p for k, p in got.items()]) > np.bincount(held_out).max() / len(got)


def test_planted_class_of_odd_vectors(spark):
    vectors = [[1.0, 3.0, 3.0, 2.0, 9.0], [-1.0, None, -2.0, -3.0], [-1.0], [], [-4.0, -3.0, -2.0, -1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "k int, v array<double>")
    assert [r[0] for r in df.orderBy("k").select(learning.planted_class(F.col("v"))).collect()] == [1, 1, 1, 0, 3]
