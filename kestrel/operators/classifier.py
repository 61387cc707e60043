"""A one-hidden-layer softmax classifier (ReLU units) trained across partitions.

Each round broadcasts the parameters; every partition runs mini-batch Adam
over its own rows (``mapInPandas``) and returns its parameters with its row
count; the driver averages them weighted by rows. Only parameters, never
rows, reach the driver, so the work grows with the partitions, not with one
machine. Prediction is a ``mapInPandas`` with broadcast parameters.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import ship_package


class SoftmaxMLP:
    """``softmax(relu(x W1 + b1) W2 + b2)`` over ``classes`` outputs."""

    def __init__(self, dim: int, hidden: int, classes: int, seed: int = 42):
        rng = np.random.default_rng(seed)
        self.p = {"W1": rng.normal(0, np.sqrt(2.0 / dim), (dim, hidden)), "b1": np.zeros(hidden),
                  "W2": rng.normal(0, np.sqrt(1.0 / hidden), (hidden, classes)), "b2": np.zeros(classes)}

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        h = np.maximum(x @ self.p["W1"] + self.p["b1"], 0.0)
        z = h @ self.p["W2"] + self.p["b2"]
        z = z - z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return h, e / e.sum(axis=1, keepdims=True)

    def grads(self, x: np.ndarray, y: np.ndarray, l2: float) -> dict:
        h, prob = self.forward(x)
        d = prob.copy()
        d[np.arange(len(y)), y] -= 1.0
        d /= len(y)
        dh = (d @ self.p["W2"].T) * (h > 0)
        return {"W2": h.T @ d + l2 * self.p["W2"], "b2": d.sum(0),
                "W1": x.T @ dh + l2 * self.p["W1"], "b1": dh.sum(0)}


def _local_rounds(model: SoftmaxMLP, frames: Iterator[pd.DataFrame], epochs: int, batch: int, lr: float,
                  l2: float, seed: int) -> int:
    data = [f for f in frames if len(f)]
    if not data:
        return 0
    pdf = pd.concat(data)
    x = np.stack(pdf["features"].to_numpy()).astype(float)
    y = pdf["y"].to_numpy().astype(int)
    m = {k: np.zeros_like(v) for k, v in model.p.items()}
    s = {k: np.zeros_like(v) for k, v in model.p.items()}
    rng, t = np.random.default_rng(seed), 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for start in range(0, len(y), batch):
            pick = order[start:start + batch]
            g = model.grads(x[pick], y[pick], l2)
            t += 1
            for k, gr in g.items():
                m[k] = 0.9 * m[k] + 0.1 * gr
                s[k] = 0.999 * s[k] + 0.001 * gr * gr
                model.p[k] -= lr * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(s[k] / (1 - 0.999 ** t)) + 1e-8)
    return len(y)


def _blob(obj) -> bytes:
    buf = io.BytesIO()
    pickle.dump(obj, buf)
    return buf.getvalue()


def fit_mlp(spark: SparkSession, train: DataFrame, dim: int, classes: int, hidden: int = 32, rounds: int = 30,
            local_epochs: int = 5, batch: int = 64, lr: float = 0.01, l2: float = 1e-4,
            seed: int = 42) -> SoftmaxMLP:
    """Fit on ``train`` (``features array<double>``, ``y int`` in 0..classes-1)."""
    ship_package(spark)
    model = SoftmaxMLP(dim, hidden, classes, seed)
    data = train.select("features", F.col("y").cast("int").alias("y")).cache()
    for r in range(rounds):
        bc = spark.sparkContext.broadcast(model)

        def run(frames: Iterator[pd.DataFrame], _bc=bc, _r=r) -> Iterator[pd.DataFrame]:
            local = pickle.loads(pickle.dumps(_bc.value))
            n = _local_rounds(local, frames, local_epochs, batch, lr, l2, seed + _r)
            if n:
                yield pd.DataFrame({"blob": [_blob(local.p)], "n": [n]})

        parts = data.mapInPandas(run, "blob binary, n long").collect()
        total = sum(p["n"] for p in parts)
        if total:
            params = [(pickle.loads(p["blob"]), p["n"] / total) for p in parts]
            model.p = {k: sum(q[k] * w for q, w in params) for k in model.p}
        bc.unpersist()
    data.unpersist()
    return model


def predict_mlp(spark: SparkSession, model: SoftmaxMLP, rows: DataFrame, key: str) -> DataFrame:
    """``(key, class_index)``: the most probable class of each row's ``features``."""
    bc = spark.sparkContext.broadcast(model)
    key_type = rows.schema[key].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = bc.value
        for pdf in frames:
            if len(pdf):
                _, prob = m.forward(np.stack(pdf["features"].to_numpy()).astype(float))
                yield pd.DataFrame({key: pdf[key].to_numpy(), "class_index": prob.argmax(axis=1).astype("int32")})

    return rows.select(key, "features").mapInPandas(run, f"{key} {key_type}, class_index int")
