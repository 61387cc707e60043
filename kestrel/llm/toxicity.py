"""Toxicity scores by a chain of linear classifiers.

Categories are predicted one after the other. Each model sees which telling words a document holds and the
probabilities of the categories before it, so it learns how categories go together. In training those
probabilities come from models that have not seen the document (out of fold), as they will for new documents.

Telling words are found by a distributed count over the training documents; only those words' places in them, a
table of bounded size, are brought together to fit the weights.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import checkpoint_dir, ship_package

#: Labelled documents used for training, about; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Words a category may use, and the least chi-squared association and number of documents for one.
MAX_WORDS, MIN_ASSOCIATION, MIN_DOCUMENTS = 1_000, 20.0, 3
FOLDS = 3
WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Link:
    """One category's model: a weight for each telling word, for each category before it, and a constant."""

    category: str
    words: dict[str, float]
    before: list[float]
    constant: float

    def probability(self, held: set[str], earlier: Sequence[float]) -> float:
        score = (self.constant + sum(self.words[w] for w in self.words.keys() & held)
                 + sum(w * p for w, p in zip(self.before, earlier)))
        return float(1 / (1 + np.exp(-score)))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"), F.lit(1)))


def telling_words(rows: DataFrame, categories: Sequence[str]) -> list[str]:
    """Words whose presence goes with a category, by chi-squared over ``rows`` (``words`` and 0/1 ``y_<category>``)."""
    totals = rows.agg(F.count("*").alias("n"), *[F.sum(f"y_{c}").alias(c) for c in categories]).first()
    counts = (rows.select(F.explode("words").alias("word"), *[f"y_{c}" for c in categories]).groupBy("word")
              .agg(F.count("*").alias("n"), *[F.sum(f"y_{c}").alias(c) for c in categories])
              .where(F.col("n") >= MIN_DOCUMENTS).checkpoint())
    chosen: set[str] = set()
    for c in categories:
        share = totals[c] / totals.n
        excess = F.col(c) - share * F.col("n")
        chi = excess * excess / (share * (1 - share) * F.col("n") * (1 - F.col("n") / (totals.n + 1)))
        best = counts.where(chi >= MIN_ASSOCIATION).orderBy(chi.desc(), "word").limit(MAX_WORDS)
        chosen |= {r.word for r in best.select("word").collect()}
    return sorted(chosen)


def fit_weights(held: list[np.ndarray], dense: np.ndarray, y: np.ndarray, n_words: int, rounds: int = 150,
                penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on word sets and dense columns by adaptive gradient steps, both classes weighing the same.

    Returns the words' weights, the dense columns' and the constant.
    """
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    word = np.concatenate([*held, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    w, seen = np.zeros(n_words + dense.shape[1] + 1), np.full(n_words + dense.shape[1] + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, w[word], len(held)) + dense @ w[n_words:-1] + w[-1]
        off = weight * (1 / (1 + np.exp(-score)) - y)
        step = np.concatenate([np.bincount(word, off[row], n_words), dense.T @ off, [off.sum()]]) + penalty * w
        seen += step * step
        w -= 0.5 * step / np.sqrt(seen)
    return w


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
              text_col: str = "text", training_documents: int = TRAINING_DOCUMENTS) -> list[Link]:
    """Fits the chain on ``labels``, which hold 0 or 1 in one column per category; rows with a NULL are left out.

    A category whose labels are all the same gets a constant model. Without any labelled document nothing is known, and
    every probability is NULL. Each category chooses from its ``MAX_WORDS`` most telling words.
    """
    checkpoint_dir(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("int").alias(f"y_{c}") for c in categories]).dropna()
    share = min(1.0, training_documents / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (docs.select(F.col(id_col).alias("_id"), _distinct_words(F.col(text_col)).alias("words"))
            .join(F.broadcast(known), "_id").checkpoint())
    varied = [c for c, low, high in zip(categories, *(rows.agg(*[f(f"y_{c}") for c in categories]).first()
                                                      for f in (F.min, F.max))) if low != high]
    words = telling_words(rows, varied) if varied else []
    listed = F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    table = rows.select("_id", F.array_intersect("words", listed).alias("held"), *[f"y_{c}" for c in categories]).toPandas()
    table = table.sort_values("_id", ignore_index=True)
    place = {w: k for k, w in enumerate(words)}
    held = [np.array([place[w] for w in h], dtype=np.int64) for h in table.held]
    fold = np.random.default_rng(0).integers(FOLDS, size=len(table))

    links, earlier = [], np.zeros((len(table), 0))
    for c in categories:
        y = table[f"y_{c}"].to_numpy(dtype=float)

        def fit(use: np.ndarray) -> np.ndarray:
            return fit_weights([held[k] for k in np.flatnonzero(use)], earlier[use], y[use], len(words))

        w = fit(np.ones(len(table), dtype=bool))
        if not len(table):
            w[-1] = np.nan
        links.append(Link(c, {a: float(b) for a, b in zip(words, w) if abs(b) > 1e-6},
                          w[len(words):-1].tolist(), float(w[-1])))
        if c != categories[-1]:
            unseen = np.zeros(len(table))
            for k in range(FOLDS):
                v = fit(fold != k)
                for i in np.flatnonzero(fold == k):
                    unseen[i] = 1 / (1 + np.exp(-(v[held[i]].sum() + earlier[i] @ v[len(words):-1] + v[-1])))
            earlier = np.column_stack([earlier, unseen])
    return links


def score_documents(docs: DataFrame, chain: Sequence[Link], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the probability ``p_<category>`` of each category for every row of ``docs``.

    Whole texts are read. A NULL or empty text gets the probability that goes with no telling word.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(", ".join(f"p_{link.category} double" for link in chain))
    def score(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            held, earlier = set(WORD.findall((text or "").lower())), []
            for link in chain:
                earlier.append(link.probability(held, earlier))
            out.append(earlier)
        return pd.DataFrame(out, columns=[f"p_{link.category}" for link in chain])

    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("p")).select("doc_id", "p.*")
