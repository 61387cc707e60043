"""How filters interact: what each removes, alone and after the others, in every order of applying them.

Every document passes or fails each filter, so a part of the corpus is described in full by one count for each
combination of outcomes: a tensor with two entries along one axis for each filter. What a filter removes at a step is
a contraction of that tensor: earlier filters select the passing entry of their axis, the filter itself the failing one,
later filters both. All orders are thus answered from a few counts, without reading a document again.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.text import let, words
from kestrel.session import ship_package

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
LAST_ID = (1 << 63) - 1


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at the text alone; NULL counts as empty.

    A: under 200 words. B: under half of the words are different. C: over 3% capital letters A-Z. D: holds a mark
    of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("different")))
    return {
        "A": counts["n"] < 200,
        "B": 100 * counts["different"].cast("long") < 50 * counts["n"].cast("long"),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def outcome_counts(docs: DataFrame, failures: Mapping[str, Column], measures: DataFrame, part: Column,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents for each part and combination of outcomes.

    ``failures`` may depend on the text alone. One more filter, the last, fails documents whose text equals that of
    a document with a smaller id; documents without an id come last and do not fail each other. ``measures`` has
    one column ``id_col`` and 0/1 columns to count beside the documents, where NULL or no row means 0 and of
    repeated rows the greatest counts.

    Returns ``part``, ``cell`` (the failed filters as bits, the last name lowest), ``documents`` and the measures. Equal
    texts are counted together before they meet, so thousands of copies cost a few rows.
    """
    names = [c for c in measures.columns if c != id_col]
    known = measures.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(*[F.max(c).alias(f"_{c}") for c in names])
    bits = F.lit(0)
    for failed in failures.values():
        bits = bits * 2 + failed.cast("int")
    rows = docs.select(F.col(id_col), part.alias("part"), bits.alias("bits"),
                       F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256)).alias("digest"))
    rows = rows.join(known, id_col, "left").select(
        F.coalesce(id_col, F.lit(LAST_ID)).alias("id"), "part", "bits", "digest",
        *[F.coalesce(F.col(f"_{c}").cast("int"), F.lit(0)).alias(c) for c in names])
    same = ["digest", "part", "bits", *names]
    groups = (rows.groupBy("id", *same).agg(F.count("*").alias("n"))
              .groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first")))
    least = F.min("first.id").over(Window.partitionBy("digest"))
    passing = F.when(F.col("first.id") == F.col("least"), F.col("first.n")).otherwise(0)
    cells = groups.withColumn("least", least).select("part", *names, F.explode(F.array(
        F.struct((F.col("bits") * 2).alias("cell"), passing.alias("n")),
        F.struct((F.col("bits") * 2 + 1).alias("cell"), (F.col("n") - passing).alias("n")))).alias("c"))
    return cells.groupBy("part", "c.cell").agg(
        F.sum("c.n").alias("documents"), *[F.sum(F.col("c.n") * F.col(m)).alias(m) for m in names])


def contract(counts: np.ndarray, selectors: Sequence[Sequence[tuple[int, int]]]) -> np.ndarray:
    """For each row of ``selectors``, the counts at the entries it selects along each filter's axis.

    ``counts`` has one axis of length two for each filter, then one for the measures.
    """
    n = counts.ndim - 1
    chosen = np.array(selectors, dtype=np.int64)
    operands = [x for axis in range(n) for x in (chosen[:, axis], [n + 1, axis])]
    return np.einsum(counts, [*range(n), n], *operands, [n + 1, n], optimize=True)


def audit_part(counts: np.ndarray, names: str) -> pd.DataFrame:
    """One row for each order of the filters and step, from the counts of one part."""
    steps = [(order, k) for order in itertools.permutations(range(len(names))) for k in range(len(order))]

    def select(before, now, after):
        return contract(counts, [[before if order.index(f) < k else now if f == order[k] else after
                                  for f in range(len(names))] for order, k in steps])

    removed, failing = select(PASS, FAIL, ALL), select(ALL, FAIL, ALL)[:, 0]
    own = np.array([order[k] for order, k in steps])
    total = np.zeros(len(names), dtype=np.int64)
    np.add.at(total, own, removed[:, 0])
    return pd.DataFrame({
        "filter_order": ["".join(names[f] for f in order) for order, _ in steps], "step": [k + 1 for _, k in steps],
        "kept": select(PASS, PASS, ALL)[:, 0], "removed": removed[:, 0], "redundant": failing - removed[:, 0],
        "unique_fails": select(PASS, FAIL, PASS)[:, 0], "lost": list(removed[:, 1:]), "shapley": total[own]})


def audit_filters(cells: DataFrame, names: str) -> DataFrame:
    """The effect of each filter at each step of every order, for each part of ``outcome_counts``.

    ``names`` has one letter for each filter, in the order of the bits. Returns ``part``, ``filter_order``, ``step``, then
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed earlier), ``unique_fails``
    (failing this filter only), ``<measure>_lost`` for each measure, and ``shapley``: what the filter removes, summed
    over all orders. An empty table has no parts and so no rows.
    """
    ship_package(cells.sparkSession)
    measures = [c for c in cells.columns if c not in ("part", "cell", "documents")]

    def audited(key, rows):
        counts = np.zeros((1 << len(names), 1 + len(measures)), dtype=np.int64)
        counts[rows["cell"]] = rows[["documents", *measures]]
        out = audit_part(counts.reshape(*[2] * len(names), -1), names)
        for k, name in enumerate(measures):
            out[f"{name}_lost"] = [lost[k] for lost in out["lost"]]
        return out.drop(columns="lost").assign(part=key[0])

    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in measures], "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)
    return cells.groupBy("part").applyInPandas(audited, schema)
