"""Returns-based style analysis: long-only benchmark weights that best track a fund.

For each fund and each trailing window of ``num`` aligned dates, find weights
``w >= 0`` with ``sum(w) = 1`` minimising ``|y - X w|^2`` (no intercept),
where ``y`` is the fund's level and ``X`` the rebased benchmark levels.

Spark reduces every window to its moments ``X'X``, ``X'y``, ``y'y`` and
``sum(y)`` with running sums per fund, so the data is read once whatever the
window length. Each window's small problem is then solved exactly in an
Arrow-batched pandas UDF: the optimum lies on one face of the simplex, so all
faces are tried with a batched equality-constrained solve and the best
feasible one is kept. With ``k`` benchmarks that is ``2^k - 1`` tiny solves per
window, vectorised over the batch.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from kestrel.functions.columns import safe_div
from kestrel.session import ship_package

# Error codes for funds whose aligned series is too short.
TOO_FEW_ROWS = 100001
SHORTER_THAN_WINDOW = 100002
MIN_ROWS = 10
RIDGE = 1e-12


def solve_simplex_ls(xtx: np.ndarray, xty: np.ndarray, yty: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Batched ``min w'Aw - 2 b'w + c`` over the simplex; returns ``(weights, sse)``.

    ``xtx`` is (m, k, k), ``xty`` (m, k), ``yty`` (m,). A tiny ridge keeps
    collinear faces solvable; the answer is then the minimum-norm optimum.
    """
    m, k = xty.shape
    best_w = np.full((m, k), np.nan)
    best_sse = np.full(m, np.inf)
    for size in range(1, k + 1):
        for face in itertools.combinations(range(k), size):
            idx = list(face)
            a = xtx[:, idx][:, :, idx] + RIDGE * np.eye(size)
            b = xty[:, idx]
            # KKT system [[2A, 1], [1', 0]] [w; mu] = [2b; 1]
            kkt = np.zeros((m, size + 1, size + 1))
            kkt[:, :size, :size] = 2 * a
            kkt[:, :size, size] = 1.0
            kkt[:, size, :size] = 1.0
            rhs = np.concatenate([2 * b, np.ones((m, 1))], axis=1)
            try:
                sol = np.linalg.solve(kkt, rhs[..., None])[..., 0]
            except np.linalg.LinAlgError:
                sol = np.stack([np.linalg.lstsq(kkt[i], rhs[i], rcond=None)[0] for i in range(m)])
            w = np.zeros((m, k))
            w[:, idx] = sol[:, :size]
            sse = yty - 2 * np.einsum("mk,mk->m", w, xty) + np.einsum("mi,mij,mj->m", w, xtx, w)
            ok = np.all(w >= -1e-12, axis=1) & np.isfinite(sse) & (sse < best_sse - 1e-15)
            best_w[ok] = np.clip(w[ok], 0.0, None)
            best_sse[ok] = sse[ok]
    return best_w, best_sse


def _weights_udf(k: int):
    @pandas_udf("weights array<double>, sse double")
    def solve(moments: pd.Series) -> pd.DataFrame:
        arr = np.stack(moments.to_numpy())
        xtx = arr[:, : k * k].reshape(-1, k, k)
        xty = arr[:, k * k: k * k + k]
        yty = arr[:, k * k + k]
        w, sse = solve_simplex_ls(xtx, xty, yty)
        return pd.DataFrame({"weights": list(w), "sse": sse})
    return solve


def aligned_levels(fund_levels: DataFrame, benchmarks: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Per fund and date with a fund value and every benchmark: the fund level ``y`` and the
    benchmark levels ``b0, b1, ...`` (in ``codes`` order) rebased by their oldest aligned
    value (per fund)."""
    wide = benchmarks.groupBy("trade_date").pivot("index_code", list(codes)).agg(F.max("close"))
    wide = wide.select("trade_date", *[F.col(f"`{c}`").alias(f"b{i}") for i, c in enumerate(codes)])
    names = [f"b{i}" for i in range(len(codes))]
    j = fund_levels.where(F.col("value").isNotNull()).join(wide, "trade_date")
    for c in names:
        j = j.where(F.col(c).isNotNull())
    first = Window.partitionBy("fund_id").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    rebased = []
    for c in names:
        base = F.first(c).over(first)
        rebased.append(F.coalesce(safe_div(F.col(c), base), F.lit(0.0)).alias(c))
    return j.select("fund_id", "trade_date", F.col("value").alias("y"), *rebased)


def rolling_style_weights(aligned: DataFrame, codes: Sequence[str], num: int = 40) -> DataFrame:
    """Weights and R² for every full window of ``num`` aligned dates, keyed by the newest date."""
    k = len(codes)
    w = Window.partitionBy("fund_id").orderBy("trade_date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prods = {}
    cols = [f"b{i}" for i in range(k)]
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j >= i:
                prods[f"xx_{i}_{j}"] = F.col(a) * F.col(b)
        prods[f"xy_{i}"] = F.col(a) * F.col("y")
    prods["yy"] = F.col("y") * F.col("y")
    prods["sy"] = F.col("y")
    cum = aligned.select("fund_id", "trade_date", F.row_number().over(w).alias("n"),
                         *[F.sum(e).over(run).alias(name) for name, e in prods.items()])
    win = {name: F.col(name) - F.coalesce(F.lag(name, num).over(w), F.lit(0.0)) for name in prods}
    moments = cum.select("fund_id", "trade_date", "n", *[e.alias(name) for name, e in win.items()])
    full = moments.where(F.col("n") >= num)

    def xx(i, j):
        return F.col(f"xx_{min(i, j)}_{max(i, j)}")
    vec = F.array(*[xx(i, j) for i in range(k) for j in range(k)], *[F.col(f"xy_{i}") for i in range(k)],
                  F.col("yy"))
    ship_package(aligned.sparkSession)
    solved = full.withColumn("_s", _weights_udf(k)(vec))
    sst = F.col("yy") - F.col("sy") * F.col("sy") / num
    r2 = F.when(sst > 0, 1 - F.col("_s.sse") / sst)
    out = solved.select("fund_id", F.col("trade_date").alias("end_date"), r2.alias("r2"),
                        F.posexplode(F.col("_s.weights")).alias("pos", "weight"))
    names = F.array(*[F.lit(c) for c in codes])
    return out.select("fund_id", "end_date", F.element_at(names, F.col("pos") + 1).alias("index_code"),
                      "weight", "r2")


def style_status(aligned: DataFrame, num: int, funds: DataFrame | None = None) -> DataFrame:
    """Per fund: its aligned row count and error code (NULL when windows can be fitted).

    ``funds`` lists the funds to report on, so that one without any aligned date gets its error too.
    """
    counts = aligned.groupBy("fund_id").agg(F.count("*").alias("rows"))
    if funds is not None:
        counts = funds.select("fund_id").distinct().join(counts, "fund_id", "left").fillna(0, ["rows"])
    return counts.withColumn("error", F.when(F.col("rows") < MIN_ROWS, TOO_FEW_ROWS)
                             .when(F.col("rows") < num, SHORTER_THAN_WINDOW))


def style_weights(fund_levels: DataFrame, benchmarks: DataFrame, codes: Sequence[str], num: int = 40) -> DataFrame:
    """Rolling long-only style weights for funds with at least ``MIN_ROWS`` aligned dates."""
    aligned = aligned_levels(fund_levels, benchmarks, codes)
    ok = style_status(aligned, num).where(F.col("rows") >= MIN_ROWS).select("fund_id")
    return rolling_style_weights(aligned.join(ok, "fund_id", "left_semi"), codes, num)


def style_json(weights: DataFrame, status: DataFrame) -> DataFrame:
    """One JSON document per fund: ``{date: {index: weight}}``, or ``{"error": code}``."""
    per_date = weights.groupBy("fund_id", "end_date").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("index_code", "weight")))).alias("m"))
    entries = F.collect_list(F.struct(F.date_format("end_date", "yyyyMMdd").alias("k"), F.col("m").alias("v")))
    by_date = F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    per_fund = per_date.groupBy("fund_id").agg(F.map_from_entries(by_date).alias("doc"))
    docs = status.join(per_fund, "fund_id", "left")
    return docs.select("fund_id", F.when(F.col("error").isNotNull(),
                                         F.to_json(F.struct(F.col("error").alias("error"))))
                       .otherwise(F.to_json(F.col("doc"))).alias("json"))


def style_documents(weights: DataFrame, status: DataFrame) -> DataFrame:
    """Per fund its error code, number of windows and a JSON document named after it.

    The document is ``{fund: {date: {index: weight}}}`` with every index of each window, or
    ``{fund: {"ERROR": code}}`` for a series that is too short.
    """
    per_date = weights.groupBy("fund_id", "end_date").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("index_code", "weight")))).alias("m"))
    by_date = F.sort_array(F.collect_list(F.struct(F.date_format("end_date", "yyyy-MM-dd").alias("day"),
                                                   F.to_json("m").alias("json"))))
    dated = F.transform(by_date, lambda d: F.concat(F.lit('"'), d["day"], F.lit('":'), d["json"]))
    fitted = per_date.groupBy("fund_id").agg(F.count("*").alias("windows"), F.array_join(dated, ",").alias("dated"))
    code = F.col("error").cast("string")
    body = F.when(code.isNotNull(), F.to_json(F.create_map(F.lit("ERROR"), code))).otherwise(
        F.concat(F.lit("{"), F.coalesce("dated", F.lit("")), F.lit("}")))
    # The fund's name quoted as JSON text.
    name = F.regexp_extract(F.to_json(F.create_map("fund_id", F.lit(0))), r"(?s)^\{(.*):0\}$", 1)
    return status.join(fitted, "fund_id", "left").select(
        "fund_id", code.alias("error"), F.when(code.isNull(), F.coalesce("windows", F.lit(0))).otherwise(0)
        .cast("long").alias("windows"), F.concat(F.lit("{"), name, F.lit(":"), body, F.lit("}")).alias("document"))
