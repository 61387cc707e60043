"""Cross-sectional operators: per-day ranks, labels and normalisations.

Each works on long factor rows ``(trade_date, symbol, factor_id, value)`` and
partitions by ``(trade_date, factor_id)``: one group is one day's stocks for
one factor, bounded by the size of the listed universe however long the
history grows. Several windows over the same partition share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import clip, safe_div
from kestrel.session import ship_package



def _day_factor() -> Window:
    return Window.partitionBy("trade_date", "factor_id")


def pct_rank(factors: DataFrame) -> DataFrame:
    """Ordinal rank of each non-NULL value over the day's non-NULL count; NULL stays NULL.

    Ties are broken by symbol, so equal values get distinct ranks.
    """
    ordered = _day_factor().orderBy(F.col("value").asc_nulls_last(), F.col("symbol").asc())
    rank = F.row_number().over(ordered) / F.count("value").over(_day_factor())
    return factors.select("trade_date", "symbol", "factor_id",
                          F.when(F.col("value").isNotNull(), rank).alias("rank"))


def quantile_label(returns: DataFrame, top: float = 0.8, bottom: float = 0.2) -> DataFrame:
    """Label 1 at or above the day's ``top`` percentile, 0 at or below ``bottom``, others dropped.

    Percentiles are exact with linear interpolation, computed per day in a
    window so the rows need no join back to their cut points.
    """
    day = Window.partitionBy("trade_date")
    hi = F.percentile("ret", top).over(day)
    lo = F.percentile("ret", bottom).over(day)
    label = F.when(F.col("ret") >= hi, 1).when(F.col("ret") <= lo, 0)
    out = returns.select("trade_date", "symbol", "ret", label.cast("int").alias("label"))
    return out.where(F.col("label").isNotNull())


def zscore_clip(factors: DataFrame, limit: float = 3.0) -> DataFrame:
    """Fill NULL with the day's mean, population z-score, clip to ``±limit``.

    A factor with zero deviation (or all NULL) on a day gives 0.
    """
    filled = factors.withColumn("x", F.coalesce(F.col("value"), F.avg("value").over(_day_factor())))
    mean, sd = F.avg("x").over(_day_factor()), F.stddev_pop("x").over(_day_factor())
    # Rounding in the filled mean can give equal values a tiny deviation, so equality is tested on the values.
    flat = F.min("value").over(_day_factor()) == F.max("value").over(_day_factor())
    z = F.when(F.col("x").isNull() | sd.isNull() | (sd == 0) | flat, F.lit(0.0)).otherwise((F.col("x") - mean) / sd)
    return filled.select("trade_date", "symbol", "factor_id", clip(z, -limit, limit).alias("value"))


def mad_winsorize(factors: DataFrame, mad: float = 3.0, scale: float = 1.483) -> DataFrame:
    """NULL as 0, then clip to the median ± ``mad * scale`` median absolute deviations."""
    x = factors.withColumn("x", F.coalesce(F.col("value").cast("double"), F.lit(0.0)))
    x = x.withColumn("med", F.median("x").over(_day_factor()))
    x = x.withColumn("mad", F.median(F.abs(F.col("x") - F.col("med"))).over(_day_factor()))
    lo = F.col("med") - mad * scale * F.col("mad")
    hi = F.col("med") + mad * scale * F.col("mad")
    return x.select("trade_date", "symbol", "factor_id", F.least(F.greatest(F.col("x"), lo), hi).alias("value"))


def zscore_sample(factors: DataFrame, bound: float = 1e10) -> DataFrame:
    """Clip to ``±bound``, then sample z-score per day; NULL stays NULL."""
    x = factors.withColumn("x", clip(F.col("value").cast("double"), -bound, bound))
    mean, sd = F.avg("x").over(_day_factor()), F.stddev_samp("x").over(_day_factor())
    z = F.when((F.count("x").over(_day_factor()) >= 2) & (sd > 0), (F.col("x") - mean) / sd)
    return x.select("trade_date", "symbol", "factor_id", z.alias("value"))


# Styles whose long-short spread is highest minus lowest factor value; the
# others take lowest minus highest.
HIGH_MINUS_LOW_STYLES = ("momentum", "growth", "volatility", "heat")


def factor_long_short(factors: DataFrame, catalog: DataFrame, returns: DataFrame,
                      min_stocks: int = 200, groups: int = 5) -> DataFrame:
    """Per day and factor: mean forward return of the top fifth minus the bottom fifth.

    ``catalog`` maps ``factor_id`` to ``style``. Rows without a value or a
    return drop; fewer than ``min_stocks`` rows give 0.
    """
    j = (factors.join(returns.select("trade_date", "symbol", "ret"), ["trade_date", "symbol"])
         .where(F.col("value").isNotNull() & F.col("ret").isNotNull())
         .join(catalog.select("factor_id", "style"), "factor_id", "left"))
    ordered = _day_factor().orderBy(F.col("value").asc(), F.col("symbol").asc())
    j = j.withColumns({"rn": F.row_number().over(ordered), "n": F.count("*").over(_day_factor())})
    k = F.floor(F.col("n") / groups)
    agg = j.groupBy("trade_date", "factor_id").agg(
        F.first("n").alias("n"), F.first("style").alias("style"),
        F.avg(F.when(F.col("rn") > F.col("n") - k, F.col("ret"))).alias("high"),
        F.avg(F.when(F.col("rn") <= k, F.col("ret"))).alias("low"))
    sign = F.when(F.col("style").isin(*HIGH_MINUS_LOW_STYLES), 1.0).otherwise(-1.0)
    spread = F.when(F.col("n") < min_stocks, F.lit(0.0)).otherwise(sign * (F.col("high") - F.col("low")))
    return agg.select("trade_date", "factor_id", spread.alias("spread"))


def _centred_ranks(codes: np.ndarray) -> np.ndarray:
    """Twice the distance of each rank from the mean rank, equal codes sharing the mean of their places: whole numbers."""
    counts = np.bincount(codes)
    return (2 * np.cumsum(counts) - counts - len(codes))[codes]


def rank_correlation(values: np.ndarray, others: np.ndarray) -> float | None:
    """The correlation of the ranks of two columns; ``others`` are whole numbers from 0 in order of value.

    None where one side is constant. Sums of whole numbers keep its sign exact.
    """
    x, y = _centred_ranks(np.unique(values, return_inverse=True)[1]), _centred_ranks(others)
    spread = float(x @ x), float(y @ y)
    return float(x @ y) / (np.sqrt(spread[0]) * np.sqrt(spread[1])) if all(spread) else None


def rank_ic(pairs: DataFrame, factors: Sequence[str] = ()) -> DataFrame:
    """Per day and factor, the correlation ``ic`` of the ranks of ``value`` and ``ret`` over rows that have both.

    With ``factors``, ``pairs`` has a column for each of them in place of ``factor_id`` and ``value``, and a day's
    rows meet once for all. NULL with fewer than two rows or where one side is constant.
    """
    ship_package(pairs.sparkSession)
    keys, columns = (["trade_date"], list(factors)) if factors else (["trade_date", "factor_id"], ["value"])

    def of_day(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        order = np.unique(rows["ret"].to_numpy(), return_inverse=True)[1]
        found = []
        for c in columns:
            known = rows[c].is_valid().to_numpy()
            found.append(rank_correlation(rows[c].to_numpy()[known], order[known]))
        ids = pa.array(factors) if factors else pa.array([key[1].as_py()])
        return pa.table({"trade_date": pa.repeat(key[0], len(found)), "factor_id": ids, "ic": pa.array(found, pa.float64())})

    both = pairs.where(F.col("ret").isNotNull() & F.coalesce(*columns).isNotNull())
    return both.select(*keys, "ret", *columns).groupBy(*keys).applyInArrow(of_day, "trade_date date, factor_id string, ic double")


def ic_report(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """For every factor of the catalogue the days with an ``ic``, its mean, deviation, their ratio and the share above 0."""
    known = daily.where(F.col("ic").isNotNull())
    summary = known.groupBy("factor_id").agg(
        F.count("*").alias("days"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("ic_std"),
        F.avg((F.col("ic") > 0).cast("int")).alias("positive_share"))
    return catalog.select("factor_id").join(summary, "factor_id", "left").select(
        "factor_id", F.coalesce("days", F.lit(0)).alias("days"), "mean_ic", "ic_std",
        safe_div(F.col("mean_ic"), F.col("ic_std")).alias("ir"), "positive_share")


def style_return(spreads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Factor spreads and, per style, their mean, as ``(trade_date, kind, id, value)`` rows."""
    j = spreads.join(catalog.select("factor_id", "style"), "factor_id")
    per_style = j.groupBy("trade_date", "style").agg(F.avg("spread").alias("value"))
    factor_rows = spreads.select("trade_date", F.lit("factor").alias("kind"), F.col("factor_id").alias("id"),
                                 F.col("spread").alias("value"))
    style_rows = per_style.select("trade_date", F.lit("style").alias("kind"), F.col("style").alias("id"), "value")
    return factor_rows.unionByName(style_rows)


def style_exposure(holdings: DataFrame, factors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Portfolio exposure per style: weighted sum of market-wide z-scores, averaged over factors.

    ``holdings`` is ``(portfolio_id, trade_date, symbol, weight)``. A holding
    without a z-score for a factor contributes 0.
    """
    mean, sd = F.avg("value").over(_day_factor()), F.stddev_pop("value").over(_day_factor())
    z = (factors.where(F.col("value").isNotNull())
         .select("trade_date", "symbol", "factor_id",
                 F.when(sd > 0, (F.col("value") - mean) / sd).otherwise(F.lit(0.0)).alias("z")))
    present = factors.select("trade_date", "factor_id").distinct().join(
        catalog.select("factor_id", "style"), "factor_id")
    slots = holdings.select("portfolio_id", "trade_date", "symbol", "weight").join(present, "trade_date")
    contrib = slots.join(z, ["trade_date", "symbol", "factor_id"], "left").select(
        "portfolio_id", "trade_date", "factor_id", "style",
        (F.col("weight") * F.coalesce(F.col("z"), F.lit(0.0))).alias("c"))
    per_factor = contrib.groupBy("portfolio_id", "trade_date", "style", "factor_id").agg(F.sum("c").alias("e"))
    return per_factor.groupBy("portfolio_id", "trade_date", "style").agg(F.avg("e").alias("exposure"))


def portfolio_nav(holdings: DataFrame, prices_panel: DataFrame) -> DataFrame:
    """Daily return ``sum(weight * pct_change) / 100`` and the NAV path per portfolio.

    NAV is 1 on the first date, then ``previous * (1 + r)``; rows after the
    first NAV <= 0 are dropped. The running product is a sum of logs with the
    sign and zeros counted separately, so it stays one window pass.
    """
    px = prices_panel.select("symbol", "trade_date",
                             (safe_div(F.col("close"), F.col("pre_close")) - 1).alias("chg"))
    j = holdings.join(px, ["symbol", "trade_date"], "left")
    daily = j.groupBy("portfolio_id", "trade_date").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("chg")) / 100, F.lit(0.0)).alias("ret"))
    w = Window.partitionBy("portfolio_id").orderBy("trade_date")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(w) == 1
    g = F.when(first, F.lit(1.0)).otherwise(1 + F.col("ret"))
    daily = daily.withColumns({
        "lg": F.when(g != 0, F.ln(F.abs(g))).otherwise(F.lit(0.0)),
        "neg": F.when(g < 0, 1).otherwise(0),
        "zero": F.when(g == 0, 1).otherwise(0),
    })
    nav = F.when(F.sum("zero").over(run) > 0, F.lit(0.0)).otherwise(
        F.when(F.sum("neg").over(run) % 2 == 1, F.lit(-1.0)).otherwise(F.lit(1.0)) * F.exp(F.sum("lg").over(run)))
    daily = daily.withColumn("nav", nav)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    dead = F.coalesce(F.max((F.col("nav") <= 0).cast("int")).over(before), F.lit(0))
    daily = daily.withColumn("_dead", dead)
    return daily.where(F.col("_dead") == 0).select("portfolio_id", "trade_date", "ret", "nav")


def tiered_top_k(ratings: DataFrame, tiers=((1000, 300), (500, 200), (100, 100))) -> DataFrame:
    """Top stocks per day by score: 300 of over 1,000, 200 of over 500, 100 of over 100, else all.

    Weight is the kept row's share of ``ln_capital`` (NULL as 0).
    """
    day = Window.partitionBy("trade_date")
    ordered = day.orderBy(F.col("score").desc_nulls_last(), F.col("symbol").asc())
    n = F.count("*").over(day)
    keep_n = n
    for size, keep in reversed(tiers):
        keep_n = F.when(n > size, keep).otherwise(keep_n)
    ranked = ratings.withColumns({"rn": F.row_number().over(ordered), "k": keep_n})
    kept = ranked.where(F.col("rn") <= F.col("k")).withColumn("cap", F.coalesce(F.col("ln_capital"), F.lit(0.0)))
    total = F.sum("cap").over(Window.partitionBy("trade_date"))
    return kept.select("trade_date", "symbol", "score", safe_div(F.col("cap"), total).alias("weight"))
