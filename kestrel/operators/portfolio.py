"""Backtest of a portfolio that is chosen anew each session, beside an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators import cross_section as xs
from kestrel.operators.panel import sessions

#: Sessions from a rating to the first return it earns: bought at the next close, held through the session after it.
ENTRY = 2


def held_portfolios(ratings: DataFrame, calendar: DataFrame) -> DataFrame:
    """``(trade_date, symbol, weight)``: the picks of :func:`tiered_top_k`, dated by the session whose return they earn."""
    days = sessions(calendar)
    earning = days.select((F.col("session_no") - ENTRY).alias("session_no"), F.col("trade_date").alias("earning_date"))
    picks = xs.tiered_top_k(ratings).join(days.join(earning, "session_no"), "trade_date")
    return picks.select(F.col("earning_date").alias("trade_date"), "symbol", F.coalesce("weight", F.lit(0.0)).alias("weight"))


def turnover(held: DataFrame) -> DataFrame:
    """Half the summed absolute weight changes since the previous portfolio; 0 for the first.

    Each weight is also booked with a minus sign on the next portfolio's date, so stocks that came or went need no join.
    """
    dates = held.select("trade_date").distinct()
    following = dates.select("trade_date", F.lead("trade_date").over(Window.orderBy("trade_date")).alias("next_date"))
    sold = held.join(following, "trade_date").where(F.col("next_date").isNotNull()).select(
        F.col("next_date").alias("trade_date"), "symbol", (-F.col("weight")).alias("weight"))
    change = held.unionByName(sold).groupBy("trade_date", "symbol").agg(F.sum("weight").alias("change"))
    moved = change.groupBy("trade_date").agg((F.sum(F.abs("change")) / 2).alias("moved"))
    first = dates.agg(F.min("trade_date").alias("first"))
    return moved.join(F.broadcast(first), F.col("trade_date") == F.col("first"), "left").select(
        "trade_date", F.when(F.col("first").isNotNull(), 0.0).otherwise(F.col("moved")).alias("turnover"))


def backtest(held: DataFrame, prices: DataFrame, index_prices: DataFrame) -> DataFrame:
    """Return, net asset value, drawdown and turnover of the held portfolios, one row per session, beside the index.

    ``index_prices`` holds one index, one row per date; a missing index return counts as 0. Rows end with the first
    net asset value that is not positive.
    """
    rows = held.groupBy("trade_date").agg(F.count("*").alias("holdings"))
    stocks = held.select(F.lit("portfolio").alias("portfolio_id"), "trade_date", "symbol", (F.col("weight") * 100).alias("weight"))
    index = rows.select(F.lit("index").alias("portfolio_id"), "trade_date", F.lit("index").alias("symbol"), F.lit(100.0).alias("weight"))
    quotes = prices.select("symbol", "trade_date", "close", "pre_close").unionByName(
        index_prices.select(F.lit("index").alias("symbol"), "trade_date", "close", "pre_close"))
    paths = xs.portfolio_nav(stocks.unionByName(index), quotes).groupBy("trade_date").agg(*[
        F.max(F.when(F.col("portfolio_id") == name, F.struct("ret", "nav"))).alias(name) for name in ("portfolio", "index")])
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nav = F.col("portfolio.nav")
    return (paths.where(F.col("portfolio").isNotNull()).join(rows, "trade_date").join(turnover(held), "trade_date").select(
        "trade_date", "holdings", F.col("portfolio.ret").alias("ret"), nav.alias("nav"), F.col("index.ret").alias("index_ret"),
        F.col("index.nav").alias("index_nav"), (nav / F.max(nav).over(so_far) - 1).alias("drawdown"), "turnover"))
