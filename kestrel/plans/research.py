"""Research jobs over the whole price history: how well factors rank stocks, and what a rated portfolio would have earned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import finite, positive_ln
from kestrel.operators import cross_section as xs
from kestrel.operators import factors as fx
from kestrel.operators import fundamentals as fa
from kestrel.operators import portfolio as pf
from kestrel.operators.catalog import factor_catalog
from kestrel.operators.panel import latest_by, sessions
from kestrel.plans import market
from kestrel.session import scratch_path
from kestrel.sources.tables import Tables

#: Factors of the regression on an index, and the sessions that it takes.
MODEL_FACTORS, MODEL_DAYS = ["h_alpha", "beta_consistence"], 249


def factor_ic_report(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """How well each daily factor ranks listed stocks by their forward return, by default over the whole calendar."""
    t = Tables(spark, root)
    first, last = t.calendar.agg(F.min("trade_date"), F.max("trade_date")).first()
    start, end = start or first, end or last
    kept: list = []
    frames, universe = market.factor_frames(t, start, end, kept)
    # Returns reach past ``end``, so they come from prices of their own.
    returns = fx.forward_return(market._prices(t, start)).join(universe, market.KEYS, "left_semi").persist()
    kept.append(returns)
    full = sessions(t.calendar).where(F.col("session_no") >= MODEL_DAYS).agg(F.min("trade_date")).first()[0]
    modelled = F.col("trade_date") >= F.lit(full).cast("date")
    # Each family meets the returns, and then its day, as a wide frame: one narrow row for all of its factors.
    daily = []
    for frame in frames:
        factors = [c for c in frame.columns if c not in market.KEYS]
        values = {c: finite(F.col(c).cast("double")) for c in factors}
        values |= {c: F.when(modelled, values[c]) for c in factors if c in MODEL_FACTORS}
        daily.append(xs.rank_ic(frame.join(returns, market.KEYS).withColumns(values), factors))
    report = scratch_path(spark, "factor_ic_report")
    xs.ic_report(reduce(DataFrame.unionByName, daily), factor_catalog(spark)).write.parquet(report)
    for df in kept:
        df.unpersist()
    return spark.read.parquet(report)


def portfolio_backtest(spark: SparkSession, root: str, index_code: str = "IX0300.SH") -> DataFrame:
    """Portfolio job: hold the stocks with the best month, chosen anew each session, and compare them with an index."""
    t = Tables(spark, root)
    prices = market._prices(t)
    score = fx.relative_strength(prices, {20: "1m"}).select(*market.KEYS, F.col("relative_strength_1m").alias("score"))
    size = positive_ln(F.col("market_value"))
    sizes = market._valuations(t).select(*market.KEYS, F.when(size < 0, 1.0).otherwise(size).alias("ln_capital"))
    listed = fa.listed_universe(t.calendar, t.listings)
    ratings = score.where(F.col("score").isNotNull()).join(listed, market.KEYS, "left_semi").join(sizes, market.KEYS, "left")
    # At most a few hundred stocks a session are held; written once, they serve the returns and the turnover.
    held = scratch_path(spark, "held_portfolios")
    pf.held_portfolios(ratings, t.calendar).write.parquet(held)
    index = latest_by(t.index_prices.where(F.col("index_code") == index_code).select("index_code", "trade_date", "close", "pre_close"),
                      ["index_code", "trade_date"], ["close"])
    return pf.backtest(spark.read.parquet(held), prices, index)


# DuckDB statement of the backtest of the best-rated stocks of each session.
PORTFOLIO_BACKTEST_SQL = f"""
WITH {market._SESSIONS}, {market._PANEL}, {market._VALUATIONS}, {market._UNIVERSE},
  rated AS (SELECT a.n, a.symbol, a.adj_close / b.adj_close - 1 AS score,
                   CASE WHEN v.market_value >= 1 THEN ln(v.market_value) WHEN v.market_value > 0 THEN 1 ELSE 0 END AS cap
            FROM ps a JOIN ps b ON b.symbol = a.symbol AND b.n = a.n - 20 AND b.adj_close <> 0
            JOIN u ON u.symbol = a.symbol AND u.trade_date = a.trade_date
            LEFT JOIN v ON v.symbol = a.symbol AND v.trade_date = a.trade_date WHERE a.adj_close IS NOT NULL),
  kept AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY score DESC, symbol) AS place, count(*) OVER (PARTITION BY n) AS size
           FROM rated QUALIFY place <= CASE WHEN size > 1000 THEN 300 WHEN size > 500 THEN 200 WHEN size > 100 THEN 100 ELSE size END),
  held AS (SELECT s.trade_date, k.symbol, coalesce(k.cap / nullif(sum(k.cap) OVER (PARTITION BY k.n), 0), 0) AS weight
           FROM kept k JOIN s ON s.n = k.n + 2),
  days AS (SELECT trade_date, count(*) AS holdings, row_number() OVER (ORDER BY trade_date) AS i FROM held GROUP BY trade_date),
  h AS (SELECT * FROM held JOIN days USING (trade_date)),
  turned AS (SELECT coalesce(a.i, b.i + 1) AS i, sum(abs(coalesce(a.weight, 0) - coalesce(b.weight, 0))) / 2 AS turnover
             FROM h a FULL JOIN h b ON a.symbol = b.symbol AND a.i = b.i + 1 GROUP BY 1),
  earned AS (SELECT trade_date, coalesce(sum(weight * CASE WHEN pre_close <> 0 THEN close / pre_close - 1 END), 0) AS ret
             FROM held LEFT JOIN ps USING (symbol, trade_date) GROUP BY trade_date),
  ix AS (SELECT trade_date, max_by(CASE WHEN pre_close <> 0 THEN close / pre_close - 1 END, (close, coalesce(pre_close, 0))) AS r
         FROM index_prices WHERE index_code = 'IX0300.SH' GROUP BY trade_date),
  path AS (SELECT i, trade_date, holdings, ret, coalesce(r, 0) AS index_ret,
                  product(CASE WHEN i = 1 THEN 1 ELSE 1 + ret END) OVER (ORDER BY i) AS nav,
                  product(CASE WHEN i = 1 THEN 1 ELSE 1 + coalesce(r, 0) END) OVER (ORDER BY i) AS index_nav
           FROM days JOIN earned USING (trade_date) LEFT JOIN ix USING (trade_date))
SELECT trade_date, holdings, ret, nav, index_ret, index_nav, nav / max(nav) OVER (ORDER BY i) - 1 AS drawdown,
       CASE WHEN i = 1 THEN 0 ELSE turnover END AS turnover
FROM path JOIN turned USING (i)"""
