"""Per-stock series jobs over the prices table: moving averages, scaling, windows, matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sequences as sq
from kestrel.operators.panel import latest_by, sessions
from kestrel.plans.market import latest_row_sql
from kestrel.sources.tables import Tables

COLUMNS = ["close", "pre_close", "adj_close", "high", "low", "volume"]


def _panel(t: Tables) -> DataFrame:
    p = t.prices.select("symbol", "trade_date", *COLUMNS).repartition("symbol")
    return latest_by(p, ["symbol", "trade_date"], ["close"])


def moving_average(spark: SparkSession, root: str, period: int = 7) -> DataFrame:
    """Simple moving averages of each stock's price and volume columns."""
    return sq.moving_average(_panel(Tables(spark, root)), period)


def minmax_scale(spark: SparkSession, root: str, fit_start=None, fit_end=None) -> DataFrame:
    """Closes scaled by each stock's range over the fit period (default: the first 250 sessions)."""
    t = Tables(spark, root)
    if fit_start is None or fit_end is None:
        first = sessions(t.calendar).where(F.col("session_no").isin(1, 250)).orderBy("session_no").collect()
        fit_start = fit_start or first[0]["trade_date"]
        fit_end = fit_end or first[-1]["trade_date"]
    return sq.minmax_scale(_panel(t), fit_start, fit_end)


def sequence_windows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Windows of ``k`` closes per stock with the next close as label."""
    return sq.sequence_windows(_panel(Tables(spark, root)), k)


def panel_symbols(listings: DataFrame, n: int = 20) -> list[str]:
    """The first ``n`` listed symbols in byte order (a bounded export list)."""
    return [r["symbol"] for r in listings.select("symbol").orderBy("symbol").limit(n).collect()]


def panel_pivot(spark: SparkSession, root: str, start=None, end=None, n: int = 20) -> DataFrame:
    """Adjusted-close matrix of a bounded symbol list, returned as its cells
    ``(trade_date, symbol, adj_close)``, NULL where a listed symbol has no row."""
    t = Tables(spark, root)
    symbols = panel_symbols(t.listings, n)
    if start is None or end is None:
        bounds = t.calendar.agg(F.min("trade_date"), F.max("trade_date")).first()
        start, end = start or bounds[0], end or bounds[1]
    wide = sq.panel_matrix(_panel(t), symbols, start, end)
    return wide.unpivot(["trade_date"], [F.col(f"`{s}`").alias(s) for s in sorted(symbols)], "symbol",
                        "adj_close")


# ---- DuckDB statements of the same results (tests compare them with the jobs above) ---------------------

_PANEL = f"p AS {latest_row_sql('prices', COLUMNS)}"

MOVING_AVERAGE_SQL = f"""
WITH {_PANEL},
  o AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS open FROM p)
SELECT symbol, trade_date,
       {', '.join(f"CASE WHEN count({c}) OVER w = 7 THEN avg({c}) OVER w END AS ma_{c}"
                  for c in ("close", "high", "low", "open", "volume"))}
FROM o WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

MINMAX_SCALE_SQL = f"""
WITH {_PANEL},
  s AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (SELECT DISTINCT trade_date FROM calendar)),
  fit AS (SELECT min(trade_date) AS a, max(trade_date) AS b FROM s WHERE n <= 250),
  lim AS (SELECT symbol, min(close) AS lo, max(close) AS hi FROM p, fit
          WHERE trade_date BETWEEN fit.a AND fit.b GROUP BY symbol)
SELECT p.symbol, p.trade_date,
       CASE WHEN lim.hi = lim.lo THEN 0.0 ELSE (p.close - lim.lo) / (lim.hi - lim.lo) END AS scaled
FROM p LEFT JOIN lim USING (symbol)"""

SEQUENCE_WINDOWS_SQL = f"""
WITH {_PANEL},
  w AS (SELECT symbol,
               lead(trade_date, 9) OVER (PARTITION BY symbol ORDER BY trade_date) AS end_date,
               list(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                 ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS features,
               lead(close, 10) OVER (PARTITION BY symbol ORDER BY trade_date) AS label
        FROM p WHERE close IS NOT NULL)
SELECT symbol, end_date, features, label FROM w WHERE label IS NOT NULL"""

PANEL_PIVOT_SQL = f"""
WITH {_PANEL},
  syms AS (SELECT symbol FROM listings ORDER BY symbol LIMIT 20),
  days AS (SELECT DISTINCT trade_date FROM p
           WHERE symbol IN (SELECT symbol FROM syms)
             AND trade_date BETWEEN (SELECT min(trade_date) FROM calendar) AND (SELECT max(trade_date) FROM calendar))
SELECT days.trade_date, syms.symbol, p.adj_close
FROM days CROSS JOIN syms LEFT JOIN p ON p.symbol = syms.symbol AND p.trade_date = days.trade_date"""
