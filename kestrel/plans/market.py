"""Market jobs: each reads the tables of a folder and returns one result DataFrame.

Parameters default to the data's own calendar: ``as_of`` is the latest session
and ranges cover the whole calendar, so a job over a larger folder does
proportionally more work. Session bounds are resolved once from the calendar
(a table of one row per trading day) so that date filters reach the Parquet
scans as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import cross_section as xs
from kestrel.operators import factors as fx
from kestrel.operators import fundamentals as fa
from kestrel.operators.catalog import FACTOR_IDS, factor_catalog
from kestrel.operators.panel import latest_by, price_panel, sessions, to_long, to_wide, valuation_panel
from kestrel.session import scratch_path
from kestrel.sources import sinks
from kestrel.sources.tables import Tables

PRICE_COLUMNS = ["close", "pre_close", "adj_close", "high", "low", "volume"]
VALUATION_COLUMNS = ["market_value", "pe_ttm", "pb", "ps_ttm", "revenue_ttm", "pcf_net_ttm", "pcf_op_ttm",
                     "pcf_op_lyr", "turn", "float_shares"]
KEYS = ["trade_date", "symbol"]


def session_dates(t: Tables, as_of=None, back: int = 0) -> tuple[dt.date | None, dt.date | None]:
    """``(first, last)``: ``last`` is the latest session on or before ``as_of`` (or the
    latest session), ``first`` the session ``back`` sessions before it.

    One small aggregate over the calendar; the dates become scan filters.
    """
    sess = sessions(t.calendar)
    if as_of is not None:
        sess = sess.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    last = sess.agg(F.max("session_no").alias("n")).first()["n"]
    if last is None:
        return None, None
    rows = sess.where(F.col("session_no").isin(last, max(last - back, 1))).orderBy("session_no").collect()
    return rows[0]["trade_date"], rows[-1]["trade_date"]


def _prices(t: Tables, since=None) -> DataFrame:
    p = t.prices.select("symbol", "trade_date", *PRICE_COLUMNS)
    if since is not None:
        p = p.where(F.col("trade_date") >= F.lit(since))
    return price_panel(p, t.calendar)


def _valuations(t: Tables, since=None, calendar: bool = False) -> DataFrame:
    v = t.valuations.select("symbol", "trade_date", *VALUATION_COLUMNS)
    if since is not None:
        v = v.where(F.col("trade_date") >= F.lit(since))
    return valuation_panel(v, t.calendar if calendar else None)


def snapshot_scan(spark: SparkSession, root: str, date=None, measure: str = "pe_ttm") -> DataFrame:
    """One valuation measure for all stocks on one date (default: the latest session)."""
    t = Tables(spark, root)
    if date is None:
        date = session_dates(t)[1]
    rows = t.valuations.where(F.col("trade_date") == F.lit(date)).select(
        *dict.fromkeys(["symbol", "trade_date", "market_value", measure]))
    picked = latest_by(rows, ["symbol", "trade_date"], ["market_value"])
    return picked.select("symbol", F.col(measure).cast("double").alias("value"))


def range_scan(spark: SparkSession, root: str, start=None, end=None, column: str = "adj_close") -> DataFrame:
    """An inclusive date range of one price column (default: the last 250 sessions)."""
    t = Tables(spark, root)
    if start is None or end is None:
        first, last = session_dates(t, end, back=249)
        start, end = start or first, end or last
    rows = t.prices.where(F.col("trade_date").between(F.lit(start), F.lit(end))).select(
        "symbol", "trade_date", *PRICE_COLUMNS)
    picked = latest_by(rows, ["symbol", "trade_date"], ["close"])
    return picked.select("symbol", "trade_date", F.col(column).cast("double").alias("value"))


def listed_universe(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Stocks listed on each trading session."""
    t = Tables(spark, root)
    return fa.listed_universe(t.calendar, t.listings, start, end)


def trading_days(spark: SparkSession, root: str, date=None, n: int = -20) -> DataFrame:
    """The ``|n|`` sessions from (n >= 0) or up to (n < 0) ``date``, newest first, ``pos`` 0 newest."""
    t = Tables(spark, root)
    sess = sessions(t.calendar)
    if date is None:
        date = session_dates(t)[1]
    d = F.lit(date).cast("date")
    if n >= 0:
        picked = sess.where(F.col("trade_date") >= d).orderBy("trade_date").limit(n)
    else:
        picked = sess.where(F.col("trade_date") <= d).orderBy(F.col("trade_date").desc()).limit(-n)
    w = F.row_number().over(Window.orderBy(F.col("trade_date").desc()))
    return picked.select((w - 1).cast("int").alias("pos"), "trade_date")


def _long(wide: DataFrame) -> DataFrame:
    return fx.long_factors(wide, KEYS)


def relative_strength(spark: SparkSession, root: str) -> DataFrame:
    """Momentum factors over 20 to 240 sessions, long form."""
    return _long(fx.relative_strength(_prices(Tables(spark, root))))


def high_low_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Range factors over 20 to 240 sessions, long form."""
    return _long(fx.high_low_ratio(_prices(Tables(spark, root))))


def return_std(spark: SparkSession, root: str) -> DataFrame:
    """Volatility factors over 20 to 240 sessions, long form."""
    return _long(fx.return_std(_prices(Tables(spark, root))))


def turnover_sum(spark: SparkSession, root: str) -> DataFrame:
    """Turnover factors over 20 to 240 sessions, long form."""
    t = Tables(spark, root)
    return _long(fx.turnover_sum(_prices(t), _valuations(t)))


def weighted_strength(spark: SparkSession, root: str) -> DataFrame:
    """Turnover-weighted momentum over 20 to 240 active sessions, long form."""
    t = Tables(spark, root)
    return _long(fx.weighted_strength(_prices(t), _valuations(t), t.calendar))


def forward_return(spark: SparkSession, root: str, horizon: int = 2) -> DataFrame:
    """Forward return with entry at the next session."""
    return fx.forward_return(_prices(Tables(spark, root)), horizon)


def asof_fundamentals(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Point-in-time report measures per session and listed stock."""
    t = Tables(spark, root)
    return fa.asof_fundamentals(t.calendar, t.listings, t.reports, start, end)


def dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Trailing-year paid dividends over market value per stock and day."""
    t = Tables(spark, root)
    return fa.dividend_yield(_valuations(t), t.dividends)


def value_factors(spark: SparkSession, root: str) -> DataFrame:
    """Earnings, book and sales yields and cash-flow ratios per stock and day."""
    return fa.value_factors(_valuations(Tables(spark, root)))


def growth_factors(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Growth measures of the as-of report per listed stock and day."""
    return fa.growth_factors(asof_fundamentals(spark, root, start, end))


def growth_3y(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Three-year compound growth factors, long form."""
    t = Tables(spark, root)
    return _long(fa.growth_3y(t.calendar, t.listings, t.reports, start, end))


def quality_factors(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Financial-quality factors per listed stock and day."""
    t = Tables(spark, root)
    return fa.quality_factors(fa.asof_fundamentals(t.calendar, t.listings, t.reports, start, end), _valuations(t))


def leverage_size_factors(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Leverage and size factors per listed stock and day."""
    t = Tables(spark, root)
    asof = fa.asof_fundamentals(t.calendar, t.listings, t.reports, start, end)
    return fa.leverage_size_factors(asof, _valuations(t), _prices(t))


def market_model(spark: SparkSession, root: str, as_of=None, index_code: str = "IX0300.SH") -> DataFrame:
    """Per-stock regression on the index over the 249 sessions ending at ``as_of``."""
    t = Tables(spark, root)
    first, last = session_dates(t, as_of, back=248)
    return fa.market_model(_prices(t, first), t.index_prices, t.calendar, last, index_code)


def benchmark_series(spark: SparkSession, root: str, as_of=None, index_code: str = "IX0300.SH") -> DataFrame:
    """One index's distinct rows over the last 250 sessions."""
    t = Tables(spark, root)
    last = session_dates(t, as_of)[1]
    return fa.benchmark_series(t.index_prices, t.calendar, last, index_code)


def latest_session_snapshot(spark: SparkSession, root: str, business_date=None) -> DataFrame:
    """Each stock's valuation row from the latest session on or before ``business_date``."""
    t = Tables(spark, root)
    s = session_dates(t, business_date)[1]
    if s is None:
        return t.valuations.select("symbol", "trade_date", "market_value", "pe_ttm", "pb").limit(0)
    rows = t.valuations.where(F.col("trade_date") == F.lit(s)).select(
        "symbol", "trade_date", "market_value", "pe_ttm", "pb")
    return latest_by(rows, ["symbol", "trade_date"], ["market_value"]).select(
        "symbol", "trade_date", "market_value", "pe_ttm", "pb")


# ---- cross sections over relative_strength ---------------------------------------------------------------

def pct_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per-day percentile rank of the momentum factors."""
    return xs.pct_rank(relative_strength(spark, root))


def quantile_label(spark: SparkSession, root: str, horizon: int = 2) -> DataFrame:
    """Top and bottom quintile labels of the forward return per day."""
    return xs.quantile_label(forward_return(spark, root, horizon))


def zscore_clip(spark: SparkSession, root: str) -> DataFrame:
    """Mean-filled, clipped z-scores of momentum and volatility factors per day."""
    t = Tables(spark, root)
    panel = _prices(t)
    factors = _long(fx.relative_strength(panel)).unionByName(_long(fx.return_std(panel)))
    return xs.zscore_clip(factors)


def mad_winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Median-absolute-deviation clipping of the momentum factors per day."""
    return xs.mad_winsorize(relative_strength(spark, root))


def zscore_sample(spark: SparkSession, root: str) -> DataFrame:
    """Sample z-scores of the momentum factors per day."""
    return xs.zscore_sample(relative_strength(spark, root))


def factor_pivot(spark: SparkSession, root: str) -> DataFrame:
    """The momentum factors, one column per factor id."""
    ids = [f"relative_strength_{s}" for s in fx.HORIZONS.values()]
    return to_wide(relative_strength(spark, root), KEYS, ids)


def factor_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """The momentum factors pivoted wide and back to long rows, NULL values kept (a round trip)."""
    ids = [f"relative_strength_{s}" for s in fx.HORIZONS.values()]
    return to_long(factor_pivot(spark, root), KEYS, sorted(ids))


def _style_factors(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, root)
    panel = _prices(t)
    factors = _long(fx.relative_strength(panel)).unionByName(_long(fx.return_std(panel)))
    return factors, fx.forward_return(panel, 2)


def factor_long_short(spark: SparkSession, root: str) -> DataFrame:
    """Per day and factor, top-fifth minus bottom-fifth forward return, signed by style."""
    factors, returns = _style_factors(spark, root)
    return xs.factor_long_short(factors, factor_catalog(spark), returns)


def style_return(spark: SparkSession, root: str) -> DataFrame:
    """Factor spreads and their per-style means per day."""
    factors, returns = _style_factors(spark, root)
    catalog = factor_catalog(spark)
    return xs.style_return(xs.factor_long_short(factors, catalog, returns), catalog)


# ---- the daily factor table ------------------------------------------------------------------------------

def lookback_start(t: Tables, start, back: int = 250, active: int = 240) -> dt.date:
    """Where scans must begin for factors from ``start`` on.

    At least ``back`` sessions earlier, and early enough for ``active`` sessions on which some stock traded, with
    the session before them for the first return.
    """
    first = session_dates(t, start, back=back)[0] or start
    traded = (t.valuations.where((F.col("trade_date") <= F.lit(start)) & (F.col("turn") != 0)).select("trade_date")
              .join(sessions(t.calendar), "trade_date", "left_semi").distinct().orderBy(F.desc("trade_date")).limit(active))
    earliest = traded.agg(F.min("trade_date")).first()[0]
    return min(first, session_dates(t, earliest, back=1)[0]) if earliest else first


def factor_frames(t: Tables, start, end, kept: list | None = None) -> tuple[list[DataFrame], DataFrame]:
    """All 57 factors on sessions in [start, end] as one wide frame per family, and the stocks listed then.

    Scans start where the longest window does (:func:`lookback_start`); report history is read whole. The
    panels that feed several factor families are persisted; they are appended to
    ``kept`` so the caller can release them once the result is written.
    """
    first = lookback_start(t, start)
    # Each panel feeds several factor families: keep them (memory, spilling to disk) for this plan.
    prices = _prices(t, first).persist()
    vals = _valuations(t, first).persist()
    universe = fa.listed_universe(t.calendar, t.listings, start, end).persist()
    asof = fa.asof_reports(universe, t.reports).persist()
    if kept is not None:
        kept.extend([prices, vals, universe, asof])
    in_range = F.col("trade_date").between(F.lit(start), F.lit(end))
    span = (start, end)

    parts = [
        fa.value_factors(vals).join(fa.dividend_yield(vals, t.dividends), KEYS, "full"),
        fa.growth_factors(asof),
        fa.growth_3y(t.calendar, t.listings, t.reports, start, end),
        fa.quality_factors(asof, vals),
        fa.leverage_size_factors(asof, vals, prices).drop("ln_price", "close_bak"),
        fx.relative_strength(prices).join(fx.level_factors(prices), KEYS, "full"),
        fx.return_std(prices, span=span),
        fx.high_low_ratio(prices, span=span),
        fx.turnover_sum(prices, vals),
        fx.weighted_strength(prices, vals, t.calendar, span=span),
        fa.rolling_market_model(prices, t.index_prices, t.calendar, span=span),
    ]
    return [p.where(in_range) for p in parts], universe


def factor_table(t: Tables, start, end, kept: list | None = None) -> DataFrame:
    """All 57 factors for the listed stocks on sessions in [start, end], long form; see :func:`factor_frames`."""
    parts, universe = factor_frames(t, start, end, kept)
    longs = [_long(p) for p in parts]
    out = longs[0]
    for p in longs[1:]:
        out = out.unionByName(p)
    slots = universe.select(*KEYS, F.explode(F.array(*[F.lit(f) for f in FACTOR_IDS])).alias("factor_id"))
    return slots.join(out, [*KEYS, "factor_id"], "left").select(
        *KEYS, "factor_id", F.col("value").cast("double").alias("value"))


def daily_factor_table(spark: SparkSession, root: str, start=None, end=None, output: str | None = None) -> DataFrame:
    """Daily job: all 57 point-in-time factors for sessions in [start, end] (default: the
    latest session), one row per listed stock and factor id; NULL where undefined.

    The table is written under ``output`` (by default a new folder under the checkpoint folder) as Parquet
    partitioned by ``trade_date``, replacing only the sessions computed, so a rerun is idempotent.
    """
    t = Tables(spark, root)
    if end is None:
        end = session_dates(t)[1]
    if start is None:
        start = end
    kept: list = []
    table = factor_table(t, start, end, kept=kept)
    output = output or scratch_path(spark, "daily_factor_table")
    sinks.replace_partitions(table, output, ["trade_date"])
    for df in kept:
        df.unpersist()
    return spark.read.parquet(output).where(F.col("trade_date").between(F.lit(start), F.lit(end))).select(*table.columns)


# ---- DuckDB statements of the same results ---------------------------------------------------------------
# Each statement reads the folder's tables as views named after them and states what the job above returns,
# with the same default parameters (the latest session, the whole calendar). Tests compare the two.

_SESSIONS = """s AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n
                  FROM (SELECT DISTINCT trade_date FROM calendar WHERE trade_date IS NOT NULL))"""
def latest_row_sql(table: str, columns: list[str]) -> str:
    """Rows of ``table`` one per (symbol, trade_date): the greatest value of the first column, then of the
    next ones, NULL lowest."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT symbol, trade_date, {', '.join(columns)}, "
            f"row_number() OVER (PARTITION BY symbol, trade_date ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1)")


_PANEL = f"""p AS {latest_row_sql('prices', PRICE_COLUMNS)},
  ps AS (SELECT p.*, s.n FROM p LEFT JOIN s USING (trade_date))"""
_VALUATIONS = f"v AS {latest_row_sql('valuations', VALUATION_COLUMNS)}"
# Look-back lengths in sessions and their factor-id suffixes.
_HORIZONS = "h(k, sfx) AS (VALUES (20, '1m'), (40, '2m'), (60, '3m'), (120, '6m'), (240, '12m'))"
_RETURNS = """r AS (SELECT a.symbol, a.trade_date, a.n,
                  CASE WHEN q.adj_close <> 0 THEN a.adj_close / q.adj_close - 1 END AS r
             FROM ps a LEFT JOIN ps q ON q.symbol = a.symbol AND q.n = a.n - 1)"""
_LAST = "last AS (SELECT max(trade_date) AS d FROM calendar)"
_UNIVERSE = """u AS (SELECT c.trade_date, l.symbol
             FROM (SELECT DISTINCT trade_date FROM calendar WHERE trade_date IS NOT NULL) c
             JOIN listings l ON l.list_date <= c.trade_date
                            AND (l.delist_date IS NULL OR l.delist_date > c.trade_date))"""
_MEASURES = ("sales_growth_qoq, revenue_growth_yoy, profit_growth_q_yoy, recurring_profit_growth_yoy, ocf_growth_yoy, "
             "roe_q, roe, roa_q, roa, gross_margin_q, gross_margin, recurring_profit_share, asset_turnover, "
             "assets_to_equity, cash_ratio, current_ratio, recurring_profit, free_cash_flow")
_ASOF = f"""rep AS (SELECT DISTINCT * FROM reports),
  cand AS (SELECT u.trade_date, u.symbol, rep.report_period, {', '.join('rep.' + m.strip() for m in _MEASURES.split(','))},
                  row_number() OVER (PARTITION BY u.trade_date, u.symbol
                                     ORDER BY rep.ann_date DESC NULLS LAST, rep.report_period DESC NULLS LAST,
                                              rep.roe DESC NULLS LAST, rep.roa DESC NULLS LAST) AS rn
             FROM u LEFT JOIN rep ON rep.symbol = u.symbol AND rep.ann_date <= u.trade_date),
  a AS (SELECT * EXCLUDE (rn) FROM cand WHERE rn = 1)"""


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} <> 0 THEN {a} / {b} END"


SNAPSHOT_SCAN_SQL = f"""
WITH {_LAST}
SELECT symbol, arg_max_null(pe_ttm, market_value) AS value
FROM (SELECT DISTINCT symbol, trade_date, market_value, pe_ttm FROM valuations)
WHERE trade_date = (SELECT d FROM last)
GROUP BY symbol"""

RANGE_SCAN_SQL = f"""
WITH {_SESSIONS}, {_PANEL}
SELECT symbol, trade_date, adj_close AS value FROM ps
WHERE n BETWEEN (SELECT max(n) FROM s) - 249 AND (SELECT max(n) FROM s)"""

LISTED_UNIVERSE_SQL = f"WITH {_UNIVERSE} SELECT trade_date, symbol FROM u"

TRADING_DAYS_SQL = f"""
WITH {_SESSIONS}
SELECT CAST((SELECT max(n) FROM s) - n AS INTEGER) AS pos, trade_date FROM s
WHERE n > (SELECT max(n) FROM s) - 20"""

RELATIVE_STRENGTH_SQL = f"""
WITH {_SESSIONS}, {_PANEL}, {_HORIZONS}
SELECT a.trade_date, a.symbol, 'relative_strength_' || h.sfx AS factor_id,
       {_div('a.adj_close', 'b.adj_close')} - 1 AS value
FROM ps a CROSS JOIN h LEFT JOIN ps b ON b.symbol = a.symbol AND b.n = a.n - h.k"""

HIGH_LOW_RATIO_SQL = f"""
WITH {_SESSIONS}, {_PANEL}, {_HORIZONS}
SELECT a.trade_date, a.symbol, 'high_low_' || h.sfx AS factor_id, {_div('max(b.high)', 'min(b.low)')} AS value
FROM ps a CROSS JOIN h LEFT JOIN ps b ON b.symbol = a.symbol AND b.n BETWEEN a.n - h.k + 1 AND a.n
GROUP BY a.trade_date, a.symbol, h.sfx"""

RETURN_STD_SQL = f"""
WITH {_SESSIONS}, {_PANEL}, {_HORIZONS}, {_RETURNS}
SELECT a.trade_date, a.symbol, 'std_' || h.sfx AS factor_id,
       CASE WHEN count(b.r) >= 2 THEN stddev_samp(b.r) END AS value
FROM ps a CROSS JOIN h LEFT JOIN r b ON b.symbol = a.symbol AND b.n BETWEEN a.n - h.k + 1 AND a.n
GROUP BY a.trade_date, a.symbol, h.sfx"""

TURNOVER_SUM_SQL = f"""
WITH {_SESSIONS}, {_PANEL}, {_VALUATIONS}, {_HORIZONS},
  d AS (SELECT a.symbol, a.trade_date, a.n, {_div('a.volume', 'v.float_shares')} AS tv,
               coalesce(v.float_shares = 0 AND a.volume <> 0, false) AS inf
        FROM ps a LEFT JOIN v USING (symbol, trade_date))
SELECT a.trade_date, a.symbol, 'turnover_' || h.sfx AS factor_id,
       CASE WHEN NOT coalesce(bool_or(b.inf), false) AND count(b.tv) > 0 THEN CAST(round(sum(CAST(CAST(b.tv AS VARCHAR) AS DECIMAL(38, 18))), 4) AS DOUBLE) END AS value
FROM d a CROSS JOIN h LEFT JOIN d b ON b.symbol = a.symbol AND b.n BETWEEN a.n - h.k + 1 AND a.n
GROUP BY a.trade_date, a.symbol, h.sfx"""

WEIGHTED_STRENGTH_SQL = f"""
WITH {_SESSIONS}, {_PANEL}, {_VALUATIONS}, {_HORIZONS}, {_RETURNS},
  act AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS an FROM s
          WHERE trade_date IN (SELECT trade_date FROM v WHERE turn IS NOT NULL AND turn <> 0)),
  d AS (SELECT r.symbol, r.trade_date, act.an,
               CASE WHEN r.r IS NOT NULL AND v.turn IS NOT NULL THEN r.r * v.turn END AS rt,
               CASE WHEN r.r IS NOT NULL AND v.turn IS NOT NULL THEN v.turn END AS tw
        FROM r JOIN act USING (trade_date) LEFT JOIN v USING (symbol, trade_date))
SELECT a.trade_date, a.symbol, 'weighted_strength_' || h.sfx AS factor_id,
       100 * {_div('sum(b.rt)', 'sum(b.tw)')} / h.k AS value
FROM d a CROSS JOIN h JOIN d b ON b.symbol = a.symbol AND b.an BETWEEN a.an - h.k + 1 AND a.an
GROUP BY a.trade_date, a.symbol, h.sfx, h.k"""

FORWARD_RETURN_SQL = f"""
WITH {_SESSIONS}, {_PANEL}
SELECT a.trade_date, a.symbol, c.adj_close / b.adj_close - 1 AS ret
FROM ps a JOIN ps b ON b.symbol = a.symbol AND b.n = a.n + 1
          JOIN ps c ON c.symbol = a.symbol AND c.n = a.n + 3
WHERE b.adj_close <> 0 AND c.adj_close IS NOT NULL"""

ASOF_FUNDAMENTALS_SQL = f"WITH {_UNIVERSE}, {_ASOF} SELECT * FROM a"

DIVIDEND_YIELD_SQL = f"""
WITH {_VALUATIONS}, dv AS (SELECT DISTINCT * FROM dividends)
SELECT v.trade_date, v.symbol, {_div('sum(dv.cash_per_share * dv.base_shares)', 'v.market_value')} AS dp
FROM v LEFT JOIN dv ON dv.symbol = v.symbol AND dv.progress = 3
                   AND dv.ex_date BETWEEN CAST(v.trade_date - INTERVAL 1 YEAR AS DATE) AND v.trade_date
GROUP BY v.trade_date, v.symbol, v.market_value"""

VALUE_FACTORS_SQL = f"""
WITH {_VALUATIONS}
SELECT trade_date, symbol, {_div('1', 'pe_ttm')} AS ep, {_div('1', 'pb')} AS bp, {_div('1', 'ps_ttm')} AS sp,
       {_div('pcf_net_ttm', 'market_value')} AS ncfp, {_div('pcf_op_ttm', 'market_value')} AS ocfp
FROM v"""

GROWTH_FACTORS_SQL = f"""
WITH {_UNIVERSE}, {_ASOF}
SELECT trade_date, symbol, sales_growth_qoq, revenue_growth_yoy, profit_growth_q_yoy, recurring_profit_growth_yoy,
       ocf_growth_yoy
FROM a"""

GROWTH_3Y_SQL = f"""
WITH {_UNIVERSE}, rep AS (SELECT DISTINCT * FROM reports),
  probe AS (SELECT u.trade_date, u.symbol, y.k, CAST(u.trade_date - y.k * INTERVAL 1 YEAR AS DATE) AS pd
            FROM u CROSS JOIN (VALUES (0), (1), (2)) y(k)),
  cand AS (SELECT probe.*, rep.revenue_growth_yoy AS g1, rep.recurring_profit_growth_yoy AS g2,
                  rep.ocf_growth_yoy AS g3,
                  row_number() OVER (PARTITION BY probe.trade_date, probe.symbol, probe.k
                                     ORDER BY rep.ann_date DESC NULLS LAST, rep.report_period DESC NULLS LAST,
                                              rep.roe DESC NULLS LAST, rep.roa DESC NULLS LAST) AS rn
           FROM probe LEFT JOIN rep ON rep.symbol = probe.symbol AND rep.ann_date <= probe.pd),
  g AS (SELECT trade_date, symbol, k, g1, g2, g3 FROM cand WHERE rn = 1),
  f(fid, pos) AS (VALUES ('sales_growth_3y', 1), ('profit_growth_3y', 2), ('operationcashflow_growth_3y', 3)),
  x AS (SELECT g.trade_date, g.symbol, f.fid, g.k, CASE f.pos WHEN 1 THEN g1 WHEN 2 THEN g2 ELSE g3 END AS v
        FROM g CROSS JOIN f),
  prod AS (SELECT trade_date, symbol, fid, count(v) AS m, product(1 + v / 100) AS pr
           FROM x GROUP BY trade_date, symbol, fid)
SELECT trade_date, symbol, fid AS factor_id,
       CASE WHEN m = 3 AND pr >= 0 THEN 100 * (pow(pr, 1.0 / 3.0) - 1) END AS value
FROM prod"""

QUALITY_FACTORS_SQL = f"""
WITH {_UNIVERSE}, {_ASOF}, {_VALUATIONS}
SELECT a.trade_date, a.symbol, a.roe_q, a.roe AS roe_ttm, a.roa_q, a.roa AS roa_ttm,
       a.gross_margin_q AS grossprofitmargin_q, a.gross_margin AS grossprofitmargin_ttm,
       a.recurring_profit_share AS profitmargin_ttm, a.asset_turnover AS assetturnover_ttm,
       {_div('v.pcf_op_lyr', 'a.roa_q')} AS operationcashflowratio_q,
       {_div('v.pcf_op_ttm', 'a.roa')} AS operationcashflowratio_ttm
FROM a LEFT JOIN v USING (trade_date, symbol)"""

LEVERAGE_SIZE_FACTORS_SQL = f"""
WITH {_UNIVERSE}, {_ASOF}, {_VALUATIONS}, {_SESSIONS}, {_PANEL}
SELECT a.trade_date, a.symbol, a.cash_ratio AS cashration, a.current_ratio AS currentratio,
       a.assets_to_equity AS equitymultiplier,
       CASE WHEN v.market_value > 0 THEN ln(v.market_value) END AS ln_capital,
       CASE WHEN ps.adj_close > 0 THEN ln(ps.adj_close) END AS ln_price, ps.adj_close AS close_bak
FROM a LEFT JOIN v USING (trade_date, symbol) LEFT JOIN ps USING (trade_date, symbol)"""

MARKET_MODEL_SQL = f"""
WITH {_SESSIONS}, {_PANEL},
  win AS (SELECT trade_date FROM s WHERE n > (SELECT max(n) FROM s) - 249),
  ix AS (SELECT trade_date, max(close) AS close, arg_max_null(pre_close, close) AS pre_close
         FROM index_prices WHERE index_code = 'IX0300.SH' GROUP BY trade_date),
  xr AS (SELECT win.trade_date, coalesce({_div('ix.close', 'ix.pre_close')} - 1, 0) AS x
         FROM win LEFT JOIN ix USING (trade_date)),
  syms AS (SELECT symbol FROM ps WHERE n = (SELECT max(n) FROM s)),
  pts AS (SELECT syms.symbol, xr.x, coalesce({_div('ps.close', 'ps.pre_close')} - 1, 0) AS y
          FROM syms CROSS JOIN xr LEFT JOIN ps ON ps.symbol = syms.symbol AND ps.trade_date = xr.trade_date),
  fit AS (SELECT symbol, regr_intercept(y, x) AS a, regr_slope(y, x) AS b, var_pop(x) AS vx FROM pts GROUP BY symbol)
SELECT fit.symbol, CASE WHEN vx > 0 THEN a END AS h_alpha,
       CASE WHEN vx > 0 THEN b * stddev_pop(pts.y - a - b * pts.x) END AS beta_consistence
FROM fit JOIN pts USING (symbol)
GROUP BY fit.symbol, a, b, vx"""

BENCHMARK_SERIES_SQL = f"""
WITH {_SESSIONS}
SELECT DISTINCT index_code, trade_date, close, pre_close FROM index_prices
WHERE index_code = 'IX0300.SH' AND trade_date IN (SELECT trade_date FROM s WHERE n > (SELECT max(n) FROM s) - 250)"""

LATEST_SESSION_SNAPSHOT_SQL = f"""
WITH {_LAST}
SELECT symbol, trade_date, max(market_value) AS market_value, arg_max_null(pe_ttm, market_value) AS pe_ttm,
       arg_max_null(pb, market_value) AS pb
FROM valuations WHERE trade_date = (SELECT d FROM last)
GROUP BY symbol, trade_date"""

_LONG_MOMENTUM = f"""{_SESSIONS}, {_PANEL}, {_HORIZONS},
  f AS (SELECT a.trade_date, a.symbol, 'relative_strength_' || h.sfx AS factor_id,
               {_div('a.adj_close', 'b.adj_close')} - 1 AS value
        FROM ps a CROSS JOIN h LEFT JOIN ps b ON b.symbol = a.symbol AND b.n = a.n - h.k)"""

PCT_RANK_SQL = f"""
WITH {_LONG_MOMENTUM}
SELECT trade_date, symbol, factor_id,
       CASE WHEN value IS NOT NULL THEN
         row_number() OVER (PARTITION BY trade_date, factor_id ORDER BY value NULLS LAST, symbol)
         / count(value) OVER (PARTITION BY trade_date, factor_id) END AS rank
FROM f"""

QUANTILE_LABEL_SQL = f"""
WITH {_SESSIONS}, {_PANEL},
  fr AS (SELECT a.trade_date, a.symbol, c.adj_close / b.adj_close - 1 AS ret
         FROM ps a JOIN ps b ON b.symbol = a.symbol AND b.n = a.n + 1
                   JOIN ps c ON c.symbol = a.symbol AND c.n = a.n + 3
         WHERE b.adj_close <> 0 AND c.adj_close IS NOT NULL),
  cuts AS (SELECT trade_date, quantile_cont(ret, 0.8) AS hi, quantile_cont(ret, 0.2) AS lo FROM fr GROUP BY trade_date)
SELECT trade_date, symbol, ret, CAST(CASE WHEN ret >= hi THEN 1 ELSE 0 END AS INTEGER) AS label
FROM fr JOIN cuts USING (trade_date)
WHERE ret >= hi OR ret <= lo"""

# Momentum and volatility factors in long form: the input of the normalisation and long-short reports.
_STYLE_FACTORS = f"""{_SESSIONS}, {_PANEL}, {_HORIZONS}, {_RETURNS},
  f AS (SELECT a.trade_date, a.symbol, 'relative_strength_' || h.sfx AS factor_id,
               {_div('a.adj_close', 'b.adj_close')} - 1 AS value
        FROM ps a CROSS JOIN h LEFT JOIN ps b ON b.symbol = a.symbol AND b.n = a.n - h.k
        UNION ALL
        SELECT a.trade_date, a.symbol, 'std_' || h.sfx,
               CASE WHEN count(b.r) >= 2 THEN stddev_samp(b.r) END
        FROM ps a CROSS JOIN h LEFT JOIN r b ON b.symbol = a.symbol AND b.n BETWEEN a.n - h.k + 1 AND a.n
        GROUP BY a.trade_date, a.symbol, h.sfx)"""
_FORWARD = """fr AS (SELECT a.trade_date, a.symbol, c.adj_close / b.adj_close - 1 AS ret
         FROM ps a JOIN ps b ON b.symbol = a.symbol AND b.n = a.n + 1
                   JOIN ps c ON c.symbol = a.symbol AND c.n = a.n + 3
         WHERE b.adj_close <> 0 AND c.adj_close IS NOT NULL)"""
_LONG_SHORT = """ls AS (
  SELECT trade_date, factor_id,
         CASE WHEN max(n) < 200 THEN 0.0
              ELSE avg(ret) FILTER (WHERE rn > n - floor(n / 5)) - avg(ret) FILTER (WHERE rn <= floor(n / 5)) END
           AS spread
  FROM (SELECT f.trade_date, f.symbol, f.factor_id, fr.ret,
               row_number() OVER (PARTITION BY f.trade_date, f.factor_id ORDER BY f.value, f.symbol) AS rn,
               count(*) OVER (PARTITION BY f.trade_date, f.factor_id) AS n
        FROM f JOIN fr USING (trade_date, symbol) WHERE f.value IS NOT NULL AND fr.ret IS NOT NULL)
  GROUP BY trade_date, factor_id)"""
# Styles of the two families: momentum and volatility both take the highest minus the lowest fifth.
_STYLE_OF = "CASE WHEN factor_id LIKE 'relative_strength_%' THEN 'momentum' ELSE 'volatility' END"

ZSCORE_CLIP_SQL = f"""
WITH {_STYLE_FACTORS},
  filled AS (SELECT trade_date, symbol, factor_id,
                    coalesce(value, avg(value) OVER (PARTITION BY trade_date, factor_id)) AS x FROM f),
  st AS (SELECT *, avg(x) OVER (PARTITION BY trade_date, factor_id) AS mu,
                stddev_pop(x) OVER (PARTITION BY trade_date, factor_id) AS sd FROM filled)
SELECT trade_date, symbol, factor_id,
       CASE WHEN sd > 0 THEN least(greatest((x - mu) / sd, -3), 3) ELSE 0 END AS value
FROM st"""

MAD_WINSORIZE_SQL = f"""
WITH {_LONG_MOMENTUM},
  z AS (SELECT trade_date, symbol, factor_id, coalesce(value, 0) AS x FROM f),
  med AS (SELECT trade_date, factor_id, median(x) AS m FROM z GROUP BY ALL),
  mad AS (SELECT z.trade_date, z.factor_id, med.m, median(abs(z.x - med.m)) AS d
          FROM z JOIN med USING (trade_date, factor_id) GROUP BY ALL)
SELECT z.trade_date, z.symbol, z.factor_id,
       least(greatest(z.x, mad.m - 3 * 1.483 * mad.d), mad.m + 3 * 1.483 * mad.d) AS value
FROM z JOIN mad USING (trade_date, factor_id)"""

ZSCORE_SAMPLE_SQL = f"""
WITH {_LONG_MOMENTUM},
  c AS (SELECT trade_date, symbol, factor_id, CASE WHEN value IS NOT NULL THEN least(greatest(value, -1e10), 1e10) END AS x FROM f),
  st AS (SELECT *, avg(x) OVER (PARTITION BY trade_date, factor_id) AS mu,
                stddev_samp(x) OVER (PARTITION BY trade_date, factor_id) AS sd FROM c)
SELECT trade_date, symbol, factor_id, CASE WHEN sd > 0 THEN (x - mu) / sd END AS value FROM st"""

# Pivoting unique long rows and unpivoting them again gives the long rows back.
FACTOR_UNPIVOT_SQL = RELATIVE_STRENGTH_SQL

FACTOR_PIVOT_SQL = f"""
WITH {_LONG_MOMENTUM}
SELECT trade_date, symbol,
       max(value) FILTER (WHERE factor_id = 'relative_strength_12m') AS relative_strength_12m,
       max(value) FILTER (WHERE factor_id = 'relative_strength_1m') AS relative_strength_1m,
       max(value) FILTER (WHERE factor_id = 'relative_strength_2m') AS relative_strength_2m,
       max(value) FILTER (WHERE factor_id = 'relative_strength_3m') AS relative_strength_3m,
       max(value) FILTER (WHERE factor_id = 'relative_strength_6m') AS relative_strength_6m
FROM f GROUP BY trade_date, symbol"""

FACTOR_LONG_SHORT_SQL = f"WITH {_STYLE_FACTORS}, {_FORWARD}, {_LONG_SHORT} SELECT * FROM ls"

STYLE_RETURN_SQL = f"""
WITH {_STYLE_FACTORS}, {_FORWARD}, {_LONG_SHORT}
SELECT trade_date, 'factor' AS kind, factor_id AS id, spread AS value FROM ls
UNION ALL
SELECT trade_date, 'style', {_STYLE_OF}, avg(spread) FROM ls GROUP BY trade_date, {_STYLE_OF}"""
