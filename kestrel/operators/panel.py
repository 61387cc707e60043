"""The daily panel: trading sessions, de-duplicated price and valuation rows.

Time-series factors count offsets in trading sessions of the shared calendar,
not in a stock's own rows, so every panel row carries ``session_no``, the
position of its date among the distinct calendar sessions. Windows then run
over ``Window.partitionBy("symbol").orderBy("session_no")`` with RANGE frames,
which skip a stock's missing sessions without filling the panel.

Partitioning: a panel is hash-partitioned by ``symbol`` once, before the
de-duplication; the aggregate on ``(symbol, trade_date)``, the per-symbol
windows and joins of two panels on ``(symbol, trade_date)`` all reuse that one
shuffle. A stock has at most one row per session, so no symbol partition
grows beyond the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def symbol_sessions() -> Window:
    """``partitionBy(symbol).orderBy(session_no)``: the window all time-series factors use."""
    return Window.partitionBy("symbol").orderBy("session_no")


def sessions(calendar: DataFrame) -> DataFrame:
    """Distinct calendar dates numbered 1, 2, ... in date order.

    The calendar has one row per trading day (about 250 a year), so the global
    numbering window runs on a table that does not grow with the other data.
    """
    days = calendar.select("trade_date").where(F.col("trade_date").isNotNull()).distinct()
    return days.withColumn("session_no", F.row_number().over(Window.orderBy("trade_date")).cast("int"))


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: exact repeats collapse; differing rows keep the greatest ``order``.

    Remaining ties are broken by the other columns, so the pick never depends
    on row order. The aggregate combines map-side before its shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in rest])


def by_symbol(df: DataFrame) -> DataFrame:
    """Hash-partition by symbol so per-symbol aggregates, windows and joins share it."""
    return df.repartition("symbol")


def price_panel(prices: DataFrame, calendar: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Prices with one row per (symbol, trade_date) and the date's ``session_no``.

    Exact repeats are dropped; where rows for a key differ the greatest close
    wins. Dates outside the calendar keep a NULL ``session_no``.
    """
    cols = list(columns) if columns else [c for c in prices.columns if c not in ("symbol", "trade_date")]
    if "close" not in cols:
        cols = ["close", *cols]
    base = by_symbol(prices.select("symbol", "trade_date", *cols))
    panel = latest_by(base, ["symbol", "trade_date"], ["close"])
    return panel.join(sessions(calendar), "trade_date", "left")


def valuation_panel(valuations: DataFrame, calendar: DataFrame | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Valuations with one row per (symbol, trade_date); the greatest market value wins."""
    cols = list(columns) if columns else [c for c in valuations.columns if c not in ("symbol", "trade_date")]
    if "market_value" not in cols:
        cols = ["market_value", *cols]
    base = by_symbol(valuations.select("symbol", "trade_date", *cols))
    panel = latest_by(base, ["symbol", "trade_date"], ["market_value"])
    if calendar is not None:
        panel = panel.join(sessions(calendar), "trade_date", "left")
    return panel


def at_offset(c: str, n: int) -> F.Column:
    """The value of column ``c`` on the session ``n`` before (n > 0) the row's; NULL if absent."""
    return F.first(c).over(symbol_sessions().rangeBetween(-n, -n))


def to_long(wide: DataFrame, keys: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """Wide factor columns to ``(keys..., factor_id, value)``, NULL values kept."""
    return wide.select(*keys, *[F.col(f).cast("double").alias(f) for f in factors]).unpivot(
        list(keys), list(factors), "factor_id", "value")


def to_wide(long: DataFrame, keys: Sequence[str], factor_ids: Sequence[str]) -> DataFrame:
    """Long factors to one column per id (sorted), the greatest value on a repeat.

    The id list is a parameter, so the pivot needs no extra pass to find it.
    """
    ids = sorted(factor_ids)
    return long.groupBy(*keys).pivot("factor_id", ids).agg(F.max("value"))
