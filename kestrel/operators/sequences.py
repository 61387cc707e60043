"""Per-stock sequence features: moving averages, min-max scaling, sliding windows.

All frames are a stock's own rows in date order (``partitionBy(symbol)``),
bounded by the length of its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import safe_div


def _own_rows() -> Window:
    return Window.partitionBy("symbol").orderBy("trade_date")


def moving_average(panel: DataFrame, period: int = 7) -> DataFrame:
    """Means of close, high, low, volume and open over the last ``period`` rows.

    The prices have no open: the previous row's close stands in. NULL until
    the frame is full or while any value in it is NULL.
    """
    w = _own_rows()
    frame = w.rowsBetween(1 - period, 0)
    p = panel.withColumn("open", F.lag("close", 1).over(w))

    def ma(c):
        return F.when(F.count(c).over(frame) == period, F.avg(c).over(frame))
    return p.select("symbol", "trade_date", ma("close").alias("ma_close"), ma("high").alias("ma_high"),
                    ma("low").alias("ma_low"), ma("open").alias("ma_open"),
                    ma(F.col("volume").cast("double")).alias("ma_volume"))


def minmax_scale(panel: DataFrame, fit_start, fit_end) -> DataFrame:
    """``(close - lo) / (hi - lo)`` with lo, hi from the stock's closes in the fit range."""
    whole = Window.partitionBy("symbol")
    inside = F.col("trade_date").between(F.lit(fit_start).cast("date"), F.lit(fit_end).cast("date"))
    lo = F.min(F.when(inside, F.col("close"))).over(whole)
    hi = F.max(F.when(inside, F.col("close"))).over(whole)
    p = panel.withColumns({"_lo": lo, "_hi": hi})
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        safe_div(F.col("close") - F.col("_lo"), F.col("_hi") - F.col("_lo")))
    return p.select("symbol", "trade_date", F.when(F.col("_lo").isNotNull(), scaled).alias("scaled"))


def sequence_windows(panel: DataFrame, k: int = 10) -> DataFrame:
    """Every run of ``k`` consecutive closes with the next close as label."""
    w = _own_rows()
    rows = panel.where(F.col("close").isNotNull())
    ahead = w.rowsBetween(0, k - 1)
    out = rows.select("symbol", F.collect_list("close").over(ahead).alias("features"),
                      F.lead("close", k).over(w).alias("label"),
                      F.lead("trade_date", k - 1).over(w).alias("end_date"))
    return out.where(F.col("label").isNotNull()).select("symbol", "end_date", "features", "label")


def panel_matrix(panel: DataFrame, symbols: list[str], start, end, value: str = "adj_close") -> DataFrame:
    """Date x stock matrix of ``value`` for a bounded list of symbols (one column each)."""
    rows = panel.where(F.col("symbol").isin(*symbols)
                       & F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.groupBy("trade_date").pivot("symbol", sorted(symbols)).agg(F.max(value))


def series_slice(df: DataFrame, date_col: str = "trade_date", start=None, end=None,
                 key_col: str | None = None, key=None) -> DataFrame:
    """One group's rows, or a half-open date range ``[start, end)``, in date order."""
    out = df
    if key_col is not None:
        out = out.where(F.col(key_col) == F.lit(key))
    if start is not None:
        out = out.where(F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col(date_col) < F.lit(end).cast("date"))
    return out.orderBy(date_col)
