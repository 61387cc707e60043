"""Pattern jobs: match stocks' recent closes to a template library and forecast five sessions.

The template library ``(shape_no, points)`` and its statistics
``(shape_no, up_chance, high_offset, low_offset, max_amp_low, max_amp_high,
min_amp_low, min_amp_high)`` are inputs owned by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import calibration as cal
from kestrel.operators import patterns as pt
from kestrel.operators.panel import latest_by
from kestrel.session import scratch_path
from kestrel.sources import sinks
from kestrel.sources.tables import Tables


def close_windows(prices: DataFrame) -> DataFrame:
    """Newest 20 non-zero closes per stock from a prices table (repeats collapsed)."""
    panel = latest_by(prices.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], ["close"])
    return pt.price_windows(panel)


def shape_similarity(prices: DataFrame, templates: DataFrame) -> DataFrame:
    """Similarity of every stock's window to every template."""
    return pt.shape_scores(close_windows(prices), templates).select("symbol", "shape_no", "score")


def best_shape(prices: DataFrame, templates: DataFrame) -> DataFrame:
    """Each stock's most similar template."""
    return pt.best_shape(close_windows(prices), templates).select("symbol", "shape_no", "score")


def pattern_forecast(spark: SparkSession, prices: DataFrame, calendar: DataFrame, templates: DataFrame,
                     stats: DataFrame, output: str | None = None) -> DataFrame:
    """Daily job: writes a forecast per stock under ``output`` (by default a new folder under the checkpoint folder),
    replacing the day's partition, and returns what it wrote."""
    best = pt.best_shape(close_windows(prices), templates)
    forecast = pt.shape_forecast(best, stats, calendar)
    output = output or scratch_path(spark, "pattern_forecast")
    write_forecasts(spark, forecast, output)
    days = forecast.select("trade_date").distinct()
    return spark.read.parquet(output).join(days, "trade_date", "left_semi").select(*forecast.columns)


def pattern_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Research job: how the forecasts of all stored templates compare with what followed past windows like them."""
    t = Tables(spark, root)
    panel = latest_by(t.prices.select("symbol", "trade_date", "close"), ["symbol", "trade_date"], ["close"])
    return cal.pattern_calibration(panel, t.price_shapes)


def price_line_parse(spark: SparkSession, lines: DataFrame, output: str | None = None) -> DataFrame:
    """Parsed price lines; lines without a colon are stored under ``output``/quarantine."""
    good, bad = pt.parse_price_lines(lines)
    bad.write.mode("overwrite").parquet(f"{output or scratch_path(spark, 'price_lines')}/quarantine")
    return good


def forecast_lines(lines: DataFrame, calendar: DataFrame, templates: DataFrame, stats: DataFrame,
                   as_of) -> DataFrame:
    """Forecasts from price lines ``code:p0,p1,...`` (newest first) known as of ``as_of``."""
    parsed, _ = pt.parse_price_lines(lines)
    windows = pt.windows_from_lines(parsed).withColumn("as_of", F.lit(as_of).cast("date"))
    return pt.shape_forecast(pt.best_shape(windows, templates), stats, calendar)


def write_forecasts(spark: SparkSession, forecast: DataFrame, output: str) -> None:
    """Replace only the written dates' partitions, so a rerun of a day is idempotent."""
    sinks.replace_partitions(forecast, output, ["trade_date"])
