"""One-minute price and volume bars from order-book snapshots as they land.

Repeated rows are recognised however far apart they arrive, and every part of a bar is a minimum, maximum or sum, so the
bars do not depend on how the stream was split, ordered or restarted. Both states grow with the distinct ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import safe_div
from kestrel.operators.ticks import session_ticks
from kestrel.streaming.latest import fold_files

KEY = ["symbol", "trade_date", "minute"]


def bars(ticks: DataFrame) -> DataFrame:
    """Bars of the session ticks with a price, equal rows counted once; works on a stream and on a table."""
    # A digest of the whole row takes the place of its book levels in the state.
    row = F.sha2(F.to_json(F.struct(*[F.col(c) for c in ticks.columns]), {"ignoreNullFields": "false"}), 256)
    counted = session_ticks(ticks).where("last > 0").select(
        row.alias("row"), "symbol", "trade_date", F.floor(F.col("time_ms") / 60000).cast("int").alias("minute"), "time_ms",
        "cum_volume", "last", "volume").dropDuplicates(["row"])
    place = F.struct("time_ms", "cum_volume", "last")
    return counted.groupBy(*KEY).agg(
        F.min(place).alias("first"), F.max("last").alias("high"), F.min("last").alias("low"), F.max(place).alias("final"),
        F.sum("volume").alias("volume"), F.sum(F.col("last") * F.col("volume")).alias("value"), F.count("*").alias("ticks")
    ).select(*KEY, F.col("first.last").alias("open"), "high", "low", F.col("final.last").alias("close"), "volume",
             safe_div(F.col("value"), F.col("volume")).alias("vwap"), "ticks")


def update_bars(spark: SparkSession, landing: str, schema, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Folds new files under ``landing`` into the bars under ``out`` and returns all bars."""
    return fold_files(spark, landing, schema, bars, KEY, out, files_per_trigger)
