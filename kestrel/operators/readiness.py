"""Readiness of market tables: which listed stocks each date has, lacks, repeats or contradicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["expected", "present", "missing", "unexpected", "repeated", "conflicting"]


def daily_readiness(rows: DataFrame, universe: DataFrame, sessions: DataFrame) -> DataFrame:
    """Counts per date that is a session or occurs in ``rows``.

    ``universe`` holds the ``(trade_date, symbol)`` pairs expected. ``repeated`` counts rows beyond the distinct
    ones, ``conflicting`` the symbols with differing rows on one date; NULL equals NULL. Rows without a date are
    left out, and rows without a symbol count only as repeated.
    """
    versions = rows.where(F.col("trade_date").isNotNull()).groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    held = versions.select("trade_date", "symbol", F.lit(0).alias("listed"), F.lit(1).alias("versions"), "copies")
    listed = universe.select("trade_date", "symbol", F.lit(1), F.lit(0), F.lit(0).cast("long"))
    pairs = held.union(listed).groupBy("trade_date", "symbol").agg(
        F.max("listed").alias("listed"), F.sum("versions").alias("versions"), F.sum("copies").alias("copies"))
    expected, found = F.col("listed") == 1, (F.col("versions") > 0) & F.col("symbol").isNotNull()
    days = pairs.groupBy("trade_date").agg(
        F.count_if(expected).alias("expected"), F.count_if(expected & found).alias("present"),
        F.count_if(expected & ~found).alias("missing"), F.count_if(~expected & found).alias("unexpected"),
        F.sum(F.col("copies") - F.col("versions")).alias("repeated"),
        F.count_if(found & (F.col("versions") > 1)).alias("conflicting"))
    known = sessions.select("trade_date").distinct().withColumn("_session", F.lit(True))
    return days.join(known, "trade_date", "full").select(
        "trade_date", F.coalesce("_session", F.lit(False)).alias("is_session"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS])
