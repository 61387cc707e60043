"""Readiness job before the daily run: checks the market tables and flags the dates that are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.fundamentals import listed_universe
from kestrel.operators.panel import sessions
from kestrel.operators.readiness import daily_readiness
from kestrel.session import scratch_path
from kestrel.sources.tables import Tables


def market_data_check(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per table and date, how many listed stocks are present, missing, repeated or contradictory.

    Writes the counts to ``output`` and adds one load flag per table and date: 1 if no stock is missing and none
    has differing rows, else 0. ``sources.sinks.table_ready`` reads the flags.
    """
    t = Tables(spark, root)
    universe, known = listed_universe(t.calendar, t.listings), sessions(t.calendar)
    prices, valuations = [daily_readiness(rows, universe, known).select(F.lit(name).alias("table_name"), "*")
                          for name, rows in (("prices", t.prices), ("valuations", t.valuations))]
    out = (output or scratch_path(spark, "market_data_check")).rstrip("/")
    prices.union(valuations).write.mode("overwrite").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    complete = (F.col("missing") == 0) & (F.col("conflicting") == 0)
    counts.select(F.col("table_name").alias("work_id"), F.col("trade_date").alias("data_date"),
                  complete.cast("int").alias("status"), F.current_timestamp().cast("timestamp_ntz").alias("entry_time")
                  ).write.mode("append").parquet(f"{out}/load_status")
    return counts


def _counts_sql(table: str) -> str:
    return f"""
SELECT table_name, trade_date, is_session, expected, present, expected - present AS missing,
       found - present AS unexpected, repeated, conflicting
FROM (SELECT '{table}' AS table_name, d.trade_date, d.trade_date IN (SELECT trade_date FROM sessions) AS is_session,
       (SELECT count(*) FROM listed l WHERE l.trade_date = d.trade_date) AS expected,
       (SELECT count(*) FROM listed l WHERE l.trade_date = d.trade_date
          AND (l.trade_date, l.symbol) IN (SELECT (trade_date, symbol) FROM {table})) AS present,
       (SELECT count(DISTINCT symbol) FROM {table} p WHERE p.trade_date = d.trade_date) AS found,
       (SELECT count(*) FROM {table} p WHERE p.trade_date = d.trade_date)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) p WHERE p.trade_date = d.trade_date) AS repeated,
       (SELECT count(*) FROM (SELECT trade_date, symbol FROM (SELECT DISTINCT * FROM {table}) WHERE symbol IS NOT NULL
          GROUP BY ALL HAVING count(*) > 1) p WHERE p.trade_date = d.trade_date) AS conflicting
FROM (SELECT trade_date FROM sessions UNION SELECT trade_date FROM {table} WHERE trade_date IS NOT NULL) d)"""


MARKET_DATA_CHECK_SQL = f"""
WITH sessions AS (SELECT DISTINCT trade_date FROM calendar WHERE trade_date IS NOT NULL),
listed AS (SELECT DISTINCT s.trade_date, l.symbol FROM sessions s JOIN listings l
           ON l.list_date <= s.trade_date AND (l.delist_date IS NULL OR s.trade_date < l.delist_date))
{_counts_sql("prices")}
UNION ALL
{_counts_sql("valuations")}"""
