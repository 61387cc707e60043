"""Load job: landed prices and valuations into tables of the catalogue, by date."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import fundamentals as fa
from kestrel.operators.panel import latest_by, sessions
from kestrel.plans import market
from kestrel.session import scratch_path
from kestrel.sources import catalogue
from kestrel.sources.tables import Tables

KEYS = ["trade_date", "symbol"]
#: The column whose greatest value decides between rows of one stock and date.
DECIDING = {"prices": "close", "valuations": "market_value"}
PANEL = {"prices": ["close", "pre_close", "adj_close", "volume"], "valuations": ["market_value", "turn", "float_shares"]}


def load_table(landed: DataFrame, name: str, calendar: DataFrame, listings: DataFrame, database: str) -> None:
    """Replaces the arriving dates of the table ``database.name`` with the landed rows of stocks listed then.

    Every load appends the other rows to ``name_quarantine`` with their reason, and to ``load_status`` the number of rows
    stored and set aside for each date.
    """
    spark = landed.sparkSession
    days = sessions(calendar).select("trade_date", F.lit(True).alias("_session"))
    listed = fa.listed_universe(calendar, listings).distinct().withColumn("_listed", F.lit(True))
    reason = F.when(F.col("_session").isNull(), "no session").when(F.col("_listed").isNull(), "not listed")
    rows = (landed.join(F.broadcast(days), "trade_date", "left").join(listed, KEYS, "left")
            .withColumn("reason", reason).drop("_session", "_listed").persist())
    good = latest_by(rows.where("reason IS NULL").drop("reason"), KEYS, [DECIDING[name]]).persist()
    bad = rows.where("reason IS NOT NULL")
    status = (good.select("trade_date", F.lit(1).alias("stored"), F.lit(0).alias("set_aside"))
              .unionByName(bad.select("trade_date", F.lit(0).alias("stored"), F.lit(1).alias("set_aside")))
              .groupBy("trade_date").agg(F.sum("stored").alias("stored"), F.sum("set_aside").alias("set_aside"))).persist()
    catalogue.replace_dates(good, f"{database}.{name}")
    # Dates that arrived without a row to store are emptied.
    catalogue.drop_dates(spark, f"{database}.{name}", [r[0] for r in status.where("stored = 0").select("trade_date").collect()])
    counts = status.select(F.lit(name).alias("table_name"), "trade_date", "stored", "set_aside")
    for log, table in ((bad, f"{name}_quarantine"), (counts, "load_status")):
        (log.withColumn("loaded_at", F.current_timestamp()).write.mode("append").format("parquet")
         .saveAsTable(f"{database}.{table}"))
    for df in (status, good, rows):
        df.unpersist()


def daily_panel(spark: SparkSession, database: str) -> DataFrame:
    """Stored prices beside stored valuations; NULL where one table has no row."""
    prices, valuations = (spark.table(f"{database}.{name}").select(*KEYS, *columns) for name, columns in PANEL.items())
    return prices.join(valuations, KEYS, "full")


def market_data_load(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Loads the landed prices and valuations of a folder and returns the stored panel.

    Without a ``database`` a new one is made under the checkpoint folder.
    """
    t = Tables(spark, root)
    if database is None:
        database = f"market_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch_path(spark, database)}'")
    for name in DECIDING:
        load_table(getattr(t, name), name, t.calendar, t.listings, database)
    return daily_panel(spark, database)


# DuckDB statement of the stored panel after one load of all dates.
MARKET_DATA_LOAD_SQL = f"""
WITH {market._SESSIONS}, {market._PANEL}, {market._VALUATIONS}, {market._UNIVERSE}
SELECT trade_date, symbol, close, pre_close, adj_close, volume, market_value, turn, float_shares
FROM (SELECT p.* FROM p SEMI JOIN u USING (trade_date, symbol)) FULL JOIN (SELECT v.* FROM v SEMI JOIN u USING (trade_date, symbol))
USING (trade_date, symbol)"""
