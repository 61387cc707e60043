"""Tables of the session's catalogue that are loaded by date, and reads of database tables in parallel parts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DYNAMIC = "spark.sql.sources.partitionOverwriteMode"


def replace_dates(df: DataFrame, name: str, date: str = "trade_date") -> None:
    """Stores rows in the table ``name``, partitioned by date, replacing only the dates in ``df``.

    One task writes each date, so a date is one file.
    """
    spark = df.sparkSession
    # With a stated number Spark doesn't merge small partitions, which would leave all files to one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*[c for c in df.columns if c != date], date).repartition(tasks, date)
    if not spark.catalog.tableExists(name):
        rows.write.partitionBy(date).format("parquet").saveAsTable(name)
        return
    before = spark.conf.get(DYNAMIC)
    spark.conf.set(DYNAMIC, "dynamic")
    try:
        rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(DYNAMIC, before)


def drop_dates(spark: SparkSession, name: str, dates: Sequence[dt.date], date: str = "trade_date") -> None:
    """Removes the stored rows of some dates from the table ``name``."""
    stored = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    for day in dates:
        if f"{date}={day}" in stored:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION ({date} = DATE '{day}')")


def date_parts(dates: Sequence[dt.date], parts: int, column: str = "trade_date") -> list[str]:
    """SQL conditions that split a table into at most ``parts`` ranges of dates; every row meets exactly one."""
    days = sorted(set(dates))
    cuts = sorted({days[len(days) * i // parts] for i in range(1, parts)}) if days else []
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= DATE '{a}' AND {column} < DATE '{b}'" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < DATE '{cuts[0]}' OR {column} IS NULL", *inner, f"{column} >= DATE '{cuts[-1]}'"]


def database_table(spark: SparkSession, url: str, name: str, dates: Sequence[dt.date], parts: int = 16,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """A table of a database, read by one connection for each range of dates."""
    return spark.read.jdbc(url, name, predicates=date_parts(dates, parts), properties=properties or {})
