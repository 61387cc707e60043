"""Loads by date leave the same tables however they are split; parallel reads cover every row once."""

import datetime as dt

from pyspark.sql import functions as F

from kestrel.plans import loading
from kestrel.sources.catalogue import date_parts

DAY = [dt.date(2024, 1, n) for n in (2, 3, 4, 6)]


def test_loads_in_any_order_and_again_give_the_same_tables(spark, tmp_path):
    calendar = spark.createDataFrame([(d,) for d in DAY[:3] + DAY[:1]], "trade_date date")
    listings = spark.createDataFrame([("A", DAY[0], None), ("B", DAY[1], DAY[2])], "symbol string, list_date date, delist_date date")
    prices = spark.createDataFrame(
        [("A", DAY[0], 1.0, 5.0), ("A", DAY[0], 2.0, None), ("A", DAY[0], 2.0, 4.0), ("B", DAY[0], 1.0, 1.0), ("A", DAY[1], 3.0, 1.0),
         ("B", DAY[1], 4.0, 1.0), ("B", DAY[1], 4.0, 1.0), ("B", DAY[2], 9.0, 1.0), ("A", DAY[3], 7.0, 1.0)],
        "symbol string, trade_date date, close double, pre_close double")
    stored = []
    for name, loads in {"once": [DAY], "split": [[DAY[3]], [DAY[2]], [DAY[1]], [DAY[0]], [DAY[1]]]}.items():
        spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path}/{name}'")
        for days in loads:
            loading.load_table(prices.where(F.col("trade_date").isin(days)), "prices", calendar, listings, name)
        read = lambda table: sorted(map(tuple, spark.table(f"{name}.{table}").select("trade_date", "symbol", "close", F.expr(
            "pre_close" if table == "prices" else "reason")).collect()))
        stored.append((read("prices"), read("prices_quarantine")))
    assert stored[0] == stored[1] == (
        [(DAY[0], "A", 2.0, 4.0), (DAY[1], "A", 3.0, 1.0), (DAY[1], "B", 4.0, 1.0)],
        [(DAY[0], "B", 1.0, "not listed"), (DAY[2], "B", 9.0, "not listed"), (DAY[3], "A", 7.0, "no session")])
    status = spark.table("split.load_status").where(F.col("trade_date") == DAY[1])
    assert [(r.stored, r.set_aside) for r in status.collect()] == [(2, 0), (2, 0)]
    # A later delivery of a date without any listed stock empties that date.
    loading.load_table(prices.where("symbol = 'B'").withColumn("trade_date", F.lit(DAY[0])), "prices", calendar, listings, "once")
    assert spark.table("once.prices").where(F.col("trade_date") == DAY[0]).count() == 0
    assert spark.table("once.prices").count() == 2


def test_every_row_is_in_one_part(spark):
    rows = spark.createDataFrame([(d,) for d in [*DAY, None, dt.date(1990, 1, 1), dt.date(2050, 1, 1)]], "trade_date date")
    for parts in (1, 2, 3, 9):
        conditions = date_parts(DAY, parts)
        assert len(conditions) <= parts
        assert [r[0] for r in rows.select(sum(F.coalesce(F.expr(c), F.lit(False)).cast("int") for c in conditions)).collect()] == [1] * 7
    assert date_parts([], 4) == ["1 = 1"]
