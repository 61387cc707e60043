"""The readiness job flags complete dates and counts what is wrong with the others."""

from __future__ import annotations

import datetime as dt

from kestrel.operators.readiness import daily_readiness
from kestrel.plans.readiness import market_data_check


def test_counts_of_a_small_table(spark):
    first, second, holiday = (dt.date(2024, 1, d) for d in (2, 3, 6))
    universe = spark.createDataFrame([(d, s) for d in (first, second) for s in "AB"], "trade_date date, symbol string")
    sessions = spark.createDataFrame([(first,), (second,), (dt.date(2024, 1, 4),)], "trade_date date")
    rows = spark.createDataFrame(
        [(first, "A", None), (first, "A", None), (first, "A", 1.0), (first, "C", 2.0), (second, "A", 1.0),
         (second, "B", 1.0), (holiday, "A", 1.0), (None, "A", 1.0)], "trade_date date, symbol string, close double")
    got = {r[0].day: tuple(r)[1:] for r in daily_readiness(rows, universe, sessions).collect()}
    assert got == {2: (True, 2, 1, 1, 1, 1, 1), 3: (True, 2, 2, 0, 0, 0, 0), 4: (True, 0, 0, 0, 0, 0, 0),
                   6: (False, 0, 0, 0, 1, 0, 0)}
