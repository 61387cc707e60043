"""Rank correlations equal a plain reading of the stored factors; turnover and drawdown on a small made-up portfolio."""

import datetime as dt

import pandas as pd
import pytest

from kestrel.operators import cross_section as xs
from kestrel.operators import portfolio as pf
from kestrel.operators.catalog import FACTOR_IDS
from kestrel.plans import market, research

DAY = [dt.date(2024, 1, n) for n in range(1, 6)]


def test_ranks_share_ties_and_constant_sides_have_no_correlation(spark):
    rows = [(DAY[0], "a", v, r) for v, r in [(1.0, 3.0), (1.0, 1.0), (5.0, 9.0), (7.0, 9.0), (None, 1.0), (2.0, None)]]
    rows += [(DAY[0], "flat", 1.0, r) for r in (1.0, 2.0)] + [(DAY[0], "one", 1.0, 1.0)]
    daily = xs.rank_ic(spark.createDataFrame(rows, "trade_date date, factor_id string, value double, ret double"))
    got = {r.factor_id: r.ic for r in daily.collect()}
    want = pd.Series([1, 1, 5, 7]).rank().corr(pd.Series([3, 1, 9, 9]).rank())
    assert got["a"] == pytest.approx(want) and got["flat"] is None and got["one"] is None
    report = xs.ic_report(daily, spark.createDataFrame([("a",), ("flat",)], "factor_id string"))
    got = {r.factor_id: tuple(r)[1:] for r in report.collect()}
    assert got["a"] == (1, pytest.approx(want), None, None, 1.0) and got["flat"] == (0, None, None, None, None)


def test_factors_side_by_side_have_the_correlations_of_long_rows(spark):
    rows = [(d, v, w, r) for d in DAY[:2] for v, w, r in [(1.0, None, 3.0), (1.0, 2.0, 1.0), (5.0, 2.0, 9.0), (None, 7.0, 9.0), (2.0, 1.0, None)]]
    wide = spark.createDataFrame(rows, "trade_date date, v double, w double, ret double")
    long = wide.unpivot(["trade_date", "ret"], ["v", "w"], "factor_id", "value")
    read = lambda df: sorted((r.trade_date, r.factor_id, r.ic) for r in df.collect())
    assert len(read(xs.rank_ic(long))) == 4 and read(xs.rank_ic(wide, ["v", "w"])) == read(xs.rank_ic(long))


def test_report_equals_correlations_of_the_stored_factors(spark, data_dir):
    root = f"{data_dir}/odd"
    days = sorted(r.trade_date for r in spark.read.parquet(f"{root}/calendar.parquet").distinct().collect() if r.trade_date)
    start, end = days[-12], days[-1]
    values = market.daily_factor_table(spark, root, start, end).toPandas()
    pairs = values.merge(market.forward_return(spark, root).toPandas(), on=["trade_date", "symbol"]).dropna(subset=["value", "ret"])
    ics = {}
    for (factor, _), g in pairs.groupby(["factor_id", "trade_date"]):
        if g.value.nunique() > 1 and g.ret.nunique() > 1:
            ics.setdefault(factor, []).append(g.value.rank().corr(g.ret.rank()))
    got = {r.factor_id: r for r in research.factor_ic_report(spark, root, start, end).collect()}
    assert set(got) == set(FACTOR_IDS) and ics
    for factor, row in got.items():
        known = pd.Series(ics.get(factor, []), dtype=float)
        assert row.days == len(known)
        if len(known):
            assert row.mean_ic == pytest.approx(known.mean(), abs=1e-9)
            assert row.positive_share == pytest.approx((known > 1e-12).mean())


def test_stocks_that_come_and_go_count_as_turnover(spark):
    held = spark.createDataFrame([(DAY[0], "a", 0.5), (DAY[0], "b", 0.5), (DAY[2], "b", 1.0), (DAY[3], "c", 1.0)],
                                 "trade_date date, symbol string, weight double")
    prices = spark.createDataFrame([("b", DAY[2], 8.0, 10.0), ("c", DAY[3], 11.0, 10.0)],
                                   "symbol string, trade_date date, close double, pre_close double")
    index = spark.createDataFrame([(DAY[2], 12.0, 10.0)], "trade_date date, close double, pre_close double")
    got = [tuple(r) for r in pf.backtest(held, prices, index).orderBy("trade_date").collect()]
    want = [(DAY[0], 2, 0, 1, 0, 1, 0, 0), (DAY[2], 1, -0.2, 0.8, 0.2, 1.2, -0.2, 0.5), (DAY[3], 1, 0.1, 0.88, 0, 1.2, -0.12, 1)]
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert [x for r in got for x in r[2:]] == pytest.approx([x for r in want for x in r[2:]])
