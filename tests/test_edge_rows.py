"""Rows that once changed a result or vanished: odd white space, missing dates and times, flat factors, late reports."""

import datetime as dt
import itertools

import pytest

from kestrel.functions.columns import trim_space
from kestrel.operators import cross_section as xs
from kestrel.operators import fund_style as fs
from kestrel.operators import fundamentals as fa
from kestrel.plans import market
from kestrel.plans import patterns as pp

D = dt.date


def test_all_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t a b　\n",), (None,)], "x string")
    assert [r[0] for r in df.select(trim_space(df.x)).collect()] == ["a b", None]


def test_flat_factor_with_a_missing_value_scores_zero(spark):
    rows = [(D(2024, 1, 2), s, "f", v) for s, v in zip("abcd", (0.1, 0.1, 0.1, None))]
    df = spark.createDataFrame(rows, "trade_date date, symbol string, factor_id string, value double")
    assert {r.value for r in xs.zscore_clip(df).collect()} == {0.0}


def test_report_without_announcement_is_never_known(spark):
    reports = spark.createDataFrame([("a", None, D(2023, 12, 31), 5.0, 5.0)],
                                    "symbol string, ann_date date, report_period date, roe double, roa double")
    probes = spark.createDataFrame([("a", D(2024, 1, 2))], "symbol string, trade_date date")
    row = fa.asof_reports(probes, reports, measures=["roe", "roa"]).first()
    assert row.roe is None and row.report_period is None


def test_fund_without_aligned_dates_has_an_error(spark):
    funds = spark.createDataFrame([("f",)], "fund_id string")
    none = spark.createDataFrame([], "fund_id string, trade_date date, y double")
    row = fs.style_status(none, 40, funds).first()
    assert (row.fund_id, row.rows, row.error) == ("f", 0, fs.TOO_FEW_ROWS)


def test_lines_without_a_colon_are_stored(spark, tmp_path):
    lines = spark.createDataFrame([("a:1.0,2.0",), ("broken",)], "value string")
    assert pp.price_line_parse(spark, lines, str(tmp_path)).count() == 1
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_measure_that_also_breaks_ties(spark, data_dir):
    assert market.snapshot_scan(spark, f"{data_dir}/odd", measure="market_value").count() > 0


def test_daily_factors_are_stored_and_match_the_long_strength_window(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    table = market.daily_factor_table(spark, root, output=str(tmp_path))
    day = table.first().trade_date
    assert spark.read.parquet(str(tmp_path)).count() == table.count() > 0
    strength = {r.symbol: r.value for r in market.weighted_strength(spark, root).where(
        f"trade_date = '{day}' and factor_id = 'weighted_strength_12m'").collect()}
    for r in table.where("factor_id = 'weighted_strength_12m'").collect():
        assert r.value == pytest.approx(strength.get(r.symbol))


def test_scans_reach_back_over_sessions_without_trading(spark, tmp_path):
    days = [D(2023, 1, 1) + dt.timedelta(k) for k in range(300)]
    spark.createDataFrame([(d,) for d in days], "trade_date date").write.parquet(str(tmp_path / "calendar.parquet"))
    turns = [(d, 0.0 if 100 <= k < 115 else 1.0) for k, d in enumerate(days)]
    spark.createDataFrame(turns, "trade_date date, turn double").write.parquet(str(tmp_path / "valuations.parquet"))
    tables = market.Tables(spark, str(tmp_path))
    assert market.lookback_start(tables, days[-1], back=250, active=240) == days[300 - 255 - 1]
