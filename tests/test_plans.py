"""Plan shape: filters and column pruning reach the Parquet scans; hot paths stay in the JVM."""

from __future__ import annotations

import os

import pytest

from kestrel.plans import market, series


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_columns_reach_the_scan(spark, data_dir):
    text = plan(market.snapshot_scan(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(trade_date), EqualTo(trade_date" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<symbol:string,trade_date:date,market_value:double,pe_ttm:double>" in scan


def test_range_scan_pushes_both_bounds(spark, data_dir):
    text = plan(market.range_scan(spark, os.path.join(data_dir, "sf0.001")))
    assert "GreaterThanOrEqual(trade_date" in text and "LessThanOrEqual(trade_date" in text


@pytest.mark.parametrize("job", [market.relative_strength, market.turnover_sum, market.weighted_strength,
                                 market.zscore_clip, market.factor_long_short, market.daily_factor_table,
                                 series.moving_average
                                 ])
def test_no_python_udf_in_hot_paths(spark, data_dir, job):
    text = plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_price_panel_shuffles_once_by_symbol(spark, data_dir):
    df = market.relative_strength(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert text.count("hashpartitioning(symbol") == 1
