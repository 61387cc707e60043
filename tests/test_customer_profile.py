"""Repeated and differing rows of a source leave one profile per customer."""

import datetime as dt

from kestrel.operators import customers as cu


def test_repeats_do_not_multiply_customers(spark):
    day = dt.date(2024, 6, 1)
    make = lambda rows, schema: spark.createDataFrame(rows * 2, schema)
    profile = cu.customer_profile(
        make([("a", "p", day), ("b", None, None)], "customer_id string, party_id string, open_date date"),
        make([("a", 1.0, 4.0), ("a", 3.0, 4.0)], "source_customer_id string, stock_value double, total_assets double"),
        spark.createDataFrame([("a", "2"), ("a", "1")], "customer_id string, amount string"),
        spark.createDataFrame([("a", day, 5.0, 1.0)], "customer_id string, flow_date date, pnl double, deposit double"),
        make([("p", 3), ("p", 2)], "party_id string, monthly_stock_trades long"),
        make([("a", "1", "2")], "customer_id string, balance string, sweep_balance string"),
        make([("a", 40, "m", "b", "r", "1", "1", "1", None)], "customer_id string, age int, manager_id string, branch_id string, "
             "region_id string, risk_grade string, horizon string, product_scope string, professional string"),
        make([("a", 9.0)], "customer_id string, peak_assets double"), make([("a", 8.0)], "customer_id string, average_assets double"), day)
    got = {r.customer_id: r for r in profile.collect()}
    assert profile.count() == 2
    assert (got["a"].stock_value, got["a"].wealth_value, got["a"].monthly_stock_trades, got["a"].cash) == (3.0, 3.0, 3, 3.0)
    assert got["b"].stock_value is None and got["b"].peak_assets is None
