"""Rolling aggregates of a few made-up sessions equal their plain readings."""

import datetime as dt

import pytest

from kestrel.operators.rolling import rolling

DAY = [dt.date(2024, 1, n) for n in range(1, 8)]


def test_frames_count_sessions_and_skip_absent_values(spark):
    # Session 3 is missing, session 4 has no value and the last date is no session.
    rows = [("a", DAY[0], 1, 4.0), ("a", DAY[1], 2, 1.0), ("a", DAY[3], 4, None), ("a", DAY[4], 5, 3.0), ("a", DAY[5], None, 9.0),
            ("b", DAY[4], 5, None)]
    panel = spark.createDataFrame(rows, "symbol string, trade_date date, session_no int, x double")
    measures = {"s": ("sum", "x", 2), "hi": ("max", "x", 3), "lo": ("min", "x", 4), "sd": ("std", "x", 5)}
    got = {(r.symbol, r.trade_date): tuple(r)[2:] for r in rolling(panel, measures).collect()}
    assert got == {("a", DAY[0]): (4, 4, 4, None), ("a", DAY[1]): (5, 4, 1, pytest.approx(4.5 ** 0.5)),
                   ("a", DAY[3]): (None, 1, 1, pytest.approx(4.5 ** 0.5)), ("a", DAY[4]): (3, 3, 1, pytest.approx((7 / 3) ** 0.5)),
                   ("a", DAY[5]): (None,) * 4, ("b", DAY[4]): (None,) * 4}
    part = {(r.symbol, r.trade_date): tuple(r)[2:] for r in rolling(panel, measures, span=(DAY[3], DAY[4])).collect()}
    assert part == {k: v for k, v in got.items() if k[1] in DAY[3:5]}
