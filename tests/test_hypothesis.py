"""Random cross-sections with ties and NULLs: ranks, clipped z-scores and winsorising against numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import cross_section as xs

VALUES = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e3, 1e3)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, values):
    rows = [(dt.date(2024, 1, 2), f"s{i:03d}", "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "trade_date date, symbol string, factor_id string, value double")


@SETTINGS
@given(VALUES)
def test_pct_rank(spark, values):
    got = {r["symbol"]: r["rank"] for r in xs.pct_rank(_frame(spark, values)).collect()}
    present = sorted((v, f"s{i:03d}") for i, v in enumerate(values) if v is not None)
    want = {s: (k + 1) / len(present) for k, (_, s) in enumerate(present)}
    for i, v in enumerate(values):
        s = f"s{i:03d}"
        assert (got[s] is None) if v is None else abs(got[s] - want[s]) < 1e-12


@SETTINGS
@given(VALUES)
def test_zscore_clip(spark, values):
    got = {r["symbol"]: r["value"] for r in xs.zscore_clip(_frame(spark, values)).collect()}
    x = np.array([np.nan if v is None else v for v in values])
    if np.all(np.isnan(x)):
        assert all(v == 0.0 for v in got.values())
        return
    filled = np.where(np.isnan(x), np.nanmean(x), x)
    sd = filled.std()
    want = np.zeros_like(filled) if sd <= 1e-12 * max(1.0, np.abs(filled).max()) else np.clip(
        (filled - filled.mean()) / sd, -3, 3)
    for i, w in enumerate(want):
        assert abs(got[f"s{i:03d}"] - w) < 1e-6


@SETTINGS
@given(VALUES)
def test_mad_winsorize(spark, values):
    got = {r["symbol"]: r["value"] for r in xs.mad_winsorize(_frame(spark, values)).collect()}
    x = np.array([0.0 if v is None else v for v in values])
    med = np.median(x)
    mad = np.median(np.abs(x - med))
    want = np.clip(x, med - 3 * 1.483 * mad, med + 3 * 1.483 * mad)
    for i, w in enumerate(want):
        assert abs(got[f"s{i:03d}"] - w) < 1e-9 * max(1.0, abs(w))
