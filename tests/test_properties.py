"""Properties: no factor looks ahead, and partitioning does not change results."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.plans import market
from kestrel.sources.tables import Tables

TABLES = ["calendar", "listings", "prices", "valuations", "reports", "dividends", "index_prices"]
DATED = {"calendar": "trade_date", "prices": "trade_date", "valuations": "trade_date", "reports": "ann_date",
         "index_prices": "trade_date"}


def _rows(df):
    return {(r["trade_date"], r["symbol"], r["factor_id"]): r["value"] for r in df.collect()}


def _same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        x, y = a[k], b[k]
        assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9,
                                                                                              abs_tol=1e-12)), k


def test_future_rows_change_no_factor_of_a_past_session(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    t = Tables(spark, root)
    sessions = sorted({r[0] for r in t.calendar.select("trade_date").distinct().collect()})
    d = sessions[len(sessions) * 2 // 3]
    cut = tempfile.mkdtemp(prefix="asof-")
    for name in TABLES:
        df = t.__getattr__(name)
        if name in DATED:
            df = df.where(F.col(DATED[name]) <= F.lit(d))
        elif name == "dividends":
            df = df.where(F.col("ex_date").isNull() | (F.col("ex_date") <= F.lit(d)))
        df.write.parquet(os.path.join(cut, f"{name}.parquet"))
    full = _rows(market.daily_factor_table(spark, root, d, d))
    past = _rows(market.daily_factor_table(spark, cut, d, d))
    assert full and any(v is not None for v in full.values())
    _same(full, past)


def test_partitioning_changes_no_factor(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    one = tempfile.mkdtemp(prefix="parts-")
    t = Tables(spark, root)
    for name in TABLES:
        df = t.__getattr__(name)
        # One file per table in a reshuffled order, against the stored layout.
        df.orderBy(F.rand(5)).coalesce(1).write.parquet(os.path.join(one, f"{name}.parquet"))
    for job in (market.relative_strength, market.return_std, market.turnover_sum, market.weighted_strength):
        _same(_rows(job(spark, root)), _rows(job(spark, one)))
