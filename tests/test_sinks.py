"""Sinks and small sources: idempotent reruns, NaN as NULL, trimmed catalogues, helpers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from kestrel.operators import sequences as sq
from kestrel.sources import files as fl

D = dt.date


def test_catalog_is_trimmed(spark):
    root = tempfile.mkdtemp(prefix="catalog-")
    with open(os.path.join(root, "c.csv"), "w") as f:
        f.write("factor_id,factor_name,style_id,style_name\n ep ,earnings yield , S1,value \n,,,\n")
    rows = [tuple(r) for r in fl.factor_catalog_csv(spark, root).collect()]
    assert rows == [("ep", "earnings yield", "S1", "value")]


def test_series_slice_is_half_open_and_ordered(spark):
    df = spark.createDataFrame([("A", D(2024, 1, d)) for d in (5, 1, 3, 4)] + [("B", D(2024, 1, 2))],
                               "symbol string, trade_date date")
    got = [r["trade_date"].day for r in sq.series_slice(df, start=D(2024, 1, 1), end=D(2024, 1, 5),
                                                        key_col="symbol", key="A").collect()]
    assert got == [1, 3, 4]
