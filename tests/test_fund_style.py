"""Rolling long-only style weights: optimality on every window, R², error codes and the JSON export."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np

from kestrel.operators import fund_style as fs
from kestrel.plans import fund_style as plan

CODES = ["IXA", "IXB", "IXC"]


def _data(spark):
    rng = np.random.default_rng(9)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    levels = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, (90, 3)), axis=0))
    bench = [(c, d, float(levels[i, j])) for i, d in enumerate(days) for j, c in enumerate(CODES)]
    rebased = levels / levels[0]
    mixes = {"F1": (0.5, 0.5, 0.0), "F2": (1.4, -0.6, 0.2)}
    funds = [(f, d, float(rebased[i] @ np.array(m) + rng.normal(0, 1e-3))) for f, m in mixes.items()
             for i, d in enumerate(days)]
    funds += [("SHORT", d, 1.0) for d in days[:8]] + [("MID", d, 1.0 + i / 100) for i, d in enumerate(days[:20])]
    b = spark.createDataFrame(bench, "index_code string, trade_date date, close double")
    f = spark.createDataFrame(funds, "fund_id string, trade_date date, value double")
    return b, f, days, rebased, {k: v for k, v in ((r[0], r) for r in funds)}, funds


def test_weights_are_optimal_on_every_window(spark):
    b, f, days, rebased, _, funds = _data(spark)
    num = 40
    rows = fs.style_weights(f, b, CODES, num).collect()
    by_window = {}
    for r in rows:
        by_window.setdefault((r["fund_id"], r["end_date"]), {})[r["index_code"]] = (r["weight"], r["r2"])
    assert {k[0] for k in by_window} == {"F1", "F2"}
    assert len(by_window) == 2 * (len(days) - num + 1)
    series = {}
    for fund, d, v in funds:
        series.setdefault(fund, {})[d] = v
    for (fund, end), ws in by_window.items():
        i = days.index(end)
        x = rebased[i - num + 1:i + 1]
        y = np.array([series[fund][d] for d in days[i - num + 1:i + 1]])
        w = np.array([ws[c][0] for c in CODES])
        assert np.all(w >= 0) and abs(w.sum() - 1) < 1e-9
        g = x.T @ (x @ w - y)
        active = w > 1e-8
        lam = g[active].mean()
        scale = 1 + np.abs(g).max()
        assert np.all(np.abs(g[active] - lam) < 1e-6 * scale)
        assert np.all(g[~active] >= lam - 1e-6 * scale)
        sse = ((y - x @ w) ** 2).sum()
        r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
        assert abs(ws[CODES[0]][1] - r2) < 1e-6


def test_planted_mix_is_recovered(spark):
    b, f, *_ = _data(spark)
    rows = [r for r in fs.style_weights(f, b, CODES, 40).collect() if r["fund_id"] == "F1"]
    mean = {c: np.mean([r["weight"] for r in rows if r["index_code"] == c]) for c in CODES}
    assert abs(mean["IXA"] - 0.5) < 0.05 and abs(mean["IXB"] - 0.5) < 0.05 and mean["IXC"] < 0.05


def test_short_series_get_error_codes_in_the_documents(spark):
    b, f, *_ = _data(spark)
    out = tempfile.mkdtemp(prefix="style-")
    plan.fund_style_weights(spark, f, b, CODES, num=40, output=out)
    docs = {r["fund_id"]: json.loads(r["json"]) for r in spark.read.json(os.path.join(out, "documents")).collect()}
    assert docs["SHORT"] == {"error": fs.TOO_FEW_ROWS} and docs["MID"] == {"error": fs.SHORTER_THAN_WINDOW}
    first = sorted(docs["F1"])[0]
    assert set(docs["F1"][first]) == set(CODES)


def test_each_fund_exports_one_document_that_tracks_it(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    rows = plan.style_json_export(spark, root, output=f"{tmp_path}/documents").collect()
    funds = spark.read.parquet(f"{root}/fund_navs.parquet").where("product_id IS NOT NULL").select("product_id").distinct()
    assert sorted(r["product_id"] for r in rows) == sorted(r[0] for r in funds.collect())
    assert any(r["error"] is None for r in rows)
    for row in rows:
        (name, found), = json.loads(row["document"]).items()
        assert name == row["product_id"]
        if row["error"]:
            assert found == {"ERROR": row["error"]} and row["windows"] == 0
        else:
            assert len(found) == row["windows"] > 0
            assert all(abs(sum(w.values()) - 1) < 1e-3 and len(w) == 3 for w in found.values())
