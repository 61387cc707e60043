"""Template calibration against scoring every pair of window and template."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators import calibration
from kestrel.operators import patterns as pt


@pytest.mark.parametrize("block", [7, 10_000])
def test_equals_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(calibration, "TEMPLATE_BLOCK", block)
    rng = random.Random(3)
    rows = []
    for symbol in ("a", "b", "flat", "short"):
        close = 10.0
        for day in range(24 if symbol == "short" else 60):
            close = 10.0 if symbol == "flat" else 0.0 if day == 30 else round(max(close, 1.0) * rng.uniform(0.9, 1.12), 2)
            rows.append((symbol, dt.date(2024, 1, 1) + dt.timedelta(day), close))
    panel = spark.createDataFrame(rows, "symbol string, trade_date date, close double")
    shapes = [(k, [rng.uniform(-0.3, 0.3) for _ in range(20)], None if k == 3 else k / 20) for k in range(20)]
    shapes += [(50, shapes[5][1], 0.5), (51, [0.0] * 20, 0.1), (52, [0.1] * 19, 0.1), (53, [None] * 20, 0.1)]
    shapes = spark.createDataFrame(shapes, "shape_no long, points array<double>, up_chance double")

    plain = {}
    templates = [r for r in shapes.collect() if len(r.points) == 20 and None not in r.points]
    by_symbol = {}
    for symbol, _, close in rows:
        if close:
            by_symbol.setdefault(symbol, []).append(close)
    pairs = [(s, i, t.shape_no, c[i:i + 20], t.points) for s, c in by_symbol.items() for i in range(len(c) - 24) for t in templates]
    scored = spark.createDataFrame(pairs, "s string, i int, shape_no long, x array<double>, points array<double>").select(
        "s", "i", "shape_no", pt.multiscale_score(pt.normalize(F.col("x")), F.col("points")).alias("score")).collect()
    best = {}
    for r in scored:
        if r.score is not None:
            best[r.s, r.i] = max(best.get((r.s, r.i), (-9, 0)), (round(r.score, 12), r.shape_no))
    for (s, i), (_, shape_no) in best.items():
        window, later = by_symbol[s][i:i + 20], by_symbol[s][i + 20:i + 25]
        plain.setdefault(shape_no, []).append((later[-1] > window[-1], later.index(max(later)), later.index(min(later))))

    got = {r.shape_no: r for r in calibration.pattern_calibration(panel, shapes).collect()}
    assert len(got) == 24 and sum(r.windows for r in got.values()) == len(best)
    mean = lambda values: pytest.approx(sum(values) / len(values))
    for r in shapes.collect():
        g, w = got[r.shape_no], plain.get(r.shape_no, [])
        assert g.windows == len(w)
        if w:
            assert (g.up_share, g.high_mean, g.low_mean) == (mean([u for u, _, _ in w]), mean([h for _, h, _ in w]), mean([x for _, _, x in w]))
            assert g.brier == (None if r.up_chance is None else mean([(r.up_chance - u) ** 2 for u, _, _ in w]))
        else:
            assert (g.up_share, g.brier, g.high_mean, g.low_mean) == (None,) * 4
