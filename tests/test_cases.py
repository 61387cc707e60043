"""Hand-worked cases for each operator's boundaries, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import cross_section as xs
from kestrel.operators import factors as fx
from kestrel.operators import fund_style as fs
from kestrel.operators import fundamentals as fa
from kestrel.operators import patterns as pt
from kestrel.operators import text as tx
from kestrel.operators.panel import price_panel

D = dt.date


def days(n, start=D(2024, 1, 1)):
    return [start + dt.timedelta(days=i) for i in range(n)]


def long_rows(spark, values, factor="f", day=D(2024, 1, 2)):
    rows = [(day, s, factor, v) for s, v in values]
    return spark.createDataFrame(rows, "trade_date date, symbol string, factor_id string, value double")


def by_symbol(df, col):
    return {r["symbol"]: r[col] for r in df.collect()}


def test_asof_report_keeps_its_own_nulls(spark):
    measures = fa.REPORT_MEASURES
    schema = "symbol string, ann_date date, report_period date, " + ", ".join(f"{m} double" for m in measures)
    blank = {m: None for m in measures}
    reports = spark.createDataFrame([
        ("A", D(2024, 3, 1), D(2023, 12, 31), *[5.0 if m == "roe" else blank[m] for m in measures]),
        ("A", D(2024, 4, 1), D(2024, 3, 31), *[None for _ in measures]),
    ], schema)
    probes = spark.createDataFrame([("A", d) for d in (D(2024, 2, 28), D(2024, 3, 1), D(2024, 4, 2))],
                                   "symbol string, trade_date date")
    got = {r["trade_date"]: r["roe"] for r in fa.asof_reports(probes, reports).collect()}
    assert got == {D(2024, 2, 28): None, D(2024, 3, 1): 5.0, D(2024, 4, 2): None}


def test_listed_until_the_day_before_delisting(spark):
    cal = spark.createDataFrame([(d,) for d in days(3)] + [(days(1)[0],)], "trade_date date")
    listings = spark.createDataFrame([("A", days(3)[0], days(3)[2])], "symbol string, list_date date, delist_date date")
    got = sorted(r["trade_date"] for r in fa.listed_universe(cal, listings).collect())
    assert got == days(2)


def test_forward_return_enters_at_the_next_session(spark):
    cal = spark.createDataFrame([(d,) for d in days(4)], "trade_date date")
    prices = spark.createDataFrame([("A", d, c, c) for d, c in zip(days(4), [10.0, 11.0, 12.0, 13.2])],
                                   "symbol string, trade_date date, close double, adj_close double")
    got = fx.forward_return(price_panel(prices, cal), 2).collect()
    assert [(r["trade_date"], round(r["ret"], 12)) for r in got] == [(days(4)[0], 0.2)]


def test_momentum_counts_calendar_sessions_not_own_rows(spark):
    cal = spark.createDataFrame([(d,) for d in days(25)], "trade_date date")
    # Day 3 is missing for this stock: the 20-session base of the last day is day 5, not day 4.
    rows = [("A", d, float(i + 1), float(i + 1)) for i, d in enumerate(days(25)) if i != 2]
    prices = spark.createDataFrame(rows, "symbol string, trade_date date, close double, adj_close double")
    out = fx.relative_strength(price_panel(prices, cal), {20: "1m"})
    last = out.where(F.col("trade_date") == days(25)[-1]).first()["relative_strength_1m"]
    assert last == pytest.approx(25.0 / 5.0 - 1)
    on_gap_base = out.where(F.col("trade_date") == days(25)[22]).first()["relative_strength_1m"]
    assert on_gap_base is None


def test_pct_rank_ties_by_symbol_and_keeps_null(spark):
    got = by_symbol(xs.pct_rank(long_rows(spark, [("a", 5.0), ("b", 5.0), ("c", None), ("d", 1.0)])), "rank")
    assert got["a"] == pytest.approx(2 / 3) and got["b"] == 1.0 and got["c"] is None
    assert got["d"] == pytest.approx(1 / 3)


def test_quantile_label_uses_interpolated_cuts(spark):
    rets = spark.createDataFrame([(D(2024, 1, 2), s, r) for s, r in zip("abcd", [1.0, 2.0, 4.0, 8.0])],
                                 "trade_date date, symbol string, ret double")
    assert by_symbol(xs.quantile_label(rets), "label") == {"a": 0, "d": 1}


def test_zscore_clip_fills_with_the_mean(spark):
    got = by_symbol(xs.zscore_clip(long_rows(spark, [("a", 1.0), ("b", None), ("c", 3.0)])), "value")
    assert got["a"] == pytest.approx(-1.224745, abs=1e-6) and got["b"] == 0.0
    assert got["c"] == pytest.approx(1.224745, abs=1e-6)


def test_zscore_clip_constant_factor_is_zero(spark):
    got = by_symbol(xs.zscore_clip(long_rows(spark, [("a", 2.0), ("b", 2.0)])), "value")
    assert got == {"a": 0.0, "b": 0.0}


def test_mad_winsorize_clips_the_outlier(spark):
    got = by_symbol(xs.mad_winsorize(long_rows(spark, list(zip("abcde", [1.0, 2.0, 3.0, 4.0, 100.0])))), "value")
    assert got["e"] == pytest.approx(7.449) and got["a"] == 1.0


def test_zscore_sample_needs_two_values(spark):
    assert by_symbol(xs.zscore_sample(long_rows(spark, [("a", 1.0), ("b", None)])), "value") == {"a": None, "b": None}


def test_nav_starts_at_one_and_compounds(spark):
    holdings = spark.createDataFrame([("p", d, "A", 100.0) for d in days(3)],
                                     "portfolio_id string, trade_date date, symbol string, weight double")
    panel = spark.createDataFrame([("A", d, c, 1.0) for d, c in zip(days(3), [1.5, 1.1, 0.9])],
                                  "symbol string, trade_date date, close double, pre_close double")
    got = [round(r["nav"], 10) for r in xs.portfolio_nav(holdings, panel).orderBy("trade_date").collect()]
    assert got == [1.0, 1.1, 0.99]


def test_nav_stops_after_reaching_zero(spark):
    holdings = spark.createDataFrame([("p", d, "A", 100.0) for d in days(4)],
                                     "portfolio_id string, trade_date date, symbol string, weight double")
    panel = spark.createDataFrame([("A", d, c, 1.0) for d, c in zip(days(4), [1.0, 0.0, 2.0, 2.0])],
                                  "symbol string, trade_date date, close double, pre_close double")
    assert xs.portfolio_nav(holdings, panel).count() == 2


@pytest.mark.parametrize("n, kept", [(100, 100), (101, 100), (500, 100), (501, 200), (1000, 200), (1001, 300)])
def test_tiered_top_k_sizes(spark, n, kept):
    rows = [(D(2024, 1, 2), f"s{i:05d}", float(i % 97), 1.0) for i in range(n)]
    ratings = spark.createDataFrame(rows, "trade_date date, symbol string, score double, ln_capital double")
    out = xs.tiered_top_k(ratings)
    assert out.count() == kept
    assert out.agg(F.sum("weight")).first()[0] == pytest.approx(1.0)


def test_shape_normalize_and_similarity(spark):
    row = spark.createDataFrame([([1.0, 2.0, 3.0], [10.0, 20.0, 30.0], [1.0, -2.0, 0.5])],
                                "a array<double>, b array<double>, c array<double>").select(
        pt.normalize(F.col("a")).alias("na"), pt.normalize(F.col("b")).alias("nb"),
        pt.od_similarity(F.col("c"), F.col("c")).alias("same"),
        pt.od_similarity(F.col("c"), F.transform("c", lambda v: -v)).alias("opposite"),
        pt.od_similarity(F.col("c"), F.transform("c", lambda v: 2 * v)).alias("double"),
        pt.od_similarity(F.array(F.lit(0.0)), F.array(F.lit(0.0))).alias("zeros")).first()
    # (x - mean) / mean does not depend on the price level.
    assert [round(v, 12) for v in row["na"]] == [-0.5, 0.0, 0.5]
    assert [round(v, 12) for v in row["nb"]] == [-0.5, 0.0, 0.5]
    assert row["same"] == pytest.approx(1.0) and row["opposite"] == pytest.approx(0.0)
    assert row["double"] == pytest.approx(2 / 3) and row["zeros"] is None


def test_similarity_lies_in_unit_interval(spark):
    rng = np.random.default_rng(7)
    rows = [([float(x) for x in rng.normal(size=20)], [float(x) for x in rng.normal(size=20)]) for _ in range(50)]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    vals = [r[0] for r in df.select(pt.od_similarity(F.col("a"), F.col("b"))).collect()]
    assert all(0.0 <= v <= 1.0 for v in vals)


REPORT_SCHEMA = ("order_id string, event_id long, kind string, seq long, cum_qty long, last_price double, "
                 "cancelled_qty long, status string, qty long")


def test_token_batches_lay_lanes_and_shift_labels(spark):
    encoded = spark.createDataFrame([(1, 0, list(range(13)))], "doc_id long, line_no int, ids array<int>")
    got = {(r["batch_no"], r["lane"]): (r["inputs"], r["labels"]) for r in tx.token_batches(encoded, 2, 3).collect()}
    assert sorted({b for b, _ in got}) == [0, 1]
    assert got[(0, 0)] == ([0, 1, 2], [1, 2, 3]) and got[(0, 1)] == ([6, 7, 8], [7, 8, 9])
    assert got[(1, 1)] == ([9, 10, 11], [10, 11, 12])


def test_vocabulary_ids_by_count_then_first_appearance(spark):
    docs = spark.createDataFrame([(1, "b a\na c"), (2, "c  b\tc")], "doc_id long, text string")
    vocab = {r["token"]: (r["id"], r["count"]) for r in tx.vocabulary(tx.lines(docs)).collect()}
    assert vocab["<eos>"] == (0, 3)
    assert [t for t, _ in sorted(vocab.items(), key=lambda kv: kv[1][0])][1:4] == ["c", "b", "a"]
    assert vocab["<unk>"][0] == len(vocab) - 1


def test_style_weights_recover_a_planted_mix():
    rng = np.random.default_rng(3)
    x = np.cumsum(rng.normal(size=(200, 2)), axis=0) + 50
    y = x @ np.array([0.3, 0.7])
    w, sse = fs.solve_simplex_ls((x.T @ x)[None], (x.T @ y)[None], np.array([y @ y]))
    assert w[0] == pytest.approx([0.3, 0.7], abs=1e-4) and sse[0] == pytest.approx(0.0, abs=1e-4)


def test_style_weights_stay_on_the_simplex():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(100, 3)) + 5
    y = x @ np.array([1.5, -0.2, 0.1]) + rng.normal(size=100)
    w, _ = fs.solve_simplex_ls((x.T @ x)[None], (x.T @ y)[None], np.array([y @ y]))
    assert np.all(w >= 0) and w.sum() == pytest.approx(1.0)


def test_growth_3y_compounds_and_nulls_a_negative_product(spark):
    d = D(2024, 6, 3)
    cal = spark.createDataFrame([(d,)], "trade_date date")
    listings = spark.createDataFrame([(s, D(2010, 1, 1), None) for s in "AB"],
                                     "symbol string, list_date date, delist_date date")
    measures = fa.REPORT_MEASURES
    schema = "symbol string, ann_date date, report_period date, " + ", ".join(f"{m} double" for m in measures)

    def report(sym, year, g):
        return (sym, D(year, 5, 1), D(year, 3, 31),
                *[g if m in ("revenue_growth_yoy", "recurring_profit_growth_yoy", "ocf_growth_yoy") else None
                  for m in measures])
    reports = spark.createDataFrame([report("A", y, 10.0) for y in (2022, 2023, 2024)]
                                    + [report("B", 2022, 10.0), report("B", 2023, 10.0), report("B", 2024, -150.0)],
                                    schema)
    out = fa.growth_3y(cal, listings, reports).collect()
    a = [r for r in out if r["symbol"] == "A"][0]
    b = [r for r in out if r["symbol"] == "B"][0]
    assert a["sales_growth_3y"] == pytest.approx(10.0) and b["sales_growth_3y"] is None


def test_exact_turnover_sum_is_order_independent(spark):
    cal = spark.createDataFrame([(d,) for d in days(3)], "trade_date date")
    vols = [1.0, 2.0, 4.0]
    prices = spark.createDataFrame([("A", d, 1.0, 1.0, v) for d, v in zip(days(3), vols)],
                                   "symbol string, trade_date date, close double, adj_close double, volume double")
    vals = spark.createDataFrame([("A", d, 1.0, 3.0) for d in days(3)],
                                 "symbol string, trade_date date, market_value double, float_shares double")
    one = fx.turnover_sum(price_panel(prices, cal), vals.repartition(1), {3: "x"})
    many = fx.turnover_sum(price_panel(prices.repartition(3), cal), vals.repartition(3), {3: "x"})
    pick = F.col("trade_date") == days(3)[-1]
    assert one.where(pick).first()["turnover_x"] == many.where(pick).first()["turnover_x"] == round(7 / 3, 4)
    assert not math.isnan(one.where(pick).first()["turnover_x"])


@pytest.mark.parametrize("n, style, want", [(200, "momentum", 160.0), (200, "none", -160.0), (199, "momentum", 0.0)])
def test_long_short_spread_by_fifths(spark, n, style, want):
    day = D(2024, 1, 2)
    factors = spark.createDataFrame([(day, f"s{i:04d}", "f", float(i)) for i in range(n)] + [(day, "zz", "f", None)],
                                    "trade_date date, symbol string, factor_id string, value double")
    returns = spark.createDataFrame([(day, f"s{i:04d}", float(i)) for i in range(n)],
                                    "trade_date date, symbol string, ret double")
    catalog = spark.createDataFrame([("f", style)], "factor_id string, style string")
    # k = 40 of 200: the top fifth's mean is 179.5, the bottom fifth's 19.5.
    assert xs.factor_long_short(factors, catalog, returns).first()["spread"] == pytest.approx(want)


def test_forecast_direction_and_dates(spark):
    as_of = D(2024, 1, 5)
    cal = spark.createDataFrame([(as_of + dt.timedelta(days=i),) for i in range(0, 10)], "trade_date date")
    best = spark.createDataFrame([(f"S{i}", i, 0.9, as_of, [10.0, 11.0]) for i in range(4)],
                                 "symbol string, shape_no int, score double, as_of date, closes array<double>")
    stats = spark.createDataFrame([(i, p, 2.7, 0.0, -0.5, 0.5, -1.0, 0.2) for i, p in enumerate([0.40, 0.45, 0.55, 0.60])],
                                  "shape_no int, up_chance double, high_offset double, low_offset double, "
                                  "max_amp_low double, max_amp_high double, min_amp_low double, min_amp_high double")
    got = {r["symbol"]: r for r in pt.shape_forecast(best, stats, cal).collect()}
    assert [(got[f"S{i}"]["direction"], round(got[f"S{i}"]["probability"], 10)) for i in range(4)] == [
        ("down", 0.6), ("flat", 0.45), ("flat", 0.55), ("up", 0.6)]
    r = got["S0"]
    # Offsets are truncated and 0-based into the sessions after the window's last date.
    assert (r["high_date"], r["low_date"]) == (as_of + dt.timedelta(days=3), as_of + dt.timedelta(days=1))
    assert (r["close"], r["high_upper"], r["low_lower"]) == (11.0, 11.5, 10.0)


PROFILE = ("customer_id string, age int, average_assets double, peak_assets double, assessed boolean, "
           "total_assets double, stock_value double, wealth_value double, monthly_stock_trades long, "
           "deposits_month double, cash double, pnl_year double, wealth_share double, stock_share double, "
           "tenure_days int")


def test_every_customer_tag_fires_and_the_first_three_are_kept(spark):
    from kestrel.operators import customers as cu
    rows = [
        # young affluent, high-net-worth trader, trading depositor, trading cash holder, trading profit, new
        ("c1", 30, 500000.0, 1.0, True, 2e6, 1.5e6, 1e5, 5, 10.0, 5000.0, 100.0, 0.05, 0.9, 100),
        # no tag at all: not assessed, small, no flows, old account
        ("c2", 50, 1000.0, 0.0, False, 10.0, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 1000),
        # senior mass, wealth depositor, wealth cash holder, wealth loss
        ("c3", 70, 1000.0, 5.0, True, 100.0, 10.0, 90.0, 0, 1.0, 2000.0, -5.0, 0.9, 0.1, 800),
    ]
    tags = cu.customer_tags(spark.createDataFrame(rows, PROFILE))
    got = {r["customer_id"]: r.asDict() for r in tags.collect()}
    assert [got["c1"][c] for c in cu.TAG_COLUMNS] == ["young affluent", "high-net-worth trader", "trading depositor",
                                                      "trading cash holder", "trading profit", "new"]
    assert all(got["c2"][c] is None for c in cu.TAG_COLUMNS)
    assert [got["c3"][c] for c in cu.TAG_COLUMNS] == ["senior mass", None, "wealth depositor", "wealth cash holder",
                                                      "wealth loss", None]
    listed = {r["customer_id"]: r["tags"] for r in cu.tag_list(tags).collect()}
    assert listed == {"c1": "young affluent,high-net-worth trader,trading depositor", "c2": "",
                      "c3": "senior mass,wealth depositor,wealth cash holder"}


def test_best_shape_over_several_packs_of_templates(spark):
    closes = [10.0 + (k * 7) % 5 + k / 10 for k in range(20)]
    panel = spark.createDataFrame([("A", dt.date(2024, 1, 1) + dt.timedelta(k), c) for k, c in enumerate(closes)],
                                  "symbol string, trade_date date, close double")
    windows = pt.price_windows(panel)
    shape = windows.first()["norm"]
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) for _ in shape]) for i in range(2500)]
    rows[1234] = (1234, shape)
    templates = spark.createDataFrame(rows, "shape_no int, points array<double>")
    assert pt.template_packs(templates).count() == 3
    best = pt.best_shape(windows, templates).collect()
    assert [(r["symbol"], r["shape_no"]) for r in best] == [("A", 1234)]
    assert pt.shape_scores(windows, templates).count() == 2500


def test_lines_are_encoded_where_they_are(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a b a\n\nc a <eos>"), (2, None), (3, "b zz a")], "doc_id long, text string")
    rows = tx.lines(docs)
    vocab = tx.vocabulary(rows).where(F.col("token") != "zz")
    ids = {r["token"]: r["id"] for r in vocab.collect()}
    expected = {(1, 0): "a b a", (1, 1): "", (1, 2): "c a <eos>", (3, 0): "b <unk> a"}
    expected = {key: [*[ids[t] for t in line.split()], ids["<eos>"]] for key, line in expected.items()}
    encoded = tx.encode_lines(rows, vocab)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert {(r["doc_id"], r["line_no"]): r["ids"] for r in encoded.collect()} == expected
    # Tokens outside the lookup are joined, with the same ids.
    monkeypatch.setattr(tx, "LOOKUP_IDS", 2)
    assert {(r["doc_id"], r["line_no"]): r["ids"] for r in tx.encode_lines(rows, vocab).collect()} == expected


def test_batches_move_pieces_of_lines_and_not_single_ids(spark):
    encoded = spark.createDataFrame([(1, 0, list(range(9))), (1, 1, [9]), (2, 0, list(range(10, 26)))], "doc_id long, line_no int, ids array<int>")
    out = tx.token_batches(encoded, batch=2, steps=3)
    assert "posexplode" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {(r["lane"], r["batch_no"]): (r["inputs"], r["labels"]) for r in out.collect()}
    assert got == {(j, b): ([12 * j + 3 * b + k for k in range(3)], [12 * j + 3 * b + k + 1 for k in range(3)]) for j in range(2) for b in range(4)}
