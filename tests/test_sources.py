"""File sources: exact round trips through files written by the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.operators import audit as au
from kestrel.plans import audit
from kestrel.sources import files as fl


def _tick_header():
    cols = ["万得代码", "名称", "日期", *fl.TICK_HEADERS]
    for i in range(1, fl.BOOK_LEVELS + 1):
        cols += [fl.BID_PRICE.format(i), fl.BID_QTY.format(i), fl.ASK_PRICE.format(i), fl.ASK_QTY.format(i)]
    return cols


def test_tick_csv_round_trip(spark):
    root = tempfile.mkdtemp(prefix="ticks-")
    folder = os.path.join(root, "20240102")
    os.makedirs(folder)
    header = _tick_header()
    # Made-up snapshots for the test: a second header line, a normal row and a row with an empty price.
    values = {"时间": "93003120", "成交量": "500", "最新价": "102300", "累计成交量": "1500", "累计成交额": "15345000",
              "最高价": "102500", "最低价": "101900", "开盘价": "102000", "昨收盘": "101800"}
    for i in range(1, fl.BOOK_LEVELS + 1):
        values[fl.BID_PRICE.format(i)] = str(102200 - 100 * i)
        values[fl.BID_QTY.format(i)] = str(100 * i)
        values[fl.ASK_PRICE.format(i)] = str(102300 + 100 * i)
        values[fl.ASK_QTY.format(i)] = str(200 * i)
    blank = dict(values, **{"时间": "93006000", "最新价": ""})
    lines = [",".join(header), ",".join(header),
             ",".join(values.get(h, "x") for h in header), ",".join(blank.get(h, "x") for h in header)]
    with open(os.path.join(folder, "600000.SH.csv"), "w", encoding="gb2312") as f:
        f.write("\n".join(lines) + "\n")
    rows = fl.tick_normalize(fl.tick_csv(spark, os.path.join(root, "*", "*.csv"))).orderBy("time_ms").collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r["symbol"], r["trade_date"], r["time_ms"]) == ("600000.SH", dt.date(2024, 1, 2), 34_203_120)
    assert (r["last"], r["pre_close"], r["volume"], r["cum_volume"], r["cum_value"]) == (10.23, 10.18, 500, 1500,
                                                                                         15345000.0)
    assert (r["bids"][0]["price"], r["bids"][0]["qty"], r["asks"][9]["price"], r["asks"][9]["qty"]) == (
        10.21, 100, 10.33, 2000)
    assert rows[1]["last"] is None and rows[1]["time_ms"] == 34_206_000


def test_sample_tsv_and_field_list(spark):
    root = tempfile.mkdtemp(prefix="samples-")
    with open(os.path.join(root, "fields.txt"), "w") as f:
        f.write("age\tsegment\n")
    with open(os.path.join(root, "score.tsv"), "w") as f:
        f.write("c1\tp1\t1\t35\tNone\tfund\n" + "c2\tp2\t0\t\tretail\tbond\n")
    fields = fl.field_list(spark, os.path.join(root, "fields.txt"))
    assert fields == ["age", "segment"]
    df = fl.sample_tsv(spark, os.path.join(root, "score.tsv"), fields, ["category"], scoring=True)
    assert df.columns == ["customer_id", "product_id", "label", "age", "segment", "category"]
    assert [tuple(r) for r in df.orderBy("customer_id").collect()] == [
        ("c1", "p1", "1", "35", "None", "fund"), ("c2", "p2", "0", None, "retail", "bond")]


def test_style_requests_round_trip(spark):
    root = tempfile.mkdtemp(prefix="requests-")
    req = {"bench": {"IX1": {"20240102": 100.0, "20240103": 101.0}, "IX2": {"2024-01-02": 50.0}},
           "product": {"F1": {"20240102": 1.0, "20240103": 1.01}}}
    with open(os.path.join(root, "r.json"), "w") as f:
        f.write(json.dumps(req) + "\n" + json.dumps(dict(req, num=40)) + "\n")
    funds, bench, windows = fl.style_requests(spark, root)
    assert sorted(r["num"] for r in windows.collect()) == [40, 1400]
    assert funds.count() == 4 and bench.count() == 6
    assert bench.where(F.col("index_code") == "IX2").first()["trade_date"] == dt.date(2024, 1, 2)


def test_log_folder_audit_equals_the_text_audit(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    # Made-up strategy log for the test.
    text = "MaxPrice:11\nMinPrice:9\nreport {'clOrderID': 'a', 'orderStatus': 8, 'cumQty': 5, 'orderQty': 10, " \
           "'price': 12}\ntotal remain:0\n"
    with open(os.path.join(root, "s1.log"), "w") as f:
        f.write(text)
    by_folder = {(r["rule"], r["checked"], r["failed"]) for r in audit.strategy_log_folder_audit(spark, root).collect()}
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    by_text = {(r["rule"], r["checked"], r["failed"])
               for r in au.audit_report(au.log_fields(au.log_lines(docs))).collect()}
    assert by_folder == by_text and (14, 1, 1) in by_text and (16, 1, 1) in by_text
