"""The daily rating job on the odd tables: rows, score range, log capital rule and written outputs."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from kestrel.plans import market, rating


def test_daily_rating(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="rating-")
    rows = rating.daily_rating(spark, root, output=out).collect()
    d = spark.read.parquet(f"{root}/calendar.parquet").agg(F.max("trade_date")).first()[0]
    listed = {r["symbol"] for r in market.listed_universe(spark, root).where(F.col("trade_date") == d).collect()}
    assert rows and {r["trade_date"] for r in rows} == {d}
    assert {r["symbol"] for r in rows} <= listed
    assert len({r["symbol"] for r in rows}) == len(rows)
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    mv = {r["symbol"]: r["market_value"] for r in market.latest_session_snapshot(spark, root).collect()}
    for r in rows:
        v = mv.get(r["symbol"])
        want = None if v is None or v <= 0 else (1.0 if math.log(v) < 0 else math.log(v))
        assert (r["ln_capital"] is None and want is None) or math.isclose(r["ln_capital"], want)
    status = spark.read.parquet(f"{out}/load_status").collect()
    assert [(s["work_id"], s["data_date"], s["status"]) for s in status] == [("daily_rating", d, 1)]
    style = spark.read.parquet(f"{out}/normalised_factors")
    assert style.count() > 0 and style.agg(F.max(F.abs("value"))).first()[0] <= 3.0


def test_ratings_work_out_the_factors_once(spark, data_dir, monkeypatch):
    runs = spark.sparkContext.accumulator(0)
    table = rating.factor_table

    def counted(*args, **kwargs):
        made = table(*args, **kwargs)

        def seen(batches):
            runs.add(1)
            yield from batches
        return made.coalesce(1).mapInArrow(seen, made.schema)

    monkeypatch.setattr(rating, "factor_table", counted)
    assert rating.daily_rating(spark, f"{data_dir}/odd").where(F.col("score").isNotNull()).count() > 0
    assert runs.value == 1
