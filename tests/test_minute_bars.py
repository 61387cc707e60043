"""Bars do not depend on how their ticks arrive."""

from pyspark.sql import functions as F

from kestrel.streaming import minute_bars


def test_split_reordered_and_restarted_streams_give_the_batch_result(spark, data_dir, tmp_path):
    ticks = spark.read.parquet(f"{data_dir}/odd/ticks.parquet").where(F.pmod(F.xxhash64("symbol"), F.lit(5)) == 0).cache()
    want = {r[:3]: r[3:] for r in map(tuple, minute_bars.bars(ticks).collect())}
    assert want
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    # Late minutes arrive first, and the second delivery repeats a part of the first.
    ticks.where("time_ms >= 40000000").repartition(3).write.parquet(landing)
    minute_bars.update_bars(spark, landing, ticks.schema, out, files_per_trigger=2)
    ticks.where("time_ms < 41000000").repartition(2).write.mode("append").parquet(landing)
    for _ in range(2):  # the second run finds nothing new
        got = {r[:3]: r[3:] for r in map(tuple, minute_bars.update_bars(spark, landing, ticks.schema, out).collect())}
        assert got.keys() == want.keys()
        for key, bar in want.items():
            assert [x if x is None else round(x, 6) for x in got[key]] == [x if x is None else round(x, 6) for x in bar]
