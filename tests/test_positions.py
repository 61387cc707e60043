"""Positions do not depend on how the feed arrives."""

from kestrel.streaming import positions


def test_late_first_reports_and_a_restart_give_the_batch_result(spark, data_dir, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/odd/order_feed.parquet")
    orders = spark.read.parquet(f"{data_dir}/odd/limit_orders.parquet")
    rows = lambda df: {r[:2]: [x if x is None else round(x, 4) for x in r[2:]] for r in map(tuple, df.collect())}
    want = rows(positions.positions(positions.kept_lines(feed), orders))
    assert want
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    middle = feed.approxQuantile("event_id", [0.5], 0.0)[0]
    # Later lines arrive first, and both deliveries hold the lines around the middle.
    feed.where(feed.event_id >= middle - 50).repartition(3).write.parquet(landing)
    positions.update_positions(spark, landing, feed.schema, orders, out, files_per_trigger=2)
    feed.where(feed.event_id <= middle + 50).repartition(2).write.mode("append").parquet(landing)
    for _ in range(2):  # the second run finds nothing new
        assert rows(positions.update_positions(spark, landing, feed.schema, orders, out)) == want
