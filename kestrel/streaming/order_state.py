"""Streaming order state: fold the order-report feed into each order's state.

Two streaming queries read the same feed folder:

* routing writes market updates and quarantined lines (malformed lines and
  reports for unknown orders) to their own sinks;
* state joins reports to the (static) order table and keeps each order's last
  trade and last refusal, a plain streaming aggregation.

Every sink writes a micro-batch to its own ``batch_id=N`` folder, replacing
it, so a batch replayed after a restart from the checkpoint overwrites its
earlier output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import orders as od
from kestrel.streaming.latest import fold_files

FEED_SCHEMA = "event_id long, received_at timestamp, line string"


def route(spark: SparkSession, feed_path: str, orders: DataFrame, out: str, files_per_trigger: int | None = None) -> None:
    """Writes new market updates and quarantined lines of the feed to their sinks under ``out``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    routed = od.route_messages(reader.parquet(feed_path))

    market = routed.where(F.col("kind") == "market").select(
        "event_id", "topic", "market_time_ms", "market_last", "market_volume")
    reports = routed.where(F.col("kind").isin(*od.REPORT_KINDS.values()))
    unknown = reports.join(orders.select("order_id"), "order_id", "left_anti").select(
        "event_id", F.lit("unknown order").alias("reason"), "line")
    bad = routed.where(F.col("kind") == "bad").select("event_id", F.lit("malformed line").alias("reason"), "line")

    def route_sink(batch: DataFrame, batch_id: int) -> None:
        batch.cache()
        batch.where(F.col("_sink") == "market").drop("_sink", "reason", "line").write.mode("overwrite").parquet(
            f"{out}/market/batch_id={batch_id}")
        batch.where(F.col("_sink") == "quarantine").select("event_id", "reason", "line").write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    sinks = (market.select("*", F.lit("market").alias("_sink"), F.lit(None).cast("string").alias("reason"),
                           F.lit(None).cast("string").alias("line"))
             .unionByName(bad.unionByName(unknown).select(
                 "event_id", F.lit(None).cast("string").alias("topic"), F.lit(None).cast("long").alias("market_time_ms"),
                 F.lit(None).cast("double").alias("market_last"), F.lit(None).cast("long").alias("market_volume"),
                 F.lit("quarantine").alias("_sink"), "reason", "line")))
    (sinks.writeStream.foreachBatch(route_sink).option("checkpointLocation", f"{out}/_checkpoints/route")
     .trigger(availableNow=True).start().awaitTermination())


def run_to_end(spark: SparkSession, feed_path: str, orders: DataFrame, out: str,
               files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available in the feed folder, then return the final states."""
    route(spark, feed_path, orders, out, files_per_trigger)

    def fold(feed: DataFrame) -> DataFrame:
        return od.last_changes(od.order_reports(od.route_messages(feed), orders)[0])

    changes = fold_files(spark, feed_path, FEED_SCHEMA, fold, ["order_id"], f"{out}/state", files_per_trigger)
    return od.order_states(changes, orders)
