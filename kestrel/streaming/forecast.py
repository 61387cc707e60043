"""Forecast price files as they land.

A file stream of price lines (``code:p0,p1,...``, newest first) feeds a
``foreachBatch`` sink that runs the pattern forecast on each micro-batch and
writes it to that batch's own folder (replaced on a replay). A stock seen in
several files keeps the forecast from its latest batch, so the final result
equals one batch forecast over all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.patterns import forecast_lines


def start(spark: SparkSession, lines_path: str, calendar: DataFrame, templates: DataFrame, stats: DataFrame,
          as_of, out: str, files_per_trigger: int | None = 1, available_now: bool = True):
    """Start the stream; returns the ``StreamingQuery``."""
    reader = spark.readStream.format("text")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.load(lines_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        forecast_lines(batch, calendar, templates, stats, as_of).write.mode("overwrite").parquet(
            f"{out}/forecasts/batch_id={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "5 seconds"}
    return (lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger).start())


def latest_forecasts(spark: SparkSession, out: str) -> DataFrame:
    """Each stock's forecast from the latest batch that carried it."""
    rows = spark.read.parquet(f"{out}/forecasts")
    w = Window.partitionBy("symbol").orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id")
