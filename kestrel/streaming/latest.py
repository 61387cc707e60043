"""Streamed aggregations whose latest row for each key is read back as a table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMALL_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def fold_files(spark: SparkSession, landing: str, schema, fold: Callable[[DataFrame], DataFrame], keys: Sequence[str],
               out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Folds new files under ``landing`` with the aggregation ``fold`` and returns its latest row for each key.

    State and updates live under ``out``. A batch that is run again after a stop replaces what it wrote before, so
    nothing counts twice.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    before = {key: spark.conf.get(key, None) for key in SMALL_STATE}
    for key, value in SMALL_STATE.items():
        spark.conf.set(key, value)
    try:
        (fold(reader.parquet(landing)).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    try:
        updates = spark.read.parquet(f"{out}/updates")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # No file has landed yet.
        return fold(spark.createDataFrame([], schema))
    columns = [c for c in updates.columns if c not in (*keys, "batch_id")]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row")).select(*keys, "row.*")
