"""Exact de-duplication with a streaming state that never expires.

Documents stream through a keyed aggregation whose state lives in RocksDB on the executors' disks and is
saved with the stream's checkpoint. For each digest of a normalised text it keeps the number of documents seen
and the one that stays: its length, identifier and the file that holds its text. A stream started again on the same
state folder reads only new documents and compares them with everything seen before.

The texts behind a digest that was hit are then compared in full, those of earlier runs read from their files. Should
they differ, none of them is dropped.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.screen import screened
from kestrel.llm.text import without_space
from kestrel.session import scratch_path

#: State on disk; small stores do not reserve space ahead, which would cost megabytes for each partition.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Identifier, digest of the text without white space, original length and locator of each document."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.sha2(without_space(F.col(text_col)), 256).alias("text_sha256"),
                       F.length(F.coalesce(text_col, F.lit(""))).alias("n_chars"), F.input_file_name().alias("file"))


def update_state(spark: SparkSession, landing: str, state: str) -> DataFrame:
    """Fold new files of ``digests`` rows anywhere under ``landing`` into the state folder; returns all groups held."""
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        (spark.readStream.schema("doc_id long, text_sha256 string, n_chars int, file string").option("recursiveFileLookup", True).parquet(landing)
         .groupBy("text_sha256")
         .agg(F.count("*").alias("group_size"), F.max(F.struct("n_chars", (-F.col("doc_id")).alias("first"), "file")).alias("stays"))
         .writeStream.format("noop").outputMode("update").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.format("statestore").load(state)


def differing_digests(docs: DataFrame, hits: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``text_sha256`` of the ``hits`` (``doc_id``) whose normalised texts are not all the same bytes.

    Only texts that may belong to a hit move. Texts combine before the shuffle, so a text with very many copies costs
    one row per task.
    """
    return (screened(docs, F.col(id_col), hits).select(without_space(F.col(text_col)).alias("text"))
            .groupBy(F.sha2("text", 256).alias("text_sha256"))
            .agg(F.min("text").alias("least"), F.max("text").alias("most"))
            .where("least != most").select("text_sha256"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     state: str | None = None) -> DataFrame:
    """For every row of ``docs`` the document that stays of those with equal text.

    Texts are equal when they are the same without white space; NULL counts as empty. The longest original text
    stays, then the smallest id. Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in the state with this text),
    ``kept`` and ``text_sha256``. Rows repeated whole count as copies but share their document's verdict.
    ``state`` names the folder of earlier runs to compare with them too; without it the state starts empty. Documents of
    earlier runs that did not come from Parquet files are compared by digest alone.
    """
    spark = docs.sparkSession
    state = state or scratch_path(spark, "dedup-state")
    landing = f"{state}/digests"
    own_rows = f"{landing}/{uuid.uuid4().hex}"
    digests(docs, id_col, text_col).write.parquet(own_rows)
    held = update_state(spark, landing, f"{state}/stream").select(
        "key.text_sha256", F.col("value.count").alias("group_size"), (-F.col("value.max.first")).alias("keep_id"),
        F.col("value.max.file").alias("keep_file"))
    new = spark.read.parquet(own_rows)
    rows = new.join(held, "text_sha256")
    hits, texts = rows.where("group_size > 1"), docs.select(id_col, text_col)
    earlier = (hits.select("keep_file").distinct().join(new.select("file").distinct(), F.col("keep_file") == F.col("file"), "left_anti")
               .where("keep_file != ''").collect())
    ids = hits.select("doc_id")
    if earlier:
        texts = texts.unionByName(spark.read.parquet(*[unquote(r.keep_file) for r in earlier]).select(id_col, text_col))
        ids = ids.union(hits.select("keep_id"))
    differ = differing_digests(texts, ids, id_col, text_col)
    own = F.col("differs").isNotNull()
    return (rows.join(F.broadcast(differ.withColumn("differs", F.lit(True))), "text_sha256", "left")
            .select("doc_id", F.when(own, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.when(own, F.lit(1)).otherwise(F.col("group_size")).cast("long").alias("group_size"),
                    (own | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"))
