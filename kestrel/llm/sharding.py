"""Shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash, and row k of a source's n stands at the fraction
(k + 1/2) / n. Sorted by that fraction the sources interleave in proportion, so every stretch of the order
matches the mixture; equal stretches become the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.ordering import even_buckets, running_total, uniform
from kestrel.session import checkpoint_dir


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  source_col: str = "source") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``source``, ``shard`` and ``slot`` for every row of ``docs``.

    Shards hold numbers of rows at most one apart; slots count from 0 in each. ``size`` is the text's UTF-8 bytes plus
    1, a NULL text has none. NULL is a source of its own. Repeated rows each take a slot.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("draw", uniform(F.lit(seed), "doc_id", "text_crc32")).checkpoint()
    tie = [F.col("doc_id"), F.col("text_crc32"), F.col("size")]
    ranked = running_total(rows, ["source"], even_buckets(F.col("draw")), [F.col("draw"), *tie], F.lit(1), "rank")
    counts = rows.groupBy("source").agg(F.count("*").alias("n"))
    placed = (ranked.alias("r").join(counts.alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
              .select("r.*", ((F.col("rank") + 0.5) / F.col("n")).alias("fraction")).checkpoint())
    total = rows.count()
    ordered = running_total(placed, [], even_buckets(F.col("fraction")), [F.col("fraction"), F.col("source"), *tie], F.lit(1), "position")
    shard = F.floor(F.col("position") * n_shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * F.lit(total) / n_shards)
    return ordered.withColumn("shard", shard.cast("int")).select(
        "doc_id", "size", "text_crc32", "source", "shard", (F.col("position") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 source_col: str = "source") -> None:
    """Writes every row of ``docs`` once as Parquet, one folder for each shard of ``assign_shards``.

    Rows with the same identifier, source, size and checksum share out the places that the shards have for them.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    same = F.xxhash64(F.col(id_col), F.col(source_col), (F.octet_length(text) + 1).cast("long"), F.crc32(text.cast("binary")))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    places = shards.withColumn("same", F.xxhash64("doc_id", "source", "size", "text_crc32"))
    number = lambda order: F.row_number().over(Window.partitionBy("same").orderBy(order))
    (docs.select(same.alias("same"), row).withColumn("n", number(F.lit(0)))
     .join(places.withColumn("n", number("slot")).select("same", "n", "shard"), ["same", "n"]).select("shard", "document")
     .write.partitionBy("shard").parquet(path))
