"""Mixing sources to target weights.

Each source gets a share of the words by weight, limited to a number of passes over it; what it cannot take is
shared again among the others. Whole passes take every document. The rest of a target is filled by weighted sampling
without replacement after Efraimidis and Spirakis: every document draws an exponential key scaled by its
quality weight, and documents are taken in key order until the source's remaining words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.ordering import running_total, scale_buckets, uniform
from kestrel.llm.text import words
from kestrel.session import checkpoint_dir, scratch_path


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, take the weights in turn, again and again. Targets are
    ``level * weight`` up to ``max_passes`` times the source's size; the level is the one at which they sum to all
    sizes. With the sources sorted by the level at which each reaches its limit, it follows from running sums.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", max_passes * F.col("source_size").cast("double"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return (limited.withColumn("level", level).withColumn("level", F.first(fits, ignorenulls=True).over(whole))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def draw(seed: int, quality: Column | None, id_col: str, text_col: str, source_col: str) -> Column:
    """The exponential key of a document, repeatable and likely to be smaller the greater its quality weight."""
    weight = F.lit(1.0) if quality is None else F.greatest(F.coalesce(quality.cast("double"), F.lit(1.0)), F.lit(1e-9))
    return -F.log1p(-uniform(F.lit(seed), id_col, source_col, text_col)) / weight


def ranked_documents(docs: DataFrame, weights: Sequence[float], max_passes: int, seed: int, quality: Column | None,
                     id_col: str, text_col: str, source_col: str) -> DataFrame:
    """One row for each row of ``docs`` with its ``place`` in the order of its source, ``passes`` and whether it is in the ``partial`` one."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                       F.size(words(F.col(text_col))).cast("long").alias("size"),
                       draw(seed, quality, id_col, text_col, source_col).alias("key")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # A stored table has a known size: Spark sends it to every task if it is small, and shuffles it if not.
    path = scratch_path(spark, "targets")
    source_targets(sizes, weights, max_passes).write.parquet(path)
    place = F.struct("key", "doc_id", "size")
    ranked = running_total(rows, ["source"], scale_buckets(F.col("key")), [place], F.col("size"), "before")
    passes = F.floor(F.coalesce(F.try_divide(F.col("target"), F.col("source_size").cast("double")), F.lit(0.0))).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    return (ranked.alias("r").join(spark.read.parquet(path).alias("t"), F.col("r.source").eqNullSafe(F.col("t.source")))
            .select("r.*", "t.source_size", "t.target").withColumn("passes", passes).withColumn("place", place)
            .withColumn("partial", (F.col("size") > 0) & (F.col("before") + F.col("size") / 2 <= rest)))


def mix_sources(docs: DataFrame, weights: Sequence[float], max_passes: int = 3, seed: int = 0,
                quality: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: one row for each row of ``docs``.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words, copies
    counted). ``quality`` is a positive weight that makes a document likelier in the partial pass; 1 without it.
    Where a target ends inside a document, the document is taken if at least half of it fits. Reruns give the
    same mix. NULL and blank texts have size 0 and are taken in whole passes only.
    """
    ranked = ranked_documents(docs, weights, max_passes, seed, quality, id_col, text_col, source_col)
    return ranked.withColumn("copies", F.col("passes") + F.col("partial").cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float], max_passes: int = 3, seed: int = 0, quality: Column | None = None,
          id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it.

    The partial pass takes the rows up to a place in the order of each source, so a table of these places is all that
    has to meet the texts. Equal rows at that place are taken with the chance that fills the target.
    """
    spark = docs.sparkSession
    ranked = ranked_documents(docs, weights, max_passes, seed, quality, id_col, text_col, source_col)
    taken = F.sum(F.col("partial").cast("int"))
    last = F.when(F.col("share") > 0, F.struct("place", "share"))
    cuts = (ranked.groupBy("source", "passes", "place").agg((taken / F.count("*")).alias("share"))
            .groupBy("source").agg(F.first("passes").alias("passes"), F.max(last).alias("last")))
    path = scratch_path(spark, "mix")
    cuts.write.parquet(path)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col(source_col).alias("source"), F.struct(
        draw(seed, quality, id_col, text_col, source_col).alias("key"), F.col(id_col).alias("doc_id"),
        F.size(words(F.col(text_col))).cast("long").alias("size")).alias("place"))
    partial = (F.col("place.size") > 0) & ((F.col("place") < F.col("last.place")) | (
        (F.col("place") == F.col("last.place")) & (F.rand(seed) < F.col("last.share"))))
    copies = F.col("passes") + F.coalesce(partial, F.lit(False)).cast("int")
    return (rows.alias("r").join(spark.read.parquet(path).alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
            .select(F.explode(F.array_repeat("document", copies)).alias("document")).select("document.*"))
