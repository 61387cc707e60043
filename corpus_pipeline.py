"""The corpus pipeline: from raw documents to token ids for training.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so a stage can be
run again on its own and no plan grows with the number of stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import exact_dedup, mixing, quality_rules, queries, simhash, tokenizer
from kestrel.llm.screen import screened
from kestrel.llm.text import without_space
from kestrel.session import checkpoint_dir, scratch_path
from kestrel.sources.tables import table


def one_of_each(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """For each key in ``kept`` one row of ``docs``, the longest of those that have it. Texts are shuffled once."""
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    order = F.struct(F.length("text"), F.col("text"))
    return (docs.select(key.alias("row_key"), document, order.alias("order")).join(kept, "row_key", "left_semi")
            .groupBy("row_key").agg(F.max_by("document", "order").alias("document")).select("document.*"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and the rules learned from the quality labels.

    Rules are learned from the labelled documents alone and then judge each text where it is read.
    """
    checkpoint_dir(spark)
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    known = quality_rules.text_statistics(screened(docs, F.col("doc_id"), labels)).checkpoint()
    rules = quality_rules.learn_decision_list(known, labels)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    counts = quality_rules.text_statistics(rows, "document")
    # As a generated row the counts are computed once, not for every threshold that the filter compares.
    counts = counts.select("document", F.inline(F.array(F.struct(*counts.columns[1:]))))
    return quality_rules.judge_quality(counts, rules).where("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of those with the same text but for white space."""
    key = lambda digest: F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), digest)
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")).alias("row_key"))
    return one_of_each(docs, key(F.sha2(without_space(F.col("text")), 256)), kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest identifier of each group of near duplicates; those without one come last."""
    key = F.xxhash64("doc_id", "text").alias("row_key")
    groups = simhash.near_duplicates(docs.select(key, "text"), queries.SHINGLE_WORDS, queries.MAX_DISTANCE, id_col="row_key")
    ids = docs.select(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key).alias("ids"))
    firsts = (groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct().join(ids.distinct(), "row_key")
              .groupBy("component_id").agg(F.min("ids").alias("first")).select("first.row_key"))
    return one_of_each(docs, key, firsts)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, cleaner documents more often."""
    return mixing.mixed(docs, queries.MIX_WEIGHTS, queries.MAX_PASSES, quality=quality_rules.quality_weight(F.col("text")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of each document."""
    return tokenizer.encode_texts(docs, queries.model_path())


STAGES = [
    ("quality rules", keep_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
