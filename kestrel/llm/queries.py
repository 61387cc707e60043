"""The corpus operators applied to whole tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (chat, exact_dedup, filter_audit, lexical_index, lexical_search, mixing, quality_rules, sharding,
                         simhash, token_counts, tokenizer, toxicity, url_filter)
from kestrel.session import checkpoint_dir
from kestrel.sources.tables import table

SHINGLE_WORDS, MAX_DISTANCE = 3, 3
MIX_WEIGHTS, MAX_PASSES = (5, 2, 1), 3
N_SHARDS = 8
#: Share of what there is to know about a person's data from which a word that tells it is hidden.
LEAST_DISCLOSURE = 0.9
#: Host, path and verdict of each URL rule.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by SimHash of three-word shingles, at three or fewer differing bits."""
    return simhash.near_duplicates(table(spark, root, "documents").select("doc_id", "text"), SHINGLE_WORDS, MAX_DISTANCE)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """A verdict by host and path rules for the address of every crawled page."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    return url_filter.judge_urls(table(spark, root, "pages").select("page_id", "url"), rules)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it passes the base rules and the learned ones."""
    checkpoint_dir(spark)
    stats = quality_rules.text_statistics(table(spark, root, "documents").select("doc_id", "text")).checkpoint()
    rules = quality_rules.learn_decision_list(stats, table(spark, root, "labels").select("doc_id", "quality"))
    return quality_rules.judge_quality(stats, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def formatted_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that is not a snapshot of a longer one, as one chat text."""
    return chat.format_chats(table(spark, root, "conversations").select("conv_id", "turn", "role", "text"))


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A shard and a slot for every document, each shard with the mixture of sources of the whole."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return sharding.assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, cleaner documents more often."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, MIX_WEIGHTS, MAX_PASSES, quality=quality_rules.quality_weight(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of those with the same text but for white space."""
    return exact_dedup.exact_duplicates(table(spark, root, "documents").select("doc_id", "text"))


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with the checksum of the text decoded from them again."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return tokenizer.round_trip(docs, model_path(tokenizer_dir)).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        F.crc32(F.col("text").cast("binary")).alias("decoded_crc32"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has."""
    return token_counts.count_tokens(table(spark, root, "documents").select("doc_id", "text"), model_path(tokenizer_dir))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The chance of each document to be of low quality and to be toxic, and a verdict at one half."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labels = table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    return toxicity.score_documents(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, for each language."""
    labels = table(spark, root, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    docs = table(spark, root, "documents").select("doc_id", "lang", "text")
    cells = filter_audit.outcome_counts(docs, filter_audit.text_failures(F.col("text")), labels,
                                        F.coalesce("lang", F.lit("")))
    return filter_audit.audit_filters(cells, "ABCDE")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    index = lexical_index.build_index(table(spark, root, "documents").select("doc_id", "text"))
    return lexical_search.search(index, table(spark, root, "benchmark").select("item_id", "text"))
