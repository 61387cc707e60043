"""Corpus jobs over the ``documents`` table: vocabulary, encoded lines, batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text as tx
from kestrel.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tx.lines(Tables(spark, root).documents.select("doc_id", "text"))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Token vocabulary with ``<eos>`` as 0, ids by falling count."""
    return tx.vocabulary(_lines(spark, root))


def token_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each line as vocabulary ids plus the end marker."""
    lines = _lines(spark, root)
    return tx.encode_lines(lines, tx.vocabulary(lines))


def token_batches(spark: SparkSession, root: str, batch: int = 20, steps: int = 35) -> DataFrame:
    """Input and next-token label batches over all encoded lines."""
    return tx.token_batches(token_encode(spark, root), batch, steps)
