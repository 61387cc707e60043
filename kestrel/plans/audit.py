"""Audit job over a folder's ``documents`` table: each document is one strategy log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import audit as au
from kestrel.sources import files as fl
from kestrel.sources.tables import Tables


def strategy_log_audit(spark: SparkSession, root: str) -> DataFrame:
    """Checked and failed counts per log file and rule, with a verdict each."""
    docs = Tables(spark, root).documents.select("doc_id", "text")
    return au.audit_report(au.log_fields(au.log_lines(docs)))


def strategy_log_folder_audit(spark: SparkSession, path: str) -> DataFrame:
    """The same report for a folder (or glob) of log files, keyed by file path."""
    logs = fl.log_folder(spark, path)
    return au.audit_report(au.log_fields(au.log_lines(logs, "file", "text")))
