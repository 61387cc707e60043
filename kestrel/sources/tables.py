"""Reading the market, order and customer tables.

Each table is one Parquet dataset under a root folder, named after the table.
Readers select columns by name, so Spark prunes the scan to what a job uses and
pushes date filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder ``root`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).prices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return table(self.spark, self.root, name)
