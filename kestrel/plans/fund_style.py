"""Fund style job: rolling long-only benchmark weights per fund, with a JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import fund_style as fs
from kestrel.operators.panel import latest_by
from kestrel.session import scratch_path
from kestrel.sources.tables import Tables


def benchmark_levels(index_prices: DataFrame) -> DataFrame:
    """One close per index and date (the greater close where rows differ)."""
    return latest_by(index_prices.select("index_code", "trade_date", "close"), ["index_code", "trade_date"],
                     ["close"])


def fund_style_weights(spark: SparkSession, fund_levels: DataFrame, index_prices: DataFrame, codes,
                       num: int = 40, output: str | None = None) -> DataFrame:
    """Weights per fund, window end date and index; one JSON document per fund is written
    to ``output`` (error codes for short series). Returns the weights."""
    bench = benchmark_levels(index_prices)
    aligned = fs.aligned_levels(fund_levels, bench, codes)
    status = fs.style_status(aligned, num, fund_levels)
    weights = fs.style_weights(fund_levels, bench, codes, num)
    out = (output or scratch_path(spark, "fund_style")).rstrip("/")
    weights.write.mode("overwrite").parquet(f"{out}/weights")
    stored = spark.read.parquet(f"{out}/weights")
    fs.style_json(stored, status).write.mode("overwrite").json(f"{out}/documents")
    return stored


def style_json_export(spark: SparkSession, root: str, num: int = 40, output: str | None = None) -> DataFrame:
    """Rolling benchmark weights of every fund with net asset values, as one JSON document per fund.

    Writes and returns ``product_id, error, windows, document``. Of several values for one fund and date the
    greatest counts.
    """
    t = Tables(spark, root)
    navs = t.fund_navs.where(F.col("product_id").isNotNull())
    levels = navs.groupBy(F.col("product_id").alias("fund_id"), F.col("nav_date").alias("trade_date")).agg(
        F.max("nav").alias("value"))
    bench = benchmark_levels(t.index_prices)
    codes = sorted(r[0] for r in bench.select("index_code").where("index_code IS NOT NULL").distinct().collect())
    status = fs.style_status(fs.aligned_levels(levels, bench, codes), num, levels)
    documents = fs.style_documents(fs.style_weights(levels, bench, codes, num), status)
    out = output or scratch_path(spark, "style_json_export")
    documents.withColumnRenamed("fund_id", "product_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
