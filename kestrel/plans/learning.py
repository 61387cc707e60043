"""Sample preparation and evaluation jobs over the customer, orders and embeddings tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import classifier as cl
from kestrel.operators import features as fe
from kestrel.sources.tables import Tables


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Customer balance and nation key standardised with fitted mean and sample deviation."""
    c = Tables(spark, root).customer.select("c_custkey", "c_acctbal", "c_nationkey")
    return fe.feature_standardize(c, "c_custkey", ["c_acctbal", "c_nationkey"])


def quartile_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Customer balance bucketed by its fitted quartile cuts."""
    c = Tables(spark, root).customer.select("c_custkey", "c_acctbal")
    cuts = fe.fit_quartiles(c, "c_acctbal")
    return c.select("c_custkey", fe.quartile_bucket(F.col("c_acctbal"), cuts).alias("bucket"))


def sample_clean(spark: SparkSession, root: str) -> DataFrame:
    """Customer segment and balance cleaned as sample fields."""
    c = Tables(spark, root).customer.select("c_custkey", F.col("c_mktsegment").alias("segment"),
                                            F.col("c_acctbal").alias("balance"))
    return fe.sample_clean(c, "c_custkey", ["segment"], ["balance"])


def sample_split(spark: SparkSession, root: str, seed: int = 42, test_fraction: float = 0.2,
                 chronological: bool = False) -> DataFrame:
    """Orders assigned to train or test by a seeded hash (or by date)."""
    o = Tables(spark, root).orders.select("o_orderkey", "o_orderdate")
    split = (fe.chronological_split(o, ["o_orderdate", "o_orderkey"], test_fraction) if chronological
             else fe.hash_split(o, "o_orderkey", seed, test_fraction))
    return split.select("o_orderkey", "side")


def planted_class(vector: Column) -> Column:
    """Position (0 to 3) of the greatest of the first four elements, the lowest on ties; missing and NULL ones count as 0."""
    first = F.array(*[F.coalesce(F.get(vector, F.lit(k)).cast("double"), F.lit(0.0)) for k in range(4)])
    return F.array_position(first, F.array_max(first)) - 1


def mlp_classify(spark: SparkSession, root: str, hidden: int = 32, seed: int = 42, rounds: int = 30) -> DataFrame:
    """One-hidden-layer softmax classifier (ReLU units) on embedding vectors, trained on a seeded
    80% split by ``vec_id`` hash; predictions for the test side. Shorter vectors are padded with zeros.

    The class of a labelled vector is the position, from 0, of the greatest of its first four elements, the lowest on ties.
    """
    e = Tables(spark, root).embeddings.where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    e = e.select("vec_id", "embedding", planted_class(F.col("embedding")).alias("label"))
    e = fe.hash_split(e, "vec_id", seed, 0.2)
    dim = e.select(F.max(F.size("embedding"))).first()[0]
    classes = [r[0] for r in e.select("label").distinct().orderBy("label").collect()]
    index = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label")) - 1
    padded = F.concat(F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), dim - F.size("embedding")))
    data = e.select(
        "vec_id", "side", F.transform(padded, lambda x: F.coalesce(x, F.lit(0.0))).alias("features"), index.cast("int").alias("y"))
    model = cl.fit_mlp(spark, data.where(F.col("side") == "train"), dim, len(classes), hidden, rounds, seed=seed)
    pred = cl.predict_mlp(spark, model, data.where(F.col("side") == "test"), "vec_id")
    labels = F.array(*[F.lit(c) for c in classes])
    return pred.select("vec_id", F.element_at(labels, F.col("class_index") + 1).cast("bigint").alias("predicted"))


# ---- DuckDB statements of the same results (tests compare them with the jobs above) ---------------------

FEATURE_STANDARDIZE_SQL = """
WITH x AS (SELECT c_custkey, 'c_acctbal' AS field, CAST(c_acctbal AS DOUBLE) AS v FROM customer
           UNION ALL SELECT c_custkey, 'c_nationkey', CAST(c_nationkey AS DOUBLE) FROM customer),
  st AS (SELECT field, avg(v) AS mu, stddev_samp(v) AS sd FROM x GROUP BY field)
SELECT x.c_custkey, x.field, CASE WHEN st.sd <> 0 THEN (x.v - st.mu) / st.sd END AS z
FROM x JOIN st USING (field)"""

QUARTILE_BUCKET_SQL = """
WITH q AS (SELECT quantile_cont(c_acctbal, 0.25) AS q1, quantile_cont(c_acctbal, 0.5) AS q2,
                  quantile_cont(c_acctbal, 0.75) AS q3 FROM customer)
SELECT c_custkey,
       CASE WHEN c_acctbal IS NOT NULL THEN
         CAST((c_acctbal > q1)::INT + (c_acctbal > q2)::INT + (c_acctbal > q3)::INT AS INTEGER) END AS bucket
FROM customer, q"""

SAMPLE_CLEAN_SQL = """
WITH c AS (SELECT c_custkey, trim(CAST(c_mktsegment AS VARCHAR)) AS seg, trim(CAST(c_acctbal AS VARCHAR)) AS bal
           FROM customer)
SELECT c_custkey, CASE WHEN seg IS NULL OR seg = '' OR seg = 'None' THEN '0' ELSE seg END AS segment,
       CASE WHEN bal IS NULL OR bal = '' OR bal = 'None' THEN 0.0 ELSE coalesce(TRY_CAST(bal AS DOUBLE), 0.0) END
         AS balance
FROM c"""
