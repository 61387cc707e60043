"""Fund sales by region, branch and manager, credited to whoever served the client on the day of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.client_profile import SINGLE

GROUPS = ["region", "branch", "manager_no"]
#: Report levels and how many of the columns above each groups by.
LEVELS = {"all": 0, "region": 1, "branch": 2, "manager": 3}


def service_periods(snapshots: DataFrame) -> DataFrame:
    """Who served each client from one base snapshot until the day of the next; of differing rows the greatest counts."""
    base = snapshots.where("source = 'base' AND client_id IS NOT NULL").groupBy("client_id", "snapshot_date").agg(
        F.max(F.struct(*SINGLE["base"])).alias("base"))
    following = F.lead("snapshot_date").over(Window.partitionBy("client_id").orderBy("snapshot_date"))
    return base.select("client_id", F.col("snapshot_date").alias("since"), following.alias("until"), *[f"base.{c}" for c in GROUPS])


def branch_sales(purchases: DataFrame, snapshots: DataFrame) -> DataFrame:
    """``clients``, ``purchases`` and ``amount`` for each group of every level; NULL is a group of its own.

    Purchases are summed per customer and day first, so a customer with very many adds one row a day to the join.
    """
    daily = purchases.groupBy("customer_id", "trade_date").agg(F.count("*").alias("purchases"), F.sum("amount").alias("amount"))
    served = (daily.join(service_periods(snapshots), (F.col("customer_id") == F.col("client_id")) & (F.col("trade_date") >= F.col("since"))
                         & (F.col("until").isNull() | (F.col("trade_date") < F.col("until"))), "left")
              .groupBy("customer_id", *GROUPS).agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount")))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[
        (F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(GROUPS)])
        for level, depth in LEVELS.items()])
    rows = served.select("customer_id", "purchases", "amount", F.inline(levels))
    per_client = rows.groupBy("level", *GROUPS, "customer_id").agg(F.sum("purchases").alias("purchases"), F.sum("amount").alias("amount"))
    return per_client.groupBy("level", *GROUPS).agg(
        F.count("*").alias("clients"), F.sum("purchases").alias("purchases"), F.sum("amount").cast("decimal(38,4)").alias("amount"))
