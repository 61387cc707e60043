"""Segment tags of client profiles, and how many clients moved between them from one date to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.customers import tag_list

TAGS = ["life_stage", "trader", "depositor", "cash_holder", "result", "newcomer"]
MASS_ASSETS, RICH_ASSETS, IDLE_CASH = 300_000, 1_000_000, 1_000
ACTIVE_TRADES, MAIN_SHARE, NEW_DAYS = 4, 0.8, 365


def segment_tags(profiles: DataFrame) -> DataFrame:
    """``client_id`` and ``tags``: the first three segments that apply to a profile, comma-joined.

    A comparison with NULL does not hold, so a client of unknown age is a senior and one of unknown mean assets affluent.
    """
    c = F.col
    lead = (F.when((c("wealth_value") > 0) & (c("wealth_value") > c("stock_value")), "wealth")
            .when((c("stock_value") > 0) & (c("stock_value") > c("wealth_value")), "stock"))
    age = F.when(c("age") < 40, "young").when(c("age").between(40, 60), "middle").otherwise("senior")
    level = F.when(c("avg_assets") < MASS_ASSETS, "-mass").otherwise("-affluent")
    result = F.when(c("year_profit") > 0, "gain-").when(c("year_profit") < 0, "loss-")
    held = F.when(c("wealth_share") > MAIN_SHARE, "wealth").when(c("stock_share") > MAIN_SHARE, "stock")
    tags = [
        F.when((c("peak_assets") > 0) & (c("assessed") == 1), F.concat(age, level)),
        F.when((c("total_assets") > RICH_ASSETS) & ((lead == "stock") | (c("month_trades") >= ACTIVE_TRADES)), "trader"),
        F.when(c("month_deposits") > 0, F.concat(F.lit("deposit-"), lead)),
        F.when(c("cash") > IDLE_CASH, F.concat(F.lit("cash-"), lead)),
        F.concat(result, held),
        F.when(c("tenure_days") < NEW_DAYS, "new"),
    ]
    return tag_list(profiles.select("client_id", *[tag.alias(name) for tag, name in zip(tags, TAGS)]), "client_id", TAGS)


def migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Clients for each pair of earlier and later tags; NULL where a client has no profile on that date."""
    moved = segment_tags(before).withColumnRenamed("tags", "from_tags").join(
        segment_tags(after).withColumnRenamed("tags", "to_tags"), "client_id", "full")
    return moved.groupBy("from_tags", "to_tags").agg(F.count("*").alias("clients"))
