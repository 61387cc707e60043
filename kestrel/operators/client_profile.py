"""One profile per client from nine sources that are delivered as dated snapshots in one table.

A row names its ``source`` and fills only that source's columns. The right snapshot of every source is found first; the
chosen rows of eight sources then meet in a single aggregation by client instead of eight joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import parse_decimal, safe_div

#: Columns of the sources that hold one row for each key; of differing rows the greatest counts, column by column.
SINGLE = {
    "accounts": ["party_id", "open_date"],
    "assets": ["stock_value", "total_assets"],
    "cash": ["fund_cash", "broker_cash"],
    "base": ["age", "risk_grade", "horizon", "variety", "professional", "manager_no", "branch", "region"],
    "peaks": ["peak_assets"],
    "averages": ["avg_assets"],
}
YEAR, MONTH = 365, 30


def chosen_snapshots(snapshots: DataFrame, as_of) -> DataFrame:
    """Each source's rows of its latest snapshot up to ``as_of``, and a year of daily rows; repeats count once.

    Rows without their join key are left out: the party for ``activity``, the client for the other sources.
    """
    day = F.lit(as_of).cast("date")
    key = F.when(F.col("source") == "activity", F.col("party_id")).otherwise(F.col("client_id"))
    rows = snapshots.where(key.isNotNull() & (F.col("snapshot_date") <= day))
    latest = rows.groupBy("source").agg(F.max("snapshot_date").alias("latest"))
    daily = F.col("source") == "days"
    return (rows.join(latest, "source")
            .where((daily & (F.col("snapshot_date") > F.date_sub(day, YEAR))) | (~daily & (F.col("snapshot_date") == F.col("latest"))))
            .drop("latest").dropDuplicates())


def client_profile(snapshots: DataFrame, as_of) -> DataFrame:
    """Tenure, assets and their shares, flows, activity, cash and survey state for every client with an account.

    Columns of a source without the client are NULL; NULL or unparseable amounts of a source that has them are 0.
    """
    day = F.lit(as_of).cast("date")
    rows = chosen_snapshots(snapshots, as_of)
    of = lambda source, value: F.when(F.col("source") == source, value)
    amount = lambda c: parse_decimal(F.col(c)).cast("double")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    recent = F.datediff(day, F.col("snapshot_date")) <= MONTH
    per_client = rows.where("source != 'activity'").groupBy("client_id").agg(
        *[F.max(of(source, F.struct(*columns))).alias(source) for source, columns in SINGLE.items()],
        F.sum(of("holdings", parse_decimal(F.col("amount")))).cast("double").alias("wealth_value"),
        F.sum(of("days", zero("profit"))).alias("year_profit"),
        F.sum(of("days", F.when(recent, zero("deposits")).otherwise(0.0))).alias("month_deposits"))
    activity = rows.where("source = 'activity'").groupBy(F.col("party_id").alias("_party")).agg(
        F.coalesce(F.max("month_trades"), F.lit(0)).cast("long").alias("month_trades"))
    known = lambda source, value: F.when(F.col(source).isNotNull(), value)
    total: Column = known("assets", zero("assets.total_assets"))
    stock: Column = known("assets", zero("assets.stock_value"))
    empty = F.coalesce(total, F.lit(0.0)) == 0
    surveyed = (F.col("base.risk_grade").isNotNull() & F.col("base.horizon").isNotNull() & F.col("base.variety").isNotNull())
    return (per_client.where(F.col("accounts").isNotNull())
            .join(activity, F.col("accounts.party_id") == F.col("_party"), "left").select(
        "client_id", F.datediff(day, F.col("accounts.open_date")).alias("tenure_days"), stock.alias("stock_value"),
        "wealth_value", total.alias("total_assets"),
        known("assets", F.when(empty, 0.0).otherwise(safe_div(stock, total))).alias("stock_share"),
        F.when(empty, 0.0).otherwise(safe_div(F.col("wealth_value"), total)).alias("wealth_share"),
        "year_profit", "month_deposits", "month_trades",
        known("cash", amount("cash.fund_cash") + amount("cash.broker_cash")).alias("cash"), F.col("base.age").alias("age"),
        known("base", (surveyed | F.coalesce(F.col("base.professional") == "Y", F.lit(False))).cast("int")).alias("assessed"),
        known("peaks", zero("peaks.peak_assets")).alias("peak_assets"),
        known("averages", zero("averages.avg_assets")).alias("avg_assets"),
        F.col("base.manager_no").alias("manager_no"), F.col("base.branch").alias("branch"), F.col("base.region").alias("region")))
