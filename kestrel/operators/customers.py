"""Customer jobs: fund purchase affinities and segment tags.

Purchases are pre-aggregated per (customer, fund) before any join, so the
fact table is shuffled once, map-side combined; the fund dimension is joined
afterwards and Spark broadcasts it when its measured size allows. A customer
holding a large share of all trades only lengthens one partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import parse_decimal, parse_number, safe_div, trim_space

# Business descriptions and market rules that make a trade a fund purchase:
# (business, allowed market ids, market ids above which also count, any market).
SUBSCRIPTION_CONFIRM = "认购确认"
SUBSCRIPTION_RESULT = "认购结果"
PURCHASE_CONFIRM = "申购确认"
FUND_BUY = "基金买入"
QUOTED_REPO = "报价回购"
PURCHASE_RULES = [
    (SUBSCRIPTION_CONFIRM, [9, 109], None, False),
    (SUBSCRIPTION_RESULT, [109, 110], 1000, False),
    (PURCHASE_CONFIRM, [9], 1000, False),
    (FUND_BUY, [], 1000, False),
    (QUOTED_REPO, [], None, True),
]


def purchase_condition(business: Column, market: Column) -> Column:
    """True for rows matching one purchase rule; ``market`` is already numeric."""
    cond = F.lit(False)
    for name, ids, above, anything in PURCHASE_RULES:
        m = F.lit(True) if anything else F.lit(False)
        if ids:
            m = m | market.isin(*[float(i) for i in ids])
        if above is not None:
            m = m | (market > above)
        cond = cond | ((business == name) & F.coalesce(m, F.lit(False)))
    return cond


def purchase_filter(trades: DataFrame, as_of) -> DataFrame:
    """Fund purchases loaded in the year ending ``as_of`` with a positive amount.

    Rows repeating a ``serial_no`` are copies and count once. Business text is
    trimmed; the market id is read as a number; the amount is trimmed decimal
    text with anything unparseable as 0.
    """
    d = F.lit(as_of).cast("date")
    rows = trades.where((F.col("snapshot_date") > F.date_sub(d, 365)) & (F.col("snapshot_date") <= d))
    rows = rows.withColumns({
        "amount": parse_decimal(F.col("amount")),
        "_business": trim_space(F.col("business")),
        "_market": parse_number(F.col("market_id")),
    })
    kept = rows.where(purchase_condition(F.col("_business"), F.col("_market")) & (F.col("amount") > 0))
    return kept.dropDuplicates(["serial_no"]).select(
        "serial_no", "customer_id", "fund_code", "trade_date", "amount", "shares")


def purchase_summary(purchases: DataFrame, funds: DataFrame) -> DataFrame:
    """Amount, shares and count per (customer, fund), for funds in the fund table."""
    per = purchases.groupBy("customer_id", "fund_code").agg(
        F.sum("amount").alias("amount"),
        F.sum(F.coalesce(trim_space(F.col("shares")).try_cast("decimal(38,4)"), F.lit(0).cast("decimal(38,4)")))
        .alias("shares"),
        F.count("*").alias("purchases"))
    dims = funds.select("fund_code", "security_id", "company_id", trim_space(F.col("category")).alias("category"),
                        "manager_ids").dropDuplicates(["fund_code"])
    return per.join(dims, "fund_code")


def category_affinity(summary: DataFrame) -> DataFrame:
    """Purchases per (customer, category); a NULL category is its own group."""
    return summary.groupBy("customer_id", "category").agg(F.sum("purchases").cast("bigint").alias("purchases"))


def company_affinity(summary: DataFrame) -> DataFrame:
    """Purchases and amount per (customer, fund company)."""
    return summary.groupBy("customer_id", "company_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"), F.sum("amount").cast("decimal(38,4)").alias("amount"))


def manager_affinity(summary: DataFrame) -> DataFrame:
    """Purchases per (customer, serving manager); each co-manager gets the full count."""
    managers = summary.select("customer_id", "purchases",
                              F.explode(F.array_distinct(F.col("manager_ids"))).alias("manager_id"))
    return managers.where(F.col("manager_id").isNotNull()).groupBy("customer_id", "manager_id").agg(
        F.sum("purchases").cast("bigint").alias("purchases"))


def recommend_funds(summary: DataFrame, funds: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` funds not yet bought that go best with each customer's purchases.

    A fund gets a point for every purchase in its category, every one from its company, and the purchases with that of its
    managers whom the customer bought most. Candidates are found through the shared category, company or manager, so funds
    without a point are never paired with a customer. ``score`` is the share of the most points possible.
    """
    dims = funds.select("fund_code", "company_id", trim_space(F.col("category")).alias("category"),
                        "manager_ids").dropDuplicates(["fund_code"])
    managers = dims.select("fund_code", F.explode("manager_ids").alias("manager_id"))
    shared = [(category_affinity(summary), dims, "category"), (company_affinity(summary), dims, "company_id"),
              (manager_affinity(summary), managers, "manager_id")]
    found = None
    for affinity, by, key in shared:
        part = affinity.join(by.select("fund_code", key), key).select(
            "customer_id", "fund_code", *[F.when(F.lit(key == name), F.col("purchases")).alias(name) for _, _, name in shared])
        found = part if found is None else found.unionByName(part)
    points = sum(F.coalesce(F.max(name), F.lit(0)) for _, _, name in shared)
    totals = summary.groupBy("customer_id").agg(F.sum("purchases").alias("total"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("points"), "fund_code")
    return (found.groupBy("customer_id", "fund_code").agg(points.cast("long").alias("points"))
            .join(summary.select("customer_id", "fund_code"), ["customer_id", "fund_code"], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).join(totals, "customer_id")
            .select("customer_id", "fund_code", "rank", "points", (F.col("points") / (3 * F.col("total"))).alias("score")))


# ---- segments --------------------------------------------------------------------------------------------

# Segment tag labels, in output order of the six tag families.
LIFE_STAGE = {("young", False): "young mass", ("young", True): "young affluent",
              ("middle", False): "middle mass", ("middle", True): "middle affluent",
              ("senior", False): "senior mass", ("senior", True): "senior affluent"}
HIGH_NET_WORTH = "high-net-worth trader"
DEPOSITOR = ("wealth depositor", "trading depositor")
CASH_HOLDER = ("wealth cash holder", "trading cash holder")
PROFIT = ("wealth profit", "trading profit")
LOSS = ("wealth loss", "trading loss")
NEW = "new"
TAG_COLUMNS = ["life_stage", "high_net_worth", "depositor", "cash_holder", "profit_loss", "new_customer"]


def latest_snapshot(df: DataFrame, business_date, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of the latest snapshot on or before ``business_date``.

    The date is found by a scalar subquery, so only that partition's rows
    pass on (and a date-partitioned table prunes the others at run time).
    """
    b = F.lit(business_date).cast("date")
    last = df.where(F.col(date_col) <= b).select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == last)


def customer_profile(accounts, assets, holdings, flows, activity, cash, demographics, peak, average,
                     as_of, system_id: str | None = None) -> DataFrame:
    """One row per account: tenure, assets and their shares, flows, activity and survey state.

    Each input is first reduced to one row per customer (sums where a table
    holds many, else the greatest of differing rows, column by column), then
    joined left onto the accounts, so a customer missing from a table keeps
    NULL values.
    """
    def single(rows: DataFrame, key: str = "customer_id") -> DataFrame:
        others = [c for c in rows.columns if c != key]
        return rows.groupBy(key).agg(F.max(F.struct(*others)).alias("_row")).select(key, "_row.*")

    d = F.lit(as_of).cast("date")
    acc = accounts if system_id is None else accounts.where(F.col("system_id") == system_id)
    acc = acc.select("customer_id", "party_id", F.datediff(d, F.col("open_date")).alias("tenure_days"))
    ast = assets.select(F.col("source_customer_id").alias("customer_id"),
                        F.coalesce("stock_value", F.lit(0.0)).alias("stock_value"),
                        F.coalesce("total_assets", F.lit(0.0)).alias("total_assets"))
    ast = ast.withColumn("stock_share", F.coalesce(safe_div(F.col("stock_value"), F.col("total_assets")), F.lit(0.0)))
    hold = holdings.groupBy("customer_id").agg(F.sum(parse_decimal(F.col("amount"))).alias("wealth_value"))
    recent = F.datediff(d, F.col("flow_date")) <= 30
    fl = (flows.where((F.col("flow_date") > F.date_sub(d, 365)) & (F.col("flow_date") <= d))
          .groupBy("customer_id").agg(
              F.sum(F.coalesce("pnl", F.lit(0.0))).alias("pnl_year"),
              F.sum(F.when(recent, F.coalesce("deposit", F.lit(0.0))).otherwise(0.0)).alias("deposits_month")))
    act = activity.select("party_id", F.coalesce("monthly_stock_trades", F.lit(0)).alias("monthly_stock_trades"))
    csh = cash.select("customer_id", (F.coalesce(parse_number(F.col("balance")), F.lit(0.0))
                                      + F.coalesce(parse_number(F.col("sweep_balance")), F.lit(0.0))).alias("cash"))
    demo = demographics.select(
        "customer_id", "age", "manager_id", "branch_id", "region_id",
        (F.col("risk_grade").isNotNull() & F.col("horizon").isNotNull() & F.col("product_scope").isNotNull()
         | (F.col("professional") == "Y")).alias("assessed"))
    pk = peak.select("customer_id", F.coalesce("peak_assets", F.lit(0.0)).alias("peak_assets"))
    av = average.select("customer_id", F.coalesce("average_assets", F.lit(0.0)).alias("average_assets"))
    prof = single(acc).join(hold, "customer_id", "left").join(fl, "customer_id", "left").join(
        single(act, "party_id"), "party_id", "left")
    for rows in (ast, csh, demo, pk, av):
        prof = prof.join(single(rows), "customer_id", "left")
    return prof.withColumn("wealth_share", F.when(F.col("total_assets").isNull() | (F.col("total_assets") == 0), 0.0)
                           .otherwise(F.col("wealth_value") / F.col("total_assets")))


def customer_tags(profile: DataFrame, mass_limit: float = 300000, rich_limit: float = 1000000,
                  cash_limit: float = 1000, share_limit: float = 0.8, new_days: int = 365) -> DataFrame:
    """Adds the six nullable tag columns of :data:`TAG_COLUMNS` to a profile."""
    c = F.col
    age = F.when(c("age") < 40, "young").when((c("age") >= 40) & (c("age") <= 60), "middle").otherwise("senior")
    rich = ~F.coalesce(c("average_assets") < mass_limit, F.lit(False))
    life = F.lit(None).cast("string")
    for (stage, affluent), label in LIFE_STAGE.items():
        life = F.when((age == stage) & (rich if affluent else ~rich), label).otherwise(life)
    life = F.when((c("peak_assets") > 0) & c("assessed"), life)
    stock_led = (c("stock_value") > 0) & (c("stock_value") > c("wealth_value"))
    wealth_led = (c("wealth_value") > 0) & (c("wealth_value") > c("stock_value"))
    return profile.withColumns({
        "life_stage": life,
        "high_net_worth": F.when((c("total_assets") > rich_limit) & (stock_led | (c("monthly_stock_trades") >= 4)),
                                 HIGH_NET_WORTH),
        "depositor": F.when(c("deposits_month") > 0, F.when(wealth_led, DEPOSITOR[0]).when(stock_led, DEPOSITOR[1])),
        "cash_holder": F.when(c("cash") > cash_limit, F.when(wealth_led, CASH_HOLDER[0]).when(stock_led, CASH_HOLDER[1])),
        "profit_loss": F.when(c("pnl_year") > 0, F.when(c("wealth_share") > share_limit, PROFIT[0])
                              .when(c("stock_share") > share_limit, PROFIT[1]))
                        .when(c("pnl_year") < 0, F.when(c("wealth_share") > share_limit, LOSS[0])
                              .when(c("stock_share") > share_limit, LOSS[1])),
        "new_customer": F.when(c("tenure_days") < new_days, NEW),
    })


def tag_list(tags: DataFrame, key: str = "customer_id", columns=TAG_COLUMNS, keep: int = 3) -> DataFrame:
    """The first ``keep`` non-NULL tags in column order, comma-joined; none gives ''."""
    joined = F.array_join(F.slice(F.array_compact(F.array(*[F.col(t) for t in columns])), 1, keep), ",")
    return tags.select(key, joined.alias("tags"))


def customer_segments(profile: DataFrame, company_id: str = "C001") -> DataFrame:
    """Customer, serving manager, branch, region, the company id and up to three tags."""
    tagged = customer_tags(profile)
    listed = tag_list(tagged, "customer_id")
    return tagged.select("customer_id", "manager_id", "branch_id", "region_id").join(
        listed, "customer_id").select("customer_id", "manager_id", "branch_id", "region_id",
                                      F.lit(company_id).alias("company_id"), "tags")
