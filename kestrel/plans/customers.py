"""Customer jobs over the fund trade and fund tables of a folder.

``as_of`` defaults to the latest load date in the trade table, so the year of
purchases moves with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import branch_sales as bs
from kestrel.operators import client_profile as cp
from kestrel.operators import customers as cu
from kestrel.operators import segments as sg
from kestrel.session import scratch_path
from kestrel.sources import sinks
from kestrel.sources.tables import Tables

PURCHASE_COLUMNS = ["serial_no", "customer_id", "fund_code", "trade_date", "amount"]


def latest_load_date(trades: DataFrame):
    """The latest ``snapshot_date`` of the trade table (one small aggregate)."""
    return trades.agg(F.max("snapshot_date")).first()[0]


def _purchases(t: Tables, as_of=None) -> DataFrame:
    trades = t.fund_trades.select("serial_no", "customer_id", "fund_code", "trade_date", "business", "market_id",
                                  "amount", "shares", "snapshot_date")
    if as_of is None:
        as_of = latest_load_date(trades)
    return cu.purchase_filter(trades, as_of)


def purchase_filter(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """A year of fund purchase records kept by business type, market and positive amount."""
    return _purchases(Tables(spark, root), as_of).select(*PURCHASE_COLUMNS)


def company_affinity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchases and amount per customer and fund company."""
    t = Tables(spark, root)
    return cu.company_affinity(cu.purchase_summary(_purchases(t, as_of), t.funds))


def manager_affinity(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Purchases per customer and serving fund manager."""
    t = Tables(spark, root)
    return cu.manager_affinity(cu.purchase_summary(_purchases(t, as_of), t.funds))


def fund_purchase_affinity(spark: SparkSession, root: str, as_of=None, output: str | None = None) -> DataFrame:
    """Customer job: write the purchase summary and the category, company and manager
    affinity tables (each replacing its previous version); return the category table.

    The summary is written once and the three roll-ups read it back, so the
    trade table is scanned and shuffled once.
    """
    t = Tables(spark, root)
    out = (output or scratch_path(spark, "fund_purchase_affinity")).rstrip("/")
    sinks.replace_table(cu.purchase_summary(_purchases(t, as_of), t.funds), f"{out}/purchase_summary")
    summary = spark.read.parquet(f"{out}/purchase_summary")
    sinks.replace_table(cu.category_affinity(summary), f"{out}/category_affinity")
    sinks.replace_table(cu.company_affinity(summary), f"{out}/company_affinity")
    sinks.replace_table(cu.manager_affinity(summary), f"{out}/manager_affinity")
    return spark.read.parquet(f"{out}/category_affinity")


def fund_recommendation(spark: SparkSession, root: str, as_of=None, n: int = 10, output: str | None = None) -> DataFrame:
    """Customer job: write ``n`` funds that each buyer may like next, replacing the previous table."""
    t = Tables(spark, root)
    out = output or scratch_path(spark, "fund_recommendation")
    # The summary feeds the affinities, the totals and the funds already bought: it is written once.
    bought = scratch_path(spark, "purchase_summary")
    cu.purchase_summary(_purchases(t, as_of), t.funds).write.parquet(bought)
    sinks.replace_table(cu.recommend_funds(spark.read.parquet(bought), t.funds, n), out)
    return spark.read.parquet(out)


def client_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One profile per client for a business date, by default that of the latest snapshot."""
    snapshots = Tables(spark, root).client_snapshots
    return cp.client_profile(snapshots, as_of or latest_load_date(snapshots))


def segment_migration(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    """Clients that moved between segment tags, by default from the first account snapshot to the latest date."""
    snapshots = Tables(spark, root).client_snapshots
    first = from_date or snapshots.where("source = 'accounts'").agg(F.min("snapshot_date")).first()[0]
    return sg.migration(cp.client_profile(snapshots, first),
                        cp.client_profile(snapshots, to_date or latest_load_date(snapshots)))


def branch_sales(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """A year's fund sales by region, branch and manager, credited to whoever served the client on that day."""
    t = Tables(spark, root)
    return bs.branch_sales(_purchases(t, as_of), t.client_snapshots)


# DuckDB statement of the year of fund purchases ending at the latest load date.
FUND_PURCHASES_SQL = """
WITH t AS (SELECT DISTINCT ON (serial_no) * FROM fund_trades),
d AS (SELECT max(snapshot_date) AS as_of FROM fund_trades),
p AS (
  SELECT t.*, trim(business) AS b, TRY_CAST(trim(market_id) AS DOUBLE) AS m,
         coalesce(TRY_CAST(trim(amount) AS DECIMAL(38,4)), 0) AS amt
  FROM t, d
  WHERE snapshot_date > as_of - INTERVAL 365 DAY AND snapshot_date <= as_of)
SELECT serial_no, customer_id, fund_code, trade_date, CAST(amt AS DECIMAL(38,4)) AS amount
FROM p
WHERE amt > 0 AND (
     (b = '认购确认' AND m IN (9, 109))
  OR (b = '认购结果' AND (m IN (109, 110) OR m > 1000))
  OR (b = '申购确认' AND (m = 9 OR m > 1000))
  OR (b = '基金买入' AND m > 1000)
  OR b = '报价回购')
"""

# DuckDB statement of purchases and amount per customer and fund company.
COMPANY_AFFINITY_SQL = f"""
WITH p AS ({FUND_PURCHASES_SQL})
SELECT customer_id, company_id, count(*) AS purchases, CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM p JOIN funds USING (fund_code) GROUP BY ALL
"""

# DuckDB statement of purchases per customer and serving manager.
MANAGER_AFFINITY_SQL = f"""
WITH p AS ({FUND_PURCHASES_SQL}),
m AS (SELECT DISTINCT fund_code, unnest(manager_ids) AS manager_id FROM funds)
SELECT customer_id, manager_id, count(*) AS purchases
FROM p JOIN m USING (fund_code) WHERE manager_id IS NOT NULL GROUP BY ALL
"""

# DuckDB statement of purchases per customer and trimmed fund category.
CATEGORY_AFFINITY_SQL = f"""
WITH p AS ({FUND_PURCHASES_SQL})
SELECT customer_id, trim(category) AS category, count(*) AS purchases
FROM p JOIN funds USING (fund_code) GROUP BY ALL
"""

# DuckDB statement of a year's sales by region, branch and manager.
BRANCH_SALES_SQL = f"""
WITH p AS ({FUND_PURCHASES_SQL}),
b AS (SELECT * FROM client_snapshots WHERE source = 'base' QUALIFY row_number() OVER (PARTITION BY client_id, snapshot_date
  ORDER BY age DESC NULLS LAST, risk_grade DESC NULLS LAST, horizon DESC NULLS LAST, variety DESC NULLS LAST,
  professional DESC NULLS LAST, manager_no DESC NULLS LAST, branch DESC NULLS LAST, region DESC NULLS LAST) = 1),
s AS (SELECT p.customer_id, p.amount, b.region, b.branch, b.manager_no
      FROM p ASOF LEFT JOIN b ON p.customer_id = b.client_id AND p.trade_date >= b.snapshot_date),
l AS (SELECT 'all' AS level, NULL AS region, NULL AS branch, NULL AS manager_no, customer_id, amount FROM s
      UNION ALL SELECT 'region', region, NULL, NULL, customer_id, amount FROM s
      UNION ALL SELECT 'branch', region, branch, NULL, customer_id, amount FROM s
      UNION ALL SELECT 'manager', region, branch, manager_no, customer_id, amount FROM s)
SELECT level, region, branch, manager_no, count(DISTINCT customer_id), count(*), sum(amount)::DECIMAL(38,4) FROM l
GROUP BY level, region, branch, manager_no
"""

# DuckDB statement of the ten best funds not yet bought, every customer scored against every fund.
FUND_RECOMMENDATION_SQL = f"""
WITH p AS ({FUND_PURCHASES_SQL}),
f AS (SELECT DISTINCT ON (fund_code) fund_code, trim(category) AS category, company_id, manager_ids FROM funds),
b AS (SELECT customer_id, f.* FROM p JOIN f USING (fund_code)),
total AS (SELECT customer_id, count(*) AS n FROM b GROUP BY ALL),
m AS (SELECT customer_id, manager_id, count(*) AS n
      FROM (SELECT customer_id, unnest(list_distinct(manager_ids)) AS manager_id FROM b) GROUP BY ALL),
a AS (SELECT customer_id, category, count(*) AS n FROM b GROUP BY ALL),
c AS (SELECT customer_id, company_id, count(*) AS n FROM b GROUP BY ALL),
s AS (
  SELECT total.customer_id, f.fund_code, total.n AS total, coalesce(a.n, 0) + coalesce(c.n, 0) + coalesce((
    SELECT max(m.n) FROM m WHERE m.customer_id = total.customer_id AND list_contains(f.manager_ids, m.manager_id)), 0) AS points
  FROM total CROSS JOIN f
  LEFT JOIN a ON a.customer_id = total.customer_id AND a.category = f.category
  LEFT JOIN c ON c.customer_id = total.customer_id AND c.company_id = f.company_id
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.customer_id = total.customer_id AND b.fund_code = f.fund_code))
SELECT customer_id, fund_code, row_number() OVER (PARTITION BY customer_id ORDER BY points DESC, fund_code) AS rank, points,
       points / (3 * total) AS score
FROM s WHERE points > 0 QUALIFY rank <= 10
"""

# DuckDB statement of the client profiles at the date {as_of}, one subquery for each source.
_PROFILES_AT = """
WITH d AS (SELECT {as_of} AS as_of),
k AS (SELECT client_snapshots.* FROM client_snapshots, d WHERE snapshot_date <= as_of AND CASE WHEN source = 'activity' THEN party_id ELSE client_id END IS NOT NULL),
s AS (SELECT DISTINCT k.* FROM k JOIN (SELECT source, max(snapshot_date) AS latest FROM k GROUP BY source) USING (source), d
      WHERE CASE WHEN source = 'days' THEN snapshot_date > as_of - INTERVAL 365 DAY ELSE snapshot_date = latest END),
accounts AS (SELECT client_id, party_id, open_date FROM s WHERE source = 'accounts'
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY party_id DESC NULLS LAST, open_date DESC NULLS LAST) = 1),
assets AS (SELECT client_id, coalesce(stock_value, 0) AS stock_value, coalesce(total_assets, 0) AS total_assets FROM s WHERE source = 'assets'
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY s.stock_value DESC NULLS LAST, s.total_assets DESC NULLS LAST) = 1),
holdings AS (SELECT client_id, sum(coalesce(TRY_CAST(trim(amount) AS DECIMAL(38,4)), 0))::DOUBLE AS wealth_value FROM s
  WHERE source = 'holdings' GROUP BY ALL),
days AS (SELECT client_id, sum(coalesce(profit, 0)) AS year_profit,
         sum(CASE WHEN snapshot_date >= as_of - INTERVAL 30 DAY THEN coalesce(deposits, 0) ELSE 0 END) AS month_deposits
  FROM s, d WHERE source = 'days' GROUP BY ALL),
activity AS (SELECT party_id, coalesce(max(month_trades), 0) AS month_trades FROM s WHERE source = 'activity' GROUP BY ALL),
cash AS (SELECT client_id, (coalesce(TRY_CAST(trim(fund_cash) AS DECIMAL(38,4)), 0)::DOUBLE
                            + coalesce(TRY_CAST(trim(broker_cash) AS DECIMAL(38,4)), 0)::DOUBLE) AS cash FROM s WHERE source = 'cash'
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY fund_cash DESC NULLS LAST, broker_cash DESC NULLS LAST) = 1),
base AS (SELECT client_id, age, CASE WHEN (risk_grade IS NOT NULL AND horizon IS NOT NULL AND variety IS NOT NULL)
                                     OR coalesce(professional, '') = 'Y' THEN 1 ELSE 0 END AS assessed, manager_no, branch, region
  FROM s WHERE source = 'base' QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY age DESC NULLS LAST,
    risk_grade DESC NULLS LAST, horizon DESC NULLS LAST, variety DESC NULLS LAST, professional DESC NULLS LAST,
    manager_no DESC NULLS LAST, branch DESC NULLS LAST, region DESC NULLS LAST) = 1),
peaks AS (SELECT client_id, coalesce(max(peak_assets), 0) AS peak_assets FROM s WHERE source = 'peaks' GROUP BY ALL),
averages AS (SELECT client_id, coalesce(max(avg_assets), 0) AS avg_assets FROM s WHERE source = 'averages' GROUP BY ALL)
SELECT client_id, date_diff('day', open_date, as_of) AS tenure_days, stock_value, wealth_value, total_assets,
  CASE WHEN total_assets = 0 THEN 0 ELSE stock_value / total_assets END AS stock_share,
  CASE WHEN coalesce(total_assets, 0) = 0 THEN 0 ELSE wealth_value / total_assets END AS wealth_share,
  year_profit, month_deposits, month_trades, cash, age, assessed, peak_assets, avg_assets, manager_no, branch, region
FROM accounts LEFT JOIN assets USING (client_id) LEFT JOIN holdings USING (client_id) LEFT JOIN days USING (client_id)
LEFT JOIN activity USING (party_id) LEFT JOIN cash USING (client_id) LEFT JOIN base USING (client_id)
LEFT JOIN peaks USING (client_id) LEFT JOIN averages USING (client_id), d
"""

CLIENT_PROFILE_SQL = _PROFILES_AT.format(as_of="(SELECT max(snapshot_date) FROM client_snapshots)")

# DuckDB statement of segment tags for the profiles of the date {as_of}.
_SEGMENTS_AT = """
SELECT client_id, array_to_string(list_filter([
    CASE WHEN peak_assets > 0 AND assessed = 1 THEN
      CASE WHEN age < 40 THEN 'young' WHEN age <= 60 THEN 'middle' ELSE 'senior' END
      || CASE WHEN avg_assets < 300000 THEN '-mass' ELSE '-affluent' END END,
    CASE WHEN total_assets > 1000000 AND (lead = 'stock' OR month_trades >= 4) THEN 'trader' END,
    CASE WHEN month_deposits > 0 THEN 'deposit-' || lead END,
    CASE WHEN cash > 1000 THEN 'cash-' || lead END,
    CASE WHEN year_profit > 0 THEN 'gain-' WHEN year_profit < 0 THEN 'loss-' END
      || CASE WHEN wealth_share > 0.8 THEN 'wealth' WHEN stock_share > 0.8 THEN 'stock' END,
    CASE WHEN tenure_days < 365 THEN 'new' END], lambda tag: tag IS NOT NULL)[1:3], ',') AS tags
FROM (SELECT *, CASE WHEN wealth_value > 0 AND wealth_value > stock_value THEN 'wealth'
                     WHEN stock_value > 0 AND stock_value > wealth_value THEN 'stock' END AS lead
      FROM (""" + _PROFILES_AT + "))"

# DuckDB statement of the clients that moved between segments from the first account snapshot to the latest date.
SEGMENT_MIGRATION_SQL = f"""
SELECT b.tags AS from_tags, a.tags AS to_tags, count(*) AS clients
FROM ({_SEGMENTS_AT.format(as_of="(SELECT min(snapshot_date) FROM client_snapshots WHERE source = 'accounts')")}) b
FULL JOIN ({_SEGMENTS_AT.format(as_of="(SELECT max(snapshot_date) FROM client_snapshots)")}) a USING (client_id)
GROUP BY ALL
"""
