"""Each client's position per stock from streamed order reports, valued at the latest market update of the same feed.

The stream keeps one row for each order and sequence number and one for each stock: the first report received and the
latest price. Both are a minimum or maximum, so late, repeated and reordered lines lead to the same positions. Fills need
an order's earlier reports, which may arrive last, and are therefore taken from the kept rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.execution import counted_reports, fills
from kestrel.operators.orders import route_messages
from kestrel.streaming.latest import fold_files

KEYS = ["topic", "order_id", "seq"]


def kept_lines(feed: DataFrame) -> DataFrame:
    """The rows that positions need of a feed, which may be a stream or a table."""
    routed = route_messages(feed)
    priced = (F.col("kind") == "market") & (F.col("market_last") > 0) & (F.col("market_last") < float("inf"))
    return routed.where(counted_reports() | priced).groupBy(*KEYS).agg(
        F.min(F.struct("event_id", "cum_qty", "last_price")).alias("report"),
        F.max(F.struct("event_id", "market_last")).alias("quote"))


def positions(kept: DataFrame, orders: DataFrame) -> DataFrame:
    """Bought and sold quantities, position, cash and value for every client and stock with a fill.

    Side ``S`` sells, any other side buys. Value and profit are NULL for a stock without a market update.
    """
    reports = kept.where("order_id IS NOT NULL").select("order_id", "seq", F.lit("trade").alias("kind"), "report.*")
    sells = F.coalesce(F.col("side") == "S", F.lit(False))
    amount = lambda sold, value: F.coalesce(F.sum(F.when(sells == F.lit(sold), value)), F.lit(0))
    value = F.col("fill.qty") * F.col("fill.price")
    held = (fills(reports).select("order_id", F.struct("qty", "price").alias("fill"))
            .join(orders.select("order_id", "client_id", "symbol", "side"), "order_id").groupBy("client_id", "symbol")
            .agg(amount(False, F.col("fill.qty")).alias("bought"), amount(True, F.col("fill.qty")).alias("sold"),
                 (amount(True, value) - amount(False, value)).alias("cash")))
    quotes = kept.where("order_id IS NULL").select(F.col("topic").alias("symbol"), F.col("quote.market_last").alias("last_price"))
    position = F.col("bought") - F.col("sold")
    return held.join(quotes, "symbol", "left").select(
        "client_id", "symbol", "bought", "sold", position.alias("position"), "cash", "last_price",
        (position * F.col("last_price")).alias("market_value"), (F.col("cash") + position * F.col("last_price")).alias("profit"))


def update_positions(spark: SparkSession, landing: str, schema, orders: DataFrame, out: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Folds new feed files under ``landing`` into the rows kept under ``out`` and returns all positions."""
    return positions(fold_files(spark, landing, schema, kept_lines, KEYS, out, files_per_trigger), orders)
