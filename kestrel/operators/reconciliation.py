"""What strategy logs say was filled and cancelled for each order, against the exchange feed's final states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.orders import PAYLOAD, as_long, is_object


def logged_reports(logs: DataFrame) -> DataFrame:
    """``order_id``, ``log_filled`` and ``log_cancelled`` of each order's last report in the logs.

    A report is a line whose braces hold one dictionary with an order id and a sequence number that is not a request.
    The report with the highest sequence number counts, so neither the order of the logs nor repeated lines matter.
    Unreadable dictionaries and reports without an order id are left out.
    """
    lines = logs.select(F.explode(F.split("log_text", "\n")).alias("line")).where(F.col("line").contains("exeReportSeq"))
    # Taken as a generated row, a dictionary is cut out of its line once for all checks.
    found = lines.select(F.explode(F.array(F.regexp_extract("line", r"(?s)\{.*\}", 0))).alias("payload"))
    keys = F.json_object_keys("payload")
    reports = found.where(is_object(F.col("payload")) & F.array_contains(keys, "clOrderID")
                          & F.array_contains(keys, "exeReportSeq") & ~F.array_contains(keys, "reqType"))
    body = reports.select(F.from_json("payload", PAYLOAD).alias("r")).where("r.clOrderID IS NOT NULL")
    last = F.max(F.struct(*[as_long(F.col(f"r.{name}")).alias(name) for name in ("exeReportSeq", "cumQty", "canceledQty")]))
    return body.groupBy(F.col("r.clOrderID").alias("order_id")).agg(last.alias("last")).select(
        "order_id", F.col("last.cumQty").alias("log_filled"), F.col("last.canceledQty").alias("log_cancelled"))


def reconcile(logged: DataFrame, states: DataFrame) -> DataFrame:
    """One row for each order known to either side, with both sides' quantities and a verdict.

    ``unreported``: no side has a report; ``not_logged`` and ``not_in_feed``: only the other side has one; ``match`` or
    ``differs``: both have, and their quantities agree or not. An order without a report in the feed has NULL there.
    """
    fed = states.select("order_id", (F.col("last_seq") != 0).alias("in_feed"),
                        F.when(F.col("last_seq") != 0, F.col("filled_qty")).alias("feed_filled"),
                        F.when(F.col("last_seq") != 0, F.col("cancelled_qty")).alias("feed_cancelled"))
    both = logged.withColumn("in_log", F.lit(True)).join(fed, "order_id", "full")
    in_log, in_feed = F.coalesce("in_log", F.lit(False)), F.coalesce("in_feed", F.lit(False))
    same = F.col("log_filled").eqNullSafe(F.col("feed_filled")) & F.col("log_cancelled").eqNullSafe(F.col("feed_cancelled"))
    verdict = (F.when(~in_log & ~in_feed, "unreported").when(~in_log, "not_logged").when(~in_feed, "not_in_feed")
               .when(same, "match").otherwise("differs"))
    return both.select("order_id", "log_filled", "feed_filled", "log_cancelled", "feed_cancelled", verdict.alias("verdict"))
