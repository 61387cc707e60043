"""Strategy log audit: carry context down each log, check every order line, count per file and rule.

A log is a text of lines in order. Lines such as ``MaxPrice:11.0``,
``MinPrice:9.0``, ``total orderqty:50000`` or ``total remain:0`` set context
for the lines after them; a single-quoted dict on a line is an order request
(it has ``reqType``) or an exchange report (``clOrderID`` without
``reqType``); a dict whose keys are prices is the current price ladder.

Context is carried per file with ``last(..., ignorenulls=True)`` over the
file's lines in order, so no context leaks from one file into the next, and
the ladder stays in force until the next ladder. Each rule becomes a
``checked`` and a ``failed`` flag per line; the report counts both per file
and rule, so a rule with violations fails however many lines pass.

Rules: 10 order size above 10% of the parent quantity; 11 after 14:55:00
with size above 4,000; 12 status 2 with a fill; 13 status 7 without
``0 < filled < size``; 14 status 8 with ``filled != size``; 15 status 7 then 5
with a cancelled size other than the earlier unfilled size; 16 price outside
the day's limits or not positive; 17 (a warning) the file's last remainder is
not 0; 18 price outside the first to third ladder level.

Partitioning: lines are keyed by file; a file is one row of the input, so the
per-file windows are bounded by the size of one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

RULES = (10, 11, 12, 13, 14, 15, 16, 17, 18)
PAYLOAD = StructType([StructField(n, StringType()) for n in (
    "price", "orderQty", "clOrderID", "tradetime", "reqType", "orderStatus", "cumQty", "canceledQty")])
# Times are HHMMSSmmm; orders after 14:55:00.000 are late.
LATE_TIME = 145_500_000
LATE_SIZE = 4000
PARENT_SHARE = 0.1


def log_lines(docs: DataFrame, file_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(file, line_no, line)`` for every line of every text, ``line_no`` from 1."""
    return docs.select(F.col(file_col).alias("file"),
                       F.posexplode(F.split(F.col(text_col), "\r?\n")).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).alias("line_no"), "line")


def labelled_number(line: Column, label: str) -> Column:
    """The number after the last colon of the text from ``label`` on; NULL if absent."""
    rest = F.regexp_extract(line, f"({label}.*)", 1)
    return F.when(rest != "", F.trim(F.substring_index(rest, ":", -1)).try_cast("double"))


def log_fields(lines: DataFrame) -> DataFrame:
    """Per line: context values it sets, its payload fields and its price ladder bounds."""
    line = F.col("line")
    remain = F.regexp_extract(line, r"total.remain\D*(\d+)", 1)
    ladder_text = F.regexp_extract(line, r"(\{'\d.*\d\})", 1)
    ladder = F.array_sort(F.transform(
        F.map_keys(F.from_json(F.when(ladder_text != "", ladder_text), MapType(StringType(), StringType()))),
        lambda k: k.try_cast("double")))
    payload_text = F.regexp_extract(line, r"(\{.*\})", 1)
    p = F.from_json(F.when(payload_text != "", payload_text), PAYLOAD)
    def num(name: str) -> Column:
        return p[name].try_cast("double")
    return lines.select(
        "file", "line_no",
        labelled_number(line, "MaxPrice").alias("max_price_set"),
        labelled_number(line, "MinPrice").alias("min_price_set"),
        labelled_number(line, "total.orderqty").alias("parent_qty_set"),
        F.when(remain != "", remain.cast("long")).alias("remain_set"),
        F.when(F.size(ladder) >= 3, ladder[0]).alias("ladder_low_set"),
        F.when(F.size(ladder) >= 3, ladder[2]).alias("ladder_high_set"),
        p["clOrderID"].alias("order_id"), p["reqType"].isNotNull().alias("is_request"),
        num("price").alias("price"), num("orderQty").alias("qty"), num("tradetime").alias("trade_time"),
        num("orderStatus").alias("status"), num("cumQty").alias("cum_qty"),
        num("canceledQty").alias("cancelled_qty"))


def with_context(fields: DataFrame) -> DataFrame:
    """Carry limits, parent quantity, ladder and the latest price down each file."""
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = {c[:-4]: F.last(c, ignorenulls=True).over(w)
               for c in ("max_price_set", "min_price_set", "parent_qty_set", "ladder_low_set", "ladder_high_set")}
    carried["last_price"] = F.last("price", ignorenulls=True).over(w)
    return fields.withColumns(carried)


def rule_flags(lines: DataFrame) -> DataFrame:
    """``(file, line_no, rule, checked, failed)`` for every line and line-level rule."""
    report = F.col("order_id").isNotNull() & ~F.col("is_request")
    status, cum, qty = F.col("status"), F.col("cum_qty"), F.col("qty")
    prev = Window.partitionBy("file", "order_id").orderBy("line_no")
    lines = lines.withColumn("_prev", F.when(report, F.lag(F.struct(status.alias("status"), qty.alias("qty"),
                                                                    cum.alias("cum")), 1).over(prev)))
    price = F.col("last_price")
    checks = {
        10: (F.col("order_id").isNotNull() & qty.isNotNull() & F.col("parent_qty").isNotNull(),
             qty > PARENT_SHARE * F.col("parent_qty")),
        11: (F.col("trade_time").isNotNull() & qty.isNotNull(),
             (F.col("trade_time") > LATE_TIME) & (qty > LATE_SIZE)),
        12: (report & status.isNotNull(), (status == 2) & (cum != 0)),
        13: (report & status.isNotNull(), (status == 7) & ~((cum > 0) & (cum < qty))),
        14: (report & status.isNotNull(), (status == 8) & (cum != qty)),
        15: (report & (status == 5) & (F.col("_prev.status") == 7),
             F.col("cancelled_qty") != F.col("_prev.qty") - F.col("_prev.cum")),
        16: (report & price.isNotNull() & F.col("max_price").isNotNull() & F.col("min_price").isNotNull(),
             (price > F.col("max_price")) | (price < F.col("min_price")) | (price <= 0)),
        18: (F.col("price").isNotNull() & F.col("ladder_low").isNotNull(),
             (F.col("price") < F.col("ladder_low")) | (F.col("price") > F.col("ladder_high"))),
    }
    flags = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(c, F.lit(False)).alias("checked"),
                               F.coalesce(c & f, F.lit(False)).alias("failed")) for r, (c, f) in checks.items()])
    return lines.select("file", "line_no", F.explode(flags).alias("f")).select(
        "file", "line_no", "f.rule", "f.checked", "f.failed")


def audit_report(fields: DataFrame) -> DataFrame:
    """``(file, rule, checked, failed, verdict)`` for every file and rule.

    The verdict is ``fail`` on any violation (``warn`` for rule 17), ``pass``
    when some line was checked and none failed, and ``unchecked`` otherwise.
    """
    ctx = with_context(fields)
    per_rule = rule_flags(ctx).groupBy("file", "rule").agg(
        F.count_if("checked").alias("checked"), F.count_if("failed").alias("failed"))
    last_remain = fields.groupBy("file").agg(
        F.max_by("remain_set", F.when(F.col("remain_set").isNotNull(), F.col("line_no"))).alias("remain"))
    remainder = last_remain.select(
        "file", F.lit(17).alias("rule"), F.col("remain").isNotNull().cast("long").alias("checked"),
        F.coalesce((F.col("remain") != 0).cast("long"), F.lit(0).cast("long")).alias("failed"))
    counts = per_rule.unionByName(remainder)
    verdict = (F.when(F.col("failed") > 0, F.when(F.col("rule") == 17, "warn").otherwise("fail"))
               .when(F.col("checked") > 0, "pass").otherwise("unchecked"))
    return counts.select("file", F.col("rule").cast("int").alias("rule"), "checked", "failed", verdict.alias("verdict"))
