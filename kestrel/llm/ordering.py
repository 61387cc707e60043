"""Positions and running sums over huge groups, without one task per group.

Rows are dealt into buckets that follow the wanted order. Bucket totals, a small table, give every bucket
its offset; only the order inside a bucket needs its rows together. A group that holds a third of all
rows is spread over as many tasks as any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def even_buckets(fraction: Column) -> Column:
    """Buckets for numbers spread evenly from 0 to 1."""
    return F.least(F.floor(fraction * BUCKETS), F.lit(BUCKETS - 1)).cast("int")


def scale_buckets(number: Column) -> Column:
    """Buckets for exponential numbers of any scale: 512 for each doubling, so none holds a thousandth of them."""
    return F.coalesce(F.floor(512 * F.log2(F.when(number > 0, number))).cast("int"), F.lit(-(1 << 30)))


def running_total(df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[Column], value: Column,
                  name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before each row in its group.

    ``bucket`` must not fall along ``order``. ``df`` is read twice, so it should be stored.
    """
    keys = [*group, "_bucket"]
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    totals = rows.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(*[F.col(c) for c in group]).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_within", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
    return (ranked.alias("r").join(totals.alias("t"), [F.col(f"r.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys])
            .select(*[F.col(f"r.{c}") for c in df.columns], (F.col("_base") + F.col("_within")).cast("long").alias(name)))


def uniform(*parts: Column | str) -> Column:
    """A repeatable number in [0, 1) drawn from the parts by hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))
