"""Leaving out rows that a join would drop anyway, without moving them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of so many numbers is small enough to send to every task, however many values it stands for.
BUCKETS = 1 << 20


def screened(rows: DataFrame, value: Column, wanted: DataFrame) -> DataFrame:
    """The rows whose ``value`` may be one of the first column of ``wanted``: all that are, and some that are not."""
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(BUCKETS))
    screen = wanted.select(bucket(F.col(wanted.columns[0])).alias("_bucket")).distinct()
    return rows.withColumn("_bucket", bucket(value)).join(F.broadcast(screen), "_bucket", "left_semi").drop("_bucket")


def screen(wanted: DataFrame) -> Callable[[Column], Column]:
    """A test whether a value may be one of the first column of ``wanted``, for use within a row, such as on array elements."""
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(BUCKETS)).cast("int")
    marks = bytearray(BUCKETS)
    for (found,) in wanted.select(bucket(F.col(wanted.columns[0]))).distinct().toLocalIterator():
        marks[found] = 1
    return lambda value: F.substring(F.lit(bytes(marks)), bucket(value) + 1, F.lit(1)) == F.lit(b"\x01")
