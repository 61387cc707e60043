"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Division and logarithms return NULL where the value is undefined
(zero divisor, non-positive argument, NaN or infinity), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return finite(F.try_divide(num.cast("double"), den.cast("double")))


def positive_ln(c: Column) -> Column:
    """Natural log of a positive value; NULL for NULL, zero or negative input."""
    return F.when(c > 0, F.ln(c))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clip to ``[lo, hi]``; NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def trim_space(c: Column) -> Column:
    """Text without leading and trailing white space of any kind, such as tabs and full-width spaces."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def parse_decimal(c: Column, precision: int = 38, scale: int = 4) -> Column:
    """Trimmed text as a decimal; NULL, empty or unparseable text is 0."""
    return F.coalesce(trim_space(c).try_cast(f"decimal({precision},{scale})"),
                      F.lit(0).cast(f"decimal({precision},{scale})"))


def parse_number(c: Column) -> Column:
    """Trimmed text as a double; NULL when it does not parse."""
    return trim_space(c.cast("string")).try_cast("double")


def years_back(d: Column, years: int) -> Column:
    """The same calendar day ``years`` years earlier; 29 February maps to 28 February."""
    return F.add_months(d, -12 * years)
