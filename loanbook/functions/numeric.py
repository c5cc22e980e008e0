"""Numeric helpers that keep results exact and independent of partitioning.

Money columns arrive as doubles with at most a few decimals.  Summing doubles
gives results that differ in the last bits depending on the order rows meet,
which changes with partitioning.  ``exact_sum`` adds through a wide decimal, so
a total is the same however the rows are split, and is then returned as a
double.  Rounding is half away from zero at the decimal digit asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used to add money amounts exactly: 38 digits, 6 after the point.
SUM_DECIMAL = "decimal(38,6)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_decimal(c: str | Column) -> Column:
    """Exact decimal sum of a double column; null over no non-null values."""
    return F.sum(col(c).cast(SUM_DECIMAL))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column through a decimal, returned as a double."""
    return exact_sum_decimal(c).cast("double")


def exact_avg(c: str | Column) -> Column:
    """Mean of the non-null values, from the exact sum; null over no values."""
    return F.try_divide(exact_sum(c), F.count(col(c)).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; null when a side is null or the divisor is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_away(c: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals, halves away from zero."""
    # As a decimal, 28.75 is a half even where its double lies just below.
    return F.round(c.cast("decimal(38,10)"), digits).cast("double")


def pct(num: Column, den: Column, digits: int) -> Column:
    """100 x num / den rounded to ``digits`` decimals; null on a zero or null divisor."""
    return round_half_away(F.lit(100.0) * ratio(num, den), digits)
