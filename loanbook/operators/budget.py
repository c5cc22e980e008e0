"""Monthly funding and the budget derived from it.

The budget of a month is the funding of the same month a year earlier plus a
growth rate.  Funding is aggregated to months first (a few hundred rows), and
only that small table is joined to itself, so the loan-grain data is never
joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import exact_sum, round_half_away

C = F.col

GROWTH = 0.10


def monthly_funded(loans: DataFrame, date_col: str = "issue_date") -> DataFrame:
    """(month_start, funded): funding per calendar month with at least one loan."""
    return loans.groupBy(F.trunc(C(date_col), "month").alias("month_start")).agg(
        exact_sum("funded_amnt").alias("funded")
    )


def budget_monthly(loans: DataFrame, growth: float = GROWTH, date_col: str = "issue_date") -> DataFrame:
    """(month_start, budget_funded) for months whose month a year earlier also has loans.

    budget = that earlier month's funding x (1 + growth), rounded to a whole
    number, halves away from zero.  Gaps are not filled.
    """
    monthly = monthly_funded(loans, date_col)
    prev = monthly.select(F.add_months(C("month_start"), 12).alias("month_start"), C("funded").alias("prev_funded"))
    joined = monthly.select("month_start").join(prev, "month_start", "inner")
    return joined.select(
        "month_start",
        round_half_away(C("prev_funded") * F.lit(1.0 + growth), 0).alias("budget_funded"),
    )
