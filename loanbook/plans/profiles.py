"""Which kinds of borrowers default, get declined, or pay too little: groups of like loans compared.

Loans are summed up to the finest groups first; subtotals are made from these sums, and
every ratio is worked out from the sums of its own level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import UNKNOWN, dti_band, fico_band
from loanbook.functions.measures import measure_columns, over_loans, over_sums, sums_of
from loanbook.functions.numeric import exact_sum, ratio
from loanbook.plans.lending import rejection_dti

C = F.col

PROFILE = ("grade", "income_band", "fico_band", "dti_band")
OUTCOMES = ("loans", "closed_loans", "defaulted_loans", "default_rate", "roi")


def default_rate_by_profile(clean: DataFrame, attributes: Sequence[str] = PROFILE) -> DataFrame:
    """Outcomes for every combination of attributes, with subtotals of every level, in which the others are null."""
    finest = clean.groupBy(*attributes).agg(*(over_loans(n).alias(n) for n in sums_of(*OUTCOMES)))
    return finest.cube(*attributes).agg(*measure_columns(*OUTCOMES, of=over_sums))


def approval_by_profile(clean: DataFrame, rejections: DataFrame) -> DataFrame:
    """Approved and declined applications of like borrowers, and how the approved ones repay."""
    length = F.coalesce("emp_length", F.lit(UNKNOWN)).alias("emp_length")
    keys = ["fico_band", "dti_band", "emp_length"]
    accepted = clean.withColumn("emp_length", length).groupBy(*keys).agg(*measure_columns("loans", "default_rate", "roi"))
    bands = [fico_band(C("risk_score")).alias("fico_band"), dti_band(rejection_dti(C("dti_ratio"))).alias("dti_band")]
    declined = rejections.select(*bands, length).groupBy(*keys).agg(F.count(F.lit(1)).alias("declined"))
    both = accepted.join(declined, keys, "full").select(
        *keys, F.coalesce("loans", F.lit(0)).alias("accepted"), F.coalesce("declined", F.lit(0)).alias("declined"), "default_rate", "roi"
    )
    rate = ratio(C("accepted"), C("accepted") + C("declined"))
    return both.select(*keys, "accepted", "declined", rate.alias("approval_rate"), "default_rate", "roi")


def break_even_rates(clean: DataFrame) -> DataFrame:
    """The interest rate at which each sub-grade and term would have earned nothing, against the rate it had.

    Interest is taken to grow in proportion to the rate while nothing else changes.
    """
    closed = clean.where((C("is_closed") == 1) & C("int_rate").isNotNull() & C("net_profit").isNotNull())
    sums = closed.groupBy("grade", F.coalesce("sub_grade", F.lit(UNKNOWN)).alias("sub_grade"), "term_months").agg(
        *measure_columns("closed_loans", "default_rate"),
        ratio(exact_sum(C("int_rate") * C("funded_amnt")), exact_sum("funded_amnt")).alias("int_rate"),
        ratio(exact_sum("net_profit"), exact_sum("funded_amnt")).alias("roi"),
        exact_sum("total_rec_int").alias("_interest"),
        exact_sum("net_profit").alias("_profit"),
    )
    even = C("int_rate") * ratio(C("_interest") - C("_profit"), C("_interest"))
    return sums.withColumn("break_even_rate", even).select(
        "grade", "sub_grade", "term_months", "closed_loans", "int_rate", "default_rate", "roi", "break_even_rate",
        (C("int_rate") - C("break_even_rate")).alias("margin"),
    )
