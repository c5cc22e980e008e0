"""Approval rates and the profile of declined applications.

Funded loans and declined applications are aggregated separately to the
reporting grain (month or state) and only the aggregates are joined, so a
state holding a large share of both inputs never meets a join: partial
aggregation collapses it inside every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import UNKNOWN
from loanbook.functions.numeric import exact_avg, ratio
from loanbook.sources.loan_files import DECIMAL_PATTERN

C = F.col

POLICY_NEW = 2


def _approval(accepted: DataFrame, declined: DataFrame, key: str) -> DataFrame:
    joined = accepted.join(declined, key, "full")
    acc = F.coalesce(C("accepted"), F.lit(0)).cast("long")
    dec = F.coalesce(C("declined"), F.lit(0)).cast("long")
    out = joined.select(key, acc.alias("accepted"), dec.alias("declined"))
    out = out.withColumn("approval_rate", ratio(C("accepted"), C("accepted") + C("declined")))
    return out.where(C("accepted") + C("declined") > 0).orderBy(key)


def approval_rate_by_month(clean: DataFrame, rejections: DataFrame) -> DataFrame:
    accepted = clean.groupBy(F.trunc("issue_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("accepted"))
    declined = rejections.groupBy(F.trunc("application_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("declined")
    )
    return _approval(accepted, declined, "month_start")


def approval_rate_by_state(clean: DataFrame, rejections: DataFrame) -> DataFrame:
    accepted = clean.groupBy(F.coalesce(C("addr_state"), F.lit(UNKNOWN)).alias("state")).agg(
        F.count(F.lit(1)).alias("accepted")
    )
    declined = rejections.groupBy(F.coalesce(C("addr_state"), F.lit(UNKNOWN)).alias("state")).agg(
        F.count(F.lit(1)).alias("declined")
    )
    return _approval(accepted, declined, "state")


def rejection_dti(dti_ratio: F.Column) -> F.Column:
    """'23.5%' -> 23.5: surrounding spaces and one trailing percent sign removed; other text gives null."""
    text = F.regexp_replace(F.trim(dti_ratio), "%$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def rejection_summary_by_month(rejections: DataFrame) -> DataFrame:
    rows = rejections.withColumn("_dti", rejection_dti(C("dti_ratio")))
    n = F.count(F.lit(1))
    return (
        rows.groupBy(F.trunc("application_date", "month").alias("month_start"))
        .agg(
            n.alias("applications"),
            exact_avg("amount_requested").alias("avg_amount"),
            ratio(F.count_if(C("risk_score").isNull()), n).alias("null_score_share"),
            exact_avg("_dti").alias("avg_dti"),
            ratio(F.count_if(C("policy_code") == POLICY_NEW), n).alias("policy_2_share"),
        )
        .orderBy("month_start")
    )
