"""Early warnings of worsening credit: default curves, what drives them, missed bills, vintages over time.

Loans and bills are summed up to a few thousand groups first; running totals are
taken over these groups only, so no window ever holds the loans of a whole year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import UNKNOWN
from loanbook.functions.numeric import ratio
from loanbook.functions.parsing import is_closed, is_default, parse_issue_month
from loanbook.operators.clean import incomplete
from loanbook.plans.analytics import months_on_book

C = F.col

DRIVERS = ("grade", "term_months", "fico_band", "dti_band", "income_band", "verification_status")


def default_cohort_curves(clean_with_payments: DataFrame) -> DataFrame:
    """Cumulative chance of default per issue year and months since issue, fair to years with loans still running.

    A loan leaves at its age, the months from issue to last payment: by default, repaid,
    or still open.  The chance adds up each month's defaults among the loans that got so
    far, weighted by the share that neither defaulted nor was repaid before.
    """
    age = F.greatest(months_on_book(C("issue_date"), C("last_pymnt_d")), F.lit(0))
    left = clean_with_payments.groupBy("issue_year", age.alias("months")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(C("is_default") == 1).alias("defaults"),
        F.count_if((C("is_closed") == 1) & (C("is_default") == 0)).alias("repaid"),
    )
    # Months in which no loan left are put in after the last month before them that had one.
    by_age = Window.partitionBy("issue_year").orderBy("months")
    since = F.coalesce(F.lag("months").over(by_age) + 1, F.lit(0))
    months = left.withColumn("_since", since).withColumn("month", F.explode(F.sequence("_since", "months")))
    here = C("month") == C("months")
    every = months.select("issue_year", C("month").alias("months"), *(F.when(here, C(c)).otherwise(0).alias(c) for c in ("loans", "defaults", "repaid")))
    at_risk = F.sum("loans").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = 1 - (C("defaults") + C("repaid")) / C("at_risk")
    before = F.coalesce(F.product(stay).over(by_age.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    upto = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = every.withColumn("at_risk", at_risk).withColumn("_chance", before * C("defaults") / C("at_risk"))
    return curve.select(
        "issue_year", "months", "at_risk", "defaults", "repaid",
        F.least(F.sum("_chance").over(upto), F.lit(1.0)).alias("cum_default"),
    ).orderBy("issue_year", "months")


def default_rate_drivers(
    clean: DataFrame,
    before: Sequence[int] = (2013, 2014),
    after: Sequence[int] = (2015, 2016),
    attributes: Sequence[str] = DRIVERS,
) -> DataFrame:
    """How much of the change in default rate between two periods each group of borrowers explains.

    ``mix_effect`` is what the group's changed share of closed loans did, ``rate_effect``
    what its own changed default rate did; over an attribute's values both add up to the
    change of the overall rate.  No rows unless both periods have closed loans.
    """
    closed = clean.where((C("is_closed") == 1) & C("issue_year").isin(*before, *after))
    pairs = F.array(
        *(F.struct(F.lit(a).alias("attribute"), F.coalesce(C(a).cast("string"), F.lit(UNKNOWN)).alias("value")) for a in attributes)
    )
    groups = closed.select("issue_year", "is_default", F.explode(pairs).alias("p")).groupBy("p.attribute", "p.value")
    first, second = C("issue_year").isin(*before), C("issue_year").isin(*after)
    counts = groups.agg(
        F.count_if(first).alias("closed_a"),
        F.count_if(second).alias("closed_b"),
        F.count_if(first & (C("is_default") == 1)).alias("_defaults_a"),
        F.count_if(second & (C("is_default") == 1)).alias("_defaults_b"),
    )
    whole = Window.partitionBy("attribute")
    sums = counts.withColumns({f"_all_{c}": F.sum(c).over(whole) for c in ("closed_a", "closed_b", "_defaults_a")})
    sums = sums.where((C("_all_closed_a") > 0) & (C("_all_closed_b") > 0))
    rate_a, rate_b = ratio(C("_defaults_a"), C("closed_a")), ratio(C("_defaults_b"), C("closed_b"))
    share_a, share_b = C("closed_a") / C("_all_closed_a"), C("closed_b") / C("_all_closed_b")
    all_a = C("_all__defaults_a") / C("_all_closed_a")
    known_a = F.coalesce(rate_a, all_a)
    return sums.select(
        "attribute", "value", "closed_a", "closed_b", rate_a.alias("rate_a"), rate_b.alias("rate_b"),
        ((share_b - share_a) * (known_a - all_a)).alias("mix_effect"),
        F.coalesce(share_b * (rate_b - known_a), F.lit(0.0)).alias("rate_effect"),
    ).orderBy("attribute", "value")


def missed_payment_roll_rates(payments: DataFrame) -> DataFrame:
    """Share of bills missed per month they were due, by how many bills in a row the borrower had missed before.

    A bill paid late counts as paid, copies of a bill count once, and recoveries are no
    bills.  One shuffle on the loan serves both the copies and the order of its bills.
    """
    bills = (
        payments.where(C("due_on").isNotNull())
        .select("id", "payment_no", "due_on", "paid_on")
        .repartition("id")
        .groupBy("id", "payment_no")
        .agg(F.max("due_on").alias("due_on"), F.max("paid_on").alias("paid_on"))
    )
    in_order = Window.partitionBy("id").orderBy("due_on", "payment_no")
    placed = bills.withColumn("_place", F.row_number().over(in_order))
    last_paid = F.max(F.when(C("paid_on").isNotNull(), C("_place"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = placed.select(
        F.trunc("due_on", "month").alias("due_month"),
        (C("_place") - 1 - F.coalesce(last_paid, F.lit(0))).alias("missed_before"),
        C("paid_on").isNull().alias("_missed"),
    )
    return (
        runs.groupBy("due_month", "missed_before")
        .agg(F.count(F.lit(1)).alias("bills"), F.count_if("_missed").alias("missed"))
        .withColumn("roll_rate", ratio(C("missed"), C("bills")))
        .orderBy("due_month", "missed_before")
    )


def vintage_monitor(records: DataFrame) -> DataFrame:
    """Default rate of every issue year as it was known at the end of every month.

    Each version of a loan counts from its month on until a later version takes over.
    Only these changes are summed up, so the work does not grow with the number of months.
    """
    versions = records.select(
        "id", "record_ts", "issue_d", "loan_status", (~incomplete(records)).alias("_whole"),
        F.trunc("record_ts", "month").alias("_from"),
    ).withColumn("_to", F.lead("_from").over(Window.partitionBy("id").orderBy("record_ts")))
    # Versions replaced within their month, copies among them, were never seen at a month's end.
    seen = versions.where(C("_to").isNull() | (C("_to") > C("_from")))
    steps = F.array(F.struct(C("_from").alias("month"), F.lit(1).alias("n")), F.struct(C("_to").alias("month"), F.lit(-1).alias("n")))
    changes = seen.select(
        F.when(C("_whole"), F.year(parse_issue_month(C("issue_d")))).alias("issue_year"),
        is_closed(C("loan_status")).alias("_closed"),
        is_default(C("loan_status")).alias("_default"),
        F.explode(steps).alias("s"),
    ).where(C("s.month").isNotNull())
    monthly = changes.groupBy("issue_year", C("s.month").alias("month_start")).agg(
        F.sum("s.n").alias("loans"),
        F.sum(C("s.n") * C("_closed")).alias("closed_loans"),
        F.sum(C("s.n") * C("_default")).alias("defaults"),
    )
    by_month = Window.partitionBy("issue_year").orderBy("month_start")
    counts = ("loans", "closed_loans", "defaults")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Incomplete loans, without an issue year here, still tell which month is the last.
    last = F.max("month_start").over(Window.partitionBy())
    until = F.coalesce(F.add_months(F.lead("month_start").over(by_month), -1), last)
    known = monthly.select("issue_year", "month_start", until.alias("_until"), *(F.sum(c).over(upto).alias(c) for c in counts))
    return (
        known.where(C("issue_year").isNotNull() & (C("loans") > 0))
        .select(
            F.explode(F.sequence("month_start", "_until", F.expr("interval 1 month"))).alias("month_start"),
            "issue_year", *counts, ratio(C("defaults"), C("closed_loans")).alias("default_rate"),
        )
        .orderBy("month_start", "issue_year")
    )
