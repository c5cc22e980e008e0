"""How well running loans are paid, against the schedule that was agreed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.numeric import SUM_DECIMAL, ratio
from loanbook.functions.parsing import month_index

C = F.col

#: Bills that one task takes, so that its memory doesn't grow with the ledger.
BILLS_AT_ONCE = 500_000


def first_of_month(index: Column) -> Column:
    """The first day of the month with this ``month_index``."""
    year = F.floor((index - 1) / 12)
    return F.make_date(year.cast("int"), (index - year * 12).cast("int"), F.lit(1))


def by_loan(payments: DataFrame, rows: int = BILLS_AT_ONCE) -> DataFrame:
    """The payments divided by loan into parts of about ``rows``, however many there are."""
    parts = math.ceil(payments.count() / rows)
    usual = int(payments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return payments.repartition(parts, "id") if parts > usual else payments.repartition("id")


def payment_plan_drift(clean: DataFrame, payments: DataFrame) -> DataFrame:
    """(id, month_start, due_to_date, paid_to_date, behind, installments_behind) of every loan and month.

    A loan owes one installment in each month after its issue, for as long as its term; its
    months run without gaps to the last one with a bill or payment.  ``behind`` is negative
    for a loan that is ahead.  Recoveries, which have no due day, are left out; a bill sent
    twice counts once.  All steps work within a loan, so bills move once.
    """
    plan = clean.where("term_months IS NOT NULL AND installment > 0").select(
        "id", "term_months", C("installment").cast(SUM_DECIMAL).alias("installment"), month_index(C("issue_date")).alias("issued")
    )
    bill = [F.min(c).alias(c) for c in ("due_on", "paid_on", "amount")]
    bills = by_loan(payments).where("due_on IS NOT NULL").groupBy("id", "payment_no").agg(*bill)
    paid_in = month_index(C("paid_on"))
    by_month = bills.groupBy("id", paid_in.alias("month")).agg(
        F.sum(C("amount").cast(SUM_DECIMAL)).alias("paid"), F.max(F.greatest(month_index(C("due_on")), paid_in)).alias("last")
    ).join(plan, "id")
    # Each row stands for the months up to the next one with a payment, a loan's first row also for those before it.
    loan = Window.partitionBy("id")
    in_order = loan.orderBy("month")
    received = F.when(C("month").isNotNull(), C("paid"))
    spans = by_month.select(
        *plan.columns, "month", F.sum(received).over(in_order).alias("paid"),
        F.when(F.row_number().over(in_order) == 1, C("issued") + 1).otherwise(F.greatest("month", C("issued") + 1)).alias("start"),
        F.coalesce(F.lead("month").over(in_order) - 1, F.max("last").over(loan)).alias("end"),
    ).where(C("start") <= C("end"))
    months = spans.withColumn("now", F.explode(F.sequence("start", "end")))
    due = C("installment") * F.least("term_months", C("now") - C("issued"))
    paid = F.coalesce(F.when(C("now") >= C("month"), C("paid")), F.lit(0))
    cents = lambda amount: F.round(amount, 2).cast("double")
    return months.select(
        "id", first_of_month(C("now")).alias("month_start"), cents(due).alias("due_to_date"), cents(paid).alias("paid_to_date"),
        cents(due - paid).alias("behind"), ratio(due - paid, C("installment")).alias("installments_behind"),
    )
