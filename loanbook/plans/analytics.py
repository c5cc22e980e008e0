"""Distribution, ranking and timing analyses of the loan book.

Everything here is a grouped aggregation with bounded state: approximate
quantiles and distinct counts use mergeable sketches, the area under the
curve is computed from counts per score value (never from pairs of loans),
and default timing aggregates before its running shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.bands import UNKNOWN
from loanbook.functions.numeric import exact_sum, ratio
from loanbook.functions.parsing import month_index, normalise_text, parse_month

C = F.col

QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10,000
DISTINCT_RSD = 0.01  # relative standard deviation of distinct-count sketches


def approx_amount_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of funded amounts per grade."""
    rows = clean.where(C("funded_amnt").isNotNull())
    q = F.percentile_approx("funded_amnt", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    grouped = rows.groupBy("grade").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select("grade", "n", *[C("_q")[i].alias(n) for i, n in enumerate(names)]).orderBy("grade")


def profile_columns() -> list[Column]:
    return [
        F.coalesce(C("home_ownership"), F.lit(UNKNOWN)),
        F.coalesce(C("verification_status"), F.lit(UNKNOWN)),
        F.coalesce(C("emp_length"), F.lit(UNKNOWN)),
        C("income_band"),
        C("dti_band"),
        C("fico_band"),
    ]


def approx_distinct_profiles(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Loans and an estimate of distinct borrower profiles per issue year."""
    return (
        clean.groupBy("issue_year")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.approx_count_distinct(F.struct(*profile_columns()), rsd).alias("profiles"),
        )
        .orderBy("issue_year")
    )


def approx_distinct_job_titles(clean_with_titles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per state: loans, loans with a title, and an estimate of distinct normalised titles."""
    rows = clean_with_titles.select(
        F.coalesce(C("addr_state"), F.lit(UNKNOWN)).alias("state"), normalise_text(C("emp_title")).alias("_t")
    )
    return (
        rows.groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count("_t").alias("titled_loans"),
            F.approx_count_distinct("_t", rsd).alias("titles"),
        )
        .orderBy("state")
    )


def frequent_job_titles(clean_with_titles: DataFrame, share: float = 0.01) -> DataFrame:
    """Job titles that at least ``share`` of a state's borrowers with a title have.

    Every task keeps a sketch of a fixed size for each state, which counts frequent titles
    and forgets rare ones; sketches are merged, so no task ever holds all titles.  A count is
    off by a fiftieth of ``share`` at most, and the border lies a twentieth below ``share``, so
    no frequent title is missed.
    """
    tracked = max(1000, round(180 / share))
    rows = clean_with_titles.select(F.coalesce("addr_state", F.lit(UNKNOWN)).alias("state"), normalise_text(C("emp_title")).alias("_t"))
    top = F.expr(f"approx_top_k(_t, {min(tracked, round(1.2 / share))}, {tracked})")
    found = rows.where(C("_t").isNotNull()).groupBy("state").agg(F.count("_t").alias("titled_loans"), top.alias("_top"))
    titles = found.select("state", "titled_loans", F.inline("_top").alias("title", "loans"))
    return titles.where(C("loans") >= 0.95 * share * C("titled_loans")).select("state", "title", "loans", "titled_loans")


def auc_from_counts(counts: DataFrame, score: str = "score", positives: str = "pos", negatives: str = "neg") -> DataFrame:
    """Area under the ROC curve from counts of positives and negatives per score value.

    AUC = sum over score s of pos(s) x (negatives below s + neg(s) / 2), over
    (all positives x all negatives); ties count one half.  The input has one
    row per distinct score.
    """
    below = Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_neg_below", F.coalesce(F.sum(negatives).over(below), F.lit(0)))
    wins = C(positives).cast("double") * (C("_neg_below").cast("double") + C(negatives).cast("double") / 2.0)
    out = ranked.agg(
        F.coalesce(F.sum(positives), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum(negatives), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(wins).alias("_wins"),
    )
    return out.withColumn("auc", ratio(C("_wins"), C("n_pos") * C("n_neg"))).drop("_wins")


def auc(df: DataFrame, score: Column, label: Column) -> DataFrame:
    """AUC of ``score`` for a 0/1 ``label``: counts per score value, then ``auc_from_counts``."""
    counts = df.groupBy(score.alias("score")).agg(
        F.count_if(label == 1).alias("pos"), F.count_if(label == 0).alias("neg")
    )
    return auc_from_counts(counts)


def risk_score_auc(scored_closed: DataFrame) -> DataFrame:
    """How well risk points rank defaults among closed loans."""
    res = auc(scored_closed, C("risk_points"), C("is_default"))
    return res.select(C("n_pos").alias("n_default"), C("n_neg").alias("n_good"), "auc")


def months_on_book(issue_date: Column, last_pymnt_d: Column) -> Column:
    """Whole months from the issue month to the last payment month; 0 without a payment."""
    last = parse_month(last_pymnt_d)
    return F.coalesce(month_index(last) - month_index(issue_date), F.lit(0)).cast("int")


def default_timing(clean_with_payments: DataFrame) -> DataFrame:
    """Defaults per grade and months on book, with the cumulative share of the grade's defaults."""
    defaults = clean_with_payments.where(C("is_default") == 1)
    grouped = defaults.groupBy("grade", months_on_book(C("issue_date"), C("last_pymnt_d")).alias("months_on_book")).agg(
        F.count(F.lit(1)).alias("defaults")
    )
    upto = Window.partitionBy("grade").orderBy("months_on_book").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("grade")
    return grouped.withColumn("cum_share", ratio(F.sum("defaults").over(upto), F.sum("defaults").over(total))).orderBy(
        "grade", "months_on_book"
    )


def yearly_rate(worth: Column, low: Column, high: Column, value) -> Column:
    """The log rate between two bounds at which ``value(rate)``, which falls as the rate rises, equals ``worth``."""
    def halve(at: Column, _: Column) -> Column:
        middle = (at["low"] + at["high"]) / 2
        above = value(middle) > worth
        return F.struct(
            F.when(above, middle).otherwise(at["low"]).alias("low"), F.when(above, at["high"]).otherwise(middle).alias("high")
        )

    ends = F.struct(low.cast("double").alias("low"), high.cast("double").alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(60)), ends, halve, lambda at: (at["low"] + at["high"]) / 2)


def annualised_return_by_grade(clean_with_payments: DataFrame) -> DataFrame:
    """Yearly internal rate of return of closed loans per grade, all their receipts taken as level monthly payments.

    A grade's receipts (principal, interest, late fees, recoveries) are spread evenly over
    the funding-weighted mean of months on book, one at least; a 36-month loan at 10
    percent that is paid in full gives 10.5 percent.
    """
    closed = clean_with_payments.where(C("is_closed") == 1).withColumn(
        "_months", F.greatest(months_on_book(C("issue_date"), C("last_pymnt_d")), F.lit(1))
    )
    received = C("total_rec_prncp") + C("total_rec_int") + C("total_rec_late_fee") + C("recoveries")
    grouped = closed.groupBy("grade").agg(
        F.count(F.lit(1)).alias("closed_loans"),
        exact_sum("funded_amnt").alias("funded"),
        exact_sum(received).alias("received"),
        ratio(exact_sum(C("funded_amnt") * C("_months")), exact_sum(F.when(C("_months").isNotNull(), C("funded_amnt")))).alias("avg_months"),
    )
    months = F.sequence(F.lit(1), F.greatest(F.round("avg_months").cast("int"), F.lit(1)))
    payment = C("received") / F.size(months)
    present = lambda x: F.aggregate(months, F.lit(0.0), lambda total, m: total + payment * F.exp(-x * m / 12))
    rate = yearly_rate(C("funded"), F.lit(-50.0), F.lit(50.0), present)
    usable = (C("received") > 0) & (C("funded") > 0)
    return grouped.withColumn("annualised_return", F.when(usable, F.exp(rate) - 1)).orderBy("grade")


def flow_rates(flows: pa.Array, worth: pa.Array) -> pa.Array:
    """The log rate at which each list of (days, amount) is worth what is given; 0 for an empty list.

    Newton's method for all lists at once.  The logarithm of a list's worth is convex in the
    rate, so the method ends at the root from any start, mostly after a few steps.
    """
    sizes = np.diff(flows.offsets.to_numpy())
    rates, some, items = np.zeros(len(sizes)), sizes > 0, flows.flatten()
    if not some.any():
        return pa.array(rates)
    sizes, goal = sizes[some], np.log(worth.to_numpy(zero_copy_only=False)[some])
    years, amounts = items.field(0).to_numpy() / 365, np.log(items.field(1).to_numpy())
    first, rate = np.cumsum(sizes) - sizes, np.zeros(len(sizes))
    for _ in range(200):
        powers = amounts - np.repeat(rate, sizes) * years
        largest = np.maximum.reduceat(powers, first)
        parts = np.exp(powers - np.repeat(largest, sizes))
        total = np.add.reduceat(parts, first)
        step = (largest + np.log(total) - goal) * total / np.add.reduceat(parts * years, first)
        rate += step
        if (np.abs(step) <= 1e-11 * (1 + np.abs(rate))).all():
            break
    rates[some] = rate
    return pa.array(rates)


def loan_cash_returns(clean: DataFrame, payments: DataFrame) -> DataFrame:
    """Yearly internal rate of return of each closed, funded loan from its funding and its dated payments.

    Payments that are not above 0 or not later than the issue date are left out, and
    copies of a payment count once.  A loan without any payment has returned -1.
    """
    loans = clean.where((C("is_closed") == 1) & (C("funded_amnt") > 0)).select("id", "grade", "funded_amnt", "issue_date")
    paid = payments.where((C("amount") > 0) & C("paid_on").isNotNull()).select("id", "payment_no", "paid_on", "amount")
    flow = F.struct(F.datediff("paid_on", "issue_date").alias("days"), C("amount").alias("amount"))
    late = C("paid_on") > C("issue_date")
    flows = (
        loans.join(paid, "id", "left")
        .groupBy("id", "grade", "funded_amnt")
        .agg(F.collect_set(F.when(late, F.struct("payment_no", flow.alias("flow")))).alias("found"))
        .select("id", "grade", "funded_amnt", F.sort_array(F.transform("found", lambda x: x["flow"])).alias("flows"))
    )
    summed = flows.withColumns(
        {
            "payments": F.size("flows").cast("long"),
            "received": F.aggregate("flows", F.lit(0).cast("decimal(38,6)"), lambda t, x: (t + x["amount"].cast("decimal(20,6)")).cast("decimal(38,6)")).cast("double"),
        }
    )
    rate = F.arrow_udf(flow_rates, "double")("flows", "funded_amnt")
    # Had everything come on the first or the last day, the rate would be one of these.
    growth, first, last = F.log(C("received") / C("funded_amnt")), C("flows")[0]["days"], F.element_at("flows", -1)["days"]
    ends = growth * 365 / first, growth * 365 / last
    rate = F.greatest(F.least(rate, F.greatest(*ends)), F.least(*ends))
    return summed.select(
        "id", "grade", "funded_amnt", "payments", "received",
        F.when(C("payments") == 0, F.lit(-1.0)).otherwise(F.exp(rate) - 1).alias("annual_return"),
    )


def reconcile_payments(current: DataFrame, payments: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """(id, book_total, ledger_total, difference, reason) of loans whose payments do not add up to their recorded total.

    Copies of a payment (same id and payment_no) count once.  ``reason`` is ``unknown_loan``
    for payments without a loan, ``no_total`` for a loan without a recorded total, else ``amount``.
    """
    ledger = payments.groupBy("id", "payment_no").agg(F.max("amount").alias("amount")).groupBy("id").agg(
        exact_sum("amount").alias("paid")
    )
    book = current.select("id", C("total_pymnt").alias("book_total"), F.lit(True).alias("known"))
    both = book.join(ledger, "id", "full").withColumn("ledger_total", F.coalesce("paid", F.lit(0.0)))
    both = both.withColumn("difference", C("ledger_total") - C("book_total"))
    reason = F.when(C("known").isNull(), "unknown_loan").when(C("book_total").isNull(), "no_total").otherwise("amount")
    off = both.where(C("book_total").isNull() | (F.abs("difference") > tolerance))
    return off.select("id", "book_total", "ledger_total", "difference", reason.alias("reason"))
