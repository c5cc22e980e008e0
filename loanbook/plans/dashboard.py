"""Datasets behind the dashboard visuals, one function per visual.

Inputs are scored clean loans (clean loans with ``risk_points`` and
``risk_segment``).  Measures follow ``loanbook.functions.measures``.  Grouped
datasets aggregate once; shares and running totals are windows over the
already aggregated rows, which number one per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import measures as M
from loanbook.functions.bands import FICO_LABELS, UNKNOWN
from loanbook.functions.numeric import exact_sum, exact_sum_decimal, ratio
from loanbook.operators.budget import budget_monthly as build_budget
from loanbook.plans.measures import evaluate, funded_last_year, growth

C = F.col

CALENDAR_FIRST_YEAR = 2007
CALENDAR_LAST_YEAR = 2018
RED = "#C62828"
GREEN = "#2E7D32"
TOP_K = 10


def _all_rows() -> Window:
    # Windows over aggregated rows (one per group); the group count is small.
    return Window.partitionBy()


def with_purpose(clean: DataFrame) -> DataFrame:
    return clean.withColumn("purpose", F.coalesce(C("purpose"), F.lit(UNKNOWN.lower())))


def with_state(clean: DataFrame) -> DataFrame:
    return clean.withColumn("state", F.coalesce(C("addr_state"), F.lit(UNKNOWN)))


def share_of_total(grouped: DataFrame, value_col: str, share_col: str = "share") -> DataFrame:
    """Add ``share_col`` = value / total over all rows of an aggregated table."""
    return grouped.withColumn(share_col, ratio(C(value_col), F.sum(C(value_col)).over(_all_rows())))


def overview_kpis(scored: DataFrame) -> DataFrame:
    return evaluate(scored, ["total_funded", "interest_income", "default_rate", "roi", "loans"])


def grade_risk_return(scored: DataFrame) -> DataFrame:
    return evaluate(scored, ["default_rate", "roi"], by=["grade"]).orderBy("grade")


def loan_kpis(scored: DataFrame) -> DataFrame:
    return evaluate(scored, ["loans", "total_funded", "avg_loan_amount", "weighted_int_rate"])


def funded_by_purpose(clean: DataFrame) -> DataFrame:
    grouped = with_purpose(clean).groupBy("purpose").agg(exact_sum_decimal("funded_amnt").alias("_funded"))
    return (
        share_of_total(grouped, "_funded")
        .select("purpose", C("_funded").cast("double").alias("total_funded"), "share")
        .orderBy(C("total_funded").desc(), C("purpose"))
    )


def top_states(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k states with the most funding, ties by state; a top-k report."""
    grouped = with_state(clean).groupBy("state").agg(M.total_funded().alias("total_funded"))
    return grouped.orderBy(C("total_funded").desc_nulls_last(), C("state")).limit(k)


def term_split(clean: DataFrame) -> DataFrame:
    grouped = clean.groupBy("term_months").agg(
        F.count(F.lit(1)).alias("loans"), exact_sum_decimal("funded_amnt").alias("_funded")
    )
    return (
        share_of_total(grouped, "_funded")
        .select("term_months", "loans", C("_funded").cast("double").alias("total_funded"), "share")
        .orderBy(C("term_months").asc_nulls_last())
    )


def grade_summary(clean: DataFrame) -> DataFrame:
    return evaluate(clean, ["loans", "total_funded", "weighted_int_rate", "long_term_share"], by=["grade"]).orderBy("grade")


def risk_kpis(scored: DataFrame) -> DataFrame:
    return evaluate(scored, ["default_rate", "defaulted_loans", "gross_loss", "high_risk_share"])


BAND_ATTRIBUTES = ("risk_segment", "income_band", "dti_band", "fico_band")


def default_rate_by_band(scored: DataFrame, attributes=BAND_ATTRIBUTES) -> DataFrame:
    """Default rate per value of each band attribute, all groupings from one scan."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), C(a).cast("string").alias("value")) for a in attributes])
    long = scored.select(F.inline(pairs), "is_closed", "is_default")
    return (
        long.groupBy("attribute", "value")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            M.closed_loans().alias("closed_loans"),
            M.default_rate().alias("default_rate"),
        )
        .orderBy("attribute", "value")
    )


# Heat-map columns for each credit-score band label.
HEATMAP_COLUMNS = dict(zip(FICO_LABELS + (UNKNOWN,), ("fico_lt_670", "fico_670_699", "fico_700_739", "fico_740_plus", "fico_unknown")))


def grade_fico_heatmap(clean: DataFrame) -> DataFrame:
    """Default rate of each grade within each credit-score band; null without closed loans."""
    cells = [
        ratio(
            F.count_if((C("fico_band") == label) & (C("is_default") == 1)),
            F.count_if((C("fico_band") == label) & (C("is_closed") == 1)),
        ).alias(name)
        for label, name in HEATMAP_COLUMNS.items()
    ]
    return clean.groupBy("grade").agg(*cells).orderBy("grade")


def segment_table(scored: DataFrame) -> DataFrame:
    grouped = evaluate(scored, ["loans", "default_rate", "roi"], by=["risk_segment"])
    return (
        share_of_total(grouped, "loans")
        .select("risk_segment", "loans", "share", "default_rate", "roi")
        .orderBy("risk_segment")
    )


def vintage_curves(clean: DataFrame, first_year: int = 2009, last_year: int = 2016) -> DataFrame:
    return (
        evaluate(clean.where(C("issue_year").between(first_year, last_year)), ["closed_loans", "default_rate"], by=["issue_year", "grade"])
        .orderBy("issue_year", "grade")
    )


def finance_kpis(clean: DataFrame) -> DataFrame:
    return evaluate(clean, ["net_profit", "roi", "gross_loss", "loss_rate"])


def profit_waterfall(clean: DataFrame) -> DataFrame:
    """Each grade's net profit, the running total in grade order, and its share of the total."""
    grouped = clean.groupBy("grade").agg(exact_sum_decimal("net_profit").alias("_p"))
    running = Window.orderBy("grade").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("decimal(38,6)")
    return (
        grouped.withColumns(
            {
                "running_total": F.sum(F.coalesce(C("_p"), zero)).over(running).cast("double"),
                "share": ratio(C("_p"), F.sum(C("_p")).over(_all_rows())),
            }
        )
        .select("grade", C("_p").cast("double").alias("net_profit"), "running_total", "share")
        .orderBy("grade")
    )


def income_vs_loss(clean: DataFrame) -> DataFrame:
    return evaluate(clean, ["interest_income", "gross_loss"], by=["grade"]).orderBy("grade")


def sub_grade_pricing(clean: DataFrame) -> DataFrame:
    labelled = clean.withColumn("sub_grade", F.coalesce(C("sub_grade"), F.lit(UNKNOWN)))
    out = labelled.groupBy("grade", "sub_grade").agg(
        M.loans().alias("loans"),
        M.avg_int_rate().alias("avg_int_rate"),
        M.weighted_int_rate().alias("weighted_int_rate"),
        M.default_rate().alias("default_rate"),
        M.roi().alias("roi"),
    )
    return out.orderBy("sub_grade", "grade")


def state_risk_return(clean: DataFrame) -> DataFrame:
    return evaluate(with_state(clean), ["loans", "total_funded", "default_rate", "roi", "loss_rate"], by=["state"]).orderBy("state")


def purpose_risk_return(clean: DataFrame) -> DataFrame:
    return evaluate(
        with_purpose(clean), ["loans", "total_funded", "default_rate", "roi", "avg_loan_amount"], by=["purpose"]
    ).orderBy("purpose")


def open_exposure_by_status(clean: DataFrame) -> DataFrame:
    """Outstanding principal of open loans by status and grade, with its share of all open principal."""
    grouped = clean.where(C("is_closed") == 0).groupBy("loan_status", "grade").agg(
        F.count(F.lit(1)).alias("loans"), exact_sum_decimal("out_prncp").alias("_out")
    )
    return (
        share_of_total(grouped, "_out")
        .select("loan_status", "grade", "loans", C("_out").cast("double").alias("outstanding"), "share")
        .orderBy(C("loan_status").asc_nulls_last(), C("grade").asc_nulls_last())
    )


def _calendar_years(spark, first: int, last: int) -> DataFrame:
    return spark.range(first, last + 1).select(C("id").cast("int").alias("year"))


def funded_by_year(clean: DataFrame, first_year: int = CALENDAR_FIRST_YEAR, last_year: int = CALENDAR_LAST_YEAR) -> DataFrame:
    """Funding per calendar year with last year's funding and growth."""
    per_year = clean.groupBy(C("issue_year").alias("year")).agg(
        F.count(F.lit(1)).alias("_loans"), exact_sum("funded_amnt").alias("_funded")
    )
    prev = per_year.select((C("year") + 1).cast("int").alias("year"), C("_funded").alias("funded_ly"))
    years = _calendar_years(clean.sparkSession, first_year, last_year)
    out = years.join(per_year, "year", "left").join(prev, "year", "left").select(
        "year",
        F.coalesce(C("_loans"), F.lit(0)).cast("long").alias("loans"),
        C("_funded").alias("total_funded"),
        "funded_ly",
        growth(C("_funded"), C("funded_ly")).alias("funded_yoy"),
    )
    return out.where(C("total_funded").isNotNull() | C("funded_ly").isNotNull()).orderBy("year")


def funded_by_quarter(clean: DataFrame, first_year: int = CALENDAR_FIRST_YEAR, last_year: int = CALENDAR_LAST_YEAR) -> DataFrame:
    """Funding per calendar quarter with the same quarter a year earlier and growth."""
    per_q = clean.groupBy(C("issue_year").alias("year"), F.quarter("issue_date").alias("quarter")).agg(
        exact_sum("funded_amnt").alias("total_funded")
    )
    prev = per_q.select((C("year") + 1).cast("int").alias("year"), "quarter", C("total_funded").alias("funded_ly"))
    spark = clean.sparkSession
    quarters = _calendar_years(spark, first_year, last_year).select(
        "year", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("quarter")
    )
    out = quarters.join(per_q, ["year", "quarter"], "left").join(prev, ["year", "quarter"], "left").select(
        "year",
        "quarter",
        "total_funded",
        "funded_ly",
        growth(C("total_funded"), C("funded_ly")).alias("funded_yoy"),
    )
    return out.where(C("total_funded").isNotNull() | C("funded_ly").isNotNull()).orderBy("year", "quarter")


def budget_variance(clean: DataFrame, budget: DataFrame | None = None, first_year: int = 2016, last_year: int = 2018) -> DataFrame:
    """Actual funding against budget per year, with variance, its percent and display colour.

    The budget relates to the calendar only, so loan slicers never reach it.
    """
    budget = budget if budget is not None else build_budget(clean)
    actual = clean.groupBy(C("issue_year").alias("year")).agg(exact_sum("funded_amnt").alias("total_funded"))
    planned = budget.groupBy(F.year("month_start").alias("year")).agg(exact_sum("budget_funded").alias("budget"))
    years = _calendar_years(clean.sparkSession, first_year, last_year)
    joined = years.join(actual, "year", "left").join(planned, "year", "left")
    variance = F.when(
        C("total_funded").isNotNull() | C("budget").isNotNull(),
        F.coalesce(C("total_funded"), F.lit(0.0)) - F.coalesce(C("budget"), F.lit(0.0)),
    )
    out = joined.withColumn("variance", variance).withColumn("variance_pct", ratio(C("variance"), C("budget")))
    out = out.withColumn("variance_color", F.when(C("variance_pct") < 0, RED).otherwise(GREEN))
    return (
        out.where(C("total_funded").isNotNull() | C("budget").isNotNull())
        .select("year", "total_funded", "budget", "variance", "variance_pct", "variance_color")
        .orderBy("year")
    )


def sliced_purpose_measures(scored: DataFrame, year: int = 2016, grade: str = "C") -> DataFrame:
    """Measures by purpose under a year and grade slicer, with last year's funding through the year slicer."""
    loans = with_purpose(scored)
    this_year = evaluate(loans, ["loans", "total_funded", "default_rate", "roi"], by=["purpose"], slicers={"issue_year": year, "grade": grade})
    last = funded_last_year(loans, by=["purpose"], slicers={"issue_year": year, "grade": grade}).drop("issue_year")
    joined = this_year.join(last, "purpose", "full")
    return joined.select(
        "purpose",
        F.coalesce(C("loans"), F.lit(0)).cast("long").alias("loans"),
        "total_funded",
        "default_rate",
        "roi",
        "funded_ly",
        growth(C("total_funded"), C("funded_ly")).alias("funded_yoy"),
    ).orderBy("purpose")


def grade_comparison_unsliced(scored: DataFrame, year: int = 2016, grade: str = "C") -> DataFrame:
    """All grades of one year, the chosen one marked; only its own default rate heeds the grade slicer."""
    slicers = {"issue_year": year, "grade": grade}
    every = evaluate(scored, ["loans", "total_funded", "default_rate", "roi"], by=["grade"], slicers=slicers, ignore=["grade"])
    chosen = evaluate(scored, ["default_rate"], by=["issue_year"], slicers=slicers).select(
        F.lit(True).alias("_all"), C("default_rate").alias("selected_default_rate")
    )
    joined = every.withColumn("_all", F.lit(True)).join(F.broadcast(chosen), "_all", "left")
    return joined.select(
        "grade", (C("grade") == grade).alias("selected"), "loans", "total_funded", "default_rate", "roi", "selected_default_rate"
    ).orderBy("grade")


MEASURE_TABLE = (
    "loans", "total_funded", "interest_income", "avg_loan_amount", "closed_loans", "defaulted_loans",
    "default_rate", "net_profit", "closed_funded", "roi", "weighted_int_rate", "high_risk_share",
    "gross_loss", "loss_rate", "long_term_share",
)


def measures_by_grade_year(scored: DataFrame) -> DataFrame:
    return evaluate(scored, MEASURE_TABLE, by=["issue_year", "grade"]).orderBy("issue_year", "grade")
