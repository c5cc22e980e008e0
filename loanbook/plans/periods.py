"""All named measures for every month, quarter and year, by any attributes, under any slicers.

Three kinds of measures meet here, and each sees the slicers in its own way:

* measures of the period's loans;
* last year's funding, which goes through the same slicers a year later, so that a chosen
  year still shows what came before it;
* the budget, a fact of months only, which no attribute of a loan can divide.

Loans are read once and summed up to months; periods and totals are made from these sums.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import COUNTS, MEASURES, SUMS, measure_columns, over_loans, over_sums
from loanbook.functions.numeric import exact_sum, ratio
from loanbook.operators.budget import budget_monthly
from loanbook.plans.dashboard import CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR, GREEN, RED
from loanbook.plans.measures import growth, slice_rows
from loanbook.session import ensure_checkpoint_dir

C = F.col

GRAINS = ("month", "quarter", "year", "all")


def _variance() -> Column:
    known = C("total_funded").isNotNull() | C("budget").isNotNull()
    return F.when(known, F.coalesce("total_funded", F.lit(0.0)) - F.coalesce("budget", F.lit(0.0)))


#: Measures that need more than the period's loans, worked out from those before them.
ACROSS: dict[str, Callable[[], Column]] = {
    "funded_ly": lambda: C("funded_ly"),
    "funded_yoy": lambda: growth(C("total_funded"), C("funded_ly")),
    "budget": lambda: C("budget"),
    "variance": _variance,
    "variance_pct": lambda: ratio(_variance(), C("budget")),
    "variance_color": lambda: F.when(ratio(_variance(), C("budget")) < 0, RED).otherwise(GREEN),
}
ALL_MEASURES = (*MEASURES, *ACROSS)


def _periods(month: Column, grains: Sequence[str]) -> Column:
    """The periods that a month belongs to, as (grain, period_start)."""
    starts = {g: F.trunc(month, g) if g != "all" else F.lit(None).cast("date") for g in grains}
    return F.array(*(F.struct(F.lit(g).alias("grain"), start.alias("period_start")) for g, start in starts.items()))


def measures_by_period(
    loans: DataFrame,
    measures: Sequence[str] = ALL_MEASURES,
    by: Sequence[str] = (),
    slicers: Mapping[str, object] | None = None,
    grains: Sequence[str] = GRAINS,
    years: Sequence[int] | None = None,
    budget: DataFrame | None = None,
) -> DataFrame:
    """One row for every period and every value of ``by``, periods without loans included.

    ``by`` names attributes of the loans; a row with all of them null is their total.
    ``slicers`` choose values of attributes, ``years`` the issue years; without ``years`` the
    grain 'all' is the whole book, loans outside the calendar included.  ``budget`` has
    (month_start, budget_funded) and is worked out from all loans when not given.
    """
    slicers, by = dict(slicers or {}), list(by)
    ensure_checkpoint_dir(loans.sparkSession)
    # A row for each month and combination of the attributes in use, so this table stays small.
    month = F.trunc("issue_date", "month")
    monthly = loans.groupBy(month.alias("month"), *dict.fromkeys([*by, *slicers])).agg(*(over_loans(n).alias(n) for n in (*COUNTS, *SUMS)))
    monthly = monthly.checkpoint()
    if budget is None:
        budget = budget_monthly(monthly.select("month", C("funded").cast("double").alias("funded_amnt")), date_col="month")
    sliced = slice_rows(monthly, slicers)

    chosen = sorted(years) if years is not None else list(range(CALENDAR_FIRST_YEAR, CALENDAR_LAST_YEAR + 1))
    in_calendar = F.year("month").isin(chosen)
    this_year = sliced if years is None else sliced.where(in_calendar)
    last_year = sliced.select(F.add_months("month", 12).alias("month"), *by, C("funded").alias("funded_before")).where(in_calendar)
    months = F.flatten(F.array(*(F.sequence(F.make_date(F.lit(y), F.lit(1), F.lit(1)), F.make_date(F.lit(y), F.lit(12), F.lit(1)), F.expr("interval 1 month")) for y in chosen)))
    every = sliced.select(*by).distinct() if by else loans.sparkSession.range(1).select()
    every = every.select(*by, F.explode(months).alias("month"))
    rows = this_year.unionByName(last_year, allowMissingColumns=True).unionByName(every, allowMissingColumns=True)

    outside = F.filter(_periods(C("month"), grains), lambda p: p["grain"] == "all")
    placed = rows.withColumn("p", F.explode(F.when(in_calendar, _periods(C("month"), grains)).otherwise(outside))).select("*", "p.*")
    levels = [["grain", "period_start", *by], ["grain", "period_start"]] if by else [["grain", "period_start"]]
    summed = placed.groupingSets(levels, "grain", "period_start", *by).agg(
        *measure_columns(*MEASURES, of=over_sums), F.sum("funded_before").cast("double").alias("funded_ly")
    )
    planned = budget if years is None else budget.where(F.year("month_start").isin(chosen))
    planned = planned.select("budget_funded", F.explode(_periods(C("month_start"), grains)).alias("p"))
    planned = planned.groupBy("p.grain", "p.period_start").agg(exact_sum("budget_funded").alias("budget"))
    planned = planned.withColumnsRenamed({"grain": "_grain", "period_start": "_start"})
    same = (C("grain") == C("_grain")) & C("period_start").eqNullSafe(C("_start"))
    wanted = [ACROSS[m]().alias(m) if m in ACROSS else C(m) for m in measures]
    return summed.join(planned, same, "left").select("grain", "period_start", *by, *wanted)
