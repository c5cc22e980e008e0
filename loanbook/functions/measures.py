"""Named portfolio measures, each a formula over a few sums.

A sum adds up one value of each loan; a measure combines sums.  ``over_loans`` takes the
sums straight from loan rows, so every measure can be used in any ``agg``.  Sums of a
fine grouping may also be stored and added up again by ``over_sums``, which gives the same
measures for every coarser grouping without another pass over the loans.

Sums skip nulls and are null over no values; counts are 0 when empty; a ratio is null when
a side is null or the divisor is 0; ratios are unrounded fractions.  The expected input
columns are those of the scored clean loans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.bands import HIGH_RISK
from loanbook.functions.numeric import SUM_DECIMAL, exact_avg, ratio

C = F.col

#: What is counted: loans for which the column is not null.
COUNTS: dict[str, Callable[[], Column]] = {
    "all_loans": lambda: F.lit(1),
    "amounts": lambda: C("loan_amnt"),
    "closed": lambda: F.when(C("is_closed") == 1, 1),
    "defaulted": lambda: F.when(C("is_default") == 1, 1),
    "high_risk": lambda: F.when(C("risk_segment") == HIGH_RISK, 1),
}

#: What is added up.
SUMS: dict[str, Callable[[], Column]] = {
    "funded": lambda: C("funded_amnt"),
    "interest": lambda: C("total_rec_int"),
    "amount": lambda: C("loan_amnt"),
    "profit": lambda: C("net_profit"),
    "funded_closed": lambda: F.when(C("is_closed") == 1, C("funded_amnt")),
    "rate_by_funding": lambda: C("int_rate") * C("funded_amnt"),
    "principal_lost": lambda: F.when(C("is_default") == 1, C("funded_amnt") - C("total_rec_prncp")),
    "funded_long_term": lambda: F.when(C("term_months") == 60, C("funded_amnt")),
}

Sums = Callable[[str], Column]


def over_loans(name: str) -> Column:
    """A sum or count over loan rows; sums are exact decimals."""
    if name in COUNTS:
        return F.count(COUNTS[name]())
    return F.sum(SUMS[name]().cast(SUM_DECIMAL))


def over_sums(name: str) -> Column:
    """The same over rows that hold stored sums under their names."""
    return F.coalesce(F.sum(name), F.lit(0)) if name in COUNTS else F.sum(name)


def loans(of: Sums = over_loans) -> Column:
    return of("all_loans")


def total_funded(of: Sums = over_loans) -> Column:
    return of("funded").cast("double")


def interest_income(of: Sums = over_loans) -> Column:
    return of("interest").cast("double")


def avg_loan_amount(of: Sums = over_loans) -> Column:
    return ratio(of("amount"), of("amounts"))


def closed_loans(of: Sums = over_loans) -> Column:
    return of("closed")


def defaulted_loans(of: Sums = over_loans) -> Column:
    return of("defaulted")


def default_rate(of: Sums = over_loans) -> Column:
    return ratio(of("defaulted"), of("closed"))


def net_profit(of: Sums = over_loans) -> Column:
    return of("profit").cast("double")


def closed_funded(of: Sums = over_loans) -> Column:
    return of("funded_closed").cast("double")


def roi(of: Sums = over_loans) -> Column:
    return ratio(of("profit"), of("funded_closed"))


def weighted_int_rate(of: Sums = over_loans) -> Column:
    """Funding-weighted rate as a fraction: 13.38 percent gives 0.1338."""
    return ratio(of("rate_by_funding"), of("funded")) / F.lit(100.0)


def high_risk_share(of: Sums = over_loans) -> Column:
    return ratio(of("high_risk"), of("all_loans"))


def gross_loss(of: Sums = over_loans) -> Column:
    """Principal lost on defaults before recoveries."""
    return of("principal_lost").cast("double")


def loss_rate(of: Sums = over_loans) -> Column:
    return ratio(of("principal_lost"), of("funded_closed"))


def long_term_share(of: Sums = over_loans) -> Column:
    """Share of funding on 60-month loans."""
    return ratio(of("funded_long_term"), of("funded"))


def avg_int_rate() -> Column:
    """Plain mean of the rate in percent over non-null rates."""
    return exact_avg("int_rate")


# Every named measure of loans alone, in the order a full measure table lists them.
MEASURES: dict[str, Callable[..., Column]] = {
    "loans": loans,
    "total_funded": total_funded,
    "interest_income": interest_income,
    "avg_loan_amount": avg_loan_amount,
    "closed_loans": closed_loans,
    "defaulted_loans": defaulted_loans,
    "default_rate": default_rate,
    "net_profit": net_profit,
    "closed_funded": closed_funded,
    "roi": roi,
    "weighted_int_rate": weighted_int_rate,
    "high_risk_share": high_risk_share,
    "gross_loss": gross_loss,
    "loss_rate": loss_rate,
    "long_term_share": long_term_share,
}


def measure_columns(*names: str, of: Sums = over_loans) -> list[Column]:
    """Aggregate columns for the named measures, each aliased to its name."""
    return [MEASURES[n](of).alias(n) for n in names]


def sums_of(*names: str) -> list[str]:
    """The sums and counts that the named measures are made of."""
    found: dict[str, Column] = {}
    for name in names:
        MEASURES[name](lambda part: found.setdefault(part, F.lit(0)))
    return list(found)
