"""Forecast of the final default rate of issue years with loans still running.

Open loans are taken to go the way that like loans went from the same age on.  The chance
to default is worked out backwards over the ages of like loans, so each age counts all
loans that got so far, those still running included.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.parsing import month_index, parse_month
from loanbook.plans.analytics import months_on_book

C = F.col

#: What is taken as known: everything, or only what had happened by the end of a month.
AS_OF = {"latest": None, "2015-12": "2015-12-01"}
LIKE = ("grade", "term_months")


def known_by(clean_with_payments: DataFrame, month: str | None) -> DataFrame:
    """(issue_year, like attributes, age, defaulted, repaid) of the loans as known at the end of a month."""
    age = F.greatest(months_on_book(C("issue_date"), C("last_pymnt_d")), F.lit(0))
    loans, later = clean_with_payments, F.lit(False)
    if month is not None:
        end = F.lit(month).cast("date")
        loans = loans.where(C("issue_date") <= F.last_day(end))
        later = F.coalesce(parse_month(C("last_pymnt_d")) > F.last_day(end), F.lit(False))
        age = F.when(later, month_index(end) - month_index(C("issue_date"))).otherwise(age)
    defaulted = ~later & (C("is_default") == 1)
    repaid = ~later & (C("is_closed") == 1) & (C("is_default") == 0)
    return loans.select("issue_year", *LIKE, age.alias("age"), defaulted.alias("defaulted"), repaid.alias("repaid"))


def vintage_forecast(clean_with_payments: DataFrame, as_of: Mapping[str, str | None] = AS_OF) -> DataFrame:
    """Loans, open loans, defaults so far and the forecast final default rate of every issue year."""
    parts = [known_by(clean_with_payments, month).withColumn("as_of", F.lit(name)) for name, month in as_of.items()]
    loans = parts[0]
    for part in parts[1:]:
        loans = loans.unionByName(part)
    # A few thousand rows, whatever the number of loans.
    ages = loans.groupBy("as_of", "issue_year", *LIKE, "age").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("defaulted").alias("defaults"), F.count_if("repaid").alias("repaid")
    )
    groups = ages.groupBy("as_of", *LIKE, "age").agg(*(F.sum(c).alias(c) for c in ("n", "defaults", "repaid")))
    groups = groups.groupBy("as_of", *LIKE).agg(F.sort_array(F.collect_list(F.struct("age", "n", "defaults", "repaid")), asc=False).alias("ages"))

    def step(state, at):
        """From the chance at the next age to that at this one; ages at which no loan left change nothing."""
        at_risk = state["at_risk"] + at["n"]
        chance = (at["defaults"] + (at_risk - at["defaults"] - at["repaid"]) * state["chance"]) / at_risk
        found = F.array_append(state["found"], F.struct(at["age"].alias("age"), state["chance"].alias("later")))
        return F.struct(at_risk.alias("at_risk"), chance.alias("chance"), found.alias("found"))

    none = F.array().cast("array<struct<age: int, later: double>>")
    start = F.struct(F.lit(0).cast("long").alias("at_risk"), F.lit(0.0).alias("chance"), none.alias("found"))
    chances = groups.select("as_of", *LIKE, F.inline(F.aggregate("ages", start, step)["found"]))
    # A null term is a group of its own.
    keys = ["as_of", "grade", "_term", "age"]
    term = F.coalesce("term_months", F.lit(-1)).alias("_term")
    chances = chances.select("as_of", "grade", term, "age", "later")
    joined = ages.select("*", term).join(chances, keys)
    still_open = C("n") - C("defaults") - C("repaid")
    return joined.groupBy("as_of", "issue_year").agg(
        F.sum("n").alias("loans"), F.sum(still_open).alias("open_loans"), F.sum("defaults").alias("defaults"),
        ((F.sum("defaults") + F.sum(still_open * C("later"))) / F.sum("n")).alias("forecast_rate"),
    )
