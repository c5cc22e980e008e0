"""Which loans should have been funded: two ways to pick the safer half of a year's loans, tried on past years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import measure_columns
from loanbook.functions.parsing import parse_month
from loanbook.operators.ids import first_k_per_group
from loanbook.plans import model

C = F.col

YEARS = (2012, 2013, 2014, 2015, 2016)
#: Loans of equal risk points are ranked in blocks of ids, scores in steps, so that no task ranks a whole year.
ID_BITS, SCORE_STEPS = 16, 1 << 20
#: Weight of the models' prior belief that no feature matters, in loans: early years have few to learn from.
PRIOR_LOANS = 200


def known_before(closed: DataFrame, year: int) -> DataFrame:
    """The loans issued in earlier years whose end was known when ``year`` began."""
    start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return closed.where((C("issue_date") < start) & (parse_month(C("last_pymnt_d")) < start))


def safest(loans: DataFrame, risk: str, bucket: Column, k: int) -> DataFrame:
    """The ``k`` loans of one issue year with the lowest ``risk``, ties to the lower id."""
    return first_k_per_group(loans, ["issue_year"], [risk, "id"], bucket, k) if k else loans.limit(0)


def lending_policy_backtest(closed: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Default rate and return of each year's closed loans: all, the safer half by risk points, and that by a model.

    ``closed`` are scored closed loans with ``last_pymnt_d``, read several times.  Each year
    has a model of its own, which learns only from loans that had ended before the year
    began; without any, or with one outcome alone, its values are null.
    """
    counts = {r.issue_year: r["count"] for r in closed.where(C("issue_year").isin(*years)).groupBy("issue_year").count().collect()}
    measures = measure_columns("default_rate", "roi")
    rows = closed.sparkSession.createDataFrame([(y, n, n // 2) for y, n in counts.items()], "issue_year int, closed_loans long, chosen long")
    everyone = closed.groupBy("issue_year").agg(*measures)
    by_rule, by_model = [], []
    for year, n in sorted(counts.items()):
        loans = closed.where(C("issue_year") == year)
        blocks = F.shiftleft(C("risk_points").cast("long"), 64 - ID_BITS - 6) + F.shiftright("id", ID_BITS)
        by_rule.append(safest(loans, "risk_points", blocks, n // 2).groupBy("issue_year").agg(*measures))
        past = known_before(closed, year)
        outcomes = [r["count"] for r in past.groupBy("is_default").count().collect()]
        if len(outcomes) == 2:
            fitted = model.pipeline(PRIOR_LOANS / sum(outcomes)).fit(model.labelled(past))
            scored = model.default_probability(fitted, loans)
            steps = F.floor(C("p_default") * SCORE_STEPS)
            by_model.append(safest(scored, "p_default", steps, n // 2).groupBy("issue_year").agg(*measures))
    for prefix, halves in (("", [everyone]), ("rule_", by_rule), ("model_", by_model)):
        found = closed.sparkSession.createDataFrame([], "issue_year int, default_rate double, roi double")
        for half in halves:
            found = found.union(half)
        rows = rows.join(found.select("issue_year", *(C(m).alias(prefix + m) for m in ("default_rate", "roi"))), "issue_year", "left")
    return rows.orderBy("issue_year")
