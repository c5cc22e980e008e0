"""Cohort, profit and segment reports over clean or scored loans.

Each report is one grouped aggregation (partial aggregates before a small
exchange); the grouped results are tiny, so ordering them is cheap.
Percentages are on a 0-100 scale, rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import exact_avg, exact_sum, pct, round_half_away

C = F.col

GRADES = ("A", "B", "C", "D", "E", "F", "G")
MATURE_FROM = 2009
MATURE_TO = 2016


def loans_per_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("issue_year").agg(F.count(F.lit(1)).alias("n")).orderBy("issue_year")


def vintage(scored_loans: DataFrame) -> DataFrame:
    """Cohorts by issue year and grade: loans, closed, defaults, default and still-open percents."""
    return (
        scored_loans.groupBy(F.year("issue_date").alias("issue_year"), "grade")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("is_closed"), F.lit(0)).cast("long").alias("closed"),
            F.coalesce(F.sum("is_default"), F.lit(0)).cast("long").alias("defaults"),
        )
        .withColumns(
            {
                "default_pct": pct(C("defaults"), C("closed"), 1),
                "pct_still_open": pct(C("loans") - C("closed"), C("loans"), 1),
            }
        )
        .orderBy("issue_year", "grade")
    )


def profit_by_grade(clean: DataFrame) -> DataFrame:
    """Closed loans per grade: count, mean rate, default percent, profit in millions, return percent."""
    closed = clean.where(C("is_closed") == 1)
    return (
        closed.groupBy("grade")
        .agg(
            F.count(F.lit(1)).alias("closed_loans"),
            round_half_away(exact_avg("int_rate"), 2).alias("avg_int_rate"),
            pct(F.sum("is_default"), F.count(F.lit(1)), 1).alias("default_pct"),
            round_half_away(exact_sum("net_profit") / F.lit(1e6), 1).alias("net_profit_musd"),
            pct(exact_sum("net_profit"), exact_sum("funded_amnt"), 2).alias("roi_pct"),
        )
        .orderBy("grade")
    )


def risk_segment_summary(scored_loans: DataFrame) -> DataFrame:
    """Per risk segment: loans, closed, default percent, mean rate, return on closed funding."""
    return (
        scored_loans.groupBy("risk_segment")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.coalesce(F.sum("is_closed"), F.lit(0)).cast("long").alias("closed"),
            pct(F.sum("is_default"), F.sum("is_closed"), 1).alias("default_pct"),
            round_half_away(exact_avg("int_rate"), 2).alias("avg_int_rate"),
            pct(exact_sum("net_profit"), exact_sum(F.when(C("is_closed") == 1, C("funded_amnt"))), 2).alias("roi_pct"),
        )
        .orderBy("risk_segment")
    )


def vintage_open_share(vintage_df: DataFrame, grade: str = "A") -> DataFrame:
    return vintage_df.where(C("grade") == grade).select("issue_year", "pct_still_open").orderBy("issue_year")


def vintage_pivot(vintage_df: DataFrame, grades=GRADES) -> DataFrame:
    """Default percent by issue year with one column per grade; absent cells are null."""
    return (
        vintage_df.groupBy("issue_year")
        .pivot("grade", list(grades))
        .agg(F.first("default_pct"))
        .select("issue_year", *[C(g).cast("double").alias(g) for g in grades])
        .orderBy("issue_year")
    )


def mature_vintages(pivot: DataFrame, lo: int = MATURE_FROM, hi: int = MATURE_TO) -> DataFrame:
    return pivot.where(C("issue_year").between(lo, hi)).orderBy("issue_year")
