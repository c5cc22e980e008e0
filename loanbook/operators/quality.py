"""Data-quality checks that return small DataFrames instead of printing.

Each check is one aggregation over the table it audits (partial aggregates
per task, one small exchange), so it costs one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.numeric import exact_sum, pct, round_half_away
from loanbook.operators.clean import REQUIRED
from loanbook.schemas import LOAN_RECORD_COLUMNS

C = F.col


def _count(cond) -> F.Column:
    return F.count_if(cond).cast("long")


def loan_status_counts(current: DataFrame) -> DataFrame:
    """(loan_status, n): loans per status, null its own group, largest first."""
    return (
        current.groupBy("loan_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(C("n").desc(), C("loan_status").asc_nulls_last())
    )


def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """rows, distinct_ids, duplicates, repeated_rows and multi_version_ids of delivered records.

    Whole rows are compared on all columns with nulls equal (grouping
    semantics); copies are collapsed map-side before the exchange.
    """
    whole = records.groupBy(*LOAN_RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = whole.groupBy("id").agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("record_ts").alias("_ts"),
    )
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicates"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
        _count(C("_ts") > 1).alias("multi_version_ids"),
    )


def dropped_incomplete(current: DataFrame) -> DataFrame:
    """How many current loans cleaning drops for a missing amount, issue month or grade."""
    amount, issue, grade = (C(c).isNull() for c in REQUIRED)
    any_missing = amount | issue | grade
    return current.agg(
        _count(amount).alias("no_amount"),
        _count(issue).alias("no_issue"),
        _count(grade).alias("no_grade"),
        _count(any_missing).alias("dropped"),
        _count(~any_missing).alias("kept"),
    )


def clean_totals(clean: DataFrame) -> DataFrame:
    """rows, defaults and closed loans of the clean table; 0 on an empty table."""
    return clean.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.coalesce(F.sum("is_default"), F.lit(0)).cast("long").alias("defaults"),
        F.coalesce(F.sum("is_closed"), F.lit(0)).cast("long").alias("closed"),
    )


def null_audit(clean: DataFrame) -> DataFrame:
    """Missing income, debt-to-income and issue dates; 0 when none."""
    return clean.agg(
        _count(C("annual_inc").isNull()).alias("null_income"),
        _count(C("dti").isNull()).alias("null_dti"),
        _count(C("issue_date").isNull()).alias("null_date"),
    )


def default_rate_by_grade(clean: DataFrame, grade_col: str = "grade") -> DataFrame:
    """(grade, closed_loans, default_pct): percent defaults among closed loans, 1 decimal."""
    closed = clean.where(C("is_closed") == 1)
    return (
        closed.groupBy(C(grade_col).alias("grade"))
        .agg(
            F.count(F.lit(1)).alias("closed_loans"),
            pct(F.sum("is_default"), F.count(F.lit(1)), 1).alias("default_pct"),
        )
        .orderBy("grade")
    )


def orphan_keys(fact: DataFrame) -> DataFrame:
    """Fact rows whose dimension lookup failed, per dimension; all should be 0."""
    return fact.agg(
        _count(C("grade_key").isNull()).alias("no_grade"),
        _count(C("purpose_key").isNull()).alias("no_purpose"),
        _count(C("state_key").isNull()).alias("no_state"),
        _count(C("borrower_key").isNull()).alias("no_borrower"),
    )


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each named table, one aggregation per table."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_star(clean: DataFrame, fact: DataFrame, dim_grade_df: DataFrame) -> DataFrame:
    """Default percent by grade through the star against the flat table; every row should match."""
    flat = default_rate_by_grade(clean).select("grade", C("default_pct").alias("clean_pct"))
    star_rows = fact.join(dim_grade_df.select("grade_key", "grade"), "grade_key")
    star = default_rate_by_grade(star_rows).select("grade", C("default_pct").alias("star_pct"))
    joined = flat.join(star, "grade", "full")
    return joined.select(
        "grade",
        "clean_pct",
        "star_pct",
        C("clean_pct").eqNullSafe(C("star_pct")).alias("matches"),
    ).orderBy("grade")


def control_totals(scored_fact: DataFrame) -> DataFrame:
    """rows, funded and interest (whole numbers) and default percent (2 decimals) of a fact."""
    return scored_fact.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        round_half_away(exact_sum("funded_amnt"), 0).alias("funded"),
        round_half_away(exact_sum("total_rec_int"), 0).alias("interest"),
        pct(F.sum("is_default"), F.sum("is_closed"), 2).alias("default_pct"),
    )
