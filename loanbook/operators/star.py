"""Star schema: a calendar, four dimensions with surrogate keys, and the loan fact.

Dimensions are the distinct values of low-cardinality loan attributes; their
keys are the rank of each row in a fixed order (``assign_row_id``).  The fact
swaps descriptive columns for keys through lookups that broadcast a dimension
only when its counted size is under a bound, and otherwise fall back to a
shuffle join that adaptive execution can still turn into a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import bands, parsing
from loanbook.functions.bands import UNKNOWN
from loanbook.operators.ids import assign_row_id
from loanbook.schemas import BORROWER_COLUMNS, FACT_COLUMNS, SCORED_FACT_COLUMNS

C = F.col

# Calendar of the dashboard model: every day of 2007 through 2018.
CALENDAR_START = "2007-01-01"
CALENDAR_END = "2018-12-31"

# Rows of a dimension that may be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000

# Rows of a dimension small enough to number in one ordered partition.
MAX_LOCAL_KEY_ROWS = 200_000


def star_source(clean: DataFrame) -> DataFrame:
    """Clean loans with descriptive nulls labelled, ready for dimension lookups."""
    return clean.fillna(
        {
            "sub_grade": UNKNOWN,
            "addr_state": UNKNOWN,
            "home_ownership": UNKNOWN,
            "verification_status": UNKNOWN,
            "emp_length": UNKNOWN,
            "purpose": UNKNOWN.lower(),
        }
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day, both ends included: date, year, quarter, month_num, month_name, year_month."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date")
    )
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month_num"),
        F.date_format("date", "MMM").alias("month_name"),
        F.date_format("date", "yyyy-MM").alias("year_month"),
    )


def build_dimension(
    df: DataFrame,
    cols: Sequence[str],
    key: str,
    order: Sequence[str] | None = None,
    max_local_rows: int = MAX_LOCAL_KEY_ROWS,
) -> DataFrame:
    """Distinct rows of ``cols`` numbered 1..N by ``order`` (ascending, by code points).

    The distinct rows are counted first: a dimension within ``max_local_rows``
    is numbered by a window over one ordered partition; a larger one gets the
    distributed numbering of ``assign_row_id``.
    """
    distinct = df.select(*cols).distinct().cache()
    order_cols = list(order or cols)
    if distinct.count() <= max_local_rows:
        keyed = distinct.withColumn(key, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
    else:
        keyed = assign_row_id(distinct, order_cols, id_col=key)
    return keyed.select(key, *cols)


def dim_grade(src: DataFrame) -> DataFrame:
    """(grade, sub_grade) pairs ordered by sub_grade, then grade."""
    return build_dimension(src, ["grade", "sub_grade"], "grade_key", order=["sub_grade", "grade"])


def dim_purpose(src: DataFrame) -> DataFrame:
    return build_dimension(src, ["purpose"], "purpose_key")


def dim_state(src: DataFrame) -> DataFrame:
    renamed = src.select(C("addr_state").alias("state"))
    return build_dimension(renamed, ["state"], "state_key")


def dim_borrower(src: DataFrame) -> DataFrame:
    """Observed combinations of the six borrower attributes (a junk dimension)."""
    return build_dimension(src, BORROWER_COLUMNS, "borrower_key")


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join of ``df`` to a dimension on its natural key columns.

    The dimension is broadcast only when its row count is within the bound;
    a larger one is joined by shuffle.
    """
    small = dim.count() <= max_broadcast_rows
    right = F.broadcast(dim) if small else dim
    return df.join(right, list(on), "left")


def all_dimensions(src: DataFrame) -> dict[str, DataFrame]:
    spark = src.sparkSession
    return {
        "dim_date": dim_date(spark),
        "dim_grade": dim_grade(src),
        "dim_purpose": dim_purpose(src),
        "dim_state": dim_state(src),
        "dim_borrower": dim_borrower(src),
    }


def fact_loans(src: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per clean loan, descriptive columns swapped for surrogate keys."""
    fact = lookup_key(src, dims["dim_grade"], ["grade", "sub_grade"])
    fact = lookup_key(fact, dims["dim_purpose"], ["purpose"])
    fact = lookup_key(fact.withColumn("state", C("addr_state")), dims["dim_state"], ["state"])
    fact = lookup_key(fact, dims["dim_borrower"], BORROWER_COLUMNS)
    return fact.select(*FACT_COLUMNS)


def lean_scored_fact(fact: DataFrame, dim_grade_df: DataFrame, dim_borrower_df: DataFrame) -> DataFrame:
    """The dashboard fact: lean columns, gross loss, and the rule-based risk score."""
    joined = lookup_key(fact, dim_grade_df.select("grade_key", "grade"), ["grade_key"])
    joined = lookup_key(joined, dim_borrower_df.select("borrower_key", "fico_band", "dti_band"), ["borrower_key"])
    out = joined.withColumns(
        {
            "gross_loss": parsing.gross_loss(C("is_default"), C("funded_amnt"), C("total_rec_prncp")),
            "risk_points": bands.risk_points(C("grade"), C("fico_band"), C("dti_band")),
        }
    ).withColumn("risk_segment", bands.risk_segment(C("risk_points")))
    return out.select(*SCORED_FACT_COLUMNS)
