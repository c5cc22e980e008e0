"""From current loans to the clean loan table.

Cleaning is one narrow stage per partition: drop loans lacking an amount,
issue month or grade, parse the term and issue month, flag outcomes, band the
borrower and compute net profit.  Only the dense ``loan_id`` needs more than a
projection (see ``assign_row_id``); jobs that never read ``loan_id`` skip it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions import bands, parsing
from loanbook.operators.ids import assign_row_id
from loanbook.schemas import CLEAN_COLUMNS

C = F.col

REQUIRED = ("loan_amnt", "issue_d", "grade")


def incomplete(df: DataFrame, required: Sequence[str] = REQUIRED):
    """Predicate of rows missing any required column."""
    cond = None
    for c in required:
        cond = C(c).isNull() if cond is None else cond | C(c).isNull()
    return cond


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows with every required column present."""
    return df.where(~incomplete(df, required))


def derive_clean_columns(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Parsed, flagged, banded and profit columns added to complete current loans."""
    out = df.withColumns(
        {
            "term_months": parsing.parse_term(C("term"), lenient),
            "issue_date": parsing.parse_issue_month(C("issue_d"), lenient),
            "fico_mid": parsing.fico_midpoint(C("fico_range_low"), C("fico_range_high")),
            "is_default": parsing.is_default(C("loan_status")),
            "is_closed": parsing.is_closed(C("loan_status")),
        }
    )
    return out.withColumns(
        {
            "issue_year": F.year("issue_date"),
            "income_band": bands.income_band(C("annual_inc")),
            "dti_band": bands.dti_band(C("dti")),
            "fico_band": bands.fico_band(C("fico_mid")),
            "net_profit": parsing.net_profit(
                C("is_closed"), C("funded_amnt"), C("total_rec_prncp"), C("total_rec_int"),
                C("total_rec_late_fee"), C("recoveries"),
            ),
        }
    )


def clean_loans(
    current: DataFrame,
    with_loan_id: bool = True,
    keep: Sequence[str] = (),
    lenient: bool = False,
    ranged: bool = False,
) -> DataFrame:
    """The clean loan table from current loans (one row per id).

    ``loan_id`` numbers the loans 1..N in id order.  ``keep`` carries extra
    current-loan columns (such as ``emp_title`` or ``last_pymnt_d``) after the
    clean columns.  Unparseable term or issue month stops the job unless
    ``lenient``, which turns them into nulls.  ``ranged`` tells that the loans
    already lie in ranges of their ids (see ``assign_row_id``).
    """
    derived = derive_clean_columns(drop_incomplete(current), lenient)
    cols = [c for c in CLEAN_COLUMNS if c != "loan_id"] + list(keep)
    if not with_loan_id:
        return derived.select(*cols)
    numbered = assign_row_id(derived.select(*cols), ["id"], id_col="loan_id", ranged=ranged)
    return numbered.select(*CLEAN_COLUMNS, *keep)


def scored(clean: DataFrame) -> DataFrame:
    """Clean loans with ``risk_points`` and ``risk_segment`` added in place."""
    points = bands.risk_points(C("grade"), C("fico_band"), C("dti_band"))
    return clean.withColumn("risk_points", points).withColumn("risk_segment", bands.risk_segment(C("risk_points")))


def cleaning_failures(loans: DataFrame) -> DataFrame:
    """One row per loan and column that cannot be parsed: id, record_ts, source, column_name, value, reason.

    Looks at the loans that cleaning would keep; a null term is no failure.
    """
    digits = F.regexp_extract("term", r"([0-9]+)", 1)
    term = F.when(digits == "", "no_digits").when(digits.isNotNull() & digits.try_cast("int").isNull(), "too_large")
    month = F.when(parsing.parse_month(C("issue_d")).isNull(), "not_a_month")
    checks = F.array(
        F.struct(F.lit("term").alias("column_name"), C("term").alias("value"), term.alias("reason")),
        F.struct(F.lit("issue_d").alias("column_name"), C("issue_d").alias("value"), month.alias("reason")),
    )
    kept = drop_incomplete(loans).where(C("id").isNotNull())
    found = kept.select("id", "record_ts", "source", F.explode(checks).alias("f"))
    return found.select("id", "record_ts", "source", "f.*").where(C("reason").isNotNull())
