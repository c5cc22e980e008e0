"""Evaluate named measures by any attributes under slicers.

``evaluate`` filters by the slicers, groups by ``by`` and computes every
requested measure in one aggregation.  ``funded_last_year`` shows how a
measure escapes the year slicer: loans are aggregated to (year, by) first,
shifted forward one year, and only then sliced, so last year's funding is
seen through this year's slicer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.measures import measure_columns
from loanbook.functions.numeric import exact_sum, ratio

C = F.col


def slice_rows(df: DataFrame, slicers: Mapping[str, object]) -> DataFrame:
    """Rows with the chosen value, or one of the chosen values, in every named column."""
    for column, value in slicers.items():
        if isinstance(value, (list, tuple, set)):
            df = df.where(C(column).isin(list(value)))
        else:
            df = df.where(C(column) == value)
    return df


def evaluate(
    loans: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    slicers: Mapping[str, object] | None = None,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """One row per ``by`` group (or one row overall) with each measure as a column.

    Slicers on columns in ``ignore`` do not filter this result.
    """
    sliced = slice_rows(loans, {c: v for c, v in (slicers or {}).items() if c not in ignore})
    cols = measure_columns(*measures)
    if by:
        return sliced.groupBy(*by).agg(*cols)
    return sliced.agg(*cols)


def funded_last_year(
    loans: DataFrame,
    by: Sequence[str] = (),
    year_col: str = "issue_year",
    slicers: Mapping[str, object] | None = None,
) -> DataFrame:
    """Funding of the year before, per (year, by): shift first, then apply the slicers.

    ``slicers`` may name the year column; it then selects the years whose
    previous year is reported, while other slicers filter loans as usual.
    """
    slicers = dict(slicers or {})
    year_slice = slicers.pop(year_col, None)
    base = slice_rows(loans, slicers)
    per_year = base.groupBy(C(year_col).alias("_y"), *by).agg(exact_sum("funded_amnt").alias("funded_ly"))
    shifted = per_year.withColumn(year_col, (C("_y") + 1).cast("int")).drop("_y")
    if year_slice is not None:
        shifted = slice_rows(shifted, {year_col: year_slice})
    return shifted


def growth(current: F.Column, previous: F.Column) -> F.Column:
    """(current - previous) / previous, a missing current counting as 0; null when previous is null or 0."""
    return ratio(F.coalesce(current, F.lit(0.0)) - previous, previous)
