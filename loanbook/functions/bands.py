"""Banding of borrower attributes and the rule-based risk score.

``band`` cuts a numeric column at strict upper bounds.  A null value gets
``null_label`` (``'Unknown'`` by default) rather than the top band, and a value
below the first cut, negative ones included, falls in the first band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Income cuts in dollars and their labels.
INCOME_CUTS = (40000, 70000, 100000)
INCOME_LABELS = ("1. <40k", "2. 40-70k", "3. 70-100k", "4. 100k+")

# Debt-to-income cuts in percent and their labels.
DTI_CUTS = (10, 20, 30)
DTI_LABELS = ("1. <10", "2. 10-20", "3. 20-30", "4. 30+")

# Credit-score cuts on the midpoint of the score range, and their labels.
FICO_CUTS = (670, 700, 740)
FICO_LABELS = ("1. <670", "2. 670-699", "3. 700-739", "4. 740+")

# Risk points per credit-score band and per debt-to-income band; an unknown band scores 1.
FICO_POINTS = {"4. 740+": 0, "3. 700-739": 1, "2. 670-699": 2, "1. <670": 3, UNKNOWN: 1}
DTI_POINTS = {"1. <10": 0, "2. 10-20": 1, "3. 20-30": 2, "4. 30+": 3, UNKNOWN: 1}
UNLISTED_BAND_POINTS = 1

# Risk segments: points at most 4 are low, at most 7 medium, anything above high.
SEGMENT_CUTS = (4, 7)
SEGMENT_LABELS = ("1. Low", "2. Medium", "3. High")
HIGH_RISK = "3. High"


def band(value: Column, cuts: Sequence[float], labels: Sequence[str], null_label: str | None = UNKNOWN) -> Column:
    """Label of the first cut the value is strictly below; the last label above all cuts."""
    if len(labels) != len(cuts) + 1:
        raise ValueError("band needs one label more than cuts")
    expr = F.when(value.isNull(), F.lit(null_label))
    for cut, label in zip(cuts, labels):
        expr = expr.when(value < cut, label)
    return expr.otherwise(labels[-1])


def income_band(annual_inc: Column) -> Column:
    return band(annual_inc, INCOME_CUTS, INCOME_LABELS)


def dti_band(dti: Column) -> Column:
    return band(dti, DTI_CUTS, DTI_LABELS)


def fico_band(fico_mid: Column) -> Column:
    return band(fico_mid, FICO_CUTS, FICO_LABELS)


def _lookup(c: Column, table: dict[str, int], default: int) -> Column:
    expr = None
    for key, points in table.items():
        expr = F.when(c == key, points) if expr is None else expr.when(c == key, points)
    return expr.otherwise(default)


def grade_points(grade: Column) -> Column:
    """Code point of the grade's first letter minus 64: A=1 ... G=7."""
    return F.ascii(grade) - 64


def risk_points(grade: Column, fico_band_col: Column, dti_band_col: Column) -> Column:
    """Grade points + credit-score points + debt-to-income points (1 to 13 for grades A-G)."""
    return (
        grade_points(grade)
        + _lookup(fico_band_col, FICO_POINTS, UNLISTED_BAND_POINTS)
        + _lookup(dti_band_col, DTI_POINTS, UNLISTED_BAND_POINTS)
    ).cast("int")


def risk_segment(points: Column, cuts: Sequence[int] = SEGMENT_CUTS, labels: Sequence[str] = SEGMENT_LABELS) -> Column:
    """Segment label with inclusive upper bounds on the points."""
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(points <= cut, label) if expr is None else expr.when(points <= cut, label)
    return expr.otherwise(labels[-1])
