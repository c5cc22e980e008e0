"""Parsing and flag expressions for the delivered loan columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan statuses that end a loan badly or well; matched as the cleaning rules say:
# 'Charged Off' anywhere in the text or exactly 'Default' is a default, and a
# default or 'Fully Paid' anywhere in the text closes the loan.
CHARGED_OFF = "Charged Off"
DEFAULT = "Default"
FULLY_PAID = "Fully Paid"

# Issue and payment months are written like 'Dec-2015'.
MONTH_PATTERN = r"(?i)^(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)-[0-9]{4}\z"


def parse_term(term: Column, lenient: bool = False) -> Column:
    """First run of digits as an integer: ' 36 months' -> 36; null stays null.

    A non-null term without digits stops the job, or gives null when lenient.
    """
    digits = F.regexp_extract(term, r"(\d+)", 1)
    parsed = F.when(digits != "", digits.try_cast("int"))
    if lenient:
        return parsed
    return F.when(term.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable term: "), term)).cast("int"))
    )


def parse_month(text: Column) -> Column:
    """'Dec-2015' -> 2015-12-01, null when the text is not a month of that form."""
    return F.when(text.rlike(MONTH_PATTERN), F.try_to_date(F.concat(F.lit("01-"), text), "dd-MMM-yyyy"))


def parse_issue_month(issue_d: Column, lenient: bool = False) -> Column:
    """Issue month as the first day of the month; unparseable text stops the job unless lenient."""
    parsed = parse_month(issue_d)
    if lenient:
        return parsed
    return F.when(issue_d.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable issue month: "), issue_d)).cast("date"))
    )


def month_index(d: Column) -> Column:
    """Months since year 0, so month differences are plain subtraction."""
    return F.year(d) * 12 + F.month(d)


def is_default(status: Column) -> Column:
    """1 when the status is a default, else 0 (null status gives 0)."""
    return F.when(status.contains(CHARGED_OFF) | (status == DEFAULT), 1).otherwise(0)


def is_closed(status: Column) -> Column:
    """1 when the loan has ended, paid or defaulted, else 0 (null status gives 0)."""
    ended = status.contains(CHARGED_OFF) | (status == DEFAULT) | status.contains(FULLY_PAID)
    return F.when(ended, 1).otherwise(0)


def fico_midpoint(low: Column, high: Column) -> Column:
    return (low + high) / F.lit(2.0)


def net_profit(closed: Column, funded: Column, prncp: Column, interest: Column, late_fee: Column, recoveries: Column) -> Column:
    """Interest + late fees + recoveries - principal not repaid, for closed loans only."""
    return F.when(closed == 1, interest + late_fee + recoveries - (funded - prncp))


def gross_loss(default: Column, funded: Column, prncp: Column) -> Column:
    """Principal not repaid on a default, before recoveries; null for other loans."""
    return F.when(default == 1, funded - prncp)


def normalise_text(c: Column) -> Column:
    """Trim, collapse every run of white space to one space, lower-case; empty gives null."""
    squeezed = F.regexp_replace(c, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(squeezed, r"^ | $", "")
    lowered = F.lower(trimmed)
    return F.when(lowered != "", lowered)
