"""Eight hand-made loans on the band and score edges, with their expected flags, bands, scores and measures."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from loanbook.operators.budget import budget_monthly
from loanbook.operators.clean import clean_loans, scored
from loanbook.plans import dashboard
from loanbook.plans.measures import evaluate
from loanbook.schemas import LOAN_RECORDS_SCHEMA

CP_PAID = "Does not meet the credit policy. Status:Fully Paid"
CP_OFF = "Does not meet the credit policy. Status:Charged Off"

# Invented loans for the test: (status, grade, issued, funded, rate, income, dti, fico low, fico high,
# principal, interest, late fee, recoveries).
GOLDEN = [
    ("Fully Paid", "A", "Jan-2015", 10000, 6, 39999.99, 9.99, 740, 744, 10000, 900, 0, 0),
    ("Charged Off", "G", "Jan-2016", 20000, 28, 40000, 30, 665, 669, 5000, 4000, 50, 1000),
    ("Current", "B", "Jan-2016", 5000, 10, 70000, 10, 700, 704, 2000, 400, 0, 0),
    ("Default", "C", "Feb-2016", 8000, 14, 100000, 20, 668, 672, 1000, 700, 0, 0),
    (CP_PAID, "C", "Mar-2015", 4000, 13, None, None, None, 704, 4000, 600, 15, 0),
    (CP_OFF, "E", "Jan-2017", 6000, 21, 0, -1, 660, 664, 5500, 1500, 0, 100),
    ("Late (31-120 days)", "D", "Mar-2017", 12000, 18, 99999, 29.99, 738, 742, 3000, 2500, 30, 0),
    (None, "B", "Jan-2015", 2000, 11, 69999, 19.99, 698, 702, 0, 0, 0, 0),
]

EXPECTED = [
    (0, 1, "1. <40k", "1. <10", "4. 740+", 900, None, 1, "1. Low"),
    (1, 1, "2. 40-70k", "4. 30+", "1. <670", -9950, 15000, 13, "3. High"),
    (0, 0, "3. 70-100k", "2. 10-20", "3. 700-739", None, None, 4, "1. Low"),
    (1, 1, "4. 100k+", "3. 20-30", "2. 670-699", -6300, 7000, 7, "2. Medium"),
    (0, 1, "Unknown", "Unknown", "Unknown", 615, None, 5, "2. Medium"),
    (1, 1, "1. <40k", "1. <10", "1. <670", 1100, 500, 8, "3. High"),
    (0, 0, "3. 70-100k", "3. 20-30", "4. 740+", None, None, 6, "2. Medium"),
    (0, 0, "2. 40-70k", "2. 10-20", "3. 700-739", None, None, 4, "1. Low"),
]


def _records(spark):
    rows = []
    for i, (status, grade, issued, funded, rate, inc, dti, lo, hi, prn, intr, late, rec) in enumerate(GOLDEN, start=1):
        rec_row = {c.name: None for c in LOAN_RECORDS_SCHEMA.fields}
        rec_row.update(
            id=i, loan_amnt=float(funded), funded_amnt=float(funded), term=" 36 months", int_rate=float(rate),
            grade=grade, sub_grade=f"{grade}1", issue_d=issued, loan_status=status, purpose="credit_card",
            annual_inc=None if inc is None else float(inc), dti=None if dti is None else float(dti),
            fico_range_low=None if lo is None else float(lo), fico_range_high=float(hi),
            total_rec_prncp=float(prn), total_rec_int=float(intr), total_rec_late_fee=float(late),
            recoveries=float(rec), record_ts=datetime.datetime(2019, 1, 1),
        )
        rows.append(tuple(rec_row[c.name] for c in LOAN_RECORDS_SCHEMA.fields))
    return spark.createDataFrame(rows, LOAN_RECORDS_SCHEMA)


@pytest.fixture(scope="module")
def golden(spark):
    current = _records(spark).withColumn("versions", F.lit(1))
    return scored(clean_loans(current, with_loan_id=False)).orderBy("id").cache()


def test_flags_bands_profit_and_score(golden):
    got = golden.select(
        "is_default", "is_closed", "income_band", "dti_band", "fico_band", "net_profit",
        F.when(F.col("is_default") == 1, F.col("funded_amnt") - F.col("total_rec_prncp")).alias("gross_loss"),
        "risk_points", "risk_segment",
    ).collect()
    for row, want in zip(got, EXPECTED):
        assert tuple(row) == want


def test_measures(golden):
    m = evaluate(golden, ["loans", "closed_loans", "defaulted_loans", "total_funded", "closed_funded", "net_profit",
                          "gross_loss", "default_rate", "roi", "loss_rate", "high_risk_share", "weighted_int_rate"]).first()
    assert (m.loans, m.closed_loans, m.defaulted_loans) == (8, 5, 3)
    assert (m.total_funded, m.closed_funded, m.net_profit, m.gross_loss) == (67000, 48000, -13635, 22500)
    assert m.default_rate == pytest.approx(0.6)
    assert m.roi == pytest.approx(-0.2840625)
    assert m.loss_rate == pytest.approx(0.46875)
    assert m.high_risk_share == pytest.approx(0.25)
    assert m.weighted_int_rate == pytest.approx(0.178806, abs=1e-6)


def test_budget_and_year_over_year(golden):
    budget = budget_monthly(golden).orderBy("month_start").collect()
    assert [(b.month_start, b.budget_funded) for b in budget] == [
        (datetime.date(2016, 1, 1), 13200.0), (datetime.date(2017, 1, 1), 27500.0)]
    years = {r.year: r for r in dashboard.funded_by_year(golden).collect()}
    assert years[2015].funded_ly is None and years[2015].total_funded == 16000
    assert years[2016].funded_yoy == pytest.approx(1.0625)
    assert years[2017].funded_yoy == pytest.approx(-0.454545, abs=1e-6)
    assert years[2018].total_funded is None and years[2018].funded_yoy == pytest.approx(-1)
    var = {r.year: r for r in dashboard.budget_variance(golden, first_year=2015, last_year=2018).collect()}
    assert (var[2015].variance, var[2015].variance_pct, var[2015].variance_color) == (16000, None, "#2E7D32")
    assert (var[2016].variance, var[2016].variance_pct) == (19800, pytest.approx(1.5))
    assert var[2017].variance_color == "#C62828" and var[2017].variance_pct == pytest.approx(-0.345455, abs=1e-6)
    assert 2018 not in var
