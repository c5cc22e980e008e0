"""Approximate, ranking and model jobs checked against exact brute-force figures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.functions.parsing import normalise_text
from loanbook.plans import analytics, jobs
from loanbook.plans import model as model_ops


@pytest.fixture(scope="module")
def clean_pdf(spark, sf001):
    return jobs.clean_stage(spark, sf001, keep=("emp_title",)).toPandas()


def test_quantiles_are_values_within_rank_tolerance(spark, sf001, clean_pdf):
    got = {r.grade: r for r in jobs.approx_amount_quantiles(spark, sf001).collect()}
    for grade, g in clean_pdf[clean_pdf.funded_amnt.notna()].groupby("grade"):
        vals = np.sort(g.funded_amnt.values)
        n = len(vals)
        assert got[grade].n == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = got[grade][col]
            assert v in set(vals)
            below, at_or_below = (vals < v).sum(), (vals <= v).sum()
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_job_titles_within_five_percent(spark, sf001, clean_pdf):
    got = {r.state: r for r in jobs.approx_distinct_job_titles(spark, sf001).collect()}
    norm = spark.createDataFrame(clean_pdf[["addr_state", "emp_title"]]).select(
        F.coalesce("addr_state", F.lit("Unknown")).alias("state"), normalise_text(F.col("emp_title")).alias("t")
    ).toPandas()
    for state, g in norm.groupby("state"):
        exact = g.t.dropna().nunique()
        assert got[state].loans == len(g) and got[state].titled_loans == g.t.notna().sum()
        assert abs(got[state].titles - exact) <= max(0.05 * exact, 1)


def test_distinct_profiles_within_five_percent(spark, sf001, clean_pdf):
    got = {r.issue_year: r for r in jobs.approx_distinct_profiles(spark, sf001).collect()}
    cols = ["home_ownership", "verification_status", "emp_length", "income_band", "dti_band", "fico_band"]
    prof = clean_pdf[cols].fillna("Unknown")
    for year, g in prof.groupby(clean_pdf.issue_year):
        exact = len(g.drop_duplicates())
        assert got[year].loans == len(g)
        assert abs(got[year].profiles - exact) <= 0.05 * exact


def test_auc_equals_pairwise_count(spark):
    # Made-up scores and labels with ties.
    rows = [(int(s), int(y)) for s, y in zip([1, 2, 2, 3, 3, 3, 5, 1, 4, 2], [0, 0, 1, 1, 0, 1, 1, 0, 0, 1])]
    df = spark.createDataFrame(rows, "s int, y int")
    got = analytics.auc(df, F.col("s"), F.col("y")).first().auc
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_default_model_beats_rule_and_is_calibrated(spark, sf001):
    closed = jobs.scored_stage(spark, sf001).where(F.col("is_closed") == 1)
    model, summary = model_ops.train(closed)
    s = summary.first()
    assert s.n_train > 0 and s.n_test > 0
    assert s.model_auc >= s.score_auc - 0.02
    _, test_rows = model_ops.split(closed)
    scored = model_ops.default_probability(model, test_rows).agg(F.avg("p_default"), F.avg("is_default")).first()
    assert abs(scored[0] - scored[1]) <= 0.05
    open_loans = jobs.clean_stage(spark, sf001).where(F.col("is_closed") == 0)
    probs = model_ops.default_probability(model, open_loans).select("p_default")
    assert probs.where(F.col("p_default").isNull() | (F.col("p_default") < 0) | (F.col("p_default") > 1)).count() == 0


def test_payments_are_reconciled_with_recorded_totals(spark):
    book = spark.createDataFrame([(1, 30.0), (2, 30.0), (3, None), (4, 5.0), (6, 0.0)], "id long, total_pymnt double")
    paid = [(1, 1, 10.0), (1, 2, 20.0), (1, 2, 20.0), (2, 1, 29.99), (3, 1, 7.0), (5, 1, None), (5, 2, 1.0)]
    payments = spark.createDataFrame(paid, "id long, payment_no long, amount double")
    got = {r.id: r[1:] for r in analytics.reconcile_payments(book, payments).collect()}
    assert got.pop(2) == (30.0, 29.99, pytest.approx(-0.01), "amount")
    assert got == {3: (None, 7.0, None, "no_total"), 4: (5.0, 0.0, -5.0, "amount"), 5: (None, 1.0, None, "unknown_loan")}
