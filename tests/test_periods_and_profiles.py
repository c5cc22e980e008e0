"""Measures by period, profiles and forecasts against separate reports or plain Python over the same loans."""

from __future__ import annotations

from collections import defaultdict

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from loanbook.functions.measures import MEASURES
from loanbook.plans import dashboard, forecast, jobs, measures, periods, profiles


@pytest.fixture(scope="module")
def scored(spark, sf0001):
    return jobs.scored_stage(spark, sf0001).cache()


def test_period_measures_equal_the_fixed_reports(spark, sf0001, scored):
    found = jobs.measures_by_period(spark, sf0001).cache()
    assert found.columns[:3] == ["grain", "period_start", "grade"] and found.columns[3:] == list(periods.ALL_MEASURES)
    grades = scored.select("grade").distinct().count() + 1
    sizes = {r.grain: r["count"] for r in found.groupBy("grain").count().collect()}
    assert sizes == {"month": 144 * grades, "quarter": 48 * grades, "year": 12 * grades, "all": grades}
    years = found.where("grain = 'year'").withColumn("issue_year", F.year("period_start"))
    by_grade = years.where("grade IS NOT NULL AND loans > 0").select("issue_year", "grade", *MEASURES)
    assert_same_rows(by_grade.toPandas(), dashboard.measures_by_grade_year(scored).toPandas())
    totals = years.where("grade IS NULL").withColumnRenamed("issue_year", "year")
    funded = dashboard.funded_by_year(scored)
    known = totals.where("total_funded IS NOT NULL OR funded_ly IS NOT NULL")
    assert_same_rows(known.select(funded.columns).toPandas(), funded.toPandas())
    variance = dashboard.budget_variance(scored)
    assert_same_rows(totals.where("year >= 2016").select(variance.columns).toPandas(), variance.toPandas())
    quarters = found.where("grain = 'quarter' AND grade IS NULL AND (total_funded IS NOT NULL OR funded_ly IS NOT NULL)")
    quarters = quarters.select(F.year("period_start").alias("year"), F.quarter("period_start").alias("quarter"), "total_funded", "funded_ly", "funded_yoy")
    assert_same_rows(quarters.toPandas(), dashboard.funded_by_quarter(scored).toPandas())
    sums = [r[1:] for r in found.where("grade IS NULL").groupBy("grain").agg(F.sum("loans"), F.sum("total_funded"), F.sum("budget")).collect()]
    assert len(set(sums)) == 1


def test_period_measures_by_any_attribute_under_slicers(scored):
    slicers = {"grade": ["B", "C"], "term_months": 36}
    names = ["default_rate", "funded_ly", "budget", "variance"]
    found = periods.measures_by_period(scored, names, ["home_ownership"], slicers, ["year", "all"], years=[2016])
    assert found.columns == ["grain", "period_start", "home_ownership", *names]
    rows = {(r.grain, r.home_ownership): r for r in found.collect()}
    want = measures.evaluate(scored, ["default_rate", "total_funded"], ["home_ownership"], {**slicers, "issue_year": 2016}).collect()
    last = {r.home_ownership: r.funded_ly for r in measures.funded_last_year(scored, ["home_ownership"], slicers={**slicers, "issue_year": 2016}).collect()}
    budget = dashboard.budget_variance(scored, first_year=2016, last_year=2016).first().budget
    for r in want:
        for grain in ("year", "all"):
            row = rows[grain, r.home_ownership]
            assert (row.default_rate, row.funded_ly, row.budget) == (r.default_rate, last.get(r.home_ownership), budget)
            assert row.variance == pytest.approx(r.total_funded - budget)
    assert rows["all", None].budget == budget


def test_every_profile_level_equals_its_own_query(scored):
    found = profiles.default_rate_by_profile(scored).toPandas()
    for level in ([], ["grade"], ["income_band", "dti_band"], list(profiles.PROFILE)):
        others = [c for c in profiles.PROFILE if c not in level]
        own = found[found[level].notna().all(axis=1) & found[others].isna().all(axis=1)]
        want = measures.evaluate(scored, profiles.OUTCOMES, level).toPandas()
        assert_same_rows(own[[*level, *profiles.OUTCOMES]], want)
    assert found.loans.sum() == 16 * scored.count()


def test_approvals_by_profile(spark):
    clean = spark.createDataFrame(
        [("1. <670", "1. <10", None, 1, 1, -50.0, 100.0), ("1. <670", "1. <10", "Unknown", 1, 0, 20.0, 100.0), ("4. 740+", "Unknown", "2 years", 0, 0, None, 9.0)],
        "fico_band string, dti_band string, emp_length string, is_closed int, is_default int, net_profit double, funded_amnt double",
    )
    declined = spark.createDataFrame([(0.0, "5%", None), (0.0, " 5% ", None), (None, "n/a", "2 years"), (700.0, None, "1 year")], "risk_score double, dti_ratio string, emp_length string")
    found = {tuple(r[:3]): tuple(r[3:]) for r in profiles.approval_by_profile(clean, declined).collect()}
    assert found == {
        ("1. <670", "1. <10", "Unknown"): (2, 2, 0.5, 0.5, pytest.approx(-0.15)), ("4. 740+", "Unknown", "2 years"): (1, 0, 1.0, None, None),
        ("Unknown", "Unknown", "2 years"): (0, 1, 0.0, None, None), ("3. 700-739", "Unknown", "1 year"): (0, 1, 0.0, None, None),
    }


def test_break_even_rate_leaves_no_profit(scored):
    found = profiles.break_even_rates(scored).collect()
    groups = defaultdict(list)
    for r in scored.where("is_closed = 1 AND int_rate IS NOT NULL AND net_profit IS NOT NULL").collect():
        groups[r.grade, r.sub_grade or "Unknown", r.term_months].append(r)
    assert {tuple(r[:3]): r.closed_loans for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        loans = groups[tuple(r[:3])]
        interest, profit = sum(x.total_rec_int for x in loans), sum(x.net_profit for x in loans)
        if interest:
            assert profit + interest * (r.break_even_rate / r.int_rate - 1) == pytest.approx(0, abs=1e-6 * interest)
            assert (r.margin < 0) == (profit < 0)


def test_forecast_follows_like_loans(spark, sf0001):
    names = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), start=1)}
    clean = jobs.clean_stage(spark, sf0001, keep=("last_pymnt_d",)).collect()
    found = {(r.as_of, r.issue_year): tuple(r[2:]) for r in jobs.vintage_forecast(spark, sf0001).collect()}
    want = {}
    for as_of, end in (("latest", 10**6), ("2015-12", 2015 * 12 + 12)):
        loans = []
        for r in clean:
            issued = r.issue_date.year * 12 + r.issue_date.month
            last = int(r.last_pymnt_d[4:]) * 12 + names[r.last_pymnt_d[:3]] if r.last_pymnt_d else 0
            if issued <= end:
                known = last <= end
                age = max(0, last - issued) if known else end - issued
                loans.append((r.issue_year, (r.grade, r.term_months), age, known and r.is_default, known and r.is_closed and not r.is_default))

        def chance(like, age, memory={}):
            own = [x for x in loans if x[1] == like and x[2] >= age]
            if not own:
                return 0.0
            if (as_of, like, age) not in memory:
                bad, good = (sum(bool(x[i]) for x in own if x[2] == age) for i in (3, 4))
                memory[as_of, like, age] = (bad + (len(own) - bad - good) * chance(like, age + 1)) / len(own)
            return memory[as_of, like, age]

        for year in {x[0] for x in loans}:
            own = [x for x in loans if x[0] == year]
            running = [x for x in own if not x[3] and not x[4]]
            bad = sum(bool(x[3]) for x in own)
            want[as_of, year] = (len(own), len(running), bad, pytest.approx((bad + sum(chance(x[1], x[2] + 1) for x in running)) / len(own)))
    assert found == want


def test_forecast_of_nothing(spark, sf0001):
    none = jobs.clean_stage(spark, sf0001, keep=("last_pymnt_d",)).where("id < 0")
    assert forecast.vintage_forecast(none).count() == 0
