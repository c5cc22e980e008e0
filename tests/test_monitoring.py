"""Early-warning reports against plain Python over the same rows, and the retiring of table versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from loanbook.plans import jobs, monitoring
from loanbook.sources import store, tables


def test_default_curves_follow_the_loans_at_risk(spark, sf0001):
    clean = jobs.clean_stage(spark, sf0001, keep=("last_pymnt_d",))
    names = {m: i for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), start=1)}
    years = defaultdict(list)
    for r in clean.select("issue_year", "issue_date", "last_pymnt_d", "is_closed", "is_default").collect():
        last = r.last_pymnt_d and int(r.last_pymnt_d[4:]) * 12 + names[r.last_pymnt_d[:3]]
        age = max(0, last - r.issue_date.year * 12 - r.issue_date.month) if last else 0
        years[r.issue_year].append((age, r.is_default, r.is_closed - r.is_default))
    want = []
    for year, loans in sorted(years.items()):
        stay, total = 1.0, 0.0
        for a in range(max(loans)[0] + 1):
            risk = sum(x[0] >= a for x in loans)
            bad, good = (sum(x[i] for x in loans if x[0] == a) for i in (1, 2))
            total += stay * bad / risk
            stay *= 1 - (bad + good) / risk
            want.append((year, a, risk, bad, good, pytest.approx(total)))
    assert [tuple(r) for r in jobs.default_cohort_curves(spark, sf0001).collect()] == want


def test_drivers_add_up_to_the_change_of_the_default_rate(spark):
    rows = [(2013, "A", 0, 1), (2014, "A", 1, 1), (2014, "B", 1, 1), (2013, "B", 0, 1), (2015, "B", 1, 1), (2016, None, 1, 1),
            (2016, "A", 0, 1), (2015, "A", 0, 1), (2015, "A", 0, 0), (2012, "A", 1, 1), (2013, "C", 0, 1)]
    clean = spark.createDataFrame(rows, "issue_year int, grade string, is_default int, is_closed int")
    got = {r.value: r for r in monitoring.default_rate_drivers(clean, attributes=["grade"]).collect()}
    assert got["A"][2:6] == (2, 2, 0.5, 0.0) and got["C"][2:6] == (1, 0, 0.0, None) and got["Unknown"][2:6] == (0, 1, None, 1.0)
    assert got["A"].mix_effect == pytest.approx((2 / 4 - 2 / 5) * (1 / 2 - 2 / 5)) and got["A"].rate_effect == pytest.approx(-0.25)
    assert got["C"].rate_effect == 0 and got["Unknown"].mix_effect == 0
    assert sum(r.mix_effect + r.rate_effect for r in got.values()) == pytest.approx(2 / 4 - 2 / 5)
    assert monitoring.default_rate_drivers(clean.where("issue_year < 2015"), attributes=["grade"]).count() == 0


def test_roll_rates_count_bills_missed_in_a_row(spark, sf0001):
    payments = tables.loan_payments(spark, sf0001)
    loans, want = defaultdict(set), Counter()
    for r in payments.where("due_on is not null").collect():
        loans[r.id].add((r.due_on, r.payment_no, r.paid_on is None))
    for bills in loans.values():
        run = 0
        for due, _, missed in sorted(bills):
            want[due.replace(day=1), run, missed] += 1
            run = run + 1 if missed else 0
    got = jobs.missed_payment_roll_rates(spark, sf0001).collect()
    assert [(r.due_month, r.missed_before) for r in got] == sorted({k[:2] for k in want})
    for r in got:
        missed, paid = (want[r.due_month, r.missed_before, x] for x in (True, False))
        assert (r.bills, r.missed, r.roll_rate) == (missed + paid, missed, pytest.approx(missed / (missed + paid)))


def test_vintages_are_shown_as_known_at_each_month_end(spark):
    # Made-up versions: repeated, late, replaced within a month, losing its grade, and a month without any.
    rows = [
        (1, "2016-01-05", "Dec-2015", "Current", "A"), (1, "2016-01-05", "Dec-2015", "Current", "A"),
        (1, "2016-04-02", "Dec-2015", "Charged Off", "A"), (2, "2016-01-09", "Dec-2015", "Current", "B"),
        (2, "2016-01-20", "Dec-2015", "Fully Paid", "B"), (3, "2016-02-01", "Jan-2016", "Current", "C"),
        (3, "2016-04-30", "Jan-2016", "Current", None), (4, "2016-05-01", None, "Current", "A"),
    ]
    records = spark.createDataFrame(rows, "id long, ts string, issue_d string, loan_status string, grade string")
    records = records.selectExpr("*", "timestamp(ts) as record_ts", "1.0D as loan_amnt")
    got = [(r.month_start.month, *r[1:]) for r in monitoring.vintage_monitor(records).collect()]
    early = [(m, 2015, 2, 1, 0, 0.0) for m in (1, 2, 3)]
    assert got == sorted([*early, (2, 2016, 1, 0, 0, None), (3, 2016, 1, 0, 0, None), (4, 2015, 2, 2, 1, 0.5), (5, 2015, 2, 2, 1, 0.5)])


def test_last_month_of_the_vintages_agrees_with_the_clean_loans(spark, sf0001):
    found = jobs.vintage_monitor(spark, sf0001).collect()
    last = {r.issue_year: (r.loans, r.closed_loans, r.defaults) for r in found if r.month_start == found[-1].month_start}
    clean = jobs.clean_stage(spark, sf0001).groupBy("issue_year").agg({"id": "count", "is_closed": "sum", "is_default": "sum"})
    assert last == {r.issue_year: (r["count(id)"], r["sum(is_closed)"], r["sum(is_default)"]) for r in clean.collect()}


def test_old_versions_are_retired_and_the_newest_stays(spark, sf0001, tmp_path):
    got = [tuple(r) for r in jobs.retire_table_versions(spark, sf0001).orderBy("version").collect()]
    assert [(v, readable) for v, _, readable in got] == [(1, False), (2, True), (3, True)]
    assert 0 < got[0][1] < got[1][1] < got[2][1] == jobs.clean_stage(spark, sf0001).count()
    table = f"{tmp_path}/numbers"
    paths = [store.publish(spark.range(n), table) for n in (1, 2, 3)]
    assert store.retire_versions(spark, table, keep=0) == paths[:2]
    assert store.retire_versions(spark, table, keep=0) == []
    assert store.read_current(spark, table).count() == 3
    assert sorted(p.name for p in (tmp_path / "numbers").iterdir()) == sorted(["_commits", paths[2].rsplit("/", 1)[-1]])


def test_versions_of_other_runs_are_not_deleted(spark, tmp_path, monkeypatch):
    table = f"{tmp_path}/numbers"
    store.publish(spark.range(1), table)
    monkeypatch.setattr(store, "_written", set())
    store.publish(spark.range(2), table)
    assert store.retire_versions(spark, table, keep=1) == []
    assert len(store.committed_versions(spark, table)) == 2
