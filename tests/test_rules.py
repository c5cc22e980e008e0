"""Results worked out by hand: CSV lines, rounding, returns, failures, fresh exports."""

from __future__ import annotations

import datetime
import math
import random
import shutil
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanbook.functions.numeric import pct
from loanbook.operators.clean import cleaning_failures
from loanbook.plans import analytics, backtest, jobs, servicing
from loanbook.sources import store
from loanbook.sources.loan_files import csv_fields, well_quoted

LONG = "x" * 100_000


@pytest.mark.parametrize(
    "line, fields",
    [
        (",b,c", [None, "b", "c"]),
        ("a,b,", ["a", "b", None]),
        (",,", [None, None, None]),
        ('a,"b, ""c""",d', ["a", 'b, "c"', "d"]),
        (f'"{LONG}",b', [LONG, "b"]),
        ('"' + '""' * 20_000 + '",b', ['"' * 20_000, "b"]),
    ],
)
def test_csv_lines(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")), well_quoted(F.col("line"))).first()
    assert row[0] == fields and row[1]


def test_exact_halves_round_away_from_zero(spark):
    rows = spark.createDataFrame([(23, 80, 1), (-23, 80, 1), (1, 800, 2), (1, 3, 1)], "a long, b long, d int")
    for a, b, digits, expected in [(23, 80, 1, 28.8), (-23, 80, 1, -28.8), (1, 800, 2, 0.13), (1, 3, 1, 33.3)]:
        found = rows.where((F.col("a") == a) & (F.col("b") == b)).select(pct(F.col("a"), F.col("b"), digits)).first()[0]
        assert found == expected


def test_cash_returns(spark):
    issued = datetime.date(2015, 1, 1)
    level = 10_000 * (0.1 / 12) / (1 - (1 + 0.1 / 12) ** -36)
    month = lambda m: datetime.date(2015 + m // 12, m % 12 + 1, 1)
    bills = [(1, m, month(m), level) for m in range(1, 37)] + [(1, 1, month(1), level)]
    bills += [(2, 1, datetime.date(2016, 1, 1), 5_000.0), (3, 1, None, None)]
    loans = [(i, "A", 10_000.0, issued, 1) for i in (1, 2, 3)]
    clean = spark.createDataFrame(loans, "id long, grade string, funded_amnt double, issue_date date, is_closed int")
    paid = spark.createDataFrame(bills, "id long, payment_no long, paid_on date, amount double")
    found = {r.id: r for r in analytics.loan_cash_returns(clean, paid).collect()}
    assert found[1].payments == 36 and abs(found[1].annual_return - 0.105) < 0.001
    assert found[2].annual_return == pytest.approx(-0.5, abs=1e-8)
    assert (found[3].payments, found[3].received, found[3].annual_return) == (0, 0.0, -1.0)


def test_rates_of_many_cash_flows_at_once():
    # Made-up payments: none, one, many, and all but nothing lost or won.
    rng = random.Random(3)
    flows = [[], [(1, 30_000.0)], [(4000, 0.01)], *([(rng.randrange(1, 2500), rng.uniform(0.01, 900)) for _ in range(rng.randrange(1, 60))] for _ in range(500))]
    lists = pa.array([[{"days": d, "amount": a} for d, a in flow] for flow in flows], pa.list_(pa.struct({"days": pa.int32(), "amount": pa.float64()})))
    rates = analytics.flow_rates(lists, pa.array([10_000.0] * len(flows))).to_pylist()
    assert rates[0] == 0
    for flow, rate in list(zip(flows, rates))[1:]:
        assert sum(a * math.exp(-rate * d / 365) for d, a in flow) == pytest.approx(10_000, rel=1e-9)


def test_a_larger_ledger_is_divided_into_more_parts(spark):
    assert servicing.by_loan(spark.range(1000), rows=10).rdd.getNumPartitions() == 100


def test_annualised_return_of_a_loan_paid_in_full(spark):
    interest = 36 * 10_000 * (0.1 / 12) / (1 - (1 + 0.1 / 12) ** -36) - 10_000
    row = (1, "A", 10_000.0, datetime.date(2015, 1, 1), 1, "Jan-2018", 10_000.0, interest, 0.0, 0.0)
    columns = "id long, grade string, funded_amnt double, issue_date date, is_closed int, last_pymnt_d string, " \
              "total_rec_prncp double, total_rec_int double, total_rec_late_fee double, recoveries double"
    found = analytics.annualised_return_by_grade(spark.createDataFrame([row], columns)).first()
    assert found.annualised_return == pytest.approx((1 + 0.1 / 12) ** 12 - 1, abs=1e-6)


def test_cleaning_failures(spark):
    ts = datetime.datetime(2018, 1, 1)
    rows = [(1, " 36 months", "dec-2015"), (2, "n/a", "Foo-2016"), (3, "99999999999 months", "Dec-2015"), (4, None, "2018-07"), (5, "x", None)]
    loans = spark.createDataFrame([(i, t, m, 1.0, "A", ts, "file") for i, t, m in rows],
                                  "id long, term string, issue_d string, loan_amnt double, grade string, record_ts timestamp, source string")
    found = {(r.id, r.column_name, r.reason) for r in cleaning_failures(loans).collect()}
    assert found == {(2, "term", "no_digits"), (2, "issue_d", "not_a_month"), (3, "term", "too_large"), (4, "issue_d", "not_a_month")}


def test_control_totals_follow_the_delivered_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copytree(f"{sf0001}", f"{folder}/data", copy_function=shutil.copyfile)
    data = f"{folder}/data"
    before = jobs.control_totals(spark, data).first()
    half = spark.read.parquet(f"{sf0001}/loan_records.parquet").where("id % 2 = 0").toPandas()
    half["record_ts"] = half["record_ts"].astype("datetime64[us]")
    half.to_parquet(f"{data}/loan_records.parquet")
    spark.catalog.refreshByPath(data)
    after = jobs.control_totals(spark, data).first()
    assert after.rows < before.rows


def test_failed_check_keeps_the_version_before(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    store.publish(spark.range(3), table)

    def refuse(written):
        raise ValueError(written.count())

    with pytest.raises(ValueError, match="5"):
        store.publish(spark.range(5), table, check=refuse)
    assert store.read_current(spark, table).count() == 3


def test_views_and_unsliced_comparison(spark, sf0001):
    src = jobs.star_source_view(spark, sf0001)
    assert src.columns[:3] == ["id", "loan_id", "issue_date"] and src.columns[-1] == "fico_band" and "issue_year" not in src.columns
    assert spark.sql("SELECT count(*) FROM src JOIN fact_loans USING (loan_id)").first()[0] == src.count() > 0
    rows = jobs.grade_comparison_unsliced(spark, sf0001).collect()
    chosen = [r for r in rows if r.selected]
    assert len(rows) > 1 and len(chosen) == 1
    assert {r.selected_default_rate for r in rows} == {chosen[0].default_rate}


def test_merge_records_its_files(spark, sf0001):
    merged = jobs.merge_loan_files(spark, sf0001)
    assert merged.where("id IS NULL").isEmpty() and merged.count() == merged.select("id").distinct().count()
    files = store.read_current(spark, jobs.work_dir(spark, sf0001, "merged", "files"))
    assert files.count() == spark.read.parquet(f"{sf0001}/loan_files.parquet").select("file_name").distinct().count()


def test_star_tables_become_current_together(spark, sf0001, monkeypatch):
    jobs.build_star_schema(spark, sf0001)
    folder = jobs.work_dir(spark, sf0001, "star")
    before = store.current_version(spark, folder)

    def refuse(fact, clean):
        raise ValueError("refused")

    monkeypatch.setattr(jobs, "check_star", refuse)
    with pytest.raises(ValueError, match="refused"):
        jobs.build_star_schema(spark, sf0001)
    assert store.current_version(spark, folder) == before
    fact, grades = (spark.read.parquet(f"{before}/{name}") for name in ("fact_loans", "dim_grade"))
    assert fact.join(grades, "grade_key").count() == fact.count() > 0


def test_loans_without_failures_are_cleaned(spark, odd):
    failures = jobs.cleaning_failures(spark, odd)
    clean = store.read_current(spark, jobs.work_dir(spark, odd, "cleaning", "clean_loans"))
    assert clean.count() > 0 and clean.join(failures, "id").isEmpty()


def test_backtest_models_know_only_the_past(spark):
    # Loans made up for the test.
    rows = [(1, 2010, "Dec-2011"), (2, 2010, "Jan-2012"), (3, 2012, "Feb-2012"), (4, 2011, None)]
    loans = spark.createDataFrame([(i, datetime.date(y, 6, 1), last) for i, y, last in rows], "id long, issue_date date, last_pymnt_d string")
    assert [r.id for r in backtest.known_before(loans, 2012).collect()] == [1]


def test_backtest_picks_the_safer_half(spark):
    # 2012 has nothing to learn from; ties of points go to the lower id.
    rows = [(i, 2012, datetime.date(2012, 1, 1), "Jan-2018", p, int(i == 3), 1, 100.0, 10.0 * i) for i, p in ((5, 2), (4, 1), (3, 2), (2, 4), (1, 9))]
    columns = "id long, issue_year int, issue_date date, last_pymnt_d string, risk_points int, is_default int, is_closed int, funded_amnt double, net_profit double"
    (row,) = backtest.lending_policy_backtest(spark.createDataFrame(rows, columns)).collect()
    assert tuple(row) == (2012, 5, 2, 0.2, pytest.approx(0.3), 0.5, pytest.approx(0.35), None, None)
