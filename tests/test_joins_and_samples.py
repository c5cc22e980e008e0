"""As-of joins, weighted samples, frequent titles, repeat borrowers and multi-line files against plain versions."""

from __future__ import annotations

import csv
import datetime
import io
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.operators import linkage
from loanbook.operators.sampling import priority_sample
from loanbook.plans import analytics, jobs
from loanbook.sources import multiline, tables


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_bills_show_what_was_known_on_their_due_day(spark, request, folder):
    data = request.getfixturevalue(folder)
    versions = defaultdict(dict)
    for r in tables.loan_records(spark, data).select("id", "record_ts", "loan_status", "out_prncp").collect():
        versions[r.id][r.record_ts] = (r.loan_status, r.out_prncp)
    want = {}
    for r in tables.loan_payments(spark, data).where("due_on IS NOT NULL").collect():
        end = datetime.datetime.combine(r.due_on, datetime.time()) + datetime.timedelta(1)
        at = max((t for t in versions[r.id] if t < end), default=None)
        want[r.id, r.payment_no] = (r.due_on, r.paid_on is None, at, *versions[r.id].get(at, (None, None)))
    found = jobs.bills_as_known(spark, data).collect()
    assert len(found) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in found} == want


def test_weighted_samples_estimate_totals_without_bias(spark):
    rng = np.random.default_rng(3)
    rows = [(i, float(round(a, 2)), "AB"[i % 3 == 0]) for i, a in enumerate(rng.lognormal(9, 1, 3000))]
    loans = spark.createDataFrame(rows, "id long, amount double, grade string").repartition(7).cache()
    total, share = sum(r[1] for r in rows), sum(r[1] for r in rows if r[2] == "B")
    funded, counted, part = [], [], []
    for seed in range(25):
        drawn = priority_sample(loans, "amount", 400, seed).collect()
        assert len(drawn) == len({r.id for r in drawn}) == 400 and min(r.weight for r in drawn) >= 1
        funded.append(sum(r.weight * r.amount for r in drawn) / total)
        part.append(sum(r.weight * r.amount for r in drawn if r.grade == "B") / share)
        counted.append(sum(r.weight for r in drawn) / len(rows))
    assert max(abs(x - 1) for x in funded) < 0.15 and abs(np.mean(funded) - 1) < 0.02
    assert abs(np.mean(part) - 1) < 0.04 and abs(np.mean(counted) - 1) < 0.05
    again = priority_sample(loans.repartition(3), "amount", 400, 24).collect()
    assert {tuple(r) for r in again} == {tuple(r) for r in drawn}
    assert {r.weight for r in priority_sample(loans, "amount", 3000).collect()} == {1.0}


def test_frequent_titles_are_found_among_very_many(spark):
    # Made-up titles: some just above and below the border, and a long tail that fills any table.
    counts = {"nurse": 4000, "Sales  Rep": 1010, "cook": 1000, "driver": 890, "clerk": 850}
    rare = 100_000 - sum(counts.values())
    rows = [(t, n) for t, n in counts.items()]
    frequent = spark.createDataFrame(rows, "emp_title string, n int").select("emp_title", F.explode(F.sequence(F.lit(1), "n")).alias("i"))
    loans = frequent.union(spark.range(rare).select(F.concat(F.lit("title "), F.col("id").cast("string")), F.lit(1)))
    loans = loans.union(spark.createDataFrame([(None, 1), (" ", 1)], "emp_title string, i int")).repartition(9)
    found = analytics.frequent_job_titles(loans.withColumn("addr_state", F.lit(None).cast("string"))).collect()
    assert {r.title for r in found} == {"nurse", "sales rep", "cook"} and {(r.state, r.titled_loans) for r in found} == {("Unknown", 100_000)}
    exact = {"nurse": 4000, "sales rep": 1010, "cook": 1000}
    assert all(abs(r.loans - exact[r.title]) <= 100 for r in found)


def test_records_span_lines_and_blocks(spark):
    # Made-up notes with line breaks, quotes, commas, blank lines and a carriage return.
    rng, folder = random.Random(9), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = ["a", "b c", "\n", "\n\n", '"', ",", "ü", " ", "\r", "x" * 50]
    want, lines = [], 0
    for name in ("one.csv", "two.csv"):
        rows = [[str(i), "".join(rng.choices(parts, k=rng.randrange(12))), rng.choice(["", "end"])] for i in range(600)]
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows([["id", "note", "last"], *rows])
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(out.getvalue())
        want += [tuple(x or None for x in row) for row in rows]
        lines += out.getvalue().count("\n") - 1
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for size in ("128m", "700"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "0")
            found = multiline.read_multiline_csv(spark, folder, ["id", "note", "last"]).collect()
            assert Counter(tuple(r[:3]) for r in found) == Counter(want)
            assert sum(r.n_lines for r in found) == lines
        assert multiline.records(spark, folder).select("file", "block").distinct().count() > 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_only_records_that_span_blocks_move(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/one.csv", "w") as file:
        file.write('id,note\n1,"a\nb"\n')
    plan = multiline.records(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_repeat_borrowers_are_found_by_their_details_alone(spark):
    # Made-up borrowers: every fifth one applies again, with a typing error and one detail missing or changed.
    rng = random.Random(5)
    titles = [a + b for a in ("Nurse", "Driver", "Sales clerk", "Cook", "Teacher") for b in ("", " II", " at Hillside", ", night shift")]
    rows = []
    for i in range(3000):
        row = [rng.choice(titles), f"{rng.randrange(10)} years", rng.choice(["RENT", "OWN"]), 1000.0 * rng.randrange(20, 120),
               f"{rng.randrange(900)}xx", round(rng.uniform(0, 40), 2), 5.0 * rng.randrange(130, 160)]
        rows.append((i, *row))
        if i % 5 == 0:
            row[0] = row[0].upper().replace(" ", "   ")[:-1]
            row[rng.choice([1, 3, 4, 5])] = None
            rows.append((10_000 + i, *row))
    schema = "id long, emp_title string, emp_length string, home_ownership string, annual_inc double, zip_code string, dti double, fico_range_low double"
    found = linkage.same_borrowers(spark.createDataFrame(rows, schema)).collect()
    pairs = {(r.id, r.other_id) for r in found}
    right = {(10_000 + i, i) for i in range(0, 3000, 5)}
    assert len(found) == len(pairs) and len(pairs & right) >= 0.97 * len(right) and len(pairs - right) <= 0.02 * len(pairs)
    assert all(0.5 <= r.match_probability <= 1 for r in found)
    assert linkage.same_borrowers(spark.createDataFrame(rows[1:3], schema)).count() == 0
