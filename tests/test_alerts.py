"""Alerts on missed bills equal a plain count, however the ledger arrives and however often the stream restarts."""

from __future__ import annotations

import datetime
import itertools
import random
import tempfile

from loanbook.streaming import alerts

SCHEMA = "id long, payment_no long, due_on date, paid_on date, amount double"


def plain_alerts(rows: list[tuple]) -> set[tuple]:
    found = set()
    for loan, bills in itertools.groupby(sorted({r for r in rows if r[2]}, key=lambda r: (r[0], r[2], r[1])), key=lambda r: r[0]):
        runs = [(missed, list(run)) for missed, run in itertools.groupby(bills, key=lambda r: r[3] is None)]
        for place, (missed, run) in enumerate(runs, start=1):
            if missed and len(run) >= 3:
                found.add((loan, run[0][1], run[0][2], run[2][2], len(run), place == len(runs)))
    return found


def test_any_arrival_order_ends_in_the_same_alerts(spark):
    # A made-up ledger; later rows join, split and end runs that were reported before.
    rng, folder = random.Random(7), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = lambda n: datetime.date(2016, 1, 15) + datetime.timedelta(30 * n)
    rows = [(loan, n, day(n), None if rng.random() < 0.6 else day(n), 1.0) for loan in range(60) for n in range(1, rng.randrange(3, 25))]
    rows += [(5, 99, None, day(3), 1.0)]
    arriving = rows + rng.sample(rows, 100)
    rng.shuffle(arriving)
    seen = []
    for part in range(4):
        batch = arriving[part::4]
        seen += batch
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/ledger")
        found = alerts.follow_bills(spark, f"{folder}/ledger", f"{folder}/run", files_at_once=1).collect()
        assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_alerts(seen)
    assert alerts.follow_bills(spark, f"{folder}/ledger", f"{folder}/run").count() == len(plain_alerts(rows))


def test_a_ledger_without_bills_raises_nothing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], SCHEMA).coalesce(1).write.parquet(f"{folder}/ledger")
    assert alerts.follow_bills(spark, f"{folder}/ledger", f"{folder}/run").count() == 0


def test_bills_move_once_and_are_judged_without_python(spark):
    runs = alerts.missed_runs(spark.createDataFrame([], "id long, payment_no long, due_on date, missed boolean"))
    plan = runs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Pandas" not in plan and "Python" not in plan
