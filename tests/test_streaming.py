"""Streaming jobs end equal to their batch counterparts, also across restarts and stops inside a batch."""

from __future__ import annotations

import tempfile

import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from loanbook.plans import jobs
from loanbook.sources import loan_files, store, tables
from loanbook.streaming import jobs as stream_jobs
from loanbook.streaming import upkeep


def same(got, want):
    assert_same_rows(got.toPandas(), want.toPandas())


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stream_results_equal_batch(spark, request, folder):
    data = request.getfixturevalue(folder)
    same(stream_jobs.stream_current_loans(spark, data), jobs.current_stage(spark, data))
    same(stream_jobs.stream_status_counts(spark, data), jobs.loan_status_counts(spark, data))
    same(stream_jobs.stream_monthly_funding(spark, data), jobs.monthly_funded(spark, data))
    same(stream_jobs.stream_file_ingest(spark, data), jobs.parse_loan_files(spark, data))


def test_arrivals_count_versions_and_first_sightings(spark, sf0001):
    got = stream_jobs.record_arrivals_by_day(spark, sf0001).toPandas()
    pdf = tables.loan_records(spark, sf0001).select("id", "record_ts").toPandas().drop_duplicates()
    pdf["day"] = pdf.record_ts.dt.date
    versions = pdf.groupby("day").size()
    first = pdf.sort_values("record_ts").groupby("id").head(1).groupby("day").size()
    assert dict(zip(got.day, got.versions)) == versions.to_dict()
    assert dict(zip(got.day, got.new_loans)) == first.reindex(versions.index, fill_value=0).to_dict()
    assert (got.updates == got.versions - got.new_loans).all()
    assert list(got.day) == sorted(got.day)


def test_restart_picks_up_late_and_repeated_versions(spark, sf0001, run_dir):
    records = tables.loan_records(spark, sf0001)
    landing = f"{run_dir}/landing"
    late, early = records.randomSplit([0.5, 0.5], seed=11)
    for part in (early, late, early):
        part.write.mode("append").parquet(landing)
        loans = stream_jobs.keep_loans(spark, landing, run_dir)
    same(loans.withColumn("versions", F.size("times")).drop("times"), jobs.current_stage(spark, sf0001))


def test_a_replayed_batch_changes_nothing(spark, run_dir):
    table = f"{run_dir}/t"
    upkeep.apply_batch(spark, 3, {table: spark.range(2)})
    upkeep.apply_batch(spark, 3, {table: spark.range(5)})
    assert store.read_current(spark, table).count() == 2


def test_stop_between_write_and_commit_shows_and_loses_nothing(spark, sf0001):
    got = stream_jobs.stream_restart_midbatch(spark, sf0001).toPandas()
    records = tables.loan_records(spark, sf0001)
    first = records.where("record_ts < '2017-01-01'")
    for phase, rows in (("stopped", first), ("restarted", records)):
        part = got[got.phase == phase]
        assert part.delivered.sum() == rows.count()
        assert part.loans.sum() == rows.select("id").distinct().count()


def test_ingest_stopped_between_its_tables_applies_each_file_once(spark, sf0001, run_dir, monkeypatch):
    landing, files = f"{run_dir}/landing", tables.loan_files(spark, sf0001)
    files.write.parquet(landing)
    commit, commits = store.commit_version, []

    def failing(session, path, info=None):
        commits.append(path)
        if len(commits) == 3:  # the list of files and the quarantined lines are committed, the typed rows are not
            raise OSError("made up for the test")
        commit(session, path, info)

    monkeypatch.setattr(store, "commit_version", failing)
    with pytest.raises(Exception, match="made up"):
        stream_jobs.ingest_files(spark, landing, run_dir)
    stream_jobs.ingest_files(spark, landing, run_dir)
    files.write.mode("append").parquet(landing)
    rows, bad = stream_jobs.ingest_files(spark, landing, run_dir)
    want = loan_files.parse_loan_lines(files)
    same(rows, want[0])
    same(bad, want[1])
