"""The end-to-end refresh: control totals agree with the stored model, and reruns and restarts redo nothing finished."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loanbook.functions.parsing import MONTH_PATTERN
from loanbook.operators import quality
from loanbook.plans import pipeline
from loanbook.sources import loan_files, store, tables


def test_refresh_is_repeatable(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/portfolio"
    first = pipeline.refresh_portfolio(spark, sf0001, out).first()
    fact = store.read_current(spark, f"{out}/bi_model/fact_loans")
    assert tuple(first) == tuple(quality.control_totals(fact).first())
    versions_before = store.committed_versions(spark, f"{out}/clean_loans")
    second = pipeline.refresh_portfolio(spark, sf0001, out).first()
    assert tuple(first) == tuple(second)
    assert store.committed_versions(spark, f"{out}/clean_loans") == versions_before
    clean = store.read_current(spark, f"{out}/clean_loans")
    ids = clean.agg(F.min("loan_id"), F.max("loan_id"), F.count_distinct("loan_id"), F.count(F.lit(1))).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]


def test_unparseable_file_rows_are_quarantined_not_merged(spark, sf0001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/portfolio"
    pipeline.refresh_portfolio(spark, sf0001, out)
    merged = store.read_current(spark, f"{out}/merged_loans").where(F.col("source") == "file")
    bad = merged.where(
        (F.col("term").isNotNull() & ~F.col("term").rlike(r"\d"))
        | (F.col("issue_d").isNotNull() & ~F.col("issue_d").rlike(MONTH_PATTERN))
    )
    assert bad.count() == 0
    quarantined = store.read_current(spark, f"{out}/landing/unparseable_rows")
    assert set(quarantined.columns) >= {"file_name", "line_no", "reason", "bad_column"}


def test_stopped_refresh_resumes_from_unfinished_stage(spark, sf0001, monkeypatch):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/portfolio"

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(pipeline.reports, "vintage", stop)
    with pytest.raises(RuntimeError):
        pipeline.refresh_portfolio(spark, sf0001, out)
    monkeypatch.undo()
    finished = store.committed_versions(spark, f"{out}/merged_loans")
    assert finished and store.current_version(spark, f"{out}/reports/vintage") is None
    totals = pipeline.refresh_portfolio(spark, sf0001, out).first()
    assert store.committed_versions(spark, f"{out}/merged_loans") == finished
    assert store.current_version(spark, f"{out}/reports/vintage") is not None
    assert totals.rows > 0


def test_a_delivered_line_without_an_id_changes_no_total(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = tables.loan_files(spark, sf0001)
    # An otherwise valid line, made up for the test by taking away its id.
    accepted = loan_files.accepted_rows(loan_files.judged_lines(files)).select("file_name", "line_no")
    one = files.join(accepted, ["file_name", "line_no"]).orderBy("file_name", "line_no").limit(1)
    nameless = one.select("file_name", F.lit(10**6).cast("long").alias("line_no"), F.regexp_replace("line", "^[0-9]+", "").alias("line"))
    files.unionByName(nameless.union(nameless.withColumn("line_no", F.col("line_no") + 1))).write.parquet(f"{folder}/loan_files.parquet")
    tables.loan_records(spark, sf0001).write.parquet(f"{folder}/loan_records.parquet")
    with_line = pipeline.refresh_portfolio(spark, folder, f"{folder}/out").first()
    assert tuple(with_line) == tuple(pipeline.refresh_portfolio(spark, sf0001, f"{folder}/other").first())
    kept = store.read_current(spark, f"{folder}/out/landing/unparseable_rows").where("reason = 'no_id'").collect()
    assert [(r.id, r.bad_column) for r in kept] == [(None, "id")] * 2
    with pytest.raises(pipeline.DataCheckError, match="0 duplicate loan ids and 1 loans without an id"):
        pipeline.check_clean(spark.createDataFrame([(1,), (None,)], "id long"))
