"""Operator laws checked against brute-force versions on small data built here or read from the test tables."""

from __future__ import annotations

import csv
import datetime
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanbook.operators.history import status_transitions
from loanbook.operators.ids import assign_row_id, first_k_per_group
from loanbook.operators.sampling import stratified_sample
from loanbook.operators.upsert import current_loans, merge_versions
from loanbook.sources import loan_files, tables


def test_row_ids_are_dense_ranks_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 100003).alias("k"))
    expected = sorted(r.k for r in base.collect())
    for parts in (1, 3, 17):
        got = assign_row_id(base.repartition(parts), ["k"], "rid").orderBy("rid").collect()
        assert [r.rid for r in got] == list(range(1, 5001))
        assert [r.k for r in got] == expected


def test_row_ids_of_ranged_rows_are_ranks(spark):
    base = spark.range(3000).select((F.col("id") * 7 % 3001).alias("k"), F.col("id").alias("v"))
    ranged = base.repartitionByRange(7, "k").dropDuplicates(["k"])
    got = assign_row_id(ranged, ["k"], "rid", ranged=True).orderBy("rid").collect()
    assert [r.rid for r in got] == list(range(1, 3001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_numbered_rows_are_read_by_column(spark):
    rows = spark.range(100).select("id", (F.col("id") % 3).alias("grade"), F.lit("wide").alias("text"))
    grades = assign_row_id(rows, ["id"]).select("grade").distinct()
    assert "ReadSchema: struct<grade:bigint>" in grades._jdf.queryExecution().toString()


def test_first_k_per_group_matches_sorting(spark):
    # Made-up groups of very different sizes, one holding most rows.
    rows = [(g, i) for g, n in (("big", 3000), ("mid", 120), ("tiny", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, v long").withColumn("h", F.xxhash64("v", "g"))
    got = first_k_per_group(df, ["g"], ["h", "v"], F.shiftright("h", 60), 100).toPandas()
    pdf = df.toPandas().sort_values(["g", "h", "v"])
    want = pdf.groupby("g").head(100)
    assert sorted(map(tuple, got[["g", "v"]].values)) == sorted(map(tuple, want[["g", "v"]].values))


def test_stratified_sample_is_capped_and_repeatable(spark):
    df = spark.range(0, 4000).select(F.col("id"), (F.col("id") % 3).alias("year"))
    a = stratified_sample(df, group="year", cap=500, seed=7)
    b = stratified_sample(df.repartition(5), group="year", cap=500, seed=7)
    counts = {r.year: r["count"] for r in a.groupBy("year").count().collect()}
    assert counts == {0: 500, 1: 500, 2: 500}
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    small = stratified_sample(df, group="year", cap=5000, seed=7)
    assert small.count() == 4000


def test_current_loans_keeps_latest_version(spark, odd):
    records = tables.loan_records(spark, odd)
    got = current_loans(records).select("id", "record_ts", "loan_status", "versions").toPandas()
    pdf = records.select("id", "record_ts", "loan_status").toPandas()
    latest = pdf.sort_values("record_ts").groupby("id").tail(1).set_index("id")
    versions = pdf.groupby("id").record_ts.nunique()
    got = got.set_index("id")
    assert len(got) == pdf.id.nunique()
    assert (got.record_ts == latest.record_ts.reindex(got.index)).all()
    assert (got.versions == versions.reindex(got.index)).all()


def test_current_loans_ignores_row_order_and_resent_rows(spark, sf0001):
    records = tables.loan_records(spark, sf0001)
    once = current_loans(records).toPandas().sort_values("id").reset_index(drop=True)
    shuffled = records.unionByName(records.sample(fraction=0.3, seed=3)).repartition(7)
    twice = current_loans(shuffled).toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(once, twice)


def test_merge_prefers_newer_then_file_then_later_line(spark):
    ts = datetime.datetime(2019, 1, 1)
    later = datetime.datetime(2019, 2, 1)
    from loanbook.schemas import LOAN_RECORDS_SCHEMA

    def rec(i, status, t):
        row = {f.name: None for f in LOAN_RECORDS_SCHEMA.fields}
        row.update(id=i, loan_status=status, record_ts=t)
        return tuple(row[f.name] for f in LOAN_RECORDS_SCHEMA.fields)

    records = spark.createDataFrame([rec(1, "Current", ts), rec(2, "Current", later), rec(3, "Current", ts)], LOAN_RECORDS_SCHEMA)
    files = spark.createDataFrame(
        [("f1.csv", 5, 1, "Fully Paid", ts), ("f1.csv", 9, 1, "Charged Off", ts), ("f2.csv", 2, 2, "Fully Paid", ts),
         ("f1.csv", 3, 4, "Current", ts)],
        "file_name string, line_no long, id long, loan_status string, record_ts timestamp",
    )
    got = {r.id: r for r in merge_versions(records, files).collect()}
    assert (got[1].loan_status, got[1].source, got[1].versions) == ("Charged Off", "file", 1)
    assert (got[2].loan_status, got[2].source, got[2].versions) == ("Current", "table", 2)
    assert (got[3].source, got[4].source) == ("table", "file")
    again = {r.id: r for r in merge_versions(records, files.unionByName(files)).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in got.items()}


def test_status_transitions_match_pandas(spark, odd):
    records = tables.loan_records(spark, odd)
    got = status_transitions(records).toPandas()
    pdf = records.select("id", "record_ts", "loan_status").toPandas().drop_duplicates(["id", "record_ts"])
    pdf = pdf.sort_values(["id", "record_ts"])
    pdf["from_status"] = pdf.groupby("id").loan_status.shift()
    pdf["from_ts"] = pdf.groupby("id").record_ts.shift()
    changed = pdf[pdf.from_ts.notna() & ~((pdf.from_status == pdf.loan_status) | (pdf.from_status.isna() & pdf.loan_status.isna()))]
    assert len(got) == len(changed)
    assert set(zip(got.id, got.to_ts)) == set(zip(changed.id, changed.record_ts))


def test_csv_splitting_matches_python_csv(spark, odd):
    files = tables.loan_files(spark, odd)
    rows = files.select("line", loan_files.csv_fields(F.col("line")).alias("vals")).collect()
    for r in rows:
        want = [None if v == "" else v for v in next(csv.reader(io.StringIO(r.line)))] if r.line else [None]
        if r.line.strip():
            assert list(r.vals) == want, r.line


def test_accepted_and_quarantined_lines_cover_every_body_line(spark, odd):
    files = tables.loan_files(spark, odd)
    accepted, quarantined = loan_files.parse_loan_lines(files)
    body = files.where((F.col("line_no") != 1) & ~loan_files.is_blank(F.col("line")))
    def keys(df):
        return {(r.file_name, r.line_no) for r in df.select("file_name", "line_no").collect()}

    a, q, b = keys(accepted), keys(quarantined), keys(body)
    assert not (a & q) and (a | q) == b
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= {"field_count", "bad_value"}


@pytest.mark.parametrize(
    "line,reason,column",
    [
        # Made-up delivery lines for the test.
        ("1,$5000,5000, 36 months,9.5,100,A,A1,x,1 year,RENT,50000,Verified,Jan-2016,Current,car,t,123xx,CA,10,700,704,0,0,0,0,0,0,Feb-2016,2016-02-01 00:00:00", "bad_value", "loan_amnt"),
        ("1,5000,5000", "field_count", None),
        ('Total amount funded in policy code 1: 51234567,,,,,,,,,,,,,,,,,,,,,,,,,,,,,', "bad_value", "id"),
        ('2,"12,000",5000, 36 months,9.5,100,A,A1,"a ""b"", c",1 year,RENT,50000,Verified,Jan-2016,Current,car,t,123xx,CA,10,700,704,0,0,0,0,0,0,Feb-2016,2016-02-01 00:00:00', "bad_value", "loan_amnt"),
        ("3,5000,5000, 36 months,9.5,100,A,A1,x,1 year,RENT,50000,Verified,Jan-2016,Current,car,t,123xx,CA,10,700,704,0,0,0,0,0,0,Feb-2016,2016-02-01", "bad_value", "record_ts"),
    ],
)
def test_line_verdicts(spark, line, reason, column):
    files = spark.createDataFrame([("f.csv", 1, ",".join(["h"] * 30)), ("f.csv", 2, line)], "file_name string, line_no long, line string")
    _, quarantined = loan_files.parse_loan_lines(files)
    row = quarantined.first()
    assert (row.reason, row.bad_column) == (reason, column)


def test_quoted_text_survives_parsing(spark):
    line = '4,5000,5000, 36 months,9.5,100,A,A1,"  admin at ""acme, inc""",1 year,RENT,50000,Verified,Jan-2016,Current,car,,123xx,CA,10,700,704,0,0,0,0,0,0,Feb-2016,2016-02-01 00:00:00'
    files = spark.createDataFrame([("f.csv", 1, "h"), ("f.csv", 2, line)], "file_name string, line_no long, line string")
    accepted, _ = loan_files.parse_loan_lines(files)
    row = accepted.first()
    assert row.emp_title == '  admin at "acme, inc"' and row.title is None and row.term == " 36 months"
