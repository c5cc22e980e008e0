"""Rebuild the whole portfolio model from delivered loans and files, restartably.

Stages run in order and each stores its output as a committed table version
tagged with a fingerprint of the inputs (file sizes and modification times of
the delivered tables, and the stage parameters).  A rerun over unchanged
inputs finds every stage committed and redoes nothing; a run that stopped part
way redoes only the stages without a matching commit.  Every stage reads its
inputs back from the stored previous stage, so what is stored is what the next
stage used.  Data checks run on the stored tables and raise on failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import parse_month
from loanbook.operators import clean as clean_ops
from loanbook.operators import quality, star
from loanbook.operators.budget import budget_monthly
from loanbook.operators.sampling import stratified_sample
from loanbook.operators.upsert import merge_versions
from loanbook.plans import reports
from loanbook.sources import loan_files, store, tables

C = F.col

DELIVERED = ("loan_records", "loan_files")


class DataCheckError(RuntimeError):
    """A stored stage failed a data check; the model must not be published as good."""


class StageRunner:
    """Runs named stages whose outputs are committed tables under one folder."""

    def __init__(self, spark: SparkSession, out_dir: str, fingerprint: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.fingerprint = fingerprint
        self.ran: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def done(self, name: str) -> bool:
        info = store.commit_info(self.spark, self.path(name))
        return bool(info) and info.get("fingerprint") == self.fingerprint

    def table(self, name: str, build: Callable[[], DataFrame], fmt: str = "parquet", check=None, **options) -> DataFrame:
        """The stored output of a stage, building it, checking what was written and committing it unless already done."""
        if not self.done(name):
            df = build()
            if fmt == "csv":
                df = df.coalesce(1)
            store.publish(df, self.path(name), fmt=fmt, info={"fingerprint": self.fingerprint, "stage": name}, check=check, **options)
            self.ran.append(name)
        return self.read(name, fmt, **options)

    def read(self, name: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
        return store.read_current(self.spark, self.path(name), fmt=fmt, schema=schema, **options)


def unparseable_term_or_month(rows: DataFrame) -> F.Column:
    bad_term = C("term").isNotNull() & ~C("term").rlike(r"\d")
    bad_month = C("issue_d").isNotNull() & parse_month(C("issue_d")).isNull()
    return bad_term | bad_month


def refresh_portfolio(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every stage and return the control totals of the stored scored fact."""
    run = StageRunner(spark, out_dir, tables.input_fingerprint(spark, data_dir, DELIVERED))

    judged = loan_files.judged_lines(tables.loan_files(spark, data_dir))
    run.table("landing/quarantine", lambda: loan_files.quarantined_lines(judged))
    rows = run.table("landing/loan_rows", lambda: loan_files.accepted_rows(judged))

    def unparseable():
        bad = rows.where(C("id").isNull() | unparseable_term_or_month(rows))
        bad_term = C("term").isNotNull() & ~C("term").rlike(r"\d")
        column = F.when(C("id").isNull(), "id").when(bad_term, "term").otherwise("issue_d")
        reason = F.when(C("id").isNull(), "no_id").otherwise("bad_value")
        return bad.select("file_name", "line_no", "id", "term", "issue_d", reason.alias("reason"), column.alias("bad_column"))

    run.table("landing/unparseable_rows", unparseable)
    good_rows = rows.where(~unparseable_term_or_month(rows))

    merged = run.table("merged_loans", lambda: merge_versions(tables.loan_records(spark, data_dir), good_rows))
    clean = run.table("clean_loans", lambda: clean_ops.clean_loans(merged.drop("source")), check=check_clean)

    src = star.star_source(clean)
    dim_names = ("dim_date", "dim_grade", "dim_purpose", "dim_state", "dim_borrower")
    built = {}

    def dimension(name):
        if not built:
            built.update(star.all_dimensions(src))
        return built[name]

    dims = {name: run.table(f"star/{name}", lambda n=name: dimension(n)) for name in dim_names}
    fact = run.table("star/fact_loans", lambda: star.fact_loans(src, dims), check=lambda f: check_fact(clean, f, dims["dim_grade"]))
    run.table("scores", lambda: clean_ops.scored(clean).select("id", "loan_id", "risk_points", "risk_segment"))

    scored_fact = run.table(
        "bi_model/fact_loans",
        lambda: star.lean_scored_fact(fact, dims["dim_grade"], dims["dim_borrower"]),
        check=lambda f: check_sizes(clean, f),
    )
    for name in dim_names:
        run.table(f"bi_model/{name}", lambda n=name: dims[n])
    run.table("bi_model/budget_monthly", lambda: budget_monthly(scored_fact))
    run.table("bi_sample/fact_loans", lambda: stratified_sample(scored_fact, group=F.year("issue_date")))

    scored_clean = clean_ops.scored(clean)
    csv = {"header": True}
    run.table("reports/vintage", lambda: reports.vintage(scored_clean), fmt="csv", **csv)
    run.table("reports/profit_by_grade", lambda: reports.profit_by_grade(clean), fmt="csv", **csv)
    run.table("reports/risk_segment_summary", lambda: reports.risk_segment_summary(scored_clean), fmt="csv", **csv)

    return quality.control_totals(scored_fact)


def check_clean(clean: DataFrame) -> None:
    """Raise ``DataCheckError`` when a loan is in the clean table twice or has no id."""
    found = clean.agg(F.count_if(C("id").isNull()).alias("nameless"), (F.count("id") - F.count_distinct("id")).alias("dupes")).first()
    if found.nameless or found.dupes:
        raise DataCheckError(f"{found.dupes} duplicate loan ids and {found.nameless} loans without an id in the clean table")


def check_sizes(clean: DataFrame, fact: DataFrame) -> None:
    """Raise ``DataCheckError`` unless a fact has as many rows as there are clean loans."""
    sizes = {r.table_name: r.rows for r in quality.table_sizes({"clean": clean, "fact": fact}).collect()}
    if len(set(sizes.values())) != 1:
        raise DataCheckError(f"row counts differ between clean loans and fact: {sizes}")


def check_fact(clean: DataFrame, fact: DataFrame, dim_grade_df: DataFrame) -> None:
    """Raise ``DataCheckError`` unless the star's fact agrees with the clean table."""
    orphans = quality.orphan_keys(fact).first().asDict()
    if any(orphans.values()):
        raise DataCheckError(f"fact rows without a dimension key: {orphans}")
    check_sizes(clean, fact)
    mismatched = quality.reconcile_star(clean, fact, dim_grade_df).where(~C("matches")).count()
    if mismatched:
        raise DataCheckError(f"{mismatched} grades differ between the star and the clean table")
