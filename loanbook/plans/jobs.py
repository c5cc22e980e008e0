"""End-to-end jobs over a data folder, one function per published dataset.

Every job takes ``(spark, data_dir)``: it reads the delivered tables of the
folder, derives what it needs with Spark, and returns a DataFrame.  Jobs whose
product is a stored table write it as a new committed version under the
session's shared folder (see ``loanbook.sources.store``) and return the table
read back, so the returned rows are exactly what was stored.

Stage helpers at the top show the shared lineage: delivered records ->
current loans -> clean loans -> scored loans / star schema -> model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import clean as clean_ops
from loanbook.operators import history, quality, star
from loanbook.operators.asof import valid_before
from loanbook.operators.budget import budget_monthly as build_budget_monthly
from loanbook.operators.budget import monthly_funded as build_monthly_funded
from loanbook.operators.sampling import priority_sample
from loanbook.operators.sampling import stratified_sample as draw_sample
from loanbook.operators.upsert import current_loans as collapse_versions
from loanbook.operators.upsert import merge_versions
from loanbook.plans import analytics, backtest, dashboard, forecast, lending, monitoring, periods, profiles, reports, servicing
from loanbook.plans import model as model_ops
from loanbook.session import work_dir
from loanbook.sources import loan_files as loan_files_ops
from loanbook.sources import store, tables

C = F.col


# ---------------------------------------------------------------- stages


def current_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_versions(tables.loan_records(spark, data_dir))


def clean_stage(spark: SparkSession, data_dir: str, with_loan_id: bool = False, keep=()) -> DataFrame:
    """Clean loans; ``loan_id`` is only assigned when a job needs it."""
    if not with_loan_id:
        return clean_ops.clean_loans(current_stage(spark, data_dir), with_loan_id=False, keep=keep)
    # One shuffle brings the versions of each loan together and the loans in the order of their ids.
    current = collapse_versions(tables.loan_records(spark, data_dir).repartitionByRange("id"))
    return clean_ops.clean_loans(current, keep=keep, ranged=True)


def scored_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ops.scored(clean_stage(spark, data_dir))


def star_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """(star source rows, dimensions, fact): clean loans with ids -> dimensions -> fact."""
    src = star.star_source(clean_stage(spark, data_dir, with_loan_id=True))
    dims = star.all_dimensions(src)
    return src, dims, star.fact_loans(src, dims)


def star_stage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The fact and dimensions (lazy; loan ids and dimension keys are materialised)."""
    _, dims, fact = star_parts(spark, data_dir)
    return fact, dims


def model_stage(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The scored lean fact and the dimensions of the dashboard model (lazy)."""
    fact, dims = star_stage(spark, data_dir)
    return star.lean_scored_fact(fact, dims["dim_grade"], dims["dim_borrower"]), dims


def _publish_and_read(df: DataFrame, table_dir: str, **kw) -> DataFrame:
    store.publish(df, table_dir, **kw)
    return store.read_current(df.sparkSession, table_dir)


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write one table of a version that is committed as a whole; return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish_report(df: DataFrame, table_dir: str) -> DataFrame:
    """Write a small ordered report as one CSV file with a header; return it read back."""
    spark = df.sparkSession
    store.publish(df.coalesce(1), table_dir, fmt="csv", header=True)
    return store.read_current(spark, table_dir, fmt="csv", schema=df.schema, header=True)


# ------------------------------------------------------ upsert and cleaning


def current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every loan, stored as the current-loans table."""
    return _publish_and_read(current_stage(spark, data_dir), work_dir(spark, data_dir, "current_loans"))


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean loan table with dense loan ids, stored as Parquet."""
    return _publish_and_read(clean_stage(spark, data_dir, with_loan_id=True), work_dir(spark, data_dir, "clean_loans"))


def loan_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.loan_status_counts(current_stage(spark, data_dir))


def duplicate_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_record_ids(tables.loan_records(spark, data_dir))


def dropped_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dropped_incomplete(current_stage(spark, data_dir))


def clean_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.clean_totals(clean_stage(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_audit(clean_stage(spark, data_dir))


def loans_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.loans_per_year(clean_stage(spark, data_dir))


def default_rate_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.default_rate_by_grade(clean_stage(spark, data_dir))


# ------------------------------------------------------------- star schema


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact and five dimensions written as Parquet; returns the stored fact.

    All six become current together.  Fails when the fact lost or gained loans or a
    dimension lookup failed, and leaves the tables of the run before in place.
    """
    src, dims, fact = star_parts(spark, data_dir)
    version = store.new_version_path(work_dir(spark, data_dir, "star"))
    for name, dim in dims.items():
        _written(dim, f"{version}/{name}")
    stored = _written(fact, f"{version}/fact_loans")
    check_star(stored, src)
    store.commit_version(spark, version)
    return stored


def check_star(fact: DataFrame, clean: DataFrame) -> None:
    """Raise when the fact and clean tables differ in rows or the fact has orphan keys."""
    orphans = quality.orphan_keys(fact).first()
    if any(orphans[c] for c in orphans.asDict()):
        raise ValueError(f"fact rows without a dimension key: {orphans.asDict()}")
    n_fact, n_clean = fact.count(), clean.count()
    if n_fact != n_clean:
        raise ValueError(f"fact has {n_fact} rows, clean table {n_clean}")


def dim_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_grade(star.star_source(clean_stage(spark, data_dir)))


def dim_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_purpose(star.star_source(clean_stage(spark, data_dir)))


def dim_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_state(star.star_source(clean_stage(spark, data_dir)))


def dim_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_borrower(star.star_source(clean_stage(spark, data_dir)))


def star_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = star_stage(spark, data_dir)
    return quality.table_sizes({"fact_loans": fact, **dims})


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, _ = star_stage(spark, data_dir)
    return quality.orphan_keys(fact)


def reconcile_star(spark: SparkSession, data_dir: str) -> DataFrame:
    fact, dims = star_stage(spark, data_dir)
    return quality.reconcile_star(clean_stage(spark, data_dir), fact, dims["dim_grade"])


def score_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = clean_ops.scored(clean_stage(spark, data_dir, with_loan_id=True))
    return scored.select("id", "loan_id", "risk_points", "risk_segment")


# ------------------------------------------------------- dashboard model


def export_bi_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored fact, dimensions and budget to the model folder; per-year sample to a second folder.

    Returns the stored scored fact.  Control totals are computed on what was written and
    stored beside the model, whose tables all become current together.
    """
    seen = tables.input_fingerprint(spark, data_dir, ("loan_records",))
    fact, dims = model_stage(spark, data_dir)
    version = store.new_version_path(work_dir(spark, data_dir, "bi_model"))
    stored = _written(fact, f"{version}/fact_loans")
    for name, dim in dims.items():
        _written(dim, f"{version}/{name}")
    _written(build_budget_monthly(stored), f"{version}/budget_monthly")
    _written(quality.control_totals(stored), f"{version}/control_totals")
    sample = draw_sample(stored, group=F.year("issue_date"))
    store.publish(sample, work_dir(spark, data_dir, "bi_sample", "fact_loans"))
    store.commit_version(spark, version, {"input": seen})
    return stored


def stored_model_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored scored fact, exporting the model first unless that was done from the same delivered files."""
    model_dir = work_dir(spark, data_dir, "bi_model")
    seen = tables.input_fingerprint(spark, data_dir, ("loan_records",))
    if (store.commit_info(spark, model_dir) or {}).get("input") != seen:
        return export_bi_model(spark, data_dir)
    return spark.read.parquet(f"{store.current_version(spark, model_dir)}/fact_loans")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped random sample of the scored fact per issue year, stored in its own folder."""
    sample = draw_sample(stored_model_fact(spark, data_dir), group=F.year("issue_date"))
    return _publish_and_read(sample, work_dir(spark, data_dir, "bi_sample", "fact_loans"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.control_totals(stored_model_fact(spark, data_dir))


def budget_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget per month, stored as a table of its own."""
    budget = build_budget_monthly(clean_stage(spark, data_dir))
    return _publish_and_read(budget, work_dir(spark, data_dir, "budget_monthly"))


def monthly_funded(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_funded(clean_stage(spark, data_dir)).orderBy("month_start")


# ---------------------------------------------------------------- reports


def vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish_report(reports.vintage(scored_stage(spark, data_dir)), work_dir(spark, data_dir, "reports", "vintage"))


def profit_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.profit_by_grade(clean_stage(spark, data_dir))
    return _publish_report(report, work_dir(spark, data_dir, "reports", "profit_by_grade"))


def risk_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.risk_segment_summary(scored_stage(spark, data_dir))
    return _publish_report(report, work_dir(spark, data_dir, "reports", "risk_segment_summary"))


def vintage_open_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vintage_open_share(reports.vintage(scored_stage(spark, data_dir)))


def vintage_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vintage_pivot(reports.vintage(scored_stage(spark, data_dir)))


def mature_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mature_vintages(reports.vintage_pivot(reports.vintage(scored_stage(spark, data_dir))))


# -------------------------------------------------------------- dashboard


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.overview_kpis(scored_stage(spark, data_dir))


def grade_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.grade_risk_return(scored_stage(spark, data_dir))


def loan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.loan_kpis(scored_stage(spark, data_dir))


def funded_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.funded_by_purpose(clean_stage(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.top_states(clean_stage(spark, data_dir))


def term_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.term_split(clean_stage(spark, data_dir))


def grade_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.grade_summary(clean_stage(spark, data_dir))


def risk_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.risk_kpis(scored_stage(spark, data_dir))


def default_rate_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.default_rate_by_band(scored_stage(spark, data_dir))


def grade_fico_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.grade_fico_heatmap(clean_stage(spark, data_dir))


def segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.segment_table(scored_stage(spark, data_dir))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.vintage_curves(clean_stage(spark, data_dir))


def finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.finance_kpis(clean_stage(spark, data_dir))


def profit_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.profit_waterfall(clean_stage(spark, data_dir))


def income_vs_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.income_vs_loss(clean_stage(spark, data_dir))


def sub_grade_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sub_grade_pricing(clean_stage(spark, data_dir))


def state_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.state_risk_return(clean_stage(spark, data_dir))


def purpose_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.purpose_risk_return(clean_stage(spark, data_dir))


def open_exposure_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.open_exposure_by_status(clean_stage(spark, data_dir))


def funded_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.funded_by_year(clean_stage(spark, data_dir))


def funded_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.funded_by_quarter(clean_stage(spark, data_dir))


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.budget_variance(clean_stage(spark, data_dir))


def sliced_purpose_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.sliced_purpose_measures(scored_stage(spark, data_dir))


def measures_by_grade_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.measures_by_grade_year(scored_stage(spark, data_dir))


def measures_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """All named measures for every month, quarter, year and grade, the budget and last year's funding included."""
    return periods.measures_by_period(scored_stage(spark, data_dir), by=["grade"])


def default_rate_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and return of every kind of borrower, with subtotals at every level."""
    return profiles.default_rate_by_profile(clean_stage(spark, data_dir))


def approval_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gets approved against how like borrowers repay."""
    return profiles.approval_by_profile(clean_stage(spark, data_dir), tables.loan_rejections(spark, data_dir))


def break_even_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interest rate that each sub-grade and term would have needed to lose nothing."""
    return profiles.break_even_rates(clean_stage(spark, data_dir))


# ------------------------------------------------------- delivered files


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_files_ops.judged_lines(tables.loan_files(spark, data_dir))


def parse_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of well-formed delivered lines, stored with the quarantine of the rest."""
    judged = _judged(spark, data_dir)
    base = work_dir(spark, data_dir, "landing")
    store.publish(loan_files_ops.quarantined_lines(judged), f"{base}/quarantine")
    return _publish_and_read(loan_files_ops.accepted_rows(judged), f"{base}/loan_rows")


def quarantine_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_files_ops.quarantined_lines(_judged(spark, data_dir))


def describe_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred column types per delivered file, written as one CSV listing."""
    listing = loan_files_ops.describe_files(tables.loan_files(spark, data_dir))
    return _publish_report(listing, work_dir(spark, data_dir, "reports", "file_columns"))


def extract_loan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slim 24-column extract of accepted lines, written as CSV text and read back."""
    slim = loan_files_ops.slim_extract(loan_files_ops.accepted_rows(_judged(spark, data_dir)))
    table = work_dir(spark, data_dir, "slim_extract")
    store.publish(slim, table, fmt="csv", **loan_files_ops.CSV_TEXT_OPTIONS)
    return store.read_current(spark, table, fmt="csv", schema=slim.schema, **loan_files_ops.CSV_TEXT_OPTIONS)


def slim_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return loan_files_ops.accepted_rows(_judged(spark, data_dir)).agg(F.count(F.lit(1)).alias("rows"))


def loan_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A quick look at the first rows of the slim extract."""
    return loan_files_ops.slim_extract(loan_files_ops.accepted_rows(_judged(spark, data_dir))).limit(n)


def merge_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged loan table: delivered versions and accepted file rows that name a loan.

    Stored whole, with the rejected lines and the names of the merged files beside it.  The
    table appears only once the other two are stored.  It depends on the set of delivered
    rows alone, so a stopped merge is simply run again.
    """
    base = work_dir(spark, data_dir, "merged")
    # Lines are split and judged once, for both results.
    judged = _publish_and_read(_judged(spark, data_dir), f"{base}/judged_lines")
    store.publish(loan_files_ops.quarantined_lines(judged), f"{base}/quarantine")
    names = store.publish(tables.loan_files(spark, data_dir).select("file_name").distinct(), f"{base}/files")
    merged = merge_versions(tables.loan_records(spark, data_dir), loan_files_ops.accepted_rows(judged))
    return _publish_and_read(merged, f"{base}/loans", info={"files": names})


def cleaning_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged loans whose term or issue month cannot be parsed, with the reason, stored as a quarantine table.

    All other merged loans are cleaned and stored beside it.
    """
    base, merged = work_dir(spark, data_dir, "cleaning"), merge_loan_files(spark, data_dir)
    failures = _publish_and_read(clean_ops.cleaning_failures(merged), f"{base}/failures")
    others = merged.where("id IS NOT NULL").join(failures.select("id").distinct(), "id", "left_anti")
    store.publish(clean_ops.clean_loans(others), f"{base}/clean_loans")
    return failures


def star_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the star tables and, as ``src``, their labelled loans for SQL in this session; returns ``src``."""
    src, dims, fact = star_parts(spark, data_dir)
    first = ["id", "loan_id", "issue_date"]
    labels = ["grade", "sub_grade", "purpose", "addr_state", "home_ownership", "verification_status", "emp_length",
              "income_band", "dti_band", "fico_band"]
    middle = [c for c in src.columns if c not in (*first, *labels, "issue_year")]
    tables.register_views({"src": src.select(*first, *middle, *labels), "fact_loans": fact, **dims})
    return spark.sql("SELECT * FROM src")


# ------------------------------------------------------ lending and risk


def approval_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return lending.approval_rate_by_month(clean_stage(spark, data_dir), tables.loan_rejections(spark, data_dir))


def approval_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return lending.approval_rate_by_state(clean_stage(spark, data_dir), tables.loan_rejections(spark, data_dir))


def rejection_summary_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return lending.rejection_summary_by_month(tables.loan_rejections(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_amount_quantiles(clean_stage(spark, data_dir))


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_profiles(clean_stage(spark, data_dir))


def approx_distinct_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_job_titles(clean_stage(spark, data_dir, keep=("emp_title",)))


def risk_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.risk_score_auc(scored_stage(spark, data_dir).where(C("is_closed") == 1))


def default_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.default_timing(clean_stage(spark, data_dir, keep=("last_pymnt_d",)))


def annualised_return_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.annualised_return_by_grade(clean_stage(spark, data_dir, keep=("last_pymnt_d",)))


def loan_cash_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly internal rate of return of every closed loan from its dated payments."""
    return analytics.loan_cash_returns(clean_stage(spark, data_dir), tables.loan_payments(spark, data_dir))


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans whose payments do not add up to what the loan book says was paid."""
    return analytics.reconcile_payments(current_stage(spark, data_dir), tables.loan_payments(spark, data_dir))


def default_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default curve of every issue year, fair to years with loans still running."""
    return monitoring.default_cohort_curves(clean_stage(spark, data_dir, keep=("last_pymnt_d",)))


def default_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the 2015-2016 default rate changed by another mix of borrowers or by worse outcomes among like ones."""
    return monitoring.default_rate_drivers(clean_stage(spark, data_dir))


def missed_payment_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often borrowers who have missed bills miss the next one too, per month."""
    return monitoring.missed_payment_roll_rates(tables.loan_payments(spark, data_dir))


def vintage_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of every issue year as known at the end of every month."""
    return monitoring.vintage_monitor(tables.loan_records(spark, data_dir))


def retire_table_versions(
    spark: SparkSession, data_dir: str, until: tuple[str | None, ...] = ("2017-01-01", "2018-01-01", None), keep: int = 2
) -> DataFrame:
    """Store the clean loans as known at several dates, retire old versions, and tell which can still be read."""
    records, table = tables.loan_records(spark, data_dir), work_dir(spark, data_dir, "clean_loans_by_date")
    paths = []
    for end in until:
        known = records.where(C("record_ts") < F.lit(end).cast("timestamp")) if end else records
        paths.append(store.publish(clean_ops.clean_loans(collapse_versions(known)), table))
    loans = [spark.read.parquet(path).count() for path in paths]
    store.retire_versions(spark, table, keep)
    left = {f"{table}/{version}" for version in store.committed_versions(spark, table)}
    rows = [(i, n, path in left) for i, (path, n) in enumerate(zip(paths, loans), start=1)]
    return spark.createDataFrame(rows, "version int, loans long, readable boolean")


def grade_comparison_unsliced(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.grade_comparison_unsliced(scored_stage(spark, data_dir))


def default_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on closed loans up to the training year and compare it with the risk points."""
    closed = scored_stage(spark, data_dir).where(C("is_closed") == 1)
    _, summary = model_ops.train(closed, work_dir(spark, data_dir, "models", "default_model"))
    return summary


def default_probability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default of every open loan, from a model of the closed ones."""
    closed = scored_stage(spark, data_dir).where(C("is_closed") == 1)
    model, _ = model_ops.train(closed, work_dir(spark, data_dir, "models", "default_model"))
    open_loans = clean_stage(spark, data_dir).where(C("is_closed") == 0)
    return model_ops.default_probability(model, open_loans).select("id", "p_default")


def lending_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Would a default model that knew only the past have picked safer loans than the risk points?"""
    closed = clean_ops.scored(clean_stage(spark, data_dir, keep=("last_pymnt_d",))).where(C("is_closed") == 1)
    stored = _publish_and_read(closed, work_dir(spark, data_dir, "closed_loans"))
    return backtest.lending_policy_backtest(stored)


def payment_plan_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every loan's payments lag behind its schedule, month by month."""
    return servicing.payment_plan_drift(clean_stage(spark, data_dir), tables.loan_payments(spark, data_dir))


def vintage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final default rate of every issue year as forecast now, and as it would have been at the end of 2015."""
    return forecast.vintage_forecast(clean_stage(spark, data_dir, keep=("last_pymnt_d",)))


def bills_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill with the state of its loan as it was known on the due day."""
    bills = tables.loan_payments(spark, data_dir).where(C("due_on").isNotNull())
    bills = bills.select("id", "payment_no", "due_on", C("paid_on").isNull().alias("missed"))
    bills = bills.withColumn("_next_day", F.date_add("due_on", 1).cast("timestamp"))
    known = valid_before(
        bills, tables.loan_records(spark, data_dir), "id", "_next_day", "record_ts", ["loan_status", "out_prncp"], ["payment_no"]
    )
    return known.select("id", "payment_no", "due_on", "missed", C("record_ts").alias("known_since"), "loan_status", "out_prncp")


def funding_weighted_sample(spark: SparkSession, data_dir: str, k: int = 5000) -> DataFrame:
    """A small sample of loans whose weighted totals estimate those of the whole book."""
    loans = clean_stage(spark, data_dir).where(C("funded_amnt") > 0).select("id", "grade", "funded_amnt")
    return priority_sample(loans, "funded_amnt", k)


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The job titles that at least one in a hundred borrowers of a state have."""
    return analytics.frequent_job_titles(clean_stage(spark, data_dir, keep=("emp_title",)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.status_transitions(tables.loan_records(spark, data_dir))


def refresh_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole model (restartable) and return its control totals."""
    from loanbook.plans.pipeline import refresh_portfolio as run_refresh

    return run_refresh(spark, data_dir, work_dir(spark, data_dir, "portfolio"))


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the exported model and sample with their sizes, exporting first when needed."""
    from loanbook.sources.export import export_manifest as list_exports

    stored_model_fact(spark, data_dir)
    model = store.current_version(spark, work_dir(spark, data_dir, "bi_model"))
    sample = store.current_version(spark, work_dir(spark, data_dir, "bi_sample", "fact_loans"))
    names = ["fact_loans", "dim_date", "dim_grade", "dim_purpose", "dim_state", "dim_borrower", "budget_monthly"]
    return list_exports(spark, {"bi_model": {n: f"{model}/{n}" for n in names}, "bi_sample": {"fact_loans": sample}})
