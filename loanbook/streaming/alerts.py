"""Alerts on borrowers who miss bills in a row, over a live stream of the payment ledger.

Each micro-batch adds its bills to a stored table and looks again at all bills of the loans
that it names.  Where that changes a loan's unbroken runs of missed bills, all its runs are
written anew under the next revision, so a late row can also join, split or withdraw
alerts.  Bills and alerts are committed with the number of their micro-batch: a restart
neither loses nor repeats any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.session import new_version_name, work_dir
from loanbook.sources import store, tables
from loanbook.streaming.upkeep import apply_batch

C = F.col

#: Missed bills in a row that raise an alert.
MISSED = 3
ALERT = ["first_no", "first_due", "alert_due", "missed", "ongoing"]
CHANGES = "id long, revision long, first_no long, first_due date, alert_due date, missed int, ongoing boolean"


def missed_runs(bills: DataFrame, least: int = MISSED) -> DataFrame:
    """(id, first_no, first_due, alert_due, missed, ongoing) of every unbroken run of at least ``least`` missed bills.

    ``bills`` has rows (id, payment_no, due_on, missed), in any order and with repeats.  They
    move once, to the other bills of their loan.
    """
    once = bills.repartition("id").groupBy("id", "payment_no").agg(F.min("due_on").alias("due_on"), F.min("missed").alias("missed"))
    loan, paid = Window.partitionBy("id"), F.count_if(~C("missed"))
    so_far = loan.orderBy("due_on", "payment_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Missed bills with equally many paid ones before them are one run.
    marked = once.withColumns({"_before": paid.over(so_far), "_paid": paid.over(loan)}).where("missed")
    runs = marked.groupBy("id", "_before", "_paid").agg(F.sort_array(F.collect_list(F.struct("due_on", "payment_no"))).alias("_run"))
    return runs.where(F.size("_run") >= least).select(
        "id", C("_run")[0]["payment_no"].alias("first_no"), C("_run")[0]["due_on"].alias("first_due"),
        C("_run")[least - 1]["due_on"].alias("alert_due"), F.size("_run").alias("missed"), (C("_before") == C("_paid")).alias("ongoing"),
    )


def alert_changes(now: DataFrame, before: DataFrame, revision: int) -> DataFrame:
    """(id, revision, alert): all alerts of each loan whose alerts have changed, or one null alert if none is left."""
    sides = now.withColumn("_now", F.lit(True)).unionByName(before.withColumn("_now", F.lit(False)))
    alerts = lambda side: F.sort_array(F.collect_list(F.when(side, F.struct(*ALERT))))
    loans = sides.groupBy("id").agg(alerts(C("_now")).alias("_after"), alerts(~C("_now")).alias("_before"))
    changed = loans.where(C("_after") != C("_before"))
    return changed.select("id", F.lit(revision).cast("long").alias("revision"), F.inline_outer("_after"))


def follow_bills(spark: SparkSession, path: str, run_dir: str, least: int = MISSED, files_at_once: int = 1000) -> DataFrame:
    """The alerts that stand after all ledger files under ``path``; those seen by earlier calls are not read again."""
    # Streams take a path as a folder; a pattern may match a folder or a single file.
    source = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", files_at_once)
    ledger = source.parquet(f"{path[:-1]}[{path[-1]}]").where(C("due_on").isNotNull())
    arriving = ledger.select("id", "payment_no", "due_on", C("paid_on").isNull().alias("missed"))
    bills_dir, alerts_dir = f"{run_dir}/bills", f"{run_dir}/alerts"

    def sink(arrived: DataFrame, batch: int) -> None:
        apply_batch(spark, batch, {bills_dir: arrived})
        bills = store.read_all(spark, bills_dir, arriving.schema)
        before = standing_alerts(store.read_all(spark, alerts_dir, CHANGES))
        if len(store.committed_versions(spark, bills_dir)) > 1:
            named = store.read_current(spark, bills_dir).select("id").distinct()
            bills, before = (rows.join(named, "id", "left_semi") for rows in (bills, before))
        apply_batch(spark, batch, {alerts_dir: alert_changes(missed_runs(bills, least), before, batch)})

    query = arriving.writeStream.foreachBatch(sink).option("checkpointLocation", f"{run_dir}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    return standing_alerts(store.read_all(spark, alerts_dir, CHANGES))


def standing_alerts(changes: DataFrame) -> DataFrame:
    """The alerts of each loan's latest revision."""
    alerts = F.collect_list(F.struct("revision", *ALERT))
    latest = F.filter("_all", lambda a: (a["revision"] == C("_latest")) & a["first_no"].isNotNull())
    by_loan = changes.groupBy("id").agg(alerts.alias("_all"), F.max("revision").alias("_latest"))
    return by_loan.select("id", F.inline(latest)).drop("revision")


def missed_bill_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more missed bills of every loan, from the ledger as a stream."""
    run_dir = work_dir(spark, data_dir, "streams", "missed_bills", new_version_name())
    return follow_bills(spark, tables.table_path(data_dir, "loan_payments"), run_dir)
