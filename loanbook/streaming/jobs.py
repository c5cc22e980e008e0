"""Streaming jobs over delivered loan versions and loan files.

``keep_loans`` and ``ingest_files`` apply what has arrived in a folder since their last
call with the same run folder, and stop.  The ``(spark, data_dir)`` jobs stream a data
folder's own table into a new run folder and return the maintained result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanbook.functions.parsing import parse_month
from loanbook.operators import budget, quality
from loanbook.operators.clean import REQUIRED, drop_incomplete
from loanbook.schemas import LOAN_RECORD_COLUMNS
from loanbook.session import new_version_name, work_dir
from loanbook.sources import loan_files, store, tables
from loanbook.streaming.upkeep import apply_batch, current_or_none, merged

C = F.col


def _arriving(spark: SparkSession, path: str) -> DataFrame:
    """The files that arrive under ``path`` as a stream."""
    # Streams take a path as a folder; a pattern may match a folder or a single file.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(pattern)


def _run(writer: DataStreamWriter, sink: Callable[[DataFrame, int], None], progress_dir: str) -> None:
    """Hand what has arrived since the last run to ``sink`` as one micro-batch."""
    query = writer.foreachBatch(sink).option("checkpointLocation", progress_dir).trigger(availableNow=True)
    query.start().awaitTermination()


def _drain(spark: SparkSession, path: str, sink: Callable[[DataFrame, int], None], progress_dir: str) -> None:
    """Hand the files that have arrived under ``path`` since the last run to ``sink`` as one micro-batch."""
    _run(_arriving(spark, path).writeStream, sink, progress_dir)


def _new_run(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_dir(spark, data_dir, "streams", name, new_version_name())


# ------------------------------------------------------------------ loan versions


def keep_loans(
    spark: SparkSession, path: str, run_dir: str, columns: Sequence[str] = LOAN_RECORD_COLUMNS
) -> DataFrame:
    """The loans table of ``run_dir``, brought up to date with the loan versions under ``path``.

    It has the latest version's ``columns``, which include id and record_ts, and the ``times`` of all versions.
    """
    table = f"{run_dir}/loans"

    def sink(arrived: DataFrame, batch: int) -> None:
        session = arrived.sparkSession
        apply_batch(session, batch, {table: merged(current_or_none(session, table), arrived.select(*columns))})

    _drain(spark, path, sink, f"{run_dir}/progress")
    return store.read_current(spark, table)


def _streamed_loans(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    return keep_loans(spark, tables.table_path(data_dir, "loan_records"), _new_run(spark, data_dir, name), columns)


def stream_current_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every loan and how many it has had."""
    loans = _streamed_loans(spark, data_dir, "current_loans", LOAN_RECORD_COLUMNS)
    return loans.select(*LOAN_RECORD_COLUMNS, F.size("times").alias("versions"))


def stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per status, each under that of its latest version."""
    return quality.loan_status_counts(_streamed_loans(spark, data_dir, "status_counts", ["id", "record_ts", "loan_status"]))


def stream_monthly_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding per issue month, each loan counted once by its latest version."""
    columns = ["id", "record_ts", "funded_amnt", *REQUIRED]
    loans = drop_incomplete(_streamed_loans(spark, data_dir, "monthly_funding", columns))
    dated = loans.withColumn("issue_date", parse_month(C("issue_d"))).where("issue_date IS NOT NULL")
    return budget.monthly_funded(dated).orderBy("month_start")


def keep_daily_arrivals(spark: SparkSession, path: str, run_dir: str) -> DataFrame:
    """(id, day, versions, first) of the loan versions under ``path``, brought up to date with what has arrived.

    The stream counts each loan's versions in windows of one day of their record time.  No
    window ever closes, so a version counts in its own day however late it comes.
    """
    at = C("record_ts").cast("timestamp_ntz")  # days are those of the session's time zone
    windows = _arriving(spark, path).groupBy("id", F.window(at, "1 day").alias("day")).agg(F.collect_set("record_ts").alias("times"))
    counts = windows.select("id", C("day.start").cast("date").alias("day"), F.size("times").alias("versions"))
    table = f"{run_dir}/days"

    def sink(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(table)

    _run(counts.writeStream.outputMode("update"), sink, f"{run_dir}/progress")
    # Windows only grow, so the largest count is the newest, and a batch written twice changes nothing.
    return spark.read.schema(counts.schema).parquet(table).groupBy("id", "day").agg(F.max("versions").alias("versions"))


def arrivals_by_day(windows: DataFrame) -> DataFrame:
    """(day, versions, new_loans, updates) from the versions of each loan and day."""
    first = C("day") == F.min("day").over(Window.partitionBy("id"))
    days = windows.withColumn("new", first).groupBy("day").agg(
        F.sum("versions").alias("versions"), F.count_if("new").alias("new_loans")
    )
    return days.withColumn("updates", C("versions") - C("new_loans")).orderBy("day")


def record_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """New loans and updates per day of record time."""
    run_dir = _new_run(spark, data_dir, "arrivals")
    return arrivals_by_day(keep_daily_arrivals(spark, tables.table_path(data_dir, "loan_records"), run_dir))


# ------------------------------------------------------------------ a stop inside a micro-batch


class Stopped(Exception):
    """Ends a run between writing a micro-batch and committing it."""


def _stop() -> None:
    raise Stopped


def stream_restart_midbatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phase, loan_status, loans, delivered): what readers see after a stop inside a micro-batch, and after the restart.

    Versions recorded before 2017, in 2017 and later arrive as three micro-batches, which
    feed the current loans and a log of all delivered rows.  The run stops in the second
    one, with its output written but not committed.
    """
    run_dir = _new_run(spark, data_dir, "restart")
    landing, loans, log = (f"{run_dir}/{name}" for name in ("landing", "loans", "log"))
    records = tables.loan_records(spark, data_dir).select("id", "record_ts", "loan_status")
    part = F.when(C("record_ts") < "2017-01-01", 0).when(C("record_ts") < "2018-01-01", 1).otherwise(2)

    def deliver(number: int) -> None:
        records.where(part == number).write.mode("append").parquet(landing)

    def run(before_commit: Callable[[], None] | None = None) -> None:
        def sink(arrived: DataFrame, batch: int) -> None:
            session = arrived.sparkSession
            rows = {log: arrived, loans: merged(current_or_none(session, loans), arrived)}
            apply_batch(session, batch, rows, before_commit)

        _drain(spark, landing, sink, f"{run_dir}/progress")

    def seen(phase: str) -> DataFrame:
        current = store.read_current(spark, loans).select("loan_status", F.lit(1).alias("loans"), F.lit(0).alias("delivered"))
        delivered = store.read_all(spark, log, records.schema).select("loan_status", F.lit(0), F.lit(1))
        counts = current.union(delivered).groupBy("loan_status").agg(F.sum("loans").alias("loans"), F.sum("delivered").alias("delivered"))
        return counts.select(F.lit(phase).alias("phase"), "loan_status", "loans", "delivered")

    deliver(0)
    run()
    deliver(1)
    try:
        run(before_commit=_stop)
    except StreamingQueryException as stop:
        if Stopped.__name__ not in str(stop):
            raise
    stopped = seen("stopped")
    run()
    deliver(2)
    run()
    return stopped.union(seen("restarted"))


# ------------------------------------------------------------------ file ingest


def ingest_files(spark: SparkSession, path: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of all files delivered under ``path`` so far; a file that comes again adds nothing.

    Lines of one file must arrive together.
    """
    files, rows, bad = (f"{run_dir}/{name}" for name in ("files", "loan_rows", "quarantine"))

    def sink(arrived: DataFrame, batch: int) -> None:
        session = arrived.sparkSession
        names = arrived.select("file_name").distinct().withColumn("batch", F.lit(batch).cast("long"))
        known = current_or_none(session, files)
        if known is not None:
            names = known.union(names.join(known, "file_name", "left_anti"))
        apply_batch(session, batch, {files: names})
        # A replayed batch finds its own files in the list; only those of earlier ones are old.
        old = store.read_current(session, files).where(C("batch") < batch)
        judged = loan_files.judged_lines(arrived.join(old, "file_name", "left_anti")).persist()
        apply_batch(session, batch, {bad: loan_files.quarantined_lines(judged), rows: loan_files.accepted_rows(judged)})
        judged.unpersist()

    _drain(spark, path, sink, f"{run_dir}/progress")
    judged = loan_files.judged_lines(spark.read.parquet(path))
    kinds = loan_files.accepted_rows(judged).schema, loan_files.quarantined_lines(judged).schema
    return store.read_all(spark, rows, kinds[0]), store.read_all(spark, bad, kinds[1])


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of all delivered loan files."""
    path = tables.table_path(data_dir, "loan_files")
    return ingest_files(spark, path, _new_run(spark, data_dir, "file_ingest"))[0]
