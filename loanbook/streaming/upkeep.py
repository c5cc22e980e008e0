"""Apply micro-batches to stored tables, each exactly once.

A table of loans holds the latest version of every loan and the times of all its
versions.  A micro-batch is merged with it by built-in aggregates and becomes the
table's next version, so what readers see is always the state after a whole batch.  The
commit names the batch: one that is replayed after a stop finds its own commit and
changes nothing.  Every batch writes the table anew, so on large tables let many files
gather before a run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.sources import store


def merged(loans: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """``loans`` after the versions in ``arrived``: one row per id, with ``times``, its versions' distinct times.

    Versions may come in any order, late and repeated.  Of rows that share id and time,
    the greatest by its columns stays.
    """
    rows = arrived.withColumn("times", F.array("record_ts"))
    if loans is not None:
        rows = loans.unionByName(rows)
    latest = F.max(F.struct("record_ts", *(c for c in arrived.columns if c not in ("id", "record_ts"))))
    times = F.array_distinct(F.flatten(F.collect_set("times")))
    by_id = rows.groupBy("id").agg(latest.alias("latest"), times.alias("times"))
    return by_id.select("id", "latest.*", "times").select(*arrived.columns, "times")


def has_batch(spark: SparkSession, table_dir: str, batch: int) -> bool:
    """Whether a table already holds a micro-batch."""
    info = store.commit_info(spark, table_dir)
    return info is not None and info["batch"] >= batch


def apply_batch(
    spark: SparkSession, batch: int, tables: dict[str, DataFrame], before_commit: Callable[[], None] | None = None
) -> None:
    """Write a new version of each table (folder: rows) that lacks the batch, then commit them all.

    ``before_commit`` runs when all is written and nothing of it can be seen yet.
    """
    written = []
    for table_dir, rows in tables.items():
        if not has_batch(spark, table_dir, batch):
            written.append(store.new_version_path(table_dir))
            rows.write.parquet(written[-1])
    if before_commit:
        before_commit()
    for path in written:
        store.commit_version(spark, path, {"batch": batch})


def current_or_none(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return store.read_current(spark, table_dir) if store.current_version(spark, table_dir) else None
