"""Collapse delivered loan versions into one current row per loan.

A loan is re-sent whenever its state changes, rows arrive out of order, and
some rows are exact repeats.  The current row of a loan is its version with the
greatest ``record_ts``; rows sharing ``(id, record_ts)`` are copies.

Plan: one hash shuffle on ``id`` and a sort by ``(id, record_ts desc)``; the
ranking and the version count are computed in the same window stage, so the
full-width rows cross the network once.  Per id only its own versions are
buffered, and a loan has a handful of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.schemas import LOAN_RECORD_COLUMNS


def latest_per_key(
    df: DataFrame,
    key: str,
    order: list,
    version_col: str = "record_ts",
    versions_name: str = "versions",
) -> DataFrame:
    """Keep the first row of each ``key`` under ``order``, adding the count of distinct versions.

    ``order`` must start with the version column in descending order; further
    entries break ties deterministically.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = (
        df.withColumn("_rn", F.row_number().over(w))
        .withColumn("_dr", F.dense_rank().over(Window.partitionBy(key).orderBy(F.col(version_col).desc())))
        .withColumn(versions_name, F.max("_dr").over(Window.partitionBy(key)).cast("int"))
    )
    return ranked.where(F.col("_rn") == 1).drop("_rn", "_dr")


def current_loans(records: DataFrame) -> DataFrame:
    """One row per id: the latest recorded version, all columns unchanged, plus ``versions``."""
    latest = latest_per_key(records, "id", [F.col("record_ts").desc()])
    return latest.select(*LOAN_RECORD_COLUMNS, "versions")


def merge_versions(records: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Merge accepted file rows with the delivered versions: the newest version of each id wins.

    On a ``record_ts`` tie a file row beats a table row, and among tying file
    rows the greatest ``(file_name, line_no)`` wins.  ``versions`` counts the
    distinct ``record_ts`` of the id over both inputs; ``source`` tells where
    the kept row came from.  File rows lack ``funded_amnt_inv``, ``pymnt_plan``,
    ``desc`` and ``application_type``; those are null for them.  File rows without an id
    name no loan and are left out.  The result
    depends only on the set of rows, so merging the same files again, or
    after a stop, gives the same table.  Both inputs meet in one shuffle on id.
    """
    table_side = records.select(
        *LOAN_RECORD_COLUMNS,
        F.lit("table").alias("source"),
        F.lit(0).alias("_prio"),
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("long").alias("_line"),
    )
    file_cols = set(file_rows.columns)
    file_side = file_rows.where(F.col("id").isNotNull()).select(
        *[
            F.col(c) if c in file_cols else F.lit(None).cast(records.schema[c].dataType).alias(c)
            for c in LOAN_RECORD_COLUMNS
        ],
        F.lit("file").alias("source"),
        F.lit(1).alias("_prio"),
        F.col("file_name").alias("_file"),
        F.col("line_no").alias("_line"),
    )
    merged = latest_per_key(
        table_side.unionByName(file_side),
        "id",
        [
            F.col("record_ts").desc(),
            F.col("_prio").desc(),
            F.col("_file").desc_nulls_last(),
            F.col("_line").desc_nulls_last(),
        ],
    )
    return merged.select(*LOAN_RECORD_COLUMNS, "versions", "source")
