"""The version history of loans: changes of status between consecutive versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

C = F.col


def status_transitions(records: DataFrame) -> DataFrame:
    """One row per pair of consecutive versions of an id whose statuses differ (null differs from text).

    Versions are distinct (id, record_ts) rows in time order; exact repeats
    count once.  One shuffle on id; each id's versions are ordered in its task.
    """
    versions = records.select("id", "record_ts", "loan_status").dropDuplicates(["id", "record_ts"])
    w = Window.partitionBy("id").orderBy("record_ts")
    paired = versions.select(
        "id",
        F.lag("loan_status").over(w).alias("from_status"),
        C("loan_status").alias("to_status"),
        F.lag("record_ts").over(w).alias("from_ts"),
        C("record_ts").alias("to_ts"),
    )
    return paired.where(C("from_ts").isNotNull() & ~C("from_status").eqNullSafe(C("to_status")))
