"""As-of joins: the version of a record that was valid at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

C = F.col


def valid_before(
    moments: DataFrame, versions: DataFrame, key: str, moment: str, recorded: str, values: Sequence[str], ids: Sequence[str]
) -> DataFrame:
    """Every row of ``moments`` with the last version of its ``key`` recorded before its ``moment``.

    Adds ``recorded`` and ``values`` of that version, unchanged, and nulls when there was none.
    Both tables meet in one shuffle on the key and are walked in order of time, so neither the
    number of versions nor of moments multiplies rows.  Rows of ``moments`` equal in ``key`` and
    ``ids`` are copies and count once, as do versions recorded at the same time.
    """
    columns = [c for c in moments.columns if c not in (key, *ids)]
    asked = moments.select(key, *ids, C(moment).cast(versions.schema[recorded].dataType).alias("_at"), F.struct(*columns).alias("_row"), F.lit(0).alias("_kind"))
    known = versions.select(key, C(recorded).alias("_at"), F.struct(recorded, *values).alias("_version"), F.lit(1).alias("_kind"))
    both = asked.unionByName(known, allowMissingColumns=True).repartition(key)
    once = both.groupBy(key, *ids, "_at", "_kind").agg(F.max("_row").alias("_row"), F.max("_version").alias("_version"))
    # At equal times the moment comes first, so that only earlier versions count.
    in_order = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = once.withColumn("_version", F.last("_version", ignorenulls=True).over(in_order)).where(C("_kind") == 0)
    return seen.select(key, *ids, *(C(f"_row.{c}").alias(c) for c in columns), *(C(f"_version.{c}").alias(c) for c in (recorded, *values)))
