"""Dense row ids and exact first-k-per-group selection at scale.

``assign_row_id`` numbers rows 1..N in the order of a key without moving every
row to one task: rows are range-partitioned and sorted by the key, each row is
stamped with its partition and position, the stamped table is written to
the shared folder so positions cannot change on recomputation, and a small
table of per-partition counts (one row per partition) gives each partition its
offset.  Ids are the global rank by the key, whatever the partitioning.

``first_k_per_group`` keeps the first k rows of every group under a total order
without sorting whole groups in one task: a histogram of (group, bucket) counts
finds the bucket where each group crosses k; rows in earlier buckets are kept,
rows in later ones dropped, and only the single crossing bucket per group is
ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.session import stored

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def assign_row_id(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str = "row_id", ranged: bool = False
) -> DataFrame:
    """Add ``id_col`` = 1..N, dense and unique, in ascending ``order_by`` order.

    The order columns should identify rows uniquely; ties get distinct ids in
    an arbitrary but fixed order.  ``ranged`` tells that ``df`` comes from a
    ``repartitionByRange`` by the same columns, which saves moving its rows again.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    placed = df if ranged else df.repartitionByRange(*keys)
    # Stored by columns, so that whoever needs few of them reads no others.
    stamped = stored(placed.sortWithinPartitions(*keys).withColumn("_pos", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pos"), _POS_BITS)
    # One row per partition: the number of rows and how many rows come before it.
    offsets = (
        stamped.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    # Every row has its offset; a left join is left out where nobody asks for the ids.
    return (
        stamped.join(F.broadcast(offsets), part == F.col("_part"), "left")
        .withColumn(id_col, (F.col("_offset") + local + 1).cast("long"))
        .drop("_pos", "_part", "_offset")
    )


def first_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    bucket: Column,
    k: int,
) -> DataFrame:
    """Rows ranked 1..k within each group by ascending ``order_cols``; groups with <= k rows kept whole.

    ``bucket`` must be a non-decreasing function of the order (for example
    the top bits of a hash, or a line number divided by a block size) so that
    every row of an earlier bucket ranks before every row of a later one.
    """
    groups = list(group_cols)
    with_bucket = df.withColumn("_bucket", bucket)
    hist = with_bucket.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_before", F.col("_cum") - F.col("_n"))
    # Per group: the first bucket whose running count reaches k, and how many rows precede it.
    cut = (
        cum.where(F.col("_cum") >= k)
        .groupBy(*groups)
        .agg(F.min_by(F.struct("_bucket", "_before"), "_bucket").alias("_c"))
        .select(*groups, F.col("_c._bucket").alias("_cut"), F.col("_c._before").alias("_cut_before"))
    )
    # Only groups of k rows or more are in it, so it has a k-th of the rows at most, and rows stay where they are.
    joined = with_bucket.join(F.broadcast(cut), groups, "left")
    below = joined.where(F.col("_cut").isNull() | (F.col("_bucket") < F.col("_cut")))
    edge = joined.where(F.col("_bucket") == F.col("_cut"))
    rank_w = Window.partitionBy(*groups).orderBy(*order_cols)
    edge_kept = edge.withColumn("_rk", F.row_number().over(rank_w)).where(
        F.col("_rk") <= F.lit(k) - F.col("_cut_before")
    ).drop("_rk")
    return below.unionByName(edge_kept).drop("_bucket", "_cut", "_cut_before")
