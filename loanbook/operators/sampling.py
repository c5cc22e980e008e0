"""Repeatable random samples: capped per group, and weighted by an amount.

For ``stratified_sample`` each row gets a pseudo-random key from a seeded hash of its id, so the same
seed and input choose the same rows under any partitioning.  A group keeps its
``cap`` rows with the smallest keys; groups at or below the cap are kept whole.
The selection uses ``first_k_per_group``: no group is ever sorted whole.

``priority_sample`` draws rows with larger amounts more often and gives each a weight, by
which totals over the sample estimate those over all rows without bias.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.operators.ids import first_k_per_group

CAP = 35_000
SEED = 20240601
_BUCKET_SHIFT = 48  # 65,536 hash buckets per group


def stratified_sample(
    df: DataFrame,
    group: str | F.Column = "issue_year",
    cap: int = CAP,
    seed: int = SEED,
    id_col: str = "id",
) -> DataFrame:
    """min(n, cap) distinct rows of every group chosen at random without replacement."""
    cols = df.columns
    keyed = df.withColumn("_group", F.col(group) if isinstance(group, str) else group).withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col(id_col))
    )
    picked = first_k_per_group(
        keyed,
        ["_group"],
        ["_h", id_col],
        F.shiftright(F.col("_h"), _BUCKET_SHIFT),
        cap,
    )
    return picked.select(*cols)


def priority_sample(df: DataFrame, amount_col: str, k: int, seed: int = SEED, id_col: str = "id", weight_col: str = "weight") -> DataFrame:
    """min(n, k) distinct rows of the n, larger positive amounts more likely, with the number of rows that each stands for.

    A row's priority is its amount divided by a random number between 0 and 1.  Those with
    the k greatest priorities are drawn, and the next greatest priority is the amount up to
    which a drawn row also stands for others.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 11) + 1) / F.lit(float(1 << 53))
    ranked = df.withColumn("_priority", F.col(amount_col) / chance).orderBy(F.desc("_priority"), id_col).limit(k + 1)
    # A window over the k + 1 rows at most that are left.
    order = Window.orderBy(F.desc("_priority"), id_col)
    limit = F.max(F.when(F.col("_place") > k, F.col("_priority"))).over(Window.partitionBy())
    drawn = ranked.withColumn("_place", F.row_number().over(order)).withColumn("_limit", F.coalesce(limit, F.lit(0.0)))
    weight = F.greatest(F.lit(1.0), F.col("_limit") / F.col(amount_col))
    return drawn.where(F.col("_place") <= k).select(*df.columns, weight.alias(weight_col))
