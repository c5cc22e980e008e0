"""What several text operators need: words and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import stored

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, with A-Z in lower case; none for a null text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def components(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (node, root), root the smallest node reached.

    ``links`` has two columns of one type; self-links and repeats are harmless, and
    nodes without a link to another node are not returned.  Every round hangs each
    node's larger neighbours, then its smaller ones, on the least node it knows; the
    graph turns into stars after a few rounds (about the logarithm of its width).
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct())
    mark = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == mark or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        mark = state
        both = edges.union(edges.select("v", "u"))
        # Stored, so that a node with very many neighbours can be split in the join.
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct())
