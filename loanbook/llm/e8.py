"""Near-duplicate embeddings by lattice hashing: vectors meet in cells of the E8 lattice.

Random projections take a vector to eight dimensions, where the nearest point of the E8
lattice names its cell; E8 has the densest packing there, so its cells are nearly round.
A vector is filed under its own cell and the three neighbouring ones that it is closest
to, in three tables with projections of their own.  Two vectors with a cosine of 0.98
miss each other in one table once in 18 times, and in all three once in 5,000.  Vectors
that share a cell are compared exactly.  Equal vectors are one with a number of copies, so
a common one costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import components, stored
from loanbook.llm.simhash import _merged

TABLES, NEIGHBOURS = 3, 3
#: Cells with more vectors are compared block by block, in tasks of their own.
BLOCK_ROWS = 2_000
PAIRS_AT_ONCE = 1 << 17

#: The shortest vectors of E8: two of eight coordinates 1 or -1, or all 1/2 or -1/2 with an even number of minuses.
ROOTS = np.array(
    [[(i == a) * s + (i == b) * t for i in range(8)] for a, b in combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    + [[x / 2 for x in s] for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
)


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with even sums."""
    near = np.rint(x)
    off = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: all coordinates whole or all half, with an even sum."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cells(unit: np.ndarray, group: np.ndarray, seed: int = 7) -> np.ndarray:
    """Keys (vector, table, cell) of the cells that unit vectors are filed under; groups have cells of their own."""
    keys = []
    for table in range(TABLES):
        # Drawn row by row: a vector's cells don't depend on longer vectors beside it.
        x = unit @ np.random.default_rng([seed, table]).standard_normal((unit.shape[1], 8))
        own = nearest(x)
        closest = np.argsort(-((x - own) @ ROOTS.T), axis=1, kind="stable")[:, :NEIGHBOURS]
        points = np.concatenate([own[:, None], own[:, None] + ROOTS[closest]], axis=1)
        key = np.broadcast_to(group.astype(np.int64).view(np.uint64)[:, None] + np.uint64(table), points.shape[:2]).copy()
        for coordinate in np.moveaxis((2 * points).astype(np.int64).view(np.uint64), 2, 0):
            key = (key ^ coordinate) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        keys.append(key.view(np.int64))
    return np.stack(keys, axis=1)


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _filed(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """A row for each vector and cell: the cell's key alone or with the vector's node, group, copies and components."""
    for batch in batches:
        for i in range(0, batch.num_rows, 2_000):
            part = batch.slice(i, 2_000)
            keys = cells(_unit(_vectors(part.column(3))), part.column(1).to_numpy()).reshape(part.num_rows, -1)
            row = pa.array(np.repeat(np.arange(part.num_rows), keys.shape[1]))
            others = [c.take(row) for c in part.columns] if whole else []
            names = ["key", "node", "group", "copies", "vector"]
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), *others], names[: 1 + len(others)])


def _pairs(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each range, so many at a time."""
    partners = np.repeat(ends, ends - starts) - np.arange(starts[0], ends[-1]) - 1 if len(starts) else np.zeros(0, int)
    total = np.cumsum(partners)
    row = 0
    while row < len(partners):
        stop = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + PAIRS_AT_ONCE)))
        count = partners[row:stop]
        left = np.repeat(np.arange(row, stop), count)
        yield left + starts[0], left + starts[0] + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        row = stop


def _compared(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by cell and pair of blocks, as each vector's number of links and one that it hangs on.

    Vectors may share several cells; a link counts in the one with the smallest key.
    """
    rest = None
    for batch in chain(batches, [None]):
        rows = rest
        if batch is not None:
            table = pa.Table.from_batches([batch] if rest is None else [rest, batch])
            rows = table.combine_chunks().to_batches()[0] if table.num_rows else None
        if rows is None:
            continue
        key, first, second, block, nodes, group, copies = (rows.column(i).to_numpy() for i in range(7))
        new = np.r_[True, (key[1:] != key[:-1]) | (first[1:] != first[:-1]) | (second[1:] != second[:-1])]
        edge = np.flatnonzero(np.r_[new, True])
        if batch is not None:
            edge = edge[:-1]  # more rows of the last cell may follow
            rest = rows.slice(edge[-1])
        if len(edge) < 2:
            continue
        vectors = _vectors(rows.column(7).slice(0, edge[-1]))
        length = np.linalg.norm(vectors, axis=1)
        links = []
        for a, b in _pairs(edge[:-1], edge[1:]):
            # Pairs within one block are compared where that block meets itself.
            own = (first[a] == second[a]) | (block[a] != block[b])
            a, b = a[own], b[own]
            near = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (length[a] * length[b]) >= least
            a, b = a[near], b[near]
            if len(a):
                used, at = np.unique(np.r_[a, b], return_inverse=True)
                filed = cells(vectors[used] / length[used, None], group[used])
                x, y = filed[at[: len(a)]], filed[at[len(a) :]]
                shared = (x[:, :, :, None] == y[:, :, None, :]).any(axis=3)
                smallest = np.where(shared, x, np.iinfo(np.int64).max).min(axis=(1, 2))
                counted = smallest == key[a]
                links.append((a[counted], b[counted]))
        if links:
            a, b = (np.concatenate(side) for side in zip(*links))
            count = np.bincount(np.r_[a, b], copies[np.r_[b, a]], edge[-1]).astype(np.int64)
            root = _merged(np.arange(edge[-1]), a, b)
            linked = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[linked]), pa.array(nodes[root[linked]]), pa.array(count[linked])], ["node", "other", "n"]
            )


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """(id, n_links, component_id, kept) of every row: links join vectors of one group with a cosine of ``least`` or more.

    Ids are whole numbers.  ``n_links`` counts the other vectors linked directly;
    ``component_id`` is the smallest id that links reach, the row's own included, and
    ``kept`` marks the row that has it.  Vectors that are null, zero, or hold a null or
    non-finite component link with nothing, nor do rows with a null group.  Repeated rows
    are vectors of their own, each linked with the others.
    """
    rows = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.xxhash64(F.col(f"`{group_col}`")).alias("group"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("vector"),
        F.col(f"`{group_col}`").isNotNull().alias("grouped"),
    )
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("grouped") & F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    vectors = rows.where(usable).groupBy("group", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(vectors.withColumn("node", F.monotonically_increasing_id()))
    nodes = distinct.select("node", "group", "copies", "vector")
    crowded = stored(
        nodes.mapInArrow(lambda batches: _filed(batches, False), "key long")
        .groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK_ROWS)
        .select("key", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    )
    filed = nodes.mapInArrow(lambda batches: _filed(batches, True), "key long, node long, group long, copies long, vector array<double>")
    blocks = F.coalesce("blocks", F.lit(1))
    own = filed.join(crowded, "key", "left").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks)})
    met = own.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "key", F.least("block", "met").alias("first"), F.greatest("block", "met").alias("second"), "block", "node", "group", "copies", "vector"
    )
    keys = ["key", "first", "second"]
    compared = stored(
        met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(lambda b: _compared(b, least), "node long, other long, n long")
    )
    counts = compared.groupBy("node").agg(F.sum("n").alias("n"))
    groups = stored(components(compared.select("node", "other")))
    smallest = groups.join(distinct, "node").groupBy("root").agg(F.min("first").alias("smallest"))
    named = stored(
        distinct.join(counts, "node", "left").join(groups.join(smallest, "root"), "node", "left").select(
            "group", "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).cast("long").alias("n_links"),
            F.coalesce("smallest", "first").alias("component"),
        )
    )
    found = rows.where(usable).join(named, ["group", "vector"]).select("id", "n_links", "component")
    others = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("long"), "id")
    return found.union(others).select(
        F.col("id").alias(id_col),
        "n_links",
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
    )
