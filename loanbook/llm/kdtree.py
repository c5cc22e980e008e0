"""Exact search for the vectors with the highest inner products, by KD-trees over shards of the vectors.

Each shard's vectors form a tree of median splits whose nodes know the tight box around
their vectors.  No vector in a box can score higher with a query than the box's best
corner, so a search visits nodes from the highest such bound down and ends at the first
below its kth best score.  Queries come in blocks.  A block first searches one shard;
the kth scores found there go along to all other shards, where they rule out most nodes
from the start.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

SHARD_ROWS = 20_000
BLOCK_QUERIES = 4_000
LEAF_ROWS = 128
BOUNDS_AT_ONCE = 256


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = vectors.map(len)
    out = np.zeros((len(vectors), int(sizes.max()) if len(vectors) else 0), np.int64)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def build(ids: np.ndarray, vectors: np.ndarray) -> dict[str, np.ndarray]:
    """A tree as arrays: rows in its order, and for each node its rows' range, box, least id and first child (or 0)."""
    order, nodes, todo = np.arange(len(ids)), [[0, len(ids), 0]], [0]
    while todo:
        number = todo.pop()
        low, high, _ = nodes[number]
        if high - low <= LEAF_ROWS:
            continue
        own = vectors[order[low:high]]
        widest, middle = np.argmax(own.max(axis=0) - own.min(axis=0)), (high - low) // 2
        order[low:high] = order[low:high][np.argpartition(own[:, widest], middle)]
        nodes[number][2] = len(nodes)
        todo += [len(nodes), len(nodes) + 1]
        nodes += [[low, low + middle, 0], [low + middle, high, 0]]
    ids, vectors, ranges = ids[order], vectors[order], np.array(nodes)
    parts = [slice(low, high) for low, high, _ in nodes]
    return {
        "ids": ids,
        "vectors": vectors,
        "nodes": ranges,
        "floor": np.stack([vectors[p].min(axis=0) for p in parts]),
        "ceiling": np.stack([vectors[p].max(axis=0) for p in parts]),
        "least": np.array([ids[p].min() for p in parts]),
    }


def search(tree: dict, ids: np.ndarray, queries: np.ndarray, k: int, scores: np.ndarray, found: np.ndarray) -> None:
    """Bring each query's best ``scores`` and the ids ``found`` up to date with a tree; empty places have id -1."""
    width = max(queries.shape[1], tree["vectors"].shape[1])
    widen = lambda a: np.pad(a, ((0, 0), (0, width - a.shape[1])))
    vectors, floor, ceiling, queries = map(widen, (tree["vectors"], tree["floor"], tree["ceiling"], queries))
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
    if most < 2**53:  # doubles hold such sums exactly, and multiply much faster
        vectors, floor, ceiling, queries = (a.astype(float) for a in (vectors, floor, ceiling, queries))
    nodes, least = tree["nodes"].tolist(), tree["least"].tolist()
    for start in range(0, len(queries), BOUNDS_AT_ONCE):
        part = queries[start : start + BOUNDS_AT_ONCE]
        bounds = np.maximum(part, 0) @ ceiling.T + np.minimum(part, 0) @ floor.T
        for i, (query, bound) in enumerate(zip(part, bounds.tolist()), start):
            best, names, own = scores[i], found[i], ids[i]
            heap = [(-bound[0], 0)]
            while heap:
                reach, node = heapq.heappop(heap)
                full = names[-1] != -1
                if full and -reach < best[-1]:
                    break
                if full and -reach == best[-1] and least[node] > names[-1]:
                    continue
                low, high, child = nodes[node]
                if child:
                    heapq.heappush(heap, (-bound[child], child))
                    heapq.heappush(heap, (-bound[child + 1], child + 1))
                    continue
                got, who = vectors[low:high] @ query, tree["ids"][low:high]
                new = who != own
                if full:
                    new &= (got > best[-1]) | ((got == best[-1]) & (who < names[-1]))
                if new.any():
                    old = names != -1
                    got = np.r_[best[old], got[new].astype(np.int64)]
                    who = np.r_[names[old], who[new]]
                    top = np.lexsort((who, -got))
                    top = top[np.sort(np.unique(who[top], return_index=True)[1])][:k]  # an id has one place, its best
                    best[: len(top)], names[: len(top)] = got[top], who[top]


def _searched(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Search a tree (column 2) for each block of queries (column 1)."""
    for batch in batches:
        for block, tree in zip(batch.column(1), batch.column(2)):
            b = _unpacked(block.as_py())
            search(_unpacked(tree.as_py()), b["ids"], b["queries"], k, b["scores"], b["found"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(0, 1), pa.array([_packed(**b)], pa.binary())], ["block", "queries"]
            )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.column(0):
            b = _unpacked(block.as_py())
            row, place = np.nonzero(b["found"] != -1)
            columns = b["ids"][row], b["found"][row, place], b["scores"][row, place]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each query its ``k`` highest integer inner products with ``vectors``.

    Both tables hold ids, whole numbers from 0 on, and arrays of whole numbers.  A row
    with the query's own id is left out; of equal scores the smaller id comes first; with
    fewer than ``k`` other rows, all are returned.  Null vectors, and those that hold a
    null, take no part.  Rows that share an id are one result, with the highest of their
    scores, and a query given twice is answered once.  Missing last components count as zeros.
    """
    take = lambda df: df.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").cast("array<bigint>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    )
    vectors, queries = take(vectors).distinct(), take(queries).dropDuplicates(["id"])
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        data = _packed(**build(rows["id"].to_numpy(), _matrix(rows["vector"])))
        return pd.DataFrame({"shard": rows["part"].iloc[:1], "tree": [data]})

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        empty = np.zeros((len(rows), k), np.int64)
        data = _packed(ids=rows["id"].to_numpy(), queries=_matrix(rows["vector"]), scores=empty, found=empty - 1)
        return pd.DataFrame({"block": rows["part"].iloc[:1], "queries": [data]})

    # Rows are dealt by id and vector, so that an id with many vectors cannot fill a shard.
    dealt = lambda df, n: df.withColumn("part", F.pmod(F.xxhash64("id", "vector"), F.lit(n))).groupBy("part")
    trees = stored(dealt(vectors, shards).applyInPandas(tree, "shard long, tree binary"))
    asked = dealt(queries, blocks).applyInPandas(block, "block long, queries binary")
    run = lambda df: df.join(trees, "shard").select("block", "queries", "tree").mapInArrow(
        lambda batches: _searched(batches, k), "block long, queries binary"
    )
    first = stored(run(asked.withColumn("shard", F.pmod("block", F.lit(shards)))))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), lambda s: s != F.pmod("block", F.lit(shards)))
    rest = run(first.withColumn("shard", F.explode(others)))
    # What the first shard gave comes back from every other one, unless it was beaten there.
    found = first.union(rest).select("queries").mapInArrow(_listed, "query_id long, id long, score long")
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
