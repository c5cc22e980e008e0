"""Ranked lexical search: the best texts for every query, without an inverted index.

A query set is matched against all texts in two passes.  The first counts texts, terms,
and how many texts hold each query term.  In the second, every text folds the impacts of
its terms into a short sketch: a term belongs to one of the sketch's places by its hash,
and each place keeps the greatest impact.  Looking up a query's terms there gives at
least the text's true score, for all queries at once.  Texts are then scored exactly in
descending order of these bounds until no bound reaches a query's k-th best score.

The impact of a term that occurs ``tf`` times in a text of length factor ``m`` is
``1e9 * tf / (1000 * tf + 8 * m)``, so frequent terms count less and less, and long texts
need more of them.  All of it is in whole numbers, so scores don't depend on the order
of the rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

#: Places of a sketch.
PLACES = 2048
TEXTS_AT_ONCE = 256
#: Queries and query terms searched in one go; further ones follow in blocks of their own.
QUERIES_AT_ONCE, TERMS_AT_ONCE = 1000, 200_000

#: Letters, digits and everything beyond ASCII make up terms, A-Z in lower case.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in their order; none for a null text."""
    return text.encode("utf-8", "replace").translate(_TERMS).split() if text else []


@dataclass
class Block:
    """Some queries, with the weights of their terms."""

    keys: list[Row]
    queries: list[Counter]
    weight: dict[bytes, int] = field(default_factory=dict)

    def weigh(self, n_texts: int, holding: dict[bytes, int]) -> None:
        """Rare terms weigh more, by the number of texts that hold them."""
        names = {t for q in self.queries for t in q}
        self.weight = {t: math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding.get(t, 0) + 1))) for t in names}


def _blocks(queries: DataFrame) -> Iterator[Block]:
    """The queries in blocks of bounded size; those without terms find nothing and are left out."""
    keys, found, size = [], [], 0
    for row in queries.toLocalIterator():
        own = Counter(terms(row[1]))
        if own:
            keys.append(row)
            found.append(own)
            size += len(own)
        if len(found) == QUERIES_AT_ONCE or size >= TERMS_AT_ONCE:
            yield Block(keys, found)
            keys, found, size = [], [], 0
    if found:
        yield Block(keys, found)


def _statistics(texts: DataFrame, block: Block) -> tuple[int, int, dict[bytes, int]]:
    """Texts with terms, all their terms, and the number of texts that hold each query term."""
    names = {t for q in block.queries for t in q}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, n_texts, n_terms = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                own = terms(text.as_py())
                n_texts += bool(own)
                n_terms += len(own)
                holding.update(names.intersection(own))
        # No term has a space.
        holding |= {b" texts": n_texts, b" terms": n_terms}
        yield pa.RecordBatch.from_arrays([pa.array(holding.keys(), pa.binary()), pa.array(holding.values(), pa.int64())], ["term", "n"])

    # One row for each query term of the block at most.
    rows = texts.select("text").mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r.term): r.n for r in rows}
    return found.pop(b" texts", 0), found.pop(b" terms", 0), found


def impact(tf, factor):
    """What ``tf`` occurrences of a term are worth in a text with this length factor; never less for more of them."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * factor)


class Best:
    """The best texts found so far for each query of a block."""

    def __init__(self, block: Block, mean: tuple[int, int], k: int):
        self.block, self.k = block, k
        self.n_texts, self.n_terms = mean
        self.found: list[list[tuple]] = [[] for _ in block.queries]
        self.least = np.ones(len(block.queries))
        place = {t: hash(t) % PLACES for t in block.weight}
        self.used, at = np.unique(list(place.values()), return_inverse=True)
        at = dict(zip(place, at))
        # Whole numbers below 2**53, which doubles add without error in any order.
        self.lookup = np.zeros((len(self.used), len(block.queries)))
        for i, query in enumerate(block.queries):
            for term, times in query.items():
                self.lookup[at[term], i] += times * block.weight[term]

    def bounds(self, counts: list[Counter], factors: np.ndarray) -> np.ndarray:
        """For each text (row) and query (column) a number that the exact score doesn't exceed."""
        sketch = np.zeros((len(counts), PLACES), np.int64)
        sizes = np.fromiter(map(len, counts), np.int64, len(counts))
        places = np.fromiter((hash(t) % PLACES for c in counts for t in c), np.int64, sizes.sum())
        times = np.fromiter((n for c in counts for n in c.values()), np.int64, sizes.sum())
        row = np.repeat(np.arange(len(counts)), sizes)
        np.maximum.at(sketch, (row, places), impact(times, factors[row]))
        return sketch[:, self.used] @ self.lookup

    def add(self, ids: list, texts: list[str | None]) -> None:
        own = [terms(t) for t in texts]
        factors = np.array([25 + 75 * len(t) * self.n_texts // max(self.n_terms, 1) for t in own], np.int64)
        counts = [Counter(t) for t in own]
        bounds = self.bounds(counts, factors)
        for q in np.flatnonzero((bounds >= self.least).any(axis=0)):
            best, query = self.found[q], self.block.queries[q]
            near = np.flatnonzero(bounds[:, q] >= self.least[q])
            for i in near[np.argsort(-bounds[near, q], kind="stable")]:
                if bounds[i, q] < self.least[q]:
                    break
                text, factor = counts[i], int(factors[i])
                score = sum(n * self.block.weight[t] * impact(text[t], factor) for t, n in query.items() if t in text)
                if score > 0:
                    best.append((-score, ids[i] is not None, ids[i]))
                    if len(best) > self.k:
                        best.sort()
                        best.pop()
                    if len(best) == self.k:
                        self.least[q] = -max(best)[0]


def _search(texts: DataFrame, block: Block, k: int) -> DataFrame:
    """(query, id, score) of each query's best texts; every task names up to k of its own."""
    *mean, holding = _statistics(texts, block)
    block.weigh(mean[0], holding)
    shared = texts.sparkSession.sparkContext.broadcast((block.queries, block.weight))
    kind = texts.schema["id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, id_type = Best(Block([], *shared.value), tuple(mean), k), None
        for batch in batches:
            id_type = batch.column(0).type
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                best.add(*(c.to_pylist() for c in part.columns))
        rows = [(q, entry[2], -entry[0]) for q, found in enumerate(best.found) for entry in found]
        if rows:
            kinds = [pa.int32(), id_type, pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["query", "id", "score"])

    return texts.select("id", "text").mapInArrow(run, f"query int, id {kind.simpleString()}, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
) -> DataFrame:
    """(query id, rank, text id, score) of the ``k`` best texts for each query, equal scores by ascending id.

    Texts that share no term with a query are not in its list, so queries without terms have
    none.  A query that is repeated with the same text counts once; every row of ``docs`` is a
    text of its own, repeated or not.  Null texts hold no terms.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    asked = queries.select(F.col(f"`{query_id_col}`").alias("query_id"), F.col(f"`{query_text_col}`").alias("text")).distinct()
    kind = asked.schema["query_id"].dataType.simpleString()
    spark, id_kind = docs.sparkSession, texts.schema["id"].dataType.simpleString()
    found = spark.createDataFrame([], f"query_id {kind}, rank int, id {id_kind}, score long")
    for block in _blocks(asked):
        keys = spark.createDataFrame([(i, r.query_id) for i, r in enumerate(block.keys)], f"query int, query_id {kind}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        best = _search(texts, block, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = found.union(stored(best.join(keys, "query").select("query_id", "rank", "id", "score")))
    return found.withColumnsRenamed({"query_id": query_id_col, "id": id_col})
