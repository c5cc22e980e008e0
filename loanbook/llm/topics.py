"""Topics learned from a corpus that comes without any: on which side of its main themes each text lies.

A text becomes a short vector, the sum of a random direction for each of its words.  The
themes are the axes along which texts of one language differ most; words that nearly all
of them hold cancel out.  A topic says for each theme whether the text lies above or below the mean of its
language, so that topics divide every language and don't just repeat it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from loanbook.llm.shared import stored

#: Words have their directions by hash, in this many places (as many as 16 bits tell apart).
PLACES = 1 << 16
#: Bytes of a text that are hashed at once, which bounds memory; a word across two such blocks counts as two words.
BLOCK = 1 << 20
ODD = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
WIDTH = 32
THEMES = 3
#: Length of a text's vector.  Its components are whole numbers, whose sums are the same in any order.
SCALE = 1000


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``ODD`` and of its inverse, modulo 2 ** 64."""
    factors = (np.r_[np.uint64(1), np.full(BLOCK - 1, base, np.uint64)] for base in (ODD, pow(ODD, -1, 1 << 64)))
    return tuple(np.multiply.accumulate(f) for f in factors)


def places(text: str | None) -> np.ndarray:
    """The places of a text's distinct words, in order, from a polynomial hash of all words at once."""
    data = text.encode("utf-8", "replace").lower() if text else b""
    up, down = powers()
    found = np.zeros(PLACES, bool)
    for at in range(0, len(data), BLOCK):
        letters = np.frombuffer(data, np.uint8, min(BLOCK, len(data) - at), at)
        space = np.ones(len(letters) + 2, bool)
        space[1:-1] = SPACE[letters]
        edges = np.flatnonzero(space[1:] != space[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(letters * up[: len(letters)], out=sums[1:])
        found[(sums[end] - sums[start]) * down[start] * np.uint64(ODD) >> np.uint64(48)] = True
    return np.flatnonzero(found)


@lru_cache(maxsize=1)
def directions() -> np.ndarray:
    return np.random.default_rng(42).standard_normal((PLACES, WIDTH), np.float32)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((WIDTH, WIDTH), np.int64)
    for batch in batches:
        rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
        total += rows.T @ rows
    yield pa.record_batch([np.arange(WIDTH**2), total.ravel()], names=["place", "n"])


@F.arrow_udf(ArrayType(LongType()))
def text_vector(texts: pa.Array) -> pa.Array:
    """A text's vector; null without words."""

    def one(text: str | None) -> np.ndarray | None:
        at = places(text)
        total = directions()[at].sum(axis=0)
        return np.rint(total * (SCALE / max(np.linalg.norm(total), 1e-9))).astype(np.int64) if len(at) else None

    # One text at a time becomes a string, so that a task doesn't hold all of a batch twice.
    return pa.array([one(text.as_py()) for text in texts], pa.list_(pa.int64()))


def with_topics(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", topic_col: str = "topic") -> DataFrame:
    """Add ``topic_col``, one of eight topics learned from all texts of ``docs``.

    Null and empty texts have a null topic, and languages must not be null.  Equal texts of a
    language have one topic, and a rerun finds the same ones.  An empty table gives an empty one.
    """
    placed = docs.withColumn("_vector", text_vector(text_col))
    vectors = stored(placed.where("_vector IS NOT NULL").select(F.col(lang_col).alias("_lang"), "_vector"))
    mean = F.array(*(F.round(F.avg(F.col("_vector")[i])).cast("long") for i in range(WIDTH)))
    means = stored(vectors.groupBy("_lang").agg(mean.alias("_mean")))
    apart = vectors.join(means, "_lang").select(F.zip_with("_vector", "_mean", lambda v, m: v - m).alias("apart"))
    sums = apart.mapInArrow(_products, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    products = np.zeros(WIDTH**2)
    products[sums["place"].to_numpy()] = sums["n"].to_numpy()
    _, axes = np.linalg.eigh(products.reshape(WIDTH, WIDTH))

    def side(axis: np.ndarray) -> Column:
        weights = np.rint(axis * SCALE).astype(int).tolist()
        return sum((F.col("_vector")[i] - F.col("_mean")[i]) * w for i, w in enumerate(weights)) > 0

    topic = F.concat(*(F.when(side(axis), "+").when(~side(axis), "-") for axis in axes.T[: -THEMES - 1 : -1]))
    found = placed.join(means, F.col(lang_col) == F.col("_lang"), "left")
    return found.withColumn(topic_col, topic).drop("_vector", "_lang", "_mean")
