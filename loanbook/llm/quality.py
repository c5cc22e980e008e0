"""Quality of texts: a linear classifier of n-grams, scaled by how much oftener good texts hold them than bad ones.

A text is the set of its n-grams: single words, pairs of neighbouring words, words said
over and over, and runs of one to three bytes.  Each present n-gram counts as the
logarithm of the ratio of its shares in both classes; over these values a linear model
with a hinge loss is fitted by dual coordinate descent.  Word n-grams tell topics apart,
byte runs the traces of markup, shouting and broken encodings in words that training
never saw.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
#: Longer texts are read in parts of at most so many bytes, cut between words, which bounds memory.
PART_BYTES = 1 << 20
EPOCHS = 30
#: Equal neighbours in a row that are told apart.
REPEATS = (1, 2, 4, 8)
#: Most that one text can weigh in the hinge-loss fit, and what is added to each n-gram's count.
COST, SMOOTH = 1.0, 1.0

#: Bounds of the training sample: texts of each label, and characters of a text.
SAMPLE_TEXTS = 2500
SAMPLE_CHARS = 20_000

TEXTS_AT_ONCE = 500


def _parts(data: bytes) -> Iterator[bytes]:
    """A text in parts, each after the first beginning with the last word of the one before it."""
    start = 0
    while len(data) - start > PART_BYTES:
        stop = data.rfind(b" ", start + PART_BYTES // 2, start + PART_BYTES)
        if stop < 0:  # no space in half a part: cut anywhere, and repeat two bytes
            stop, again = start + PART_BYTES, start + PART_BYTES - 2
        else:
            again = max(data.rfind(b" ", start, stop), stop - PART_BYTES // 4)
        yield data[start:stop]
        start = again
    yield data[start:]


class Grams:
    """Sets of n-grams as slots of a hash table."""

    def __init__(self):
        self.known = np.zeros(SLOTS, bool)
        self.place = np.zeros(SLOTS, np.int32)

    @staticmethod
    def _slots(part: bytes) -> np.ndarray:
        flat = np.frombuffer(part, np.uint8).astype(np.uint32)
        pairs = (flat[:-1] << np.uint32(8)) + flat[1:]
        runs = (pairs[:-1] << np.uint32(8)) + flat[2:]
        tokens = part.lower().split()
        words = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))
        both = words[:-1] * np.uint32(0x85EBCA6B) + words[1:]
        # A word said over and over is an n-gram of its own, whatever the word: so many equal ones in a row.
        same = np.cumsum(np.r_[0, words[1:] == words[:-1]])
        again = np.array([n for n in REPEATS if (same[n:] - same[:-n] == n).any()], np.uint32)
        kinds = [flat, pairs, runs, words, both, again]
        mixed = np.concatenate([(k + np.uint32(i * 0x1C6EF372)) * np.uint32(0x9E3779B1) for i, k in enumerate(kinds)])
        return (mixed >> np.uint32(12)).astype(np.int64)

    def of(self, text: str | None) -> np.ndarray:
        """The distinct slots of a text's n-grams; none for null and empty texts."""
        found = []
        for part in _parts((text or "").encode("utf-8", "replace")):
            slots = self._slots(part)
            slots = slots[~self.known[slots]]
            # Of equal slots, the one written last stays.
            self.place[slots] = np.arange(len(slots), dtype=np.int32)
            slots = slots[self.place[slots] == np.arange(len(slots), dtype=np.int32)]
            self.known[slots] = True
            found.append(slots)
        slots = np.concatenate(found) if found else np.zeros(0, np.int64)
        self.known[slots] = False
        return slots


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], sign: np.ndarray, seed: int = 1) -> np.ndarray:
    """Weights that minimise |w|^2 / 2 + COST * (hinge losses), by dual coordinate descent.

    ``rows`` has each text's slots and ``values`` what they hold; ``sign`` is 1 or -1.
    """
    weights = np.zeros(SLOTS + 1)
    alpha, square = np.zeros(len(sign)), np.array([v @ v for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        moved = 0.0
        for i in rng.permutation(np.flatnonzero(square > 0)):
            slope = sign[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), COST)
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * sign[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4:
            break
    return weights


class Model:
    """Scores texts after learning from labelled ones."""

    def __init__(self, texts: list[str], good: list[int], seed: int = 1):
        labels = np.asarray(good, bool)
        self.prior = float((labels.sum() + 1) / (len(labels) + 2))
        self.ratio = None
        if not labels.any() or labels.all():
            return
        grams = Grams()
        rows = [grams.of(text) for text in texts]
        counts = np.full((2, SLOTS), SMOOTH)
        for slots, label in zip(rows, labels.astype(int)):
            counts[label, slots] += 1
        shares = counts / (np.bincount(labels, minlength=2)[:, None] + 2 * SMOOTH)
        self.ratio = np.log(shares[1] / shares[0])
        values = [self._values(slots) for slots in rows]
        weights = fit_hinge([np.r_[r, SLOTS] for r in rows], values, np.where(labels, 1, -1), seed)
        self.weight, self.shift = weights[:SLOTS] * self.ratio, float(weights[SLOTS])

    def _values(self, slots: np.ndarray) -> np.ndarray:
        """Log-count ratios of a text's n-grams, scaled to length 1 so that long texts weigh no more, and a constant."""
        ratio = self.ratio[slots]
        return np.r_[ratio / max(np.sqrt(ratio @ ratio), 1e-9), 1.0]

    def scores(self, texts: list[str | None], grams: Grams) -> np.ndarray:
        """Chance of each text to be good; texts without n-grams have that of the classes' border."""
        if self.ratio is None:
            return np.full(len(texts), self.prior)
        margin = np.empty(len(texts))
        for i, text in enumerate(texts):
            slots = grams.of(text)
            ratio = self.ratio[slots]
            margin[i] = self.weight[slots].sum() / max(np.sqrt(ratio @ ratio), 1e-9) + self.shift
        return 1 / (1 + np.exp(-2 * margin))


def trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, good_col: str, seed: int = 1) -> Model:
    """A model of a bounded sample of the labelled texts.

    The sample has at most ``SAMPLE_TEXTS`` texts of each label, none longer than
    ``SAMPLE_CHARS`` characters, chosen by a hash of their ids.  Null labels and texts
    teach nothing.  With labels of one kind only, every text scores that kind's share.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marks = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{good_col}`").alias("good")).distinct()
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = [marks.where(F.col("good") == label).orderBy(order, "id").limit(SAMPLE_TEXTS) for label in (0, 1)]
    # The broadcast list has 2 * SAMPLE_TEXTS ids at most, and each brings one text to the driver.
    known = texts.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen[0].union(chosen[1])), "id")
    rows = known.groupBy("id", "good").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: (r.text, r.good))
    return Model([r.text for r in rows], [r.good for r in rows], seed)


def quality_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row, repeated ones too; the score is from 0 to 1, higher for better texts.

    Null and empty texts get the score of a text without n-grams; an empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                scores = pa.array(model.scores(part.column(1).to_pylist(), grams), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["id", "score"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
