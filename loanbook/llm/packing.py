"""Pack documents into training sequences whose tokens follow target proportions of their sources.

Each source is a queue of its documents' tokens.  In deficit round-robin, every
round grants each queue its share of a window; what a share has beyond whole tokens
stays as the queue's deficit for the next round.  After ``r`` rounds a queue that is
not yet empty has dealt ``r * share`` tokens but for a fixed rounding, so the place of
every token in the output follows from its place in its queue alone.  Tasks therefore
cut their own documents without a shared scheduler, deficits carry over from window to
window and from task to task, and sequences are full up to the very last one.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.shared import stored

END_ID = 1
#: So many queues are dealt at once; more are dealt in groups first, whose tokens then are a queue each.
FAN = 100
#: Rounds worked out at once, and tokens cut at once.
ROUNDS_AT_ONCE = 1 << 15
TOKENS_AT_ONCE = 1 << 20
#: Shares of a window are whole numbers of 1/65,536 token.
UNIT_BITS = 16
CHUNKS_KEPT = 400_000
#: Texts encoded at once, so that a task holds the tokens of few.
TEXTS_AT_ONCE = 500

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = re.compile(r"\s ")


class Encoder(dict):
    """Byte-level BPE ids of texts as little-endian 32-bit numbers, remembering what follows each space.

    No token spans the start of a space that comes after something else than white
    space, so texts are encoded piece by piece, and common pieces only once.
    """

    def __init__(self, folder: str, name: str = "byte_bpe_50k"):
        super().__init__()
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding(
            name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)}
        )

    def _ids(self, text: str) -> bytes:
        return np.asarray(self._bpe.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(f" {word}")
        if len(self) < CHUNKS_KEPT:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _SPACES.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


def _few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``TEXTS_AT_ONCE`` rows."""
    for batch in batches:
        for low in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(low, TEXTS_AT_ONCE)


def _encode(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """Ids of each text with the end id, and how many tokens of its source came before it in this partition."""
    part, seen, end = TaskContext.get().partitionId(), defaultdict(int), np.asarray([END_ID], "<u4").tobytes()
    encoder = Encoder(folder)
    for batch in _few_texts(batches):
        ids = [encoder.encode(t.as_py()) + end for t in batch.column(2)]
        before = []
        for source, own in zip(batch.column(1).to_pylist(), ids):
            before.append(seen[source])
            seen[source] += len(own) // 4
        sizes = pa.array([len(own) // 4 for own in ids], pa.int64())
        columns = [*batch.columns[:2], pa.array([part] * len(ids), pa.int64()), pa.array(before, pa.int64()), sizes]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(ids, pa.binary())], ["id", "source", "part", "before", "tokens", "ids"]
        )


class Deal:
    """Where deficit round-robin puts the tokens of its queues.

    ``totals`` are the queues' tokens and ``shares`` their weights; each round deals a
    window of ``window`` tokens while all queues last, and less as they run out.
    """

    def __init__(self, totals: list[int], shares: list[float], window: int):
        self.totals, self.window = np.asarray(totals, np.int64), window
        weights = np.asarray(shares, float) / max(sum(shares), 1e-300)
        self.quota = np.maximum(1, np.round(weights * (window << UNIT_BITS))).astype(np.int64)
        # Queues begin with different parts of a token, so that equal ones don't all round up in the same round.
        self.ahead = (np.arange(len(weights)) << UNIT_BITS) // max(1, len(weights))

    def dealt(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens that each queue (column) has dealt before each of the rounds."""
        return np.minimum(self.totals, rounds[:, None] * self.quota + self.ahead >> UNIT_BITS)

    def turns(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """What each queue has dealt before and after a round, and the place where its turn begins."""
        out = np.empty((3, len(queue)), np.int64)
        for i in range(0, len(queue), ROUNDS_AT_ONCE):
            part = slice(i, i + ROUNDS_AT_ONCE)
            before, after = self.dealt(rounds[part]), self.dealt(rounds[part] + 1)
            own = np.arange(len(before)), queue[part]
            earlier = np.cumsum(after - before, axis=1)[own] - (after - before)[own]
            out[:, part] = before[own], after[own], before.sum(axis=1) + earlier
        return out

    def move(self, runs: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Runs (document, its source's first token, tokens, place in the queue) with their places in the output."""
        doc, token, length, start = runs
        quota, ahead = self.quota[queue], self.ahead[queue] + 1
        first = (((start + 1) << UNIT_BITS) - ahead) // quota
        rounds = (((start + length) << UNIT_BITS) - ahead) // quota - first + 1
        run, n = _repeat(rounds)
        before, after, place = self.turns(queue[run], first[run] + n)
        low, high = np.maximum(start[run], before), np.minimum((start + length)[run], after)
        moved = np.stack([doc[run], token[run] + low - start[run], high - low, place + low - before])
        return moved[:, high > low]


class Deals:
    """Deficit round-robin over any number of queues.

    Queues with ``shares`` of their own come first.  The ``others`` have their tokens as
    weights and thus last equally long, so groups of them can be dealt by themselves, each
    round as long as the group's part of a window.
    """

    def __init__(self, totals: list[int], shares: list[float], others: np.ndarray, window: int):
        self.window, self.single, self.groups = window, len(totals), []
        everything = max(1, sum(totals) + int(others.sum()))
        while len(others) > FAN:
            parts = [others[i : i + FAN] for i in range(0, len(others), FAN)]
            others = np.array([part.sum() for part in parts])
            rounds = [max(len(part), round(window * int(n) / everything)) for part, n in zip(parts, others)]
            self.groups.append([Deal(part, part, size) for part, size in zip(parts, rounds)])
        self.top = Deal([*totals, *others], [*shares, *others], window)

    def pieces(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Rows (document, first token of its queue, tokens, place in the output) for runs of queued tokens."""
        runs = np.stack([np.arange(len(queue)), start, length, start])
        for deals in self.groups:
            group = np.where(queue < self.single, -1, (queue - self.single) // FAN)
            moved, queues = [runs[:, group < 0]], [queue[group < 0]]
            for g in np.unique(group[group >= 0]):
                own = group == g
                moved.append(deals[g].move(runs[:, own], (queue[own] - self.single) % FAN))
                queues.append(np.full(moved[-1].shape[1], self.single + g))
            runs, queue = np.concatenate(moved, axis=1), np.concatenate(queues)
        runs = self.top.move(runs, queue)
        doc, low, size, place = runs[:, np.lexsort((runs[1], runs[0]))] if self.groups else runs
        # A run that goes on where the last one ended is one run; a run is cut where a window ends.
        new = np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] != (place + size)[:-1])][: len(doc)]
        last = np.r_[new[1:], True][: len(doc)]
        doc, low, size, place = doc[new], low[new], (low + size)[last] - low[new], place[new]
        run, n = _repeat((place + size - 1) // self.window - place // self.window + 1)
        cut = np.maximum(place[run], (place[run] // self.window + n) * self.window)
        stop = np.minimum((place + size)[run], (place[run] // self.window + n + 1) * self.window)
        return np.stack([doc[run], low[run] + cut - place[run], stop - cut, cut])


def _repeat(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and the running number within it."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - np.repeat(np.cumsum(counts) - counts, counts)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few tokens, or of one document."""
    for batch in batches:
        portion = np.cumsum(batch.column(3).to_numpy()) // TOKENS_AT_ONCE
        edges = np.flatnonzero(np.r_[True, portion[1:] != portion[:-1], True][: len(portion) + 1])
        for low, high in zip(edges[:-1], edges[1:]):
            yield batch.slice(low, high - low)


def _cut(batches: Iterator[pa.RecordBatch], deal: Deals) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        queue, start, tokens = (batch.column(i).to_numpy() for i in (1, 2, 3))
        if not len(queue):
            continue
        doc, low, size, place = deal.pieces(queue, start, tokens)
        # The pieces follow each other in the batch's ids, so the bytes need no copy for each.
        ids = b"".join(x.as_buffer() for x in batch.column(4))
        ends = pa.py_buffer(np.r_[0, np.cumsum(size) * 4].astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(doc)),
                pa.array(low - start[doc]),
                pa.array(size),
                pa.array(tokens[doc]),
                pa.array(place // deal.window),
                pa.array(place % deal.window),
                pa.Array.from_buffers(pa.binary(), len(size), [None, ends, pa.py_buffer(ids)]),
            ],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    targets: Mapping[str, float] | None = None,
    sequence_tokens: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Pieces of documents with their places in sequences of ``sequence_tokens`` tokens.

    Returns (id, start, length, doc_tokens, sequence_id, offset, ids): ``length`` tokens
    of the document from its token ``start`` on lie at ``offset`` of the sequence; ``ids``
    holds them as little-endian 32-bit numbers.  Every document ends in token 1.

    ``targets`` are weights of sources in each sequence, by default their shares of all
    tokens, with which all sources last to the end.  Sources that ``targets`` leaves out
    are weighted by their tokens.  Once a source has run out, the others keep their proportions.  All tokens are packed: a null
    or empty text is its end token, a null source counts as an empty name, repeated rows
    are packed as often as they come, and an empty table gives no pieces.
    """
    source = F.coalesce(F.col(f"`{source_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), source.alias("source"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = stored(
        rows.mapInArrow(
            lambda batches: _encode(batches, tokenizer_dir),
            f"id {kind}, source string, part long, before long, tokens long, ids binary",
        )
    )
    parts = encoded.groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
    sums = parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).toArrow().sort_by("source")
    tokens = dict(zip(sums["source"].to_pylist(), sums["tokens"].to_pylist()))
    own = [s for s in tokens if targets and targets.get(s, 0) > 0]
    others = [s for s in tokens if not targets or targets.get(s, 0) <= 0]
    listed = sum(targets[s] for s in own) if own else 1
    room = sum(tokens[s] for s in own)
    shares = [targets[s] / listed * room for s in own]
    deal = Deals([tokens[s] for s in own], shares, np.array([tokens[s] for s in others], np.int64), sequence_tokens)

    numbers = pa.table({"source": pa.array([*own, *others], pa.string()), "queue": pa.array(range(len(tokens)), pa.int64())})
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("first", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))).drop("tokens").join(
        docs.sparkSession.createDataFrame(numbers), "source"
    )
    placed = encoded.join(starts, ["source", "part"]).select(
        "id", "queue", (F.col("first") + F.col("before")).alias("start"), "tokens", "ids"
    )
    return placed.mapInArrow(
        lambda batches: _cut(batches, deal),
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    ).withColumnRenamed("id", id_col)
