"""Toxicity of texts: a bidirectional gated recurrent network with attention pooling, trained in numpy.

Every word enters the network by what labelled texts say about the whole word and
about its character sequences, so an insult counts in forms that training never saw.
The network reads windows of 32 words that overlap by a quarter and pools each by
attention; a text is as toxic as its most toxic window, wherever in the text it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import words

WINDOW, STEP = 32, 24
HIDDEN = 8
INPUTS = 5
GRAM = 5
SLOTS = 1 << 20
WINDOWS_AT_ONCE = 4096
BATCH = 128
TEXTS_AT_ONCE = 500

#: Bounds of the training sample: texts of each label, and characters of a text.
SAMPLE_TEXTS = 2500
SAMPLE_CHARS = 10_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-x, 80)))


def _tanh(x: np.ndarray) -> np.ndarray:
    return 2 * _sigmoid(2 * x) - 1


def _slots(distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of words, those of their character sequences, and where each word's begin in these.

    A sequence is ``GRAM`` bytes of the word between its marks; slot 0 stands for those
    that would reach into the next word.
    """
    whole = np.fromiter((xxhash.xxh32_intdigest(w) for w in distinct), np.int64, len(distinct)) % (SLOTS - 1) + 1
    flat = np.frombuffer(b"".join(b"<%b>" % w for w in distinct) + b"\0" * GRAM, np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 2
    starts = np.cumsum(sizes) - sizes
    count = int(sizes.sum())
    mixed = np.zeros(count, np.uint64)
    for i in range(GRAM):
        mixed = (mixed ^ flat[i : i + count]) * np.uint64(0x9E3779B97F4A7C15)
    grams = (mixed >> np.uint64(40)).astype(np.int64) % (SLOTS - 1) + 1
    inside = np.arange(count) + GRAM <= np.repeat(starts + sizes, sizes)
    return whole, np.where(inside, grams, 0), starts


class Evidence:
    """How much more often words and character sequences occur in toxic texts than in others, as log ratios."""

    def __init__(self, texts: list[list[bytes]], toxic: np.ndarray):
        self.texts = np.array([(~toxic).sum(), toxic.sum()], float)
        self.words, self.grams = np.zeros((2, SLOTS), np.float32), np.zeros((2, SLOTS), np.float32)
        for tokens, label in zip(texts, toxic.astype(int)):
            if tokens:
                whole, grams, _ = _slots(list(set(tokens)))
                self.words[label, whole] += 1
                self.grams[label, np.unique(grams)] += 1
        self.grams[:, 0] = 0

    def _ratio(self, counts: np.ndarray, slots: np.ndarray, without: int | None) -> np.ndarray:
        clean, toxic = (np.maximum(counts[i, slots] - (without == i), 0) for i in (0, 1))
        share = self.texts / self.texts.sum()
        return np.log((toxic + 5 * share[1]) / self.texts[1]) - np.log((clean + 5 * share[0]) / self.texts[0])

    def inputs(self, distinct: list[bytes], without: int | None = None) -> np.ndarray:
        """The network's inputs for each word; ``without`` leaves out one text of that label, the word's own."""
        whole, grams, starts = _slots(distinct)
        sequence = np.where(grams > 0, self._ratio(self.grams, grams, without), 0)
        sizes = np.diff(np.r_[starts, len(grams)])
        return np.stack(
            [
                self._ratio(self.words, whole, without) / 3,
                np.log1p(self.words[:, whole].sum(axis=0)) / 5,
                np.maximum.reduceat(sequence, starts) / 3,
                np.add.reduceat(sequence, starts) / sizes / 3,
                np.minimum(sizes, 30) / 10,
            ],
            axis=1,
        ).astype(np.float32)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of all windows of texts with so many words; a text without words has none."""
    counts = np.where(lengths > 0, np.maximum(0, -(-(lengths - WINDOW) // STEP)) + 1, 0)
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    return text, first, np.minimum(lengths[text] - first, WINDOW)


class Network:
    """Two gated recurrent layers, one in each direction, attention over their states, and a logistic output."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        shapes = {
            "input": (2, INPUTS, 3 * HIDDEN),
            "back": (2, HIDDEN, 3 * HIDDEN),
            "bias": (2, 1, 3 * HIDDEN),
            "look": (2 * HIDDEN, HIDDEN),
            "weigh": (HIDDEN,),
            "out": (2 * HIDDEN,),
            "shift": (1,),
        }
        self.p = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}

    def logits(self, x: np.ndarray, lengths: np.ndarray, memory: dict | None = None) -> np.ndarray:
        """Log odds of windows ``x`` (word, window, input) of which the first ``lengths`` words count.

        ``memory`` gathers what ``gradients`` needs.
        """
        both = np.stack([x, x[::-1]], axis=1)
        given, back, steps = both @ self.p["input"] + self.p["bias"], self.p["back"], []
        state = np.zeros((2, x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape[:2], 2 * HIDDEN), np.float32)
        for t in range(len(x)):
            own = state @ back
            gates = _sigmoid(given[t, :, :, : 2 * HIDDEN] + own[:, :, : 2 * HIDDEN])
            update, reset = gates[:, :, :HIDDEN], gates[:, :, HIDDEN:]
            new = _tanh(given[t, :, :, 2 * HIDDEN :] + reset * own[:, :, 2 * HIDDEN :])
            if memory is not None:
                steps.append((state, own[:, :, 2 * HIDDEN :], update, reset, new))
            state = new + update * (state - new)
            states[t, :, :HIDDEN], states[-1 - t, :, HIDDEN:] = state
        looks = _tanh(states @ self.p["look"])
        weight = np.where(np.arange(len(x))[:, None] < lengths, looks @ self.p["weigh"], -np.inf)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, states)
        if memory is not None:
            memory |= {"x": both, "steps": steps, "states": states, "looks": looks, "weight": weight, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["shift"]

    def gradients(self, memory: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the loss whose derivative by each logit is ``error``."""
        states, looks, weight, pooled = (memory[k] for k in ("states", "looks", "weight", "pooled"))
        g = {"out": error @ pooled, "shift": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["weigh"] = np.einsum("tn,tnh->h", d_score, looks)
        d_look = d_score[:, :, None] * self.p["weigh"] * (1 - looks**2)
        g["look"] = np.einsum("tni,tnj->ij", states, d_look)
        d_states = weight[:, :, None] * d_pooled + d_look @ self.p["look"].T
        d_given, back = [], self.p["back"].transpose(0, 2, 1)
        g["back"], d_state = np.zeros_like(self.p["back"]), 0
        for t in reversed(range(len(states))):
            before, own, update, reset, new = memory["steps"][t]
            d_state = d_state + np.stack([d_states[t, :, :HIDDEN], d_states[-1 - t, :, HIDDEN:]])
            d_new = d_state * (1 - update) * (1 - new**2)
            d_update = d_state * (before - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            d_given.append(np.concatenate([d_update, d_reset, d_new], axis=2))
            d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=2)
            g["back"] += before.transpose(0, 2, 1) @ d_own
            d_state = d_state * update + d_own @ back
        d_given = np.stack(d_given[::-1])
        g["input"] = (memory["x"].transpose(0, 1, 3, 2) @ d_given).sum(axis=0)
        g["bias"] = d_given.sum(axis=(0, 2))[:, None]
        return g


def _gathered(table: np.ndarray, index: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Inputs (word, window, input) of windows over ``index``, which numbers the rows of ``table``; zeros pad them."""
    at = np.arange(int(length.max()))[:, None]
    return np.where((at < length)[:, :, None], table[index[np.minimum(first + at, len(index) - 1)]], 0)


class Model:
    """Scores texts after learning from labelled ones."""

    def __init__(self, texts: list[str], toxic: list[int], rounds: int = 4, batches: int = 300, seed: int = 1):
        """Learn from whole texts: a toxic text stands for its most toxic window, another for its most suspicious ones."""
        labels = np.asarray(toxic, bool)
        self.prior = float((labels.sum() + 1) / (len(labels) + 2))
        self.network = None
        if not labels.any() or labels.all():
            return
        tokens = [words(t) for t in texts]
        self.evidence = Evidence(tokens, labels)
        index, tables, size = [], [], 0
        for own, label in zip(tokens, labels.astype(int)):
            place = {}
            index.append(np.fromiter((place.setdefault(w, len(place)) for w in own), np.int64, len(own)) + size)
            if place:
                tables.append(self.evidence.inputs(list(place), without=label))
                size += len(place)
        lengths = np.array([len(i) for i in index])
        text, first, length = windows(lengths)
        first = first + (np.cumsum(lengths) - lengths)[text]
        table, index = np.concatenate(tables), np.concatenate(index)
        at = np.arange(WINDOW)
        peak = np.array([table[index[f : f + n], :3:2].sum(axis=1).max() for f, n in zip(first, length)])
        self.network, rng = Network(seed), np.random.default_rng(seed)
        step, mean, square = 0, {}, {}
        for turn in range(rounds):
            order = np.lexsort((-peak, text))
            rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
            hardest = order[rank < np.where(labels[text[order]], 1, 2)]
            others = rng.permutation(np.flatnonzero(~labels[text]))[: len(hardest) // 2]
            chosen = np.concatenate([hardest, others])
            goal = labels[text[chosen]]
            for _ in range(batches):
                rows = rng.integers(0, len(chosen), BATCH)
                own, memory = chosen[rows], {}
                x = _gathered(table, index, first[own], length[own])
                chance = _sigmoid(self.network.logits(x, length[own], memory))
                gradients = self.network.gradients(memory, (chance - goal[rows]) / len(rows))
                step += 1
                for k, g in gradients.items():
                    g = g + 1e-4 * self.network.p[k]
                    mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                    square[k] = 0.99 * square.get(k, 0) + 0.01 * g**2
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                    self.network.p[k] -= (0.02 * (1 - step / (rounds * batches + 1)) * move).astype(np.float32)
            if turn < rounds - 1:
                peak = self._logits(table, index, first, length)

    def _logits(self, table: np.ndarray, index: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
        out = np.empty(len(first), np.float32)
        for i in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(i, i + WINDOWS_AT_ONCE)
            out[part] = self.network.logits(_gathered(table, index, first[part], length[part]), length[part])
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Chance of each text to be toxic: that of its most toxic window, and 0 without words."""
        if self.network is None:
            return np.full(len(texts), min(self.prior, 0.49))
        place: dict[bytes, int] = {}
        index = [np.fromiter((place.setdefault(w, len(place)) for w in words(t)), np.int32) for t in texts]
        lengths = np.fromiter(map(len, index), np.int64, len(index))
        most = np.full(len(texts), -np.inf)
        if place:
            text, first, length = windows(lengths)
            first = first + (np.cumsum(lengths) - lengths)[text]
            logits = self._logits(self.evidence.inputs(list(place)), np.concatenate(index), first, length)
            np.maximum.at(most, text, logits)
        return np.where(np.isfinite(most), _sigmoid(most), 0.0)


def trained(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str, seed: int = 1) -> Model:
    """A model of a bounded sample of the labelled texts.

    The sample has at most ``SAMPLE_TEXTS`` texts of each label, none longer than
    ``SAMPLE_CHARS`` characters, chosen by a hash of their ids.  Null labels and texts teach nothing.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    marks = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{toxic_col}`").alias("toxic")).distinct()
    order = F.xxhash64(F.col("id").cast("string"))
    chosen = [marks.where(F.col("toxic") == label).orderBy(order, "id").limit(SAMPLE_TEXTS) for label in (0, 1)]
    # Only the chosen texts leave their tasks, and the list of the chosen is bounded.
    known = texts.where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(chosen[0].union(chosen[1])), "id")
    rows = sorted(known.select("text", "toxic").collect())
    return Model([r.text for r in rows], [r.toxic for r in rows], seed=seed)


def toxicity_scores(
    docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score) of every row; the score is from 0 to 1, and 0 for null texts and those without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                scores = pa.array(model.scores(part.column(1).to_pylist()), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column(0), scores], ["id", "score"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def without_toxic(
    docs: DataFrame, model: Model, threshold: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Rows of ``docs`` whose text scores under ``threshold``; null and wordless texts stay, as do repeated rows."""

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = (batch.slice(i, TEXTS_AT_ONCE) for i in range(0, len(batch), TEXTS_AT_ONCE))
            yield pa.array([s for part in parts for s in model.scores(part.to_pylist())], pa.float64())

    return docs.where(score(F.col(f"`{text_col}`")) < threshold)
