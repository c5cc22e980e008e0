"""Probability of texts under a unigram model of word pieces, summed over all ways to split them.

The pieces of an existing vocabulary span a lattice over each word: every path from its
start to its end is one way to spell it.  A forward recursion in log space adds up the
probabilities of all paths.  Since no piece runs over the start of a word, a text's
probability is the product of its words', and each distinct word of the corpus is worked
out once, however often it occurs.

The vocabulary's scores are first fitted to the corpus: one backward pass gives every
piece's expected number of uses among the distinct training words.  A word seen in
training also has an arc of its own across its lattice, weighted by its count less a
discount, which is what the spelled paths share.  All this is kept for each language of
the training texts, and a text's probability is the sum over languages, weighted by their
texts; the language column itself is not looked at when texts are scored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import stored, words
from loanbook.llm.vocabulary import MARK

DISCOUNT = 0.75
#: Share of what the discounts leave that goes to the word's count in all languages.
SHARED = 0.4
#: The languages with most texts have models of their own, all others one together.
LANGUAGES = 20
#: Words that make up at least this share of all, and are thus no more than 100,000, are known to every task.
COMMON = 1e-5
WORDS_AT_ONCE = 50_000


class Lattice:
    """Lattices of words over the bytes of a vocabulary's pieces; every single byte is a piece too."""

    def __init__(self, scores: Mapping[str, float]):
        pieces = {bytes([b]): 1e-7 for b in range(256)}
        for text, score in scores.items():
            single = len(text) == 6 and text.startswith("<0x")
            piece = text.replace(MARK, " ").encode()
            if not single and piece == piece.lower():
                pieces[piece] = max(pieces.get(piece, 0), float(np.exp(score)))
        chances = np.array(list(pieces.values()))
        self.start = np.log(chances / chances.sum())
        self.longest = max(map(len, pieces))
        known = {}
        for number, piece in enumerate(pieces):
            for size in range(1, len(piece)):
                known.setdefault(piece[:size], -1)
            known[piece] = number
        by_hash = sorted((self._hash(prefix), number) for prefix, number in known.items())
        self.hashes = np.array([h for h, _ in by_hash], np.uint64)
        self.numbers = np.array([n for _, n in by_hash], np.int64)

    @staticmethod
    def _step(hashes, byte):
        """Hashes of byte strings that are one byte longer."""
        return (hashes ^ (byte + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)

    def _hash(self, piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = ((value ^ (byte + 1)) * 0x9E3779B97F4A7C15) & (1 << 64) - 1
        return value

    def arcs(self, distinct: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(from, to, piece) of all arcs by their ends' places in the words, and where each place's arcs begin.

        Nodes are numbered along the words, each word having one more than its bytes and mark.
        """
        flat = np.frombuffer(b"".join(b" %b\n" % w for w in distinct), np.uint8).astype(np.uint64)
        sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 2
        at, hashes = np.arange(len(flat)), np.zeros(len(flat), np.uint64)
        found = []
        for length in range(self.longest):
            inside = at + length < len(flat)
            at, hashes = at[inside], hashes[inside]
            byte = flat[at + length]
            hashes = self._step(hashes, byte)
            slot = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = (self.hashes[slot] == hashes) & (byte != 10)  # a line end parts the words
            at, hashes, number = at[known], hashes[known], self.numbers[slot[known]]
            whole = number >= 0
            found.append(np.stack([at[whole], at[whole] + length + 1, number[whole]]))
        arcs = np.concatenate(found, axis=1)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = np.lexsort((arcs[1], place[arcs[1]]))
        arcs = arcs[:, order]
        return *arcs, np.searchsorted(place[arcs[1]], np.arange(1, sizes.max() + 1))

    def forward(self, distinct: list[bytes], scores: np.ndarray) -> tuple[np.ndarray, tuple, np.ndarray]:
        """Log probabilities of words (rows) for each set of piece scores (columns), the arcs, and all nodes' sums."""
        low, high, piece, begin = arcs = self.arcs(distinct)
        ends = np.cumsum(np.fromiter(map(len, distinct), np.int64, len(distinct)) + 2) - 1
        sums = np.full((ends[-1] + 1, scores.shape[1]), -np.inf)
        sums[np.r_[0, ends[:-1] + 1]] = 0
        for i, j in zip(begin[:-1], begin[1:]):
            if i < j:
                first = np.flatnonzero(np.r_[True, high[i + 1 : j] != high[i : j - 1]])
                sums[high[i:j][first]] = np.logaddexp.reduceat(sums[low[i:j]] + scores[piece[i:j]], first, axis=0)
        return sums[ends], arcs, sums

    def uses(self, distinct: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece (rows) when each word is spelled ``weights`` times (columns)."""
        total, (low, high, piece, begin), sums = self.forward(distinct, self.start[:, None])
        sums, score = sums[:, 0], self.start[piece]
        ends = np.cumsum(np.fromiter(map(len, distinct), np.int64, len(distinct)) + 2) - 1
        # What reaches a node from its word's end, as a share of all paths.
        reach = np.zeros(len(sums))
        reach[ends] = 1
        share = np.exp(sums[low] + score - sums[high])
        flow = np.zeros(len(piece))
        for i, j in zip(begin[-2::-1], begin[:0:-1]):
            flow[i:j] = share[i:j] * reach[high[i:j]]
            np.add.at(reach, low[i:j], flow[i:j])
        word = np.searchsorted(ends, low)
        return np.stack([np.bincount(piece, flow * w[word], len(self.start)) for w in weights.T], axis=1)


def _counted(batches: Iterator[pa.RecordBatch], languages: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a batch's training texts of each language; 0 for those of other texts only."""
    for batch in batches:
        counts: dict[int, Counter] = defaultdict(Counter)
        others: set[bytes] = set()
        for text, language, learn in zip(batch.column(0), *(c.to_pylist() for c in batch.columns[1:])):
            if learn:
                counts[languages.get(language, len(languages))].update(words(text.as_py()))
            else:
                others.update(words(text.as_py()))
        for c in counts.values():
            others -= c.keys()
        for language, c in [*counts.items(), (0, dict.fromkeys(others, 0))]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.keys(), pa.binary()), pa.array([language] * len(c), pa.int32()), pa.array(c.values(), pa.int64())],
                ["word", "language", "n"],
            )


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words with their counts by language, so many at a time that their lattices stay small."""
    for batch in batches:
        for i in range(0, batch.num_rows, WORDS_AT_ONCE):
            part = batch.slice(i, WORDS_AT_ONCE)
            yield part.column(0).to_pylist(), np.stack([c.to_numpy() for c in part.columns[1:]], axis=1)


def text_scores(
    docs: DataFrame,
    learn: Column,
    scores: Mapping[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows for which ``learn`` holds.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score).  Tokens are a text's
    words, with A-Z in lower case, and its end.  ``base_score`` is that of the word counts
    alone, 0.1 added to each; ``score`` that of the lattice.  Null and empty texts are their
    end alone, repeated rows count as often as they come, a null language is one of the
    others, and an empty table gives an empty one.
    """
    rows = docs.select(
        F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("language"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.col(f"`{id_col}`").alias("id"),
    )
    lattice = Lattice(scores)
    texts = rows.where("learn").groupBy("language").agg(F.count("*").alias("n"))
    n_texts = texts.agg(F.sum("n")).first()[0] or 0
    large = texts.where(F.col("language").isNotNull()).orderBy(F.desc("n"), "language").limit(LANGUAGES).collect()
    languages = {r.language: i for i, r in enumerate(sorted(large, key=lambda r: r.language))}
    prior = np.array([*(r.n for r in sorted(large, key=lambda r: r.language)), n_texts - sum(r.n for r in large)]) + 0.5
    count = [f"c{i}" for i in range(len(prior))]

    counted = rows.select("text", "language", "learn").mapInArrow(
        lambda batches: _counted(batches, languages), "word binary, language int, n long"
    )
    table = stored(
        counted.groupBy("word").agg(*(F.sum(F.when(F.col("language") == i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(count)))
    )
    everywhere = sum((F.col(c) for c in count), F.lit(0))
    sizes = table.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in count), *(F.count_if(F.col(c) > 0) for c in count), F.count_if(everywhere > 0)
    ).first()
    tokens, types = np.array(sizes[: len(count)], float), np.array(sizes[len(count) : -1], float)
    train_tokens = int(tokens.sum()) + n_texts
    train_types = sizes[-1] + (n_texts > 0)

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lattice.start), len(count)))
        for distinct, counts in _parts(batches):
            total += lattice.uses(distinct, (counts > 0).astype(float))
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["piece", *count])

    # A row for each piece of the vocabulary at most.
    uses = np.tile(np.exp(lattice.start)[:, None], len(count)) * 10
    found = table.mapInArrow(use, ", ".join(["piece long", *(f"{c} double" for c in count)]))
    for piece, *n in found.groupBy("piece").agg(*(F.sum(c).alias(c) for c in count)).collect():
        uses[piece] += n
    fitted = np.log(uses / uses.sum(axis=0))

    end = (n_texts + 0.5) / (train_tokens + 1)
    spelled = [f"s{i}" for i in range(len(count))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for distinct, counts in _parts(batches):
            spelling = lattice.forward(distinct, fitted)[0]
            own = np.maximum(counts - DISCOUNT, 0) / np.maximum(tokens, 1)
            left = np.where(tokens > 0, DISCOUNT * types / np.maximum(tokens, 1), 1)
            seen = counts.sum(axis=1, keepdims=True)
            with np.errstate(divide="ignore"):  # unseen words have spellings alone
                counted = np.log(own + left * SHARED * seen / max(tokens.sum(), 1))
            # Long words are less likely than the smallest double, so their chances stay logarithms.
            chance = np.logaddexp(counted, np.log(left * (1 - SHARED)) + spelling)
            logs = chance / np.log(10) + np.log10(1 - end)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct, pa.binary()), pa.array(seen[:, 0]), *(pa.array(c) for c in logs.T)], ["word", "c", *spelled]
            )

    known = stored(table.mapInArrow(score, ", ".join(["word binary", "c long", *(f"{s} double" for s in spelled)])))
    common = known.where(F.col("c") >= max(1, COMMON * train_tokens)).toPandas()
    place = docs.sparkSession.sparkContext.broadcast({bytes(w): i for i, w in enumerate(common["word"])})
    seen = common["c"].to_numpy()
    facts = np.column_stack([np.ones(len(seen)), np.ones(len(seen)), np.log10(seen + 0.1), common[spelled].to_numpy(float)])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what the common words of a text add up to, and one for each of its other words."""
        row, index = TaskContext.get().partitionId() << 33, place.value
        for batch in batches:
            texts, others, times, sums = [], [], [], []
            for text in batch.column(0):
                row += 1
                at, n = [], []
                for word, k in Counter(words(text.as_py())).items():
                    i = index.get(word)
                    if i is None:
                        texts.append(row)
                        others.append(word)
                        times.append(k)
                    else:
                        at.append(i)
                        n.append(k)
                sums.append(np.asarray(n, float) @ facts[at] if at else np.zeros(facts.shape[1]))
            first = row - batch.num_rows + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.int64()), pa.array(others, pa.binary()), pa.array(times, pa.int64()),
                 pa.nulls(len(texts), batch.column(1).type), pa.nulls(len(texts), pa.list_(pa.float64()))], names)
            # No word has a space, so these keys match nothing and are dealt evenly.
            keys = [b" %d" % r for r in range(first, row + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(first, row + 1), pa.int64()), pa.array(keys, pa.binary()), pa.array([0] * len(keys), pa.int64()),
                 batch.column(1), pa.array([s.tolist() for s in sums], pa.list_(pa.float64()))], names)

    names = ["row", "word", "n", "id", "sums"]
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.select("text", "id").mapInArrow(look_up, f"row long, word binary, n long, id {kind}, sums array<double>")
    each = [F.lit(1.0), (F.col("c") > 0).cast("double"), F.log10(F.col("c") + 0.1), *map(F.col, spelled)]
    values = [F.coalesce(F.get("sums", F.lit(i)), F.col("n") * value) for i, value in enumerate(each)]
    summed = found.join(known, "word", "left").groupBy("row").agg(
        F.max("id").alias("id"), *(F.sum(v).alias(f"v{i}") for i, v in enumerate(values))
    )
    n_tokens, ended = F.col("v0") + 1, float(np.log10(n_texts + 0.1))
    weights = np.log10(prior / prior.sum()) + np.log10(end)
    sums = F.array(*(F.col(f"v{i + 3}") + float(w) for i, w in enumerate(weights)))
    top = F.array_max(sums)
    return summed.select(
        F.col("id").alias(id_col),
        n_tokens.cast("long").alias("n_tokens"),
        (F.col("v1") + int(n_texts > 0)).cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("v2") + ended - n_tokens * float(np.log10(train_tokens + 0.1 * (train_types + 1)))).alias("base_score"),
        (top + F.log10(F.aggregate(sums, F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - top)))).alias("score"),
    )
