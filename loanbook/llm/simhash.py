"""Near-duplicate texts by SimHash: fingerprints a few bits apart, found by a binary trie joined with itself.

A text's fingerprint has a bit for each of 64 positions, set when more than half of
its word shingles' hashes have it set.  To find fingerprints within ``max_bits``
bits, they are cut into ``max_bits + 2`` blocks; two near ones agree on two blocks at
least, so each pair of blocks gives a table in which both meet under the same key.
Under a key, the fingerprints form a binary trie that is traversed against itself:
a pair of nodes carries the bits in which they differ so far, and is dropped once
these exceed the budget.  No pair of texts is ever written: each task returns the
few links that hold its groups together, and equal fingerprints count once.  A key
with very many fingerprints is split by further bits, on which near ones agree too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loanbook.llm.shared import components, stored, words

SEED = 42
#: Shingles whose bits are counted at once.
SHINGLES_AT_ONCE = 1 << 16
#: Pairs of trie nodes held at once.
PAIRS_AT_ONCE = 1 << 19
#: Keys with more fingerprints are split.
CROWD = 1 << 17


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text; 0 if it has no words."""
    tokens = words(text)
    if len(tokens) > shingle_words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words))))
    else:
        shingles = iter([b" ".join(tokens)] if tokens else [])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) of every row; the fingerprint is the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), dtype="<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view("<i8"))], ["id", "fingerprint"])

    source = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return source.mapInArrow(run, StructType([source.schema["id"], StructField("fingerprint", LongType())]))


def _merged(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Labels after linking each x with its y; a label is the least index of its group."""
    while True:
        p, q = label[x], label[y]
        apart = p != q
        if not apart.any():
            return label
        parent = np.arange(len(label))
        np.minimum.at(parent, np.maximum(p, q)[apart], np.minimum(p, q)[apart])
        while (parent != parent[parent]).any():
            parent = parent[parent]
        label = parent[label]


def trie_groups(codes: np.ndarray, top_bits: int, max_bits: int) -> np.ndarray:
    """Groups of sorted, distinct 64-bit codes that agree in ``top_bits`` and differ in ``max_bits`` bits at most.

    A trie node is a range of the sorted codes.  The budget rises from one bit to
    ``max_bits``; a pair of nodes whose codes are all in one group already is skipped,
    which keeps dense groups from costing the square of their size.
    """
    label = np.arange(len(codes))
    key = codes >> np.uint64(64 - top_bits)
    edge = np.flatnonzero(np.r_[True, key[1:] != key[:-1], True])
    several = np.diff(edge) > 1
    low, high = edge[:-1][several], edge[1:][several]
    for budget in range(1, max_bits + 1):
        change = np.r_[0, np.cumsum(label[1:] != label[:-1])]
        links, todo = [], [(top_bits, np.stack([low, high, low, high, np.zeros_like(low)]))]
        while todo:
            depth, pairs = todo.pop()
            a, b, c, d, _ = pairs
            joined = (change[a] == change[b - 1]) & (change[c] == change[d - 1]) & (label[a] == label[c])
            pairs = pairs[:, ~joined]
            if depth == 64:
                links.append(pairs[[0, 2]])
                continue
            if pairs.shape[1] > PAIRS_AT_ONCE:
                half = pairs.shape[1] // 2
                todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            if not pairs.shape[1]:
                continue
            a, b, c, d, differing = pairs
            bit = np.uint64(1 << (63 - depth))
            above = ~np.uint64((2 << (63 - depth)) - 1)
            ab = np.clip(np.searchsorted(codes, (codes[a] & above) | bit), a, b)
            cd = np.clip(np.searchsorted(codes, (codes[c] & above) | bit), c, d)
            other = a != c
            below = np.concatenate(
                [
                    np.stack([a, ab, c, cd, differing]),
                    np.stack([ab, b, cd, d, differing]),
                    np.stack([a, ab, cd, d, differing + 1]),
                    np.stack([ab, b, c, cd, differing + 1])[:, other],
                ],
                axis=1,
            )
            left = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
            todo.append((depth + 1, below[:, left]))
        x, y = np.concatenate(links, axis=1) if links else (low[:0], low[:0])
        label = _merged(label, x, y)
    return label


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows (top, table, key, ...) of sorted batches, dealt anew so that no key is cut in two."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns])
        last = int(np.argmax((rows[:3] == rows[:3, -1:]).all(axis=0)))
        if last or (waiting and (waiting[0][:3, 0] != rows[:3, 0]).any()):
            yield np.concatenate([*waiting, rows[:, :last]], axis=1)
            waiting = []
        waiting.append(rows[:, last:])
    if waiting:
        yield np.concatenate(waiting, axis=1)


def _link_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within rows (top, table, key, code, fingerprint) that come sorted; codes of a key agree in ``top`` bits."""
    for rows in _whole_keys(batches):
        edge = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        for part in np.split(rows, edge, axis=1):
            if part.shape[1] > 1:
                label = trie_groups(part[3].view(np.uint64) ^ np.uint64(1 << 63), int(part[0, 0]), max_bits)
                linked = label != np.arange(len(label))
                yield pa.RecordBatch.from_arrays([pa.array(part[4][linked]), pa.array(part[4][label[linked]])], ["a", "b"])


def _split(code: Column, top_bits: int, max_bits: int) -> tuple[int, list[Column]]:
    """Codes for the fingerprints of a crowded key, and in how many top bits near ones agree in one of them at least.

    The bits below the key are cut into one more part than bits may differ; each code has another part first.
    """
    room = 64 - top_bits
    size, low = room // (max_bits + 1), F.lit((1 << room) - 1)
    below, codes = code.bitwiseAND(low), []
    for turn in range(0, size * (max_bits + 1), size):
        turned = F.shiftleft(below, turn).bitwiseOR(F.shiftrightunsigned(below, room - turn)) if turn else below
        codes.append(code.bitwiseAND(F.lit(-(1 << room))).bitwiseOR(turned.bitwiseAND(low)))
    return top_bits + size, codes


def near_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints exactly as all pairs within ``max_bits`` bits would."""
    (column,) = distinct.columns
    count = max_bits + 2
    sizes = [64 // count + (i < 64 % count) for i in range(count)]
    starts = [sum(sizes[i:]) for i in range(1, count + 1)]
    top_bits = sizes[-2] + sizes[-1]
    tables = []
    for n, chosen in enumerate(combinations(range(count), 2)):
        code, room = F.lit(-(1 << 63)), 64  # the first bit is turned, for signed order to be that of the bits
        for i in [*chosen, *(i for i in range(count) if i not in chosen)]:
            room -= sizes[i]
            block = F.shiftrightunsigned(column, starts[i]).bitwiseAND(F.lit((1 << sizes[i]) - 1))
            code = code.bitwiseXOR(F.shiftleft(block, room))
        tables.append(F.struct(F.lit(n).cast("long").alias("table"), code.alias("code")))
    rows = distinct.select(F.explode(F.array(*tables)).alias("t"), F.col(column).alias("bits")).select("t.*", "bits")
    rows = rows.withColumn("key", F.shiftright("code", 64 - top_bits))
    # Stored, so that its size is known to the join.
    crowded = stored(rows.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).drop("n"))
    deeper, codes = _split(F.col("code"), top_bits, max_bits)
    place = lambda top, table, code: F.struct(
        F.lit(top).cast("long").alias("top"), table.cast("long").alias("table"),
        F.shiftright(code, 64 - top).alias("key"), code.alias("code"),
    )
    apart = F.array(*(place(deeper, F.col("table") * len(codes) + i, code) for i, code in enumerate(codes)))
    whole = F.array(place(top_bits, F.col("table"), F.col("code")))
    marked = rows.join(crowded.withColumn("crowded", F.lit(True)), ["table", "key"], "left")
    placed = marked.select(F.explode(F.when(F.col("crowded"), apart).otherwise(whole)).alias("p"), "bits").select("p.*", "bits")
    dealt = placed.repartition("top", "table", "key").sortWithinPartitions("top", "table", "code")
    return dealt.mapInArrow(lambda batches: _link_sorted(batches, max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id that links of ``max_bits`` differing bits or
    fewer reach, the row's own included.  Null and wordless texts have fingerprint 0 and
    link like any other; repeated rows are returned as often as they come; a null id is
    never a component's id unless all its ids are null.  An empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    first = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = stored(components(near_fingerprints(first.select("fingerprint"), max_bits)))
    members = groups.join(first, groups.node == first.fingerprint)
    smallest = members.groupBy("root").agg(F.min("first").alias("smallest"))
    named = groups.join(smallest, "root").select(F.col("node").alias("fingerprint"), "smallest")
    names = stored(
        first.join(named, "fingerprint", "left").select(
            "fingerprint", F.coalesce("smallest", "first").alias("component_id")
        )
    )
    return prints.join(names, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that share an id and a text are one document, and one of them stays; an id with
    several texts is a document for each.  Rows without an id belong to no group and stay.
    """
    # Rows move as one column, so that theirs may have any names.
    text = F.col(f"`{text_col}`")
    rows = docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(text).alias("text")).alias("key"), text.alias("text"), F.struct("*").alias("row"))
    named = near_duplicate_groups(rows.where("key.id IS NOT NULL"), "key", "text", shingle_words, max_bits)
    kept = named.where("key = component_id").groupBy("key").agg(F.count("*").alias("copies"))
    found = rows.join(kept, "key")
    repeated = found.where("copies > 1").dropDuplicates(["key"])
    parts = found.where("copies = 1"), repeated, rows.where("key.id IS NULL")
    return reduce(DataFrame.union, (part.select("row") for part in parts)).select("row.*")
