"""CSV files in which quoted text may hold line breaks, read in parallel within each file.

Where a record starts depends on all quotes before it: a line feed ends a record only after
an even number of them.  Files are read as lines in blocks.  The quotes of each block are
counted first, which tells the blocks that begin inside a quoted text.  Each task then puts
the lines of its blocks together to records where it reads them; only records that span
blocks move.  A quote counts wherever it stands, so fields that hold one must be quoted and
the quote doubled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.sources.loan_files import csv_fields

C = F.col

PIECE = "file string, block long, line long, record string, n_lines int"


def _one_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Lines of (file, block, value) batches, those of different blocks apart."""
    for batch in batches:
        file, block, value = batch.columns
        same = pc.and_(pc.equal(file[1:], file[:-1]), pc.equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        edges = np.r_[0, np.flatnonzero(~same) + 1, len(value)] if len(value) else []
        for low, high in zip(edges[:-1], edges[1:]):
            yield (file[low].as_py(), block[low].as_py()), value[low:high]


def _joined(lines: pa.Array, edges: np.ndarray) -> pa.Array:
    """The lines between each two edges as one text."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines), "\n")


def _pieces(batches: Iterator[pa.RecordBatch], inside: set[tuple[str, int]], whole: bool) -> Iterator[pa.RecordBatch]:
    """The records that lie within one block, or else the parts of those that don't.

    ``inside`` are the blocks that begin inside a quoted text.  The part of a record that began
    in an earlier block has line 0.
    """
    names = ["file", "block", "line", "record", "n_lines"]
    key, quoted, next_line, begun, parts, n_parts = None, 0, 1, 0, [], 0

    def piece() -> Iterator[pa.RecordBatch]:
        if n_parts and whole == (begun > 0 and not quoted):
            text = _joined(pa.array(parts, pa.string()), np.array([0, len(parts)]))
            numbers = pa.array([key[1]], pa.int64()), pa.array([begun], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([key[0]]), *numbers, text, pa.array([n_parts], pa.int32())], names)

    for at, lines in _one_block(batches):
        if at != key:
            yield from piece()
            key, quoted, next_line, parts, n_parts = at, int(at in inside), 1, [], 0
            begun = 0 if quoted else 1
        odd = pc.count_substring(lines, '"').to_numpy() & 1
        after = (quoted + np.cumsum(odd)) & 1
        starts = np.flatnonzero(np.r_[quoted, after[:-1]] == 0)
        head = starts[0] if len(starts) else len(lines)
        if head:
            parts.append(_joined(lines[:head], np.array([0, head]))[0].as_py())
            n_parts += int(head)
        if len(starts):
            quoted = 0
            yield from piece()
            if whole and len(starts) > 1:
                n = len(starts) - 1
                columns = pa.array([key[0]] * n), pa.array([key[1]] * n, pa.int64()), pa.array(next_line + starts[:-1], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, _joined(lines, starts), pa.array(np.diff(starts), pa.int32())], names)
            last = int(starts[-1])
            parts, n_parts, begun = [_joined(lines[last:], np.array([0, len(lines) - last]))[0].as_py()], len(lines) - last, next_line + last
        quoted, next_line = int(after[-1]), next_line + len(lines)
    yield from piece()


def records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, line, record, n_lines) of every record of the CSV files under ``path``, headers included.

    ``block`` and ``line`` say where a record starts.
    """
    # Only a line feed parts lines, so a carriage return in a quoted text stays.
    raw = spark.read.option("lineSep", "\n").text(path)
    lines = raw.select(C("_metadata.file_path").alias("file"), C("_metadata.file_block_start").alias("block"), "value")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    # One row per block.
    counts = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd")).orderBy("file", "block").collect()
    inside, file, quoted = set(), None, 0
    for row in counts:
        quoted = quoted if row.file == file else 0
        if quoted:
            inside.add((row.file, row.block))
        file, quoted = row.file, (quoted + row.odd) % 2

    within = lines.mapInArrow(lambda batches: _pieces(batches, inside, True), PIECE)
    parts = lines.mapInArrow(lambda batches: _pieces(batches, inside, False), PIECE)
    so_far = Window.partitionBy("file").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.last(F.when(C("line") > 0, F.struct("block", "line")), ignorenulls=True).over(so_far)
    part = F.struct("block", "line", "record", "n_lines")
    spanning = parts.withColumn("_start", start).groupBy("file", "_start").agg(F.sort_array(F.collect_list(part)).alias("_parts"))
    return within.unionByName(
        spanning.select(
            "file", "_start.*", F.array_join(C("_parts.record"), "\n").alias("record"),
            F.aggregate("_parts.n_lines", F.lit(0), lambda total, n: total + n).alias("n_lines"),
        )
    )


def read_multiline_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Text of the named fields of every record after its file's header, and the lines that the record covers.

    Empty fields are null; blank lines between records are none.
    """
    rows = records(spark, path).where(((C("block") > 0) | (C("line") > 1)) & (C("record") != ""))
    split = rows.select(csv_fields(C("record")).alias("_values"), "n_lines")
    return split.select(*(F.get("_values", F.lit(i)).alias(name) for i, name in enumerate(fields)), "n_lines")
