"""Mix sources, languages and topics to target weights by iterative proportional fitting.

The corpus is summed up as tokens for each (source, language, topic).  Raking scales
these cells to the target share of every source, then of every language, then of every
topic, again and again, until all three hold.  A document's chance to be kept is in
proportion to its cell's scaled over its actual tokens, so the kept tokens have the
target marginals on average.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.shared import WORD, stored
from loanbook.llm.topics import with_topics

#: Arrays of up to this many cells are raked in memory, larger tables of cells by Spark.
CELLS_IN_MEMORY = 1 << 22
ROUNDS = 200
TOLERANCE = 1e-9


def rake(cells: np.ndarray, targets: list[np.ndarray], keep: float = 1.0) -> np.ndarray:
    """Scale cells so that they hold ``keep`` of all tokens, with the shares in ``targets`` along every axis.

    No cell grows beyond its tokens.  Where that, or cells without tokens, rules out an
    exact fit, the shares come as near as the last round gets.
    """
    sums = lambda a, axis: a.sum(axis=tuple(i for i in range(a.ndim) if i != axis))
    goals = []
    for axis, target in enumerate(targets):
        goal = np.where(sums(cells, axis) > 0, target, 0)
        goals.append(goal / max(goal.sum(), 1e-300) * keep * cells.sum())
    fitted = cells * keep
    for _ in range(ROUNDS):
        for axis, goal in enumerate(goals):
            now = sums(fitted, axis)
            scale = np.divide(goal, now, out=np.zeros_like(now), where=now > 0)
            fitted = np.minimum(cells, fitted * scale.reshape([-1 if i == axis else 1 for i in range(cells.ndim)]))
        if all(np.abs(sums(fitted, axis) - goal).max(initial=0) <= TOLERANCE * cells.sum() for axis, goal in enumerate(goals)):
            break
    return fitted


def rake_table(cells: DataFrame, targets: Mapping[str, DataFrame], keep: float = 1.0) -> DataFrame:
    """As ``rake``, for a table with tokens ``n`` and a column for each dimension; adds ``fitted``.

    ``targets`` has a table (value, weight) for each dimension, named as its column.
    """
    total = cells.agg(F.sum("n")).first()[0] or 0
    goals = {}
    for d, target in targets.items():
        there = stored(cells.groupBy(d).agg(F.sum("n").alias("n")).where("n > 0").join(target, d).select(d, "weight"))
        weights = there.agg(F.sum("weight")).first()[0] or 0
        goals[d] = there.select(d, (F.col("weight") / max(weights, 1e-300) * keep * total).alias("goal"))

    def compared(fitted: DataFrame, d: str) -> DataFrame:
        now = fitted.groupBy(d).agg(F.sum("fitted").alias("now")).join(goals[d], d, "left")
        return now.select(d, "now", F.coalesce("goal", F.lit(0.0)).alias("goal"))

    fitted = cells.withColumn("fitted", F.col("n") * F.lit(float(keep)))
    for _ in range(ROUNDS):
        for d in goals:
            scale = F.when(F.col("now") > 0, F.col("goal") / F.col("now")).otherwise(0.0)
            scaled = fitted.join(compared(fitted, d).select(d, scale.alias("scale")), d)
            fitted = scaled.select(*cells.columns, F.least(F.col("n").cast("double"), F.col("fitted") * F.col("scale")).alias("fitted"))
        # Written in the shared folder each round, so that a lost executor takes nothing along.
        fitted = stored(fitted)
        off = (compared(fitted, d).agg(F.max(F.abs(F.col("now") - F.col("goal")))).first()[0] or 0 for d in goals)
        if all(x <= TOLERANCE * total for x in off):
            break
    return fitted


def mixing_rates(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    tokens: Column,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    flatten: float = 0.8,
    keep: float = 0.7,
) -> DataFrame:
    """Chances to keep a document of each cell: a column for each dimension, and ``rate``.

    ``targets`` gives weights by dimension and value; values that a dimension's weights
    leave out are dropped.  A dimension that it leaves out gets each value's share to the
    power ``flatten``: under 1, large values give way to small ones.  About ``keep`` of
    all tokens stay.
    """
    names, spark, targets = list(dimensions), docs.sparkSession, targets or {}
    keyed = docs.select(*(F.coalesce(c.cast("string"), F.lit("")).alias(d) for d, c in dimensions.items()), tokens.alias("n"))
    cells = stored(keyed.groupBy(names).agg(F.sum("n").alias("n")))
    total, *sizes = cells.agg(F.sum("n"), *(F.count_distinct(d) for d in names)).first()
    if math.prod(sizes) > CELLS_IN_MEMORY:
        weights = {}
        for d in names:
            if wanted := targets.get(d):
                table = pa.table({d: pa.array(wanted, pa.string()), "weight": pa.array(wanted.values(), pa.float64())})
                weights[d] = spark.createDataFrame(table)
            else:
                weights[d] = cells.groupBy(d).agg(F.pow(F.sum("n") / max(total, 1), F.lit(flatten)).alias("weight"))
        # Texts without tokens change no share; they stay as often as others.
        rate = F.when(F.col("n") > 0, F.col("fitted") / F.col("n")).otherwise(keep)
        return rake_table(cells, weights, keep).select(*names, rate.alias("rate"))
    table = cells.toArrow().combine_chunks()
    coded = [pa.array(table[d].to_pylist(), pa.string()).dictionary_encode() for d in names]
    place = tuple(c.indices.to_numpy() for c in coded)
    array = np.zeros(sizes)
    array[place] = table["n"].to_numpy()
    goals = []
    for axis, (d, c) in enumerate(zip(names, coded)):
        share = array.sum(axis=tuple(a for a in range(len(names)) if a != axis)) / max(total or 0, 1)
        wanted = targets.get(d)
        goals.append(np.array([wanted.get(v, 0.0) for v in c.dictionary.to_pylist()]) if wanted else share**flatten)
    rates = np.divide(rake(array, goals, keep), array, out=np.full_like(array, keep), where=array > 0)
    return spark.createDataFrame(table.drop(["n"]).append_column("rate", pa.array(rates[place], pa.float64())))


def mix(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    flatten: float = 0.8,
    keep: float = 0.7,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
    topic: Column | None = None,
    rate_col: str | None = "keep_rate",
) -> DataFrame:
    """Rows of ``docs`` sampled so that their words have target shares of source, language and topic.

    ``topic`` gives each row's topic; without it, topics are learned from the texts.
    Adds ``rate_col``, the chance that the row had, in place of any column of that name;
    None adds nothing.  All other columns stay as they are.  A row's draw depends on its id, text
    and ``seed`` only: repeated rows stay or go together, and a rerun keeps the same rows.
    Null values of a dimension count as an empty name; null and empty texts have no words
    but a cell's chance like others; an empty table gives an empty one.
    """
    text = F.col(f"`{text_col}`")
    draw = F.pmod(F.xxhash64(F.col(f"`{id_col}`").cast("string"), text, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    name = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    cell = {"source": name(F.col(f"`{source_col}`")), "lang": name(F.col(f"`{lang_col}`"))}
    if topic is not None:
        cell["topic"] = name(topic)
    # Rows move as one column, so that theirs may have any names.
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), draw.alias("draw"), *(c.alias(d) for d, c in cell.items()))
    if topic is None:
        rows = with_topics(rows).withColumn("topic", name(F.col("topic")))
    dimensions = {d: F.col(d) for d in ("source", "lang", "topic")}
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rates = mixing_rates(rows, dimensions, size, targets, flatten, keep)
    kept = rows.join(rates, list(dimensions)).where("draw < rate")
    row = F.col("row").withField(f"`{rate_col}`", F.col("rate")) if rate_col else F.col("row")
    return kept.select(row.alias("row")).select("row.*")
