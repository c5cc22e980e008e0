"""From raw documents to training sequences: drop toxic ones, deduplicate, mix sources, pack.

Each stage works on all rows that the one before it kept, written to and read back from
the session's shared folder in between.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm import mixing, packing, queries, simhash, toxicity
from loanbook.llm.shared import stored
from loanbook.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    labelled = read_table(spark, data_dir, "documents")
    return toxicity.without_toxic(docs, queries.toxicity_model(labelled, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link at three differing bits or fewer."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics give way to small ones."""
    return mixing.mix(docs, rate_col=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 2,048 tokens, each with all sources in proportion."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
