"""Readers for the three delivered tables of a data folder.

A data folder holds ``loan_records``, ``loan_files`` and ``loan_rejections`` as
Parquet.  Readers return lazy DataFrames, so a later ``select`` or ``filter``
reaches the scan as column pruning and pushed filters.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from loanbook.session import FileSystem


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def loan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered version of every loan."""
    return read_table(spark, data_dir, "loan_records")


def loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered CSV files: file_name, line_no, line."""
    return read_table(spark, data_dir, "loan_files")


def loan_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declined applications; the table has no key."""
    return read_table(spark, data_dir, "loan_rejections")


def loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills of every loan with what came in on them, and sums recovered later."""
    return read_table(spark, data_dir, "loan_payments")


def input_fingerprint(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> str:
    """Digest of the paths, sizes and modification times of delivered tables' files."""
    states = [FileSystem(spark, table_path(data_dir, n)).file_states(table_path(data_dir, n)) for n in names]
    return hashlib.sha256(json.dumps(states).encode()).hexdigest()[:16]


def register_views(frames: dict[str, DataFrame]) -> None:
    """Name DataFrames as temporary views so SQL in the same session can refer to them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
