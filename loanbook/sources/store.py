"""Versioned table folders: write a whole new version, then commit it in one step.

A table lives in a folder.  Each write goes to a fresh version sub-folder; only
after Spark has committed every file does a small marker appear under
``_commits``.  Readers take the newest committed version, so a reader never
sees half a table, a rerun replaces the table whole, and a run that stops part
way leaves the previous version in place.  Old versions stay until
``retire_versions`` deletes those that the same run has written.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanbook.session import FileSystem, new_version_name

COMMITS = "_commits"

#: Version folders that this process has written, the only ones that it may delete.
_written: set[str] = set()


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    fs = FileSystem(spark, table_dir)
    names = [n for n in _marker_names(fs, f"{table_dir}/{COMMITS}")]
    return sorted(names)


def _marker_names(fs: FileSystem, folder: str) -> list[str]:
    if not fs.exists(folder):
        return []
    names = (p.rsplit("/", 1)[-1] for p, _ in fs.list_files(folder))
    return [n for n in names if not n.endswith(".tmp") and not n.startswith(".")]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    versions = committed_versions(spark, table_dir)
    return f"{table_dir}/{versions[-1]}" if versions else None


def commit_info(spark: SparkSession, table_dir: str) -> dict | None:
    """The metadata stored with the newest commit, or None when nothing is committed."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return None
    text = FileSystem(spark, table_dir).read_text(f"{table_dir}/{COMMITS}/{versions[-1]}")
    return json.loads(text) if text else {}


def publish(
    df: DataFrame,
    table_dir: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    info: dict | None = None,
    check: Callable[[DataFrame], None] | None = None,
    **options,
) -> str:
    """Write ``df`` as a new version of the table and commit it; returns the version path.

    ``check`` gets what was written and raises to leave the previous version current.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = f"{table_dir}/{version}"
    writer = df.write.mode("errorifexists").format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _written.add(path)
    if check:
        check(spark.read.format(fmt).options(**options).load(path))
    fs = FileSystem(spark, table_dir)
    fs.create_marker(f"{table_dir}/{COMMITS}/{version}", json.dumps(info or {}, sort_keys=True))
    return path


def read_current(
    spark: SparkSession,
    table_dir: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read the newest committed version of a table."""
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def retire_versions(spark: SparkSession, table_dir: str, keep: int = 2) -> list[str]:
    """Delete all but the newest ``keep`` versions of a table; returns the deleted version folders.

    The newest version always stays.  Versions that another run has written are left
    alone, since its readers may still need them.  A version loses its commit before its
    files, so that no new reader finds it half deleted.
    """
    old = [f"{table_dir}/{version}" for version in committed_versions(spark, table_dir)[: -max(keep, 1)]]
    retired = [path for path in old if path in _written]
    fs = FileSystem(spark, table_dir)
    for path in retired:
        fs.delete(f"{table_dir}/{COMMITS}/{path.rsplit('/', 1)[-1]}")
        fs.delete(path)
        _written.discard(path)
    return retired


def new_version_path(table_dir: str) -> str:
    """A fresh version folder for writers other than DataFrame writers (such as ML models)."""
    return f"{table_dir}/{new_version_name()}"


def commit_version(spark: SparkSession, version_path: str, info: dict | None = None) -> None:
    """Commit a version folder that has been written completely."""
    table_dir, version = version_path.rstrip("/").rsplit("/", 1)
    FileSystem(spark, table_dir).create_marker(f"{table_dir}/{COMMITS}/{version}", json.dumps(info or {}, sort_keys=True))


def read_all(spark: SparkSession, table_dir: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Union of every committed version of an append-only table (empty when none)."""
    paths = [f"{table_dir}/{version}" for version in committed_versions(spark, table_dir)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(paths)
