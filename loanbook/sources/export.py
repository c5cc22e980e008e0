"""Listing of exported files: which tables were written and how large they are.

File sizes come from ``binaryFile`` metadata; file contents are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

C = F.col


def export_manifest(spark: SparkSession, exports: dict[str, dict[str, str]]) -> DataFrame:
    """(folder, table, name, size_mb) of the Parquet files of exported tables.

    ``exports`` maps an export's name to the paths of its tables by name; size is
    bytes / 1e6, one decimal.
    """
    parts = []
    for folder, paths in exports.items():
        for table, path in paths.items():
            files = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet")
                .load(path)
                .select("path", "length")
            )
            parts.append(
                files.select(
                    F.lit(folder).alias("folder"),
                    F.lit(table).alias("table"),
                    F.element_at(F.split("path", "/"), -1).alias("name"),
                    (F.round(C("length") / F.lit(1e6) * 10) / 10).alias("size_mb"),
                )
            )
    if not parts:
        return spark.createDataFrame([], "folder string, table string, name string, size_mb double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("folder", "table", "name")
