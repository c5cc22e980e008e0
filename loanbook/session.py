"""Session-level helpers: where jobs keep their outputs, and file-system access.

Jobs write their tables under a shared folder.  On a cluster that folder is the
one named by ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder),
so every executor can read what another wrote.  The library never invents a
machine-local folder: when neither setting exists it raises, and the caller
(a test, a notebook) decides where outputs go.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for this session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            # SparkContext puts its checkpoints in a per-context sub-folder.
            root = jdir.get().rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) before running loan jobs."
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder when it has no folder yet."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    This ends the lineage, so a lost executor costs a reread and not a rerun, and
    lets a join on the table split hot keys at run time.  The files go when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/loanbook-stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def dataset_key(path: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    name = re.sub(r"[^A-Za-z0-9_.-]+", "_", path.rstrip("/").rsplit("/", 1)[-1]) or "data"
    digest = hashlib.sha1(path.encode()).hexdigest()[:8]
    return f"{name}-{digest}"


def work_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for jobs run over ``data_dir``: <shared>/loanbook/<key>/<parts>."""
    base = f"{shared_root(spark)}/loanbook/{dataset_key(data_dir)}"
    return "/".join([base, *parts]) if parts else base


def new_version_name() -> str:
    """A version folder name that sorts by creation time and never repeats."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class FileSystem:
    """Thin access to the Hadoop file system of a path (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return sorted(
            st.getPath().getName() for st in self._fs.listStatus(self._path(path)) if st.isDirectory()
        )

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """(full path, size in bytes) of every file below ``path``."""
        if not self.exists(path):
            return []
        out = []
        it = self._fs.listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), int(st.getLen())))
        return out

    def file_states(self, path: str) -> list[tuple[str, int, int]]:
        """(full path, size in bytes, modification time) of every file below ``path``, sorted."""
        out = []
        it = self._fs.listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
        return sorted(out)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def delete(self, path: str) -> None:
        """Delete a file or folder that the caller has made in this run."""
        self._fs.delete(self._path(path), True)

    def create_marker(self, path: str, text: str) -> None:
        """Publish a small new file in one step: write it aside, then rename it in place.

        The target must not exist yet; markers are never replaced.
        """
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._path(tmp), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._fs.rename(self._path(tmp), self._path(path)):
            raise IOError(f"could not publish {path}")
