"""Parquet sinks: plain, partitioned, clustered, guarded and versioned tables.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on local disk, HDFS or an object store. Library code only ever
deletes folders it created itself in the same call (a failed guarded publish).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.session import new_run_dir

T = TypeVar("T")

# How many independent writes one build step submits at once.
DEFAULT_WRITE_THREADS = 4


def run_together(steps: Sequence[Callable[[], T]], threads: int = DEFAULT_WRITE_THREADS) -> list[T]:
    """Run independent Spark actions (typically table writes) from a few driver threads.

    Spark schedules the jobs of all threads on the same executors, so small tables
    whose jobs use a handful of tasks share the cluster instead of queueing one
    after another. Results come back in the order of ``steps``; the first error
    is raised once every step has finished or failed.
    """
    if threads <= 1 or len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=min(threads, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class FileSystem:
    """Thin access to the Hadoop file system that owns ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs.getFileStatus(self._Path(path)).isFile())

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path)) if s.isDirectory()]

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._Path(src), self._Path(dst)))

    def delete_own(self, path: str) -> None:
        """Delete a folder this library created in the current call."""
        self._fs.delete(self._Path(path), True)

    def size(self, path: str) -> int:
        """Bytes below ``path`` (0 when it does not exist), from the file listing."""
        if not self.exists(path):
            return 0
        return int(self._fs.getContentSummary(self._Path(path)).getLength())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: Sequence[str] = ()) -> None:
    """zstd Parquet; with ``partition_by`` and dynamic overwrite only touched partitions change."""
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written_out(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to a fresh working folder and read back.

    Spark then knows their size before it plans a join: a small table is broadcast
    without shuffling the large side first, one above the threshold never is.
    """
    path = f"{new_run_dir(df.sparkSession, 'working')}/{name}"
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_partitioned(df: DataFrame, path: str, *partition_by: str, mode: str = "overwrite") -> None:
    """One folder per value of the keys; with overwrite, only the values present are replaced.

    The ``rebalance`` hint gathers each key's rows into few files, and lets adaptive
    execution split a key holding a large share of the rows over several writers
    (and merge small keys), so a hot key never lands in one task. The dynamic
    overwrite mode is set on this writer only, not on the session.
    """
    (df.hint("rebalance", *partition_by).write.mode(mode).option("compression", "zstd")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def clustered(df: DataFrame, cluster_by: Sequence[str], sort_by: Sequence[str],
              partitions: int | None = None) -> DataFrame:
    """Range-partition on the clustering columns and sort within files.

    Parquet row-group min/max statistics then skip most row groups for range
    filters on the sort columns (zone maps without an index).
    """
    # Ranging on the sort columns too lets one hot clustering value (say, a megabase
    # holding a large share of the rows) span several files instead of one task.
    keys = list(dict.fromkeys([*cluster_by, *sort_by]))
    counted = [partitions] if partitions else []
    return df.repartitionByRange(*counted, *keys).sortWithinPartitions(*sort_by)


def publish_guarded(df: DataFrame, path: str, min_rows: int) -> int:
    """Write ``df`` to ``path`` only if it has at least ``min_rows`` rows.

    The rows are written once to a fresh staging folder next to the target and
    counted from the written files; below the floor the staging folder is
    removed and ``ValueError`` raised, so nothing is published.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}.__staging_{uuid.uuid4().hex}"
    write_parquet(df, staging)
    n = spark.read.parquet(staging).count()
    fs = FileSystem(spark, staging)
    if n < min_rows:
        fs.delete_own(staging)
        raise ValueError(f"only {n} rows, fewer than the floor of {min_rows}; nothing published")
    if fs.exists(path):
        fs.delete_own(staging)
        raise FileExistsError(path)
    fs.rename(staging, path)
    return n


_VERSION = re.compile(r"^v=(\d+)$")


class VersionedTable:
    """A table as numbered immutable versions ``<root>/v=<n>``.

    A job that reads the current version and writes the next one never
    overwrites a path it is reading; a version only counts once its
    ``_SUCCESS`` marker exists, so a crashed write is ignored and retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def versions(self) -> list[int]:
        out = []
        for name in self.fs.list_dirs(self.root):
            m = _VERSION.match(name)
            if m and self.fs.exists(f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.current_version() if version is None else version
        return None if v is None else self.spark.read.parquet(self.path(v))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: next). Re-writing a version is idempotent."""
        v = version if version is not None else (self.current_version() or 0) + 1
        write_parquet(df, self.path(v), mode="overwrite")
        return v


class FolderTable:
    """A table in hash buckets of one column, whose versions list the folders they consist of.

    A commit writes new folders for the buckets it changes or adds to, then a new list; all other
    folders are shared with the version before. Nothing is overwritten, so older versions stay
    readable, and a commit that breaks off leaves the table as it was. ``notes`` are small rows
    that a commit stores with its list, such as which loads the table holds. Folders of one
    version may differ in columns; missing ones read as null.
    """

    BUCKET = "table_bucket"

    def __init__(self, spark: SparkSession, root: str, column: str, buckets: int = 256):
        self.spark, self.root, self.column, self.buckets = spark, root.rstrip("/"), column, buckets
        self.versions = VersionedTable(spark, f"{self.root}/versions")

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.column), F.lit(self.buckets)).cast("int")

    def folders(self, version: int | None = None, only: Sequence[int] | None = None) -> list[tuple[int, str]]:
        """Bucket and folder of every part of a version, or of some of its buckets."""
        listed = self.versions.read(version)
        if listed is None:
            return []
        parts = listed.where("folder is not null").select(self.BUCKET, "folder")
        if only is not None:
            parts = parts.where(F.col(self.BUCKET).isin(list(only)))
        return sorted((row[0], row[1]) for row in parts.toLocalIterator())

    def read(self, version: int | None = None, only: Sequence[int] | None = None) -> DataFrame | None:
        """Rows of the current or an older version; None where it has none."""
        paths = [path for _, path in self.folders(version, only)]
        return self.spark.read.option("mergeSchema", "true").parquet(*paths) if paths else None

    def notes(self) -> DataFrame | None:
        listed = self.versions.read()
        return None if listed is None else listed.where("folder is null").drop(self.BUCKET, "folder")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """The rows with their bucket, each bucket in one partition or in neighbouring ones.

        All rows with one value of the table's column share a partition, so work within such a
        value, and the write, need no other shuffle.
        """
        return rows.withColumn(self.BUCKET, self.bucket()).repartitionByRange(self.BUCKET, self.column)

    def commit(self, rows: DataFrame, replaced: Sequence[int] = (), notes: DataFrame | None = None) -> int:
        """Add ``rows``, in place of the buckets ``replaced``; returns the new version.

        Rows that were :meth:`dealt` to their buckets are written from where they are.
        """
        kept = [part for part in self.folders() if part[0] not in set(replaced)]
        target = f"{self.root}/folders/{uuid.uuid4().hex}"
        if self.BUCKET in rows.columns:
            write_parquet(rows, target, partition_by=[self.BUCKET])
        else:
            write_partitioned(rows.withColumn(self.BUCKET, self.bucket()), target, self.BUCKET)
        new = [(int(name.split("=")[1]), f"{target}/{name}") for name in FileSystem(self.spark, target).list_dirs(target) if "=" in name]
        listed = self.spark.createDataFrame(kept + new, f"{self.BUCKET} int, folder string")
        return self.versions.write(listed if notes is None else listed.unionByName(notes, allowMissingColumns=True))


def stamp_audit(df: DataFrame, load_id: str, source_uri=None, ingested_at=None) -> DataFrame:
    """Append ``load_id``, ``source_uri`` and ``ingested_at`` (UTC) to every row."""
    uri = source_uri if source_uri is not None else F.lit(None).cast("string")
    if isinstance(uri, str):
        uri = F.lit(uri)
    ts = ingested_at if ingested_at is not None else F.current_timestamp()
    if isinstance(ts, str):
        ts = F.lit(ts).cast("timestamp")
    return df.withColumns({"load_id": F.lit(load_id), "source_uri": uri, "ingested_at": ts})
