"""Spark session defaults and the shared working folder.

Every job in the library is a plain function over DataFrames; this module only
knows how to build a session with sane defaults and where jobs may write
intermediate tables (the cluster-wide ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # PySpark otherwise walks the Python stack and makes several JVM calls for every
    # column function, only to decorate error messages; jobs here build plans with
    # hundreds of expressions, where that costs seconds of driver time per job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Target bytes per task for scans and shuffle partitions: large enough that task start-up
# is small next to the work, small enough that a partition's sort or hash table fits in
# an executor core's share of memory without heavy spilling.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# A shuffle has a block for each pair of tasks on its two sides, so their number is bounded
# and partitions of very large inputs get larger (2 GB at 100 TB), which tasks sort by spilling.
MAX_PARTITIONS = 51_200


def partitioning_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                      min_partitions: int = 8) -> dict[str, str]:
    """Scan and shuffle sizing for a job reading about ``input_bytes`` of Parquet.

    Scan splits and AQE's advisory shuffle size are set to ``target_bytes``, or to more
    where that would make over ``MAX_PARTITIONS`` partitions. The
    initial shuffle partition count is sized for the whole input (decompressed
    shuffles are usually larger than the compressed scan), and AQE coalesces the
    partitions that turn out small and splits skewed ones, so one setting holds from
    a test run to a 100 TB run. Pass the result as ``conf`` to :func:`build_session`.
    """
    target_bytes = max(int(target_bytes), -(-int(input_bytes) // MAX_PARTITIONS))
    partitions = max(min_partitions, -(-int(input_bytes) // target_bytes))
    size = str(target_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
    }


def build_session(app_name: str = "cohort_lake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and zstd Parquet."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds inside the block only."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state (streams, versioned tables, stored
    check failures) write below it. The setting is read, never invented here.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"
