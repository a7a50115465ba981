"""Structured Streaming forms of the two incremental facts.

Both read a bronze table as a file stream with ``trigger(availableNow=True)``
(process everything present, then stop) and a checkpoint, so a restart
resumes after the last committed batch and never re-reads committed files.
``foreachBatch`` makes every batch replay-safe:

* ``merge_calls_stream`` keeps the observation table as numbered versions;
  batch ``n`` reads version ``n`` and writes version ``n + 1``, so replaying a
  batch rewrites the same version with the same rows.
* ``merge_calls_stream_into_buckets`` is the same stream for very large
  tables: each batch rewrites only the sample buckets it touches, and the table
  notes its last batch, so a replay rewrites nothing;
* ``append_tests_stream`` appends into a table partitioned by batch id; batch
  ``n`` checks only partitions ``< n`` for already-seen test ids and overwrites
  its own partition, so a replay cannot duplicate rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.operators.incremental import current_rows, merge_batch_once
from cohort_lake.operators.relational import earliest_by, latest_by
from cohort_lake.plans.genomics import (OBSERVATION_ORDER, OBSERVATION_VALUE_COLUMNS, call_observations,
                                          calls_stream_merge_batch)
from cohort_lake.session import new_run_dir
from cohort_lake.sources.bronze import table_path
from cohort_lake.sources.sinks import FileSystem, FolderTable, VersionedTable

MERGE_KEYS = ("sample_id", "variant_key")
MERGE_ORDER = ("ingested_at", "load_id")
TEST_COLUMNS = ("test_id", "patient_id", "test_date", "is_positive", "mtm_per_ml", "load_id",
                "ingested_at")


def _stream(spark: SparkSession, source_path: str, max_files: int | None) -> DataFrame:
    """File stream over a table folder, or over one file through its folder and a glob."""
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if FileSystem(spark, source_path).is_file(source_path):
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)


def merge_calls_batch(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge one batch of calls into the observation table (latest row per key wins)."""
    rows = calls_stream_merge_batch(batch)
    if previous is not None:
        rows = previous.select(*rows.columns).unionByName(rows)
    return latest_by(rows, list(MERGE_KEYS), list(MERGE_ORDER))


def merge_calls_stream(spark: SparkSession, source_path: str, table_root: str,
                       checkpoint: str, max_files: int | None = None) -> VersionedTable:
    """Run the call stream to completion, keeping the merged table as versions."""
    table = VersionedTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(batch_id) if batch_id in table.versions() else None
        table.write(merge_calls_batch(previous, batch), version=batch_id + 1)

    q = (_stream(spark, source_path, max_files).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table


def merge_calls_stream_into_buckets(spark: SparkSession, source_paths: str | Sequence[str], table_path: str,
                                    checkpoint: str, buckets: int = 256,
                                    max_files: int | None = None) -> FolderTable:
    """Run one stream over several call tables into an observation table in buckets of samples.

    The form for very large tables: a micro-batch rewrites only the buckets of the samples
    it brings, and a replayed one rewrites none. Returns the table; :func:`current_rows` reads it.
    """
    table = FolderTable(spark, table_path, "sample_id", buckets)
    paths = [source_paths] if isinstance(source_paths, str) else source_paths
    stream = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_stream(spark, path, max_files) for path in paths])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = call_observations(batch).select(*MERGE_KEYS, *OBSERVATION_VALUE_COLUMNS, "load_id", "ingested_at")
        merge_batch_once(table, rows, batch_id, MERGE_KEYS, OBSERVATION_ORDER)

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return table


def first_seen_tests(batch: DataFrame) -> DataFrame:
    """Earliest row per test id within a batch (exact repeats are identical)."""
    return earliest_by(batch.select(*TEST_COLUMNS), ["test_id"], ["ingested_at", "load_id"])


def append_tests_stream(spark: SparkSession, source_path: str, table_path: str,
                        checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Append each test id once; late and re-sent rows never duplicate the fact."""
    fs = FileSystem(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = first_seen_tests(batch)
        if fs.exists(table_path):
            seen = (spark.read.parquet(table_path).filter(F.col("batch_id") < batch_id)
                    .select("test_id"))
            rows = rows.join(seen, "test_id", "left_anti")
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path))

    q = (_stream(spark, source_path, max_files).writeStream
         .foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(table_path).select(*TEST_COLUMNS)


# Jobs over a bronze root -------------------------------------------------------------------

def calls_stream_merge_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "calls_stream_merge")
    table = merge_calls_stream(spark, table_path(root, "genotype_calls"), f"{run}/table",
                               f"{run}/checkpoint")
    return table.read()


def calls_stream_merge_bucketed_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "calls_stream_buckets")
    sources = [table_path(root, "genotype_calls"), table_path(root, "call_updates")]
    return current_rows(merge_calls_stream_into_buckets(spark, sources, f"{run}/table", f"{run}/checkpoint"))


def tests_stream_append_job(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "tests_stream_append")
    return append_tests_stream(spark, table_path(root, "mrd_tests"), f"{run}/table",
                               f"{run}/checkpoint")
