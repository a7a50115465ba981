"""Load audit: an append-only log of load events collapsed to each load's latest state.

A load appends a ``running`` event when it starts and a closing event with its
status and row counts when it ends. Nothing is updated in place, so concurrent
loads never contend on one row and a crashed load simply stays ``running``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATUS_RUNNING = "running"
STATUS_SUCCESS = "success"
STATUS_SUCCESS_WITH_ERRORS = "success_with_errors"
STATUS_FAILED = "failed"

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType(), False),
    T.StructField("source_table", T.StringType(), False),
    T.StructField("source_uri", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("rows_loaded", T.LongType(), True),
    T.StructField("rows_failed", T.LongType(), True),
    T.StructField("error_message", T.StringType(), True),
])

# Which bronze table each audited source feeds.
SOURCE_TABLE_TO_BRONZE = {
    "raw_calls": "genotype_calls",
    "raw_patients": "patients",
    "raw_mrd_tests": "mrd_tests",
}


def deterministic_load_id(*parts: str) -> str:
    """Load id as the md5 of what identifies the load (same input, same id)."""
    return hashlib.md5("|".join(parts).encode()).hexdigest()


def closing_status(rows_failed: int, error: str | None = None) -> str:
    if error:
        return STATUS_FAILED
    return STATUS_SUCCESS_WITH_ERRORS if rows_failed > 0 else STATUS_SUCCESS


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class LoadAudit:
    """Append-only audit log stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _append(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, AUDIT_SCHEMA).write.mode("append").parquet(self.path)

    def start(self, load_id: str, source_table: str, source_uri: str | None,
              started_at: dt.datetime | None = None) -> dt.datetime:
        ts = started_at or utc_now()
        self._append([(load_id, source_table, source_uri, ts, None, STATUS_RUNNING, None, None, None)])
        return ts

    def finish(self, load_id: str, source_table: str, source_uri: str | None,
               started_at: dt.datetime, rows_loaded: int | None, rows_failed: int | None,
               error: str | None = None) -> str:
        status = closing_status(rows_failed or 0, error)
        self._append([(load_id, source_table, source_uri, started_at, utc_now(), status,
                       rows_loaded, rows_failed, error)])
        return status

    def events_frame(self, events: DataFrame) -> None:
        """Append many events at once (one row per load) from a DataFrame."""
        events.select(*[f.name for f in AUDIT_SCHEMA.fields]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)


def load_audit_state(audit: DataFrame) -> DataFrame:
    """One row per load: its latest event, elapsed seconds and whether it is still open."""
    cols = [c for c in audit.columns if c != "load_id"]
    closed_first = F.struct(F.col("finished_at").isNotNull(),
                            F.coalesce(F.col("finished_at"), F.col("started_at")))
    latest = (audit.groupBy("load_id")
              .agg(F.max_by(F.struct(*cols), closed_first).alias("__s"))
              .select("load_id", "__s.*"))
    elapsed = (F.unix_micros(F.col("finished_at").cast("timestamp"))
               - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(1e6)
    return (latest.select(
        "load_id", "source_table", "status", "rows_loaded", "rows_failed", "started_at",
        "finished_at", elapsed.alias("elapsed_seconds"),
        F.col("finished_at").isNull().alias("is_open"))
        .orderBy(F.col("started_at").desc()))


def exclude_failed_loads(df: DataFrame, audit: DataFrame, *order: str) -> DataFrame:
    """Rows of ``df`` whose load did not fail in the end (unknown loads are kept).

    A load may have several events; the latest by ``order`` counts, by default the one that started
    last and, of that attempt, the closing one. A load that failed and was repaired keeps its rows.
    """
    latest = F.struct(*(order or ("started_at", F.col("finished_at").isNotNull(), "finished_at")))
    state = audit.groupBy("load_id").agg(F.max_by("status", latest).alias("status"))
    return df.join(state.where(F.col("status") == STATUS_FAILED), "load_id", "left_anti").select(*df.columns)


def load_health(audit: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per (source table, status): loads, rows reported, rows still present in bronze.

    ``bronze`` maps audited source names to their bronze tables; rows present
    are counted per load id (a grouped count, no row-level join) and attributed
    to the status of that load. Unmapped sources report null.
    """
    state = load_audit_state(audit)
    per_status = state.groupBy("source_table", "status").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.sum("rows_loaded").cast("bigint").alias("rows_reported"))
    counts = None
    for source, table in bronze.items():
        c = (table.groupBy("load_id").agg(F.count(F.lit(1)).alias("__n"))
             .withColumn("source_table", F.lit(source)))
        counts = c if counts is None else counts.unionByName(c)
    if counts is None:
        return per_status.withColumn("rows_present", F.lit(None).cast("bigint"))
    present = (state.select("load_id", "source_table", "status")
               .join(counts, ["load_id", "source_table"])
               .groupBy("source_table", "status").agg(F.sum("__n").alias("__present")))
    mapped = F.col("source_table").isin(*bronze.keys())
    out = per_status.join(present, ["source_table", "status"], "left")
    return out.select("source_table", "status", "n_loads", "rows_reported",
                      F.when(mapped, F.coalesce(F.col("__present"), F.lit(0)))
                      .cast("bigint").alias("rows_present"))
