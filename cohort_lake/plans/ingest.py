"""Jobs over the raw inputs and the load bookkeeping of a bronze root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.session import new_run_dir
from cohort_lake.sources.audit import (SOURCE_TABLE_TO_BRONZE, LoadAudit, exclude_failed_loads, load_audit_state,
                                       load_health)
from cohort_lake.sources.bronze import BRONZE_TABLES, Bronze, read_table
from cohort_lake.sources.loads import load_call_files
from cohort_lake.sources.vcf import CALL_COLUMNS, pending_inputs, sample_manifest, vcf_lines_to_calls, vcf_rejects


def row_count_shape(b: Bronze, tables=BRONZE_TABLES) -> DataFrame:
    """Rows and distinct non-null values of the first column, per table."""
    out = None
    for name in tables:
        t = b.table(name)
        first = t.columns[0]
        part = t.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(first).alias("n_distinct_first")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_distinct_first")
        out = part if out is None else out.unionByName(part)
    return out


def vcf_to_bronze_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return vcf_lines_to_calls(Bronze(spark, root).vcf_lines)


def vcf_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return vcf_rejects(Bronze(spark, root).vcf_lines)


def sample_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    return sample_manifest(Bronze(spark, root).vcf_lines)


def pending_inputs_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return pending_inputs(b.vcf_lines, b.genotype_calls)


def load_audit_state_job(spark: SparkSession, root: str) -> DataFrame:
    return load_audit_state(Bronze(spark, root).load_audit)


def exclude_failed_loads_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return exclude_failed_loads(b.genotype_calls, b.load_audit)


def load_health_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return load_health(b.load_audit, {s: b.table(t) for s, t in SOURCE_TABLE_TO_BRONZE.items()})


def row_count_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return row_count_shape(Bronze(spark, root))


def redelivered_calls_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all deliveries of raw call files and return the calls that are current afterwards."""
    run = new_run_dir(spark, "redelivered_calls")
    load_call_files(spark, Bronze(spark, root).call_deliveries, f"{run}/bronze", LoadAudit(spark, f"{run}/audit"), f"{run}/load")
    return read_table(spark, f"{run}/bronze", "genotype_calls").select(*CALL_COLUMNS[:3], "delivery_no", *CALL_COLUMNS[3:], "load_id")


def call_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every raw call file, single ones and all deliveries, and return the closed audit row of each."""
    b, run = Bronze(spark, root), new_run_dir(spark, "call_load_audit")
    lines = b.vcf_lines.withColumn("delivery_no", F.lit(0).cast("bigint")).unionByName(b.call_deliveries)
    audit = LoadAudit(spark, f"{run}/audit")
    load_call_files(spark, lines, f"{run}/bronze", audit, f"{run}/load", force=True)
    files = spark.read.parquet(f"{run}/load/loads").select("source_file", "delivery_no", "load_id")
    return files.join(audit.read().where("finished_at is not null"), "load_id").select(
        "source_file", "delivery_no", "load_id", "source_table", "started_at", "finished_at", "status", "rows_loaded",
        "rows_failed", "error_message")
