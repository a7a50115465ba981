"""Bronze loaders: call files, reference files and clinical CSV extracts.

Each loader is one Spark job per output table plus small audit writes. Loads
are idempotent: call files whose sample is already present are skipped unless
``force`` is set, and a source that is loaded again replaces exactly the rows it
brought before.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohort_lake.session import setting
from cohort_lake.sources.audit import (STATUS_FAILED, STATUS_RUNNING, STATUS_SUCCESS, STATUS_SUCCESS_WITH_ERRORS,
                                       LoadAudit, deterministic_load_id, utc_now)
from cohort_lake.sources.bronze import read_table, table_path
from cohort_lake.sources.reference import annotation_lines_to_rows, gff3_lines_to_genes
from cohort_lake.sources.sinks import (FileSystem, VersionedTable, run_together, stamp_audit, write_parquet,
                                       write_partitioned)
from cohort_lake.sources.vcf import (CALL_COLUMNS, manifest_totals, pending_inputs, read_text_lines,
                                     sample_manifest, vcf_lines_to_calls, vcf_rejects)

log = logging.getLogger(__name__)

# Column schemas of the clinical CSV extracts (header names as in the files).
CLINICAL_CSV_SCHEMAS: Mapping[str, T.StructType] = {
    "patients": T.StructType([
        T.StructField("patient_id", T.StringType()),
        T.StructField("germline_sample_id", T.StringType()),
        T.StructField("tumor_type", T.StringType()),
        T.StructField("stage_at_diagnosis", T.StringType()),
        T.StructField("age_at_diagnosis", T.IntegerType()),
        T.StructField("sex_at_birth", T.StringType()),
        T.StructField("ancestry_super_pop", T.StringType()),
        T.StructField("ancestry_pop", T.StringType()),
        T.StructField("diagnosis_date", T.DateType()),
        T.StructField("primary_surgery_date", T.DateType()),
        T.StructField("trial_id", T.StringType()),
        T.StructField("treatment_arm", T.StringType()),
        T.StructField("consented_for_research", T.BooleanType()),
    ]),
    "panel_variants": T.StructType([
        T.StructField("panel_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("variant_index", T.IntegerType()),
        T.StructField("chromosome", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("ref_allele", T.StringType()),
        T.StructField("alt_allele", T.StringType()),
        T.StructField("variant_key", T.StringType()),
        T.StructField("simulated_tumor_vaf", T.DoubleType()),
        T.StructField("panel_design_date", T.DateType()),
    ]),
    "mrd_tests": T.StructType([
        T.StructField("test_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("panel_id", T.StringType()),
        T.StructField("test_date", T.DateType()),
        T.StructField("test_sequence_number", T.IntegerType()),
        T.StructField("days_since_surgery", T.IntegerType()),
        T.StructField("is_positive", T.BooleanType()),
        T.StructField("mtm_per_ml", T.DoubleType()),
    ]),
    "mrd_detections": T.StructType([
        T.StructField("detection_id", T.StringType()),
        T.StructField("test_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("variant_key", T.StringType()),
        T.StructField("vaf_blood", T.DoubleType()),
        T.StructField("is_detected", T.BooleanType()),
    ]),
    "clinical_events": T.StructType([
        T.StructField("event_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_subtype", T.StringType()),
        T.StructField("regimen", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]),
}


SAMPLE_SHEET_SCHEMA = T.StructType([
    T.StructField("sample", T.StringType()),
    T.StructField("pop", T.StringType()),
    T.StructField("super_pop", T.StringType()),
    T.StructField("gender", T.StringType()),
])


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated sample sheet with a header row; column names lower-cased.

    Columns are matched by (lower-cased) header name, so sheets that spell the
    header ``Sample`` or ``Super_Pop`` load the same way. Values stay as they are written,
    with their blanks and quotes.
    """
    raw = (spark.read.option("header", True).option("sep", "\t").option("quote", "").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    lowered = raw.toDF(*[c.strip().lower() for c in raw.columns])
    return lowered.select(*[F.col(f.name).cast(f.dataType) for f in SAMPLE_SHEET_SCHEMA.fields])


def read_clinical_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A headered clinical CSV read with its explicit schema (empty fields become null)."""
    return (spark.read.option("header", True).option("mode", "FAILFAST")
            .schema(CLINICAL_CSV_SCHEMAS[table]).csv(path))


def load_source(rows: DataFrame, bronze_root: str, table: str, source_table: str, source_uri: str,
                audit: LoadAudit | None = None) -> int:
    """Write the rows of one source into its bronze table, in place of those it brought before.

    The load id follows from the source's address. The audit row is open while the load runs, and
    closed as failed if it breaks. Returns the rows now stored of the source.
    """
    spark, load_id = rows.sparkSession, deterministic_load_id(source_table, source_uri)
    started = audit.start(load_id, source_table, source_uri) if audit else None
    try:
        write_partitioned(stamp_audit(rows, load_id, source_uri), table_path(bronze_root, table), "load_id")
        stored = read_table(spark, bronze_root, table).where(F.col("load_id") == load_id).count()
    except Exception as error:
        if audit:
            audit.finish(load_id, source_table, source_uri, started, None, None, str(error)[:1000])
        raise
    if audit:
        audit.finish(load_id, source_table, source_uri, started, stored, 0)
    return stored


def ingest_clinical_csvs(spark: SparkSession, csv_dir: str, bronze_root: str,
                         audit: LoadAudit | None = None,
                         tables: Mapping[str, str] | None = None) -> DataFrame:
    """Load each present clinical CSV into its bronze Parquet table with audit columns.

    ``tables`` maps table names to file names (default ``<table>.csv``). A
    missing file is skipped with a warning. Returns one row per loaded table
    with the rows written, counted from the written files.
    """
    files = tables or {t: f"{t}.csv" for t in CLINICAL_CSV_SCHEMAS}
    fs = FileSystem(spark, csv_dir)
    results = []
    for table, file_name in files.items():
        path = f"{csv_dir.rstrip('/')}/{file_name}"
        if not fs.exists(path):
            log.warning("clinical extract %s is missing; skipped", path)
            continue
        results.append((table, load_source(read_clinical_csv(spark, path, table), bronze_root, table, "raw_" + table, path, audit)))
    schema = T.StructType([T.StructField("source_table", T.StringType()),
                           T.StructField("rows_loaded", T.LongType())])
    return spark.createDataFrame(results, schema)


def load_sample_sheet(spark: SparkSession, path: str, bronze_root: str, audit: LoadAudit | None = None) -> int:
    """Load a tab-separated sample sheet into the bronze table ``cohort_samples``."""
    return load_source(read_sample_sheet(spark, path), bronze_root, "cohort_samples", "raw_samples", path, audit)


def load_reference_lines(lines: DataFrame, kind: str, bronze_root: str,
                         source_uri: str, audit: LoadAudit | None = None) -> int:
    """Parse GFF3 (``kind='genes'``) or annotation VCF (``kind='annotations'``) lines
    into their bronze table with audit columns and one audit row."""
    table, source_table, parse = {
        "genes": ("gene_spans", "raw_genes", gff3_lines_to_genes),
        "annotations": ("variant_annotations", "raw_annotations", annotation_lines_to_rows)}[kind]
    return load_source(parse(lines), bronze_root, table, source_table, source_uri, audit)


def load_all_sources(spark: SparkSession, landing: str, bronze_root: str, audit: LoadAudit, run_dir: str,
                     force: bool = False) -> None:
    """Load everything that lies in a landing folder.

    It may hold ``calls`` (call files), ``samples.tsv``, ``genes.gff3``, ``annotations.vcf`` and the
    clinical extracts as ``<table>.csv``. A missing source is skipped with a warning. Sources
    other than call files are always loaded again, in place of their old rows.
    """
    fs, folder = FileSystem(spark, landing), landing.rstrip("/")
    single = {
        "samples.tsv": lambda path: load_sample_sheet(spark, path, bronze_root, audit),
        "genes.gff3": lambda path: load_reference_lines(read_text_lines(spark, path), "genes", bronze_root, path, audit),
        "annotations.vcf": lambda path: load_reference_lines(read_text_lines(spark, path), "annotations", bronze_root, path, audit),
        "calls": lambda path: load_call_files(spark, read_text_lines(spark, path), bronze_root, audit, run_dir, force),
    }
    for name, load in single.items():
        if fs.exists(f"{folder}/{name}"):
            load(f"{folder}/{name}")
        else:
            log.warning("%s/%s is missing; skipped", folder, name)
    ingest_clinical_csvs(spark, folder, bronze_root, audit)


@dataclass
class CallLoadResult:
    load_id: str
    files: int
    rows_written: int
    rows_failed: int


UNREADABLE = "no line starts with #CHROM"


def number_deliveries(lines: DataFrame) -> DataFrame:
    """Call-file lines with their ``source_uri``, ``delivery_no`` and ``load_id``.

    Every delivery of a file is one load. Its id follows from the file's address and the number
    of the delivery (0 where files are not numbered), so it is the same whenever it is loaded.
    """
    uri = F.col("source_uri") if "source_uri" in lines.columns else F.col("source_file")
    number = F.col("delivery_no").cast("bigint") if "delivery_no" in lines.columns else F.lit(0).cast("bigint")
    key = F.concat(F.lit("raw_calls|"), uri, F.when(number != 0, F.concat(F.lit("|"), number.cast("string"))).otherwise(""))
    return lines.select("source_file", uri.alias("source_uri"), number.alias("delivery_no"), F.md5(key).alias("load_id"),
                        "line_no", "line")


def replace_file_rows(rows: DataFrame, path: str, files: DataFrame, loaded_at: dt.datetime, *partition_by: str) -> None:
    """Write ``rows`` in place of everything that the table at ``path`` holds of ``files``.

    The table is partitioned by ``partition_by``, with ``source_file`` last. Where a file has no rows
    any more, those of earlier loads are still there; their folders are overwritten with an
    empty table. There are only as many as files that lost all their rows.
    """
    spark = rows.sparkSession
    write_partitioned(rows.withColumn("ingested_at", F.lit(loaded_at)), path, *partition_by)
    if not FileSystem(spark, path).list_dirs(path):
        return
    with setting(spark, "spark.sql.sources.partitionColumnTypeInference.enabled", "false"):
        table = spark.read.parquet(path)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]+$", 1)
    old = table.where(F.col("ingested_at") != F.lit(loaded_at)).select("source_file", folder.alias("folder"))
    emptied = [row["folder"] for row in old.join(files.select("source_file"), "source_file", "left_semi").select("folder").distinct().toLocalIterator()]
    nothing = table.drop(*partition_by).limit(0)
    run_together([lambda folder=folder: write_parquet(nothing, folder) for folder in emptied])


def current_deliveries(loads: DataFrame, record: DataFrame | None) -> DataFrame:
    """The delivery of each file whose rows count: the last readable one, unless ``record`` has a later one."""
    last = loads.where("readable").groupBy("source_file").agg(F.max("delivery_no").alias("delivery_no"))
    if record is not None:
        newer = record.select("source_file", F.col("delivery_no").alias("recorded"))
        last = last.join(newer, "source_file", "left").where("recorded is null or delivery_no >= recorded").drop("recorded")
    return loads.join(last, ["source_file", "delivery_no"], "left_semi")


def load_call_files(spark: SparkSession, lines: DataFrame, bronze_root: str, audit: LoadAudit,
                    run_dir: str, force: bool = False) -> CallLoadResult:
    """Load raw call-file lines into the bronze call table, partitioned by sample and file.

    ``lines`` may hold several deliveries of a file, told apart by ``delivery_no``. The last
    readable one replaces all rows of the file, also if it brings none; a file without a
    ``#CHROM`` line is unreadable, fails by itself and changes nothing. Files of samples
    that have rows are skipped unless ``force``.

    Every delivery gets an audit row, open before the load and closed with its counts. Rejected
    records go to ``vcf_rejects`` with their reason. ``run_dir`` gets the staged lines and
    the manifest with run totals as JSON. What is current of each file is recorded in
    ``call_deliveries`` last, so a crash before that repeats the load.
    """
    root = bronze_root.rstrip("/")
    calls_path, run = table_path(root, "genotype_calls"), run_dir.rstrip("/")
    record = VersionedTable(spark, f"{root}/call_deliveries")
    if FileSystem(spark, root).exists(calls_path) and not force:
        existing = read_table(spark, root, "genotype_calls").select("sample_id")
        lines = lines.join(pending_inputs(lines, existing).select("source_file"), "source_file", "left_semi")
    # The numbered lines feed the manifest, the calls and the rejects: stage them once
    # in the run folder, so compressed text is read and numbered once, not per output
    # (and a lost executor re-reads Parquet instead of re-running the numbering).
    write_parquet(number_deliveries(lines), f"{run}/lines")
    staged = spark.read.parquet(f"{run}/lines")
    write_parquet(sample_manifest(staged, "source_uri", "delivery_no", "load_id"), f"{run}/loads")
    loads = spark.read.parquet(f"{run}/loads")
    totals = manifest_totals(loads).first()
    result = CallLoadResult(deterministic_load_id("raw_calls", run_dir), totals["files"], totals["rows_written"] or 0, totals["rows_failed"] or 0)
    if not result.files:
        return result
    started = utc_now()

    def log_events(status: Column, finished: bool, error: Column) -> None:
        counted = finished & (error.isNull())
        audit.events_frame(loads.select(
            "load_id", F.lit("raw_calls").alias("source_table"), "source_uri", F.lit(started).alias("started_at"),
            F.lit(utc_now() if finished else None).cast("timestamp").alias("finished_at"), status.alias("status"),
            F.when(counted, F.col("rows_written")).alias("rows_loaded"), F.when(counted, F.col("rows_failed")).alias("rows_failed"),
            error.cast("string").alias("error_message")))

    log_events(F.lit(STATUS_RUNNING), False, F.lit(None))
    try:
        write_parquet(current_deliveries(loads, record.read()), f"{run}/current")
        current = spark.read.parquet(f"{run}/current")
        chosen = staged.join(current.select("load_id"), "load_id", "left_semi")
        calls = vcf_lines_to_calls(chosen, keep=("delivery_no", "load_id", "source_uri")).select(
            *CALL_COLUMNS, "delivery_no", "load_id", "source_uri")
        replace_file_rows(calls, calls_path, current, started, "sample_id", "source_file")
        rejects = vcf_rejects(chosen, keep=("delivery_no", "load_id", "source_uri"))
        replace_file_rows(rejects, f"{root}/vcf_rejects", current, started, "source_file")
    except Exception as error:
        log_events(F.lit(STATUS_FAILED), True, F.lit(str(error)[:1000]))
        raise
    write_manifest(loads, read_table(spark, root, "genotype_calls"), current, run)
    done = F.when(F.col("rows_failed") > 0, STATUS_SUCCESS_WITH_ERRORS).otherwise(STATUS_SUCCESS)
    log_events(F.when(F.col("readable"), done).otherwise(STATUS_FAILED), True, F.when(~F.col("readable"), UNREADABLE))
    known, new = record.read(), current.select("source_file", "delivery_no", "load_id")
    record.write(new if known is None else known.join(new, "source_file", "left_anti").unionByName(new))
    return result


def write_manifest(loads: DataFrame, calls: DataFrame, current: DataFrame, run_dir: str) -> None:
    """Counts of every load, the bytes that its file takes in the call table, and the run's totals, as JSON."""
    files = calls.select("source_file", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"))
    sizes = files.join(current.select("source_file"), "source_file", "left_semi").distinct().groupBy("source_file").agg(
        F.sum("size").alias("bytes_written"))
    write = loads.drop("source_uri").join(sizes.join(current.select("source_file", "load_id"), "source_file").drop("source_file"), "load_id", "left")
    write.coalesce(1).write.mode("overwrite").json(f"{run_dir}/manifest_json")
    written = calls.sparkSession.read.json(f"{run_dir}/manifest_json", schema=write.schema)
    manifest_totals(written).crossJoin(written.agg(F.sum("bytes_written").alias("bytes_written"))).coalesce(1).write.mode(
        "overwrite").json(f"{run_dir}/manifest_totals")
