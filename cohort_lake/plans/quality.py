"""Data-quality checks over the bronze and staging tables.

Each check returns its violating rows (empty means pass). Column checks of one
table (not-null, accepted range) run as a single aggregation pass over that
table; key checks (unique, relationships) are grouped counts and anti joins.
``run_suite`` stores every check's failing rows and reports one status row per
check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.functions.columns import variant_key
from cohort_lake.plans.staging import current_patients, stg_tests
from cohort_lake.session import new_run_dir
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import DEFAULT_WRITE_THREADS, run_together, write_parquet, written_out

# Required (never-null) columns declared per bronze table.
NOT_NULL_RULES: Mapping[str, Sequence[str]] = {
    "genotype_calls": ("alt_allele", "chromosome", "filter_status", "genotype", "ingested_at",
                       "load_id", "position", "ref_allele", "sample_id", "source_uri",
                       "variant_type"),
    "cohort_samples": ("gender", "ingested_at", "load_id", "pop", "sample", "source_uri",
                       "super_pop"),
    "gene_spans": ("biotype", "chromosome", "end_position", "ensembl_id", "gene_symbol",
                   "ingested_at", "load_id", "source_uri", "start_position", "strand"),
    "variant_annotations": ("alt_allele", "chromosome", "clndn", "clnrevstat", "clnsig",
                            "geneinfo", "ingested_at", "load_id", "position", "ref_allele",
                            "source_uri"),
    "patients": ("age_at_diagnosis", "ancestry_pop", "ancestry_super_pop",
                 "consented_for_research", "diagnosis_date", "germline_sample_id", "ingested_at",
                 "load_id", "patient_id", "primary_surgery_date", "source_uri",
                 "stage_at_diagnosis", "tumor_type"),
    "panel_variants": ("alt_allele", "chromosome", "ingested_at", "load_id",
                       "panel_design_date", "panel_id", "patient_id", "position", "ref_allele",
                       "simulated_tumor_vaf", "source_uri", "variant_index", "variant_key"),
    "mrd_tests": ("days_since_surgery", "ingested_at", "is_positive", "load_id", "mtm_per_ml",
                  "panel_id", "patient_id", "source_uri", "test_date", "test_id",
                  "test_sequence_number"),
    "mrd_detections": ("detection_id", "ingested_at", "is_detected", "load_id", "patient_id",
                       "source_uri", "test_id", "vaf_blood", "variant_key"),
    "clinical_events": ("event_date", "event_id", "event_type", "ingested_at", "load_id",
                        "patient_id", "source_uri"),
}

# Declared unique keys.
UNIQUE_RULES: Mapping[str, str] = {
    "cohort_samples": "sample",
    "mrd_tests": "test_id",
    "mrd_detections": "detection_id",
    "clinical_events": "event_id",
    "load_audit": "load_id",
}

# Accepted values of coded columns: (table, column, values, lower-case first).
ACCEPTED_VALUE_RULES: Sequence[tuple[str, str, Sequence[str], bool]] = (
    ("genotype_calls", "variant_type", ("SNV", "INSERTION", "DELETION", "MNP", "OTHER"), False),
    ("cohort_samples", "super_pop", ("AFR", "AMR", "EAS", "EUR", "SAS"), False),
    ("patients", "stage_at_diagnosis", ("I", "II", "III", "IV"), False),
    ("clinical_events", "event_type",
     ("diagnosis", "surgery", "chemotherapy_start", "recurrence", "imaging", "death"), False),
    ("cohort_samples", "gender", ("male", "female"), True),
)

# Child column -> parent column references.
RELATIONSHIP_RULES: Sequence[tuple[str, str, str, str]] = (
    ("mrd_tests", "patient_id", "patients", "patient_id"),
    ("mrd_detections", "test_id", "mrd_tests", "test_id"),
    ("panel_variants", "patient_id", "patients", "patient_id"),
    ("clinical_events", "patient_id", "patients", "patient_id"),
    ("mrd_tests", "panel_id", "panel_variants", "panel_id"),
    ("patients", "germline_sample_id", "cohort_samples", "sample"),
)

# Inclusive numeric ranges: (table, column, min or None, max or None).
RANGE_RULES: Sequence[tuple[str, str, float | None, float | None]] = (
    ("genotype_calls", "variant_allele_freq", 0, 1),
    ("genotype_calls", "read_depth", 0, None),
    ("panel_variants", "simulated_tumor_vaf", 0, 1),
    ("mrd_tests", "days_since_surgery", 0, None),
    ("mrd_tests", "mtm_per_ml", 0, None),
    ("mrd_detections", "vaf_blood", 0, 1),
)

# Keys of the built tables, which must be present and unique.
BUILT_KEYS: Mapping[str, str] = {
    "dim_patient": "patient_sk",
    "dim_variant": "variant_sk",
    "fct_variant_observation": "observation_sk",
    "fct_mrd_test": "test_sk",
    "patient_timeline": "patient_sk",
    "int_patients_panel": "patient_id",
    "int_tests_with_panel": "test_id",
}

# Further columns of built tables that must be present.
BUILT_REQUIRED: Sequence[tuple[str, str]] = (
    ("dim_patient", "is_current"),
    ("dim_variant", "variant_key"),
    ("int_variants_annotated", "variant_key"),
    ("cohort_extract", "patient_sk_masked"),
)

# Keys in built facts and the dimension that must hold them.
BUILT_REFERENCES: Sequence[tuple[str, str, str]] = (
    ("fct_variant_observation", "patient_sk", "dim_patient"),
    ("fct_variant_observation", "variant_sk", "dim_variant"),
    ("fct_mrd_test", "patient_sk", "dim_patient"),
)

# Inclusive ranges and accepted values of columns in built tables.
BUILT_RANGES: Sequence[tuple[str, str, int, int]] = (
    ("int_patients_panel", "panel_variant_count", 12, 20),
    ("int_tests_with_panel", "variants_detected_count", 0, 16),
)
BUILT_VALUES: Sequence[tuple[str, str, Sequence[str]]] = (
    ("int_variants_annotated", "variant_type", ("SNV", "INSERTION", "DELETION", "MNP", "OTHER")),
)

PANEL_SIZE = 16


def _status(col: str = "violations") -> F.Column:
    return F.when(F.col(col) == 0, F.lit("pass")).otherwise(F.lit("fail"))


def _counts_by_table(b: Bronze, rules: Mapping[str, Sequence[tuple[str, F.Column]]]) -> DataFrame:
    """One aggregation pass per table counting rows that violate each (name, predicate)."""
    out = None
    for table, preds in rules.items():
        agg = b.table(table).agg(*[F.count_if(p).alias(f"__c{i}") for i, (_, p) in enumerate(preds)])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                  F.col(f"__c{i}").alias("violations"))
                         for i, (name, _) in enumerate(preds)])
        part = agg.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", _status())


def dq_not_null(b: Bronze, rules: Mapping[str, Sequence[str]] = NOT_NULL_RULES) -> DataFrame:
    return _counts_by_table(b, {t: [(c, F.col(c).isNull()) for c in cols]
                                for t, cols in rules.items()})


def dq_accepted_range(b: Bronze, rules=RANGE_RULES) -> DataFrame:
    by_table: dict[str, list[tuple[str, F.Column]]] = {}
    for table, col, lo, hi in rules:
        c = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        by_table.setdefault(table, []).append((col, F.coalesce(bad, F.lit(False))))
    return _counts_by_table(b, by_table)


def dq_unique(b: Bronze, rules: Mapping[str, str] = UNIQUE_RULES) -> DataFrame:
    out = None
    for table, key in rules.items():
        part = (b.table(table).filter(F.col(key).isNotNull())
                .groupBy(F.col(key).cast("string").alias("key_value"))
                .agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)
                .select(F.lit(table).alias("table_name"), "key_value", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def dq_accepted_values(b: Bronze, rules=ACCEPTED_VALUE_RULES) -> DataFrame:
    out = None
    for table, col, values, lower in rules:
        v = F.lower(F.col(col)) if lower else F.col(col)
        part = (b.table(table).select(v.alias("bad_value"))
                .filter(F.col("bad_value").isNotNull() & ~F.col("bad_value").isin(*values))
                .groupBy("bad_value").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                        "bad_value", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def relationship_name(child: str, ccol: str, parent: str, pcol: str) -> str:
    return f"{child}.{ccol} -> {parent}.{pcol}"


def dq_relationships(b: Bronze, rules=RELATIONSHIP_RULES) -> DataFrame:
    out = None
    for child, ccol, parent, pcol in rules:
        parents = b.table(parent).select(F.col(pcol).alias("orphan_value")).distinct()
        part = (b.table(child).select(F.col(ccol).alias("orphan_value"))
                .filter(F.col("orphan_value").isNotNull())
                .groupBy("orphan_value").agg(F.count(F.lit(1)).alias("n_rows"))
                .join(parents, "orphan_value", "left_anti")
                .select(F.lit(relationship_name(child, ccol, parent, pcol)).alias("rule"),
                        "orphan_value", "n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


def dq_positive_before_surgery(b: Bronze) -> DataFrame:
    t = stg_tests(b.mrd_tests).filter("is_positive")
    p = current_patients(b.patients).select("patient_id", "primary_surgery_date")
    return (t.join(p, "patient_id")
            .filter(F.col("test_date") < F.col("primary_surgery_date"))
            .select("test_id", "patient_id", "test_date", "primary_surgery_date"))


def dq_panel_in_germline(b: Bronze) -> DataFrame:
    panels = b.panel_variants.select("panel_id", F.col("variant_index").cast("int"),
                                     "patient_id", "variant_key").dropDuplicates(
        ["panel_id", "variant_index"])
    sample = current_patients(b.patients).select("patient_id", "germline_sample_id")
    wanted = panels.join(sample, "patient_id", "left")
    key = ["germline_sample_id", "variant_key"]
    # The calls are cut to the panels' variants where they are read, before any shuffle.
    called = b.genotype_calls.select(F.col("sample_id").alias("germline_sample_id"), variant_key().alias("variant_key")).join(
        panels.select("variant_key"), "variant_key", "left_semi")
    return wanted.join(called, key, "left_anti").select("panel_id", "variant_index", "patient_id", "variant_key")


def dq_test_dates_monotonic(b: Bronze) -> DataFrame:
    t = stg_tests(b.mrd_tests)
    w = Window.partitionBy("patient_id").orderBy("test_sequence_number", "test_date", "test_id")
    prev = F.lag("test_date").over(w)
    return (t.withColumn("previous_test_date", prev)
            .filter(F.col("previous_test_date").isNotNull()
                    & (F.col("test_date") <= F.col("previous_test_date")))
            .select("test_id", "patient_id", "test_sequence_number", "test_date",
                    "previous_test_date"))


def dq_panel_size(b: Bronze, n: int = PANEL_SIZE) -> DataFrame:
    return (b.panel_variants.groupBy("panel_id").agg(F.count(F.lit(1)).alias("n_variants"))
            .filter(F.col("n_variants") != n))


def failing_built_rows(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows of built tables that break each rule; for unique keys, the keys that occur more than once.

    Nulls break only the rules that a column must be present. Keys are compared before any whole
    row moves: the few that repeat or lack a dimension row are written out and joined to their rows.
    """
    found = {f"not_null:{table}.{column}": tables[table].where(F.col(column).isNull())
             for table, column in (*BUILT_KEYS.items(), *BUILT_REQUIRED)}
    for table, key in BUILT_KEYS.items():
        present = tables[table].where(F.col(key).isNotNull()).select(key, F.xxhash64(key).alias("hash"))
        # Equal keys have equal hashes, so only keys whose hash repeats can repeat.
        repeated = written_out(present.groupBy("hash").count().where("count > 1").select("hash"), "repeated_hashes")
        found[f"unique:{table}.{key}"] = present.join(repeated, "hash", "left_semi").groupBy(key).agg(
            F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    for table, key, dimension in BUILT_REFERENCES:
        keys = tables[table].where(F.col(key).isNotNull()).select(key).distinct()
        missing = written_out(keys.join(tables[dimension].select(key), key, "left_anti"), "missing_keys")
        found[f"relationships:{table}.{key}"] = tables[table].join(missing, key, "left_semi")
    for table, column, low, high in BUILT_RANGES:
        found[f"accepted_range:{table}.{column}"] = tables[table].where(~F.col(column).between(low, high))
    for table, column, values in BUILT_VALUES:
        found[f"accepted_values:{table}.{column}"] = tables[table].where(~F.col(column).isin(*values))
    return found


def check_built_tables(tables: Mapping[str, DataFrame], store: str) -> DataFrame:
    """``check_name``, ``violations`` and ``status`` of every rule for built tables; failing rows go to ``store``."""
    found = failing_built_rows(tables)
    rows = reduce(DataFrame.union, [bad.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*")).alias("row"))
                                    for name, bad in found.items()])
    write_parquet(rows, store)
    spark = rows.sparkSession
    names = spark.createDataFrame([(name,) for name in found], "check_name string")
    counts = spark.read.parquet(store).groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations")).withColumn("status", _status())


SINGULAR_CHECKS = {
    "dq_positive_before_surgery": dq_positive_before_surgery,
    "dq_panel_in_germline": dq_panel_in_germline,
    "dq_test_dates_monotonic": dq_test_dates_monotonic,
    "dq_panel_size": dq_panel_size,
}


def _row_predicates() -> dict[str, list[tuple[str, F.Column]]]:
    """Row-level checks (not-null and accepted range) grouped by table."""
    by_table: dict[str, list[tuple[str, F.Column]]] = {}
    for table, cols in NOT_NULL_RULES.items():
        for c in cols:
            by_table.setdefault(table, []).append((f"not_null:{table}.{c}", F.col(c).isNull()))
    for table, col, lo, hi in RANGE_RULES:
        c = F.col(col)
        bad = F.lit(False)
        if lo is not None:
            bad = bad | (c < lo)
        if hi is not None:
            bad = bad | (c > hi)
        by_table.setdefault(table, []).append(
            (f"accepted_range:{table}.{col}", F.coalesce(bad, F.lit(False))))
    return by_table


def failing_rows_by_table(b: Bronze) -> dict[str, DataFrame]:
    """Per table, every row failing a row-level check, once per failed check.

    One scan per table evaluates all its predicates; rows are tagged with the
    names of the checks they fail (``check_name``) and stored as JSON text of
    the row so tables of different shapes fit one result schema.
    """
    out = {}
    for table, preds in _row_predicates().items():
        t = b.table(table)
        failed = F.filter(F.array(*[F.when(p, F.lit(name)) for name, p in preds]),
                          lambda x: x.isNotNull())
        out[table] = (t.withColumn("__failed", failed).filter(F.size("__failed") > 0)
                      .select(F.explode("__failed").alias("check_name"),
                              F.to_json(F.struct(*[F.col(c) for c in t.columns])).alias("row")))
    return out


def grouped_checks(b: Bronze) -> dict[str, tuple[DataFrame, str]]:
    """Key checks whose failing rows are grouped counts: (rows, check-name column)."""
    uniq = dq_unique(b).withColumn("check_name", F.concat(F.lit("unique:"), F.col("table_name")))
    vals = dq_accepted_values(b).withColumn(
        "check_name", F.concat(F.lit("accepted_values:"), F.col("table_name")))
    rel = dq_relationships(b).withColumn(
        "check_name", F.concat(F.lit("relationships:"), F.split_part(F.col("rule"), F.lit("."), F.lit(1))))
    return {"unique": (uniq, "check_name"), "accepted_values": (vals, "check_name"),
            "relationships": (rel, "check_name")}


def check_names() -> list[str]:
    """Every check of the suite, in report order."""
    names = [name for preds in _row_predicates().values() for name, _ in preds]
    names += [f"unique:{t}" for t in UNIQUE_RULES]
    names += [f"accepted_values:{t}" for t in dict.fromkeys(t for t, *_ in ACCEPTED_VALUE_RULES)]
    names += [f"relationships:{c}" for c in dict.fromkeys(c for c, *_ in RELATIONSHIP_RULES)]
    names += list(SINGULAR_CHECKS)
    return names


def run_suite(spark: SparkSession, root: str, store_dir: str,
              threads: int = DEFAULT_WRITE_THREADS) -> DataFrame:
    """Run every check, store its failing rows under ``store_dir``, report one row per check.

    Writes one table of failing rows per source table (row checks), one per
    key-check kind and one per singular check, ``threads`` writes at a time
    (they are independent); the summary is then counted from the stored rows,
    so every check's plan runs exactly once.
    """
    b = Bronze(spark, root)
    store = store_dir.rstrip("/")
    writes = []
    counters = []

    def stored(path: str, rows: DataFrame):
        writes.append(lambda: write_parquet(rows, path))
        return lambda: spark.read.parquet(path)

    for table, rows in failing_rows_by_table(b).items():
        read = stored(f"{store}/rows/{table}", rows)
        counters.append(lambda read=read: read().groupBy("check_name")
                        .agg(F.count(F.lit(1)).alias("violations")))
    for kind, (rows, name_col) in grouped_checks(b).items():
        read = stored(f"{store}/{kind}", rows)
        counters.append(lambda read=read, name_col=name_col: read().groupBy(name_col)
                        .agg(F.sum("n_rows").alias("violations")))
    for name, fn in SINGULAR_CHECKS.items():
        read = stored(f"{store}/{name}", fn(b))
        counters.append(lambda read=read, name=name: read()
                        .agg(F.count(F.lit(1)).alias("violations"))
                        .select(F.lit(name).alias("check_name"), "violations"))
    run_together(writes, threads)
    counts = [c() for c in counters]
    found = counts[0]
    for c in counts[1:]:
        found = found.unionByName(c)
    # The rule list is fixed configuration (about a hundred names), not data.
    names = spark.createDataFrame([(n,) for n in check_names()], "check_name string")
    return (names.join(found, "check_name", "left")
            .select("check_name",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("status", _status()))


# Jobs over a bronze root -------------------------------------------------------------------

def dq_not_null_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_not_null(Bronze(spark, root))


def dq_unique_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_unique(Bronze(spark, root))


def dq_accepted_values_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_accepted_values(Bronze(spark, root))


def dq_relationships_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_relationships(Bronze(spark, root))


def dq_accepted_range_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_accepted_range(Bronze(spark, root))


def dq_positive_before_surgery_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_positive_before_surgery(Bronze(spark, root))


def dq_panel_in_germline_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_panel_in_germline(Bronze(spark, root))


def dq_test_dates_monotonic_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_test_dates_monotonic(Bronze(spark, root))


def dq_panel_size_job(spark: SparkSession, root: str) -> DataFrame:
    return dq_panel_size(Bronze(spark, root))


def dq_suite_job(spark: SparkSession, root: str) -> DataFrame:
    """Full suite with failing rows stored below the shared folder of this run."""
    return run_suite(spark, root, new_run_dir(spark, "dq_failures"))
