"""Silver staging: typed, renamed, keyed views over the bronze tables.

Each function is a narrow projection, so Catalyst folds it into whatever reads
it and the Parquet scan only touches the columns that are finally used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.functions.columns import chr_prefixed, variant_key
from cohort_lake.operators.relational import latest_by
from cohort_lake.sources.bronze import Bronze

PATIENT_COLUMNS = (
    "patient_id", "germline_sample_id", "tumor_type", "stage_at_diagnosis", "age_at_diagnosis",
    "sex_at_birth", "ancestry_super_pop", "ancestry_pop", "diagnosis_date", "primary_surgery_date",
    "trial_id", "treatment_arm", "consented_for_research",
)


def stg_samples(cohort_samples: DataFrame) -> DataFrame:
    """Sample sheet with conformed names and lower-cased gender."""
    return cohort_samples.select(
        F.col("sample").alias("sample_id"),
        F.col("pop").alias("population_code"),
        F.col("super_pop").alias("super_population"),
        F.lower("gender").alias("gender"),
        "load_id",
    )


def stg_variants(genotype_calls: DataFrame) -> DataFrame:
    """Typed calls with the natural variant key; repeated rows are kept."""
    c = genotype_calls
    return c.select(
        "sample_id",
        variant_key().alias("variant_key"),
        "chromosome",
        F.col("position").cast("bigint").alias("position"),
        "ref_allele", "alt_allele", "variant_type", "genotype",
        F.col("read_depth").cast("int").alias("read_depth"),
        F.col("variant_allele_count").cast("int").alias("variant_allele_count"),
        F.col("variant_allele_freq").cast("double").alias("variant_allele_freq"),
        F.col("quality").cast("double").alias("quality"),
        "filter_status", "load_id",
    )


def stg_annotations(variant_annotations: DataFrame) -> DataFrame:
    """Typed annotation records; contig text as stored, empty strings kept."""
    a = variant_annotations
    return a.select(
        variant_key().alias("variant_key"),
        "chromosome",
        F.col("position").cast("bigint").alias("position"),
        "ref_allele", "alt_allele", "rsid",
        F.col("clnsig").alias("clinvar_significance"),
        F.col("clndn").alias("clinvar_disease_names"),
        F.col("clnrevstat").alias("clinvar_review_status"),
        F.col("geneinfo").alias("gene_info"),
    )


def normalize_contig(df: DataFrame, column: str = "chromosome") -> DataFrame:
    """Rename bare contigs (``22``) to ``chr22`` and rebuild ``variant_key`` if present.

    Idempotent: names that already start with ``chr`` are left alone.
    """
    out = df.withColumn(column, chr_prefixed(column))
    if "variant_key" in df.columns:
        out = out.withColumn("variant_key", variant_key(column))
    return out


def normalized_annotations(variant_annotations: DataFrame) -> DataFrame:
    """Annotation rows with chr-prefixed contigs and a matching variant key."""
    return (normalize_contig(variant_annotations)
            .withColumn("variant_key", variant_key()))


def current_patients(patients: DataFrame) -> DataFrame:
    """Latest extract row per patient (exact repeats collapse), ancestry renamed."""
    latest = latest_by(patients.select(*PATIENT_COLUMNS, "ingested_at", "load_id"),
                       ["patient_id"], ["ingested_at", "load_id"])
    return latest.select(
        "patient_id", "germline_sample_id", "tumor_type", "stage_at_diagnosis",
        F.col("age_at_diagnosis").cast("int").alias("age_at_diagnosis"), "sex_at_birth",
        F.col("ancestry_super_pop").alias("ancestry_super_population"),
        F.col("ancestry_pop").alias("ancestry_population_code"),
        F.col("diagnosis_date").cast("date").alias("diagnosis_date"),
        F.col("primary_surgery_date").cast("date").alias("primary_surgery_date"),
        "trial_id", "treatment_arm",
        F.col("consented_for_research").cast("boolean").alias("consented_for_research"),
    )


def stg_tests(mrd_tests: DataFrame) -> DataFrame:
    """One typed row per blood test id (repeated rows are exact copies)."""
    t = mrd_tests.select(
        "test_id", "patient_id", "panel_id",
        F.col("test_date").cast("date").alias("test_date"),
        F.col("test_sequence_number").cast("int").alias("test_sequence_number"),
        F.col("days_since_surgery").cast("int").alias("days_since_surgery"),
        F.col("is_positive").cast("boolean").alias("is_positive"),
        F.col("mtm_per_ml").cast("double").alias("mtm_per_ml"),
        "load_id",
    )
    return t.dropDuplicates(["test_id"])


def stg_detections(mrd_detections: DataFrame) -> DataFrame:
    """Typed detections, one row per detection id."""
    return mrd_detections.select(
        "detection_id", "test_id", "patient_id", "variant_key",
        F.col("vaf_blood").cast("double").alias("vaf_blood"),
        F.col("is_detected").cast("boolean").alias("is_detected"),
    ).dropDuplicates(["detection_id"])


def stg_events(clinical_events: DataFrame) -> DataFrame:
    """Typed clinical events, one row per event id."""
    return clinical_events.select(
        "event_id", "patient_id", F.col("event_date").cast("date").alias("event_date"),
        "event_type", "event_subtype", "regimen", "outcome",
    ).dropDuplicates(["event_id"])


def stg_panels(panel_variants: DataFrame) -> DataFrame:
    """Typed panel rows, one per (panel_id, variant_index)."""
    return panel_variants.select(
        "panel_id", "patient_id", F.col("variant_index").cast("int").alias("variant_index"),
        "chromosome", F.col("position").cast("bigint").alias("position"), "ref_allele",
        "alt_allele", "variant_key",
        F.col("simulated_tumor_vaf").cast("double").alias("simulated_tumor_vaf"),
        F.col("panel_design_date").cast("date").alias("panel_design_date"),
    ).dropDuplicates(["panel_id", "variant_index"])


# Jobs over a bronze root -------------------------------------------------------------------

def stg_samples_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_samples(Bronze(spark, root).cohort_samples)


def stg_variants_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_variants(Bronze(spark, root).genotype_calls)


def stg_annotations_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_annotations(Bronze(spark, root).variant_annotations)


def normalize_contig_job(spark: SparkSession, root: str) -> DataFrame:
    a = Bronze(spark, root).variant_annotations
    return normalize_contig(a.withColumn("variant_key", variant_key())).select(
        "chromosome", F.col("position").cast("bigint").alias("position"), "ref_allele",
        "alt_allele", "variant_key", "rsid", "clnsig")


def stg_patients_job(spark: SparkSession, root: str) -> DataFrame:
    return current_patients(Bronze(spark, root).patients)


def stg_tests_job(spark: SparkSession, root: str) -> DataFrame:
    return stg_tests(Bronze(spark, root).mrd_tests)
