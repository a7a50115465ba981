"""Refresh of a stored warehouse with newly loaded rows, with a report of what changed.

Late rows may change old ones: a detection changes the summary of an earlier test, a new
patient version changes the keys in every fact. After a refresh each table therefore equals
one built from all rows at once. Only buckets with differences are written: the calls are
merged load by load, and closed patient versions are neither read nor written.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.operators.history import HistoryTable, scd2_dimension
from cohort_lake.operators.incremental import current_rows, merge_loads, replace_changed, row_changes
from cohort_lake.plans import clinical as C
from cohort_lake.plans import genomics as G
from cohort_lake.plans.quality import check_built_tables
from cohort_lake.plans.staging import current_patients, stg_detections, stg_events, stg_tests
from cohort_lake.plans.warehouse import OBSERVATION_KEYS, all_calls, observation_table
from cohort_lake.session import new_run_dir
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import FolderTable, written_out

# Tables that a refresh rewrites by bucket, with their keys; buckets go by the first.
TABLE_KEYS: Mapping[str, tuple[str, ...]] = {
    "dim_gene": ("ensembl_id",),
    "dim_panel": ("panel_id",),
    "dim_population": ("population_code", "super_population"),
    "dim_variant": ("variant_key",),
    "fct_clinical_event": ("event_id",),
    "fct_mrd_detection": ("detection_id",),
    "fct_mrd_test": ("test_id",),
    "patient_timeline": ("patient_id",),
    "cohort_extract": ("patient_sk_masked",),
}
# Annotation releases may describe one gene id by several rows.
REPEATED_KEYS = ("dim_gene",)
VERSION_KEYS = ("patient_id", "eff_from")
BUCKETS = 16
REPORT = "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_removed bigint, rows_after bigint"
DEFAULT_CUTOFF = datetime(2026, 1, 31, tzinfo=timezone.utc)


class BronzeBefore(Bronze):
    """The bronze tables as they were at a point in time: only rows that had been loaded by then."""

    def __init__(self, spark: SparkSession, root: str, cutoff: datetime):
        super().__init__(spark, root)
        self.cutoff = cutoff

    def table(self, name: str) -> DataFrame:
        return super().table(name).where(F.col("ingested_at") < F.lit(self.cutoff))


def refresh_warehouse(b: Bronze, out: str) -> DataFrame:
    """Bring the tables below ``out`` up to the bronze rows; the first call builds them.

    Returns one row for each table with the rows added, changed and removed. The rows
    that break a rule afterwards are kept in a new folder of ``failing_rows``, the results of
    all rules in ``checks``.
    """
    spark, out, report = b.spark, out.rstrip("/"), []

    def note(name: str, counts: Mapping[str, int], n_after: int) -> None:
        added, changed, removed = (counts.get(kind, 0) for kind in ("added", "changed", "removed"))
        report.append((name, n_after - added + removed, added, changed, removed, n_after))

    def compare(name: str, before: DataFrame | None, after: DataFrame, keys: tuple[str, ...]) -> None:
        n_after = after.count()
        changes = None if before is None else row_changes(before, after, keys).groupBy("change").count()
        note(name, {"added": n_after} if changes is None else dict(changes.collect()), n_after)

    def store(name: str, rows: DataFrame) -> DataFrame:
        rows, keys = written_out(rows, name), TABLE_KEYS[name]
        table = FolderTable(spark, f"{out}/{name}", keys[0], BUCKETS)
        note(name, replace_changed(table, rows, keys, unique=name not in REPEATED_KEYS), rows.count())
        return rows

    def versions_of(history: DataFrame | None) -> DataFrame | None:
        return None if history is None else scd2_dimension(history, "patient_id", "patient_sk")

    history = HistoryTable(spark, f"{out}/patient_history", "patient_id", C.DEFAULT_CHECK_COLUMNS)
    known = versions_of(history.read())
    history.update(C.patient_extracts(b.patients))
    patients = versions_of(history.read())
    compare("dim_patient", known, patients, VERSION_KEYS)
    people = patients.where("is_current")

    # Stored without patient keys, which follow the patients' current versions.
    calls, observed = all_calls(b).drop("phase_set"), observation_table(spark, f"{out}/observations")

    def observations(people: DataFrame | None) -> DataFrame | None:
        rows = current_rows(observed)
        return None if rows is None or people is None else G.fct_variant_observation(
            rows.withColumnRenamed("germline_sample_id", "sample_id"), people.where("is_current"))

    before = observations(known)
    merge_loads(observed, G.call_observations(calls).withColumnRenamed("sample_id", "germline_sample_id"),
                OBSERVATION_KEYS, G.OBSERVATION_ORDER, complete=True)
    fact = observations(patients)
    # Columns that follow from the others differ only where those do.
    derived = G.derived_observation_columns()
    compare("fct_variant_observation", None if before is None else before.drop(*derived), fact.drop(*derived), OBSERVATION_KEYS)

    current = written_out(current_patients(b.patients), "current_patients")
    tests, events, detections = stg_tests(b.mrd_tests), stg_events(b.clinical_events), stg_detections(b.mrd_detections)
    distinct = written_out(G.distinct_variants(calls), "variants")
    annotated = written_out(G.annotated_rows(distinct, b.gene_spans, b.variant_annotations), "annotated")
    summaries = written_out(C.int_tests_with_panel(tests, detections, current), "tests_with_panel")
    store("dim_gene", G.dim_gene(b.gene_spans))
    store("dim_population", G.dim_population(b.cohort_samples))
    panels = store("dim_panel", C.dim_panel(b.panel_variants))
    variants = store("dim_variant", G.dim_variant(G.best_annotated(distinct, b.gene_spans, b.variant_annotations)))
    test_fact = store("fct_mrd_test", C.fct_mrd_test(summaries, people, panels))
    store("fct_mrd_detection", C.fct_mrd_detection(detections, test_fact, variants, people))
    store("fct_clinical_event", C.fct_clinical_event(events, people))
    timeline = written_out(C.build_timeline(people, tests, events), "timeline")
    store("patient_timeline", timeline.select(*C.TIMELINE_COLUMNS))
    extract = store("cohort_extract", C.cohort_extract(timeline))

    checks = check_built_tables({
        "dim_patient": patients, "dim_variant": variants, "fct_variant_observation": fact, "fct_mrd_test": test_fact,
        "patient_timeline": timeline, "cohort_extract": extract, "int_variants_annotated": annotated,
        "int_tests_with_panel": summaries, "int_patients_panel": C.int_patients_panel(current, b.panel_variants),
    }, new_run_dir(spark, "failing_rows"))
    replace_changed(FolderTable(spark, f"{out}/checks", "check_name", 1), checks, ["check_name"])
    return spark.createDataFrame(report, REPORT)


def warehouse_refresh_job(spark: SparkSession, root: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the warehouse from the rows loaded before ``cutoff``, then refresh it with the others."""
    out = new_run_dir(spark, "refreshed_warehouse")
    refresh_warehouse(BronzeBefore(spark, root, cutoff), out)
    return refresh_warehouse(Bronze(spark, root), out)
