"""The full build: every table published, equal to its own query, and a rebuild adds nothing."""

from __future__ import annotations

from datetime import datetime

from cohort_lake.operators.incremental import current_rows
from cohort_lake.plans import clinical, genomics
from cohort_lake.plans.warehouse import build_warehouse, merge_call_loads, merge_in_order, observation_table
from tests.compare import multiset


def test_full_build_publishes_every_table_and_is_repeatable(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    out = f"{scratch}/warehouse"
    report = {r.table_name: r.n_rows for r in build_warehouse(spark, root, out).collect()}
    expected = {"stg_patients", "int_variants_annotated", "int_patients_panel",
                "int_tests_with_panel", "snap_dim_patient", "dim_patient", "dim_gene",
                "dim_population", "dim_panel", "dim_variant", "dim_date",
                "fct_variant_observation", "fct_mrd_test", "fct_mrd_detection",
                "fct_clinical_event", "mart_patient_timeline", "mart_cohort_extract",
                "allele_frequency", "dq_summary", "dq_built_tables"}
    assert expected <= set(report)
    same = {"dim_variant": genomics.dim_variant_job, "dim_patient": clinical.dim_patient_job,
            "fct_mrd_detection": clinical.fct_mrd_detection_job,
            "fct_clinical_event": clinical.fct_clinical_event_job,
            "fct_variant_observation": genomics.fct_variant_observation_job}
    for table, job in same.items():
        want = job(spark, root)
        stored = current_rows(observation_table(spark, f"{out}/{table}")) if table == "fct_variant_observation" else spark.read.parquet(f"{out}/{table}")
        got = stored.select(*want.columns)
        assert multiset(r for r in got.collect()) == multiset(r for r in want.collect()), table
    timeline = clinical.patient_timeline_job(spark, root)
    mart = spark.read.parquet(f"{out}/mart_patient_timeline").select(*timeline.columns)
    assert multiset(mart.collect()) == multiset(timeline.collect())
    assert report["fct_mrd_test"] == clinical.fct_mrd_test_job(spark, root).count()
    assert report["dim_date"] == 16 * 365 + 4 - 1  # 2015-01-01 up to, not including, 2030-12-31

    again = {r.table_name: r.n_rows for r in build_warehouse(spark, root, out).collect()}
    assert again["fct_mrd_test"] == report["fct_mrd_test"]
    assert again["fct_variant_observation"] == report["fct_variant_observation"] == \
        genomics.fct_variant_observation_job(spark, root).count()


def test_calls_merge_by_changed_load(spark, scratch):
    """A load arriving in parts is merged whole, new columns are added, known loads are skipped."""
    columns = ("sample_id string, chromosome string, position long, ref_allele string, alt_allele string, "
               "genotype string, read_depth int, variant_allele_count int, variant_allele_freq double, "
               "quality double, filter_status string, load_id string, ingested_at timestamp")
    day = datetime(2024, 5, 1)

    def call(position, load, **more):
        return {"sample_id": "0012", "chromosome": "chr1", "position": position, "ref_allele": "A",
                "alt_allele": "T", "genotype": "0/1", "load_id": load, "ingested_at": day, **more}

    patients = spark.createDataFrame([("0012", "key")], "germline_sample_id string, patient_sk string")
    fact = observation_table(spark, f"{scratch}/fact")

    def merge(calls, extra=""):
        return merge_call_loads(fact, spark.createDataFrame(calls, columns + extra), patients)

    def held(*names):
        return sorted(tuple(r) for r in current_rows(fact).select("position", *names).collect())

    first, rest = call(1, "L1"), call(2, "L1")
    assert merge([first]) == 1
    assert merge([first]) == 0
    assert merge([first, rest]) == 1
    assert held("patient_sk") == [(1, "key"), (2, "key")]
    assert merge([first, rest, call(3, "L2", phase_set=7)], ", phase_set long") == 1
    assert held("phase_set") == [(1, None), (2, None), (3, 7)]
    # L1 comes again with a corrected genotype and without its second call.
    again = call(1, "L1", genotype="1/1") | {"ingested_at": datetime(2024, 5, 2)}
    assert merge([again, call(3, "L2", phase_set=7)], ", phase_set long") == 1
    assert held("genotype") == [(1, "1/1"), (3, "0/1")]


def test_many_loads_make_few_merges_in_order(spark):
    """Each merge reads all calls, so their number must not follow that of the loads."""
    calls = spark.createDataFrame([(f"L{99 - i}", datetime(2024, 5, 1, i // 60, i % 60)) for i in range(90)], "load_id string, ingested_at timestamp")
    merged = []
    assert merge_in_order(calls, lambda part: merged.append([r[0] for r in part.orderBy("ingested_at").collect()]) or 1) == 4
    assert [load for part in merged for load in part] == [f"L{99 - i}" for i in range(90)]
    assert merge_in_order(calls.limit(0), lambda part: 1) == 0
