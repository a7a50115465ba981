"""The data-check suite: one status row per check, failing rows stored."""

from __future__ import annotations

import os

from cohort_lake.plans.quality import check_built_tables, check_names, failing_built_rows, run_suite


def test_suite_reports_every_check(spark, data_dir, scratch):
    out = {r.check_name: (r.violations, r.status) for r in
           run_suite(spark, f"{data_dir}/odd", f"{scratch}/dq").collect()}
    assert set(out) == set(check_names())
    assert all(status == ("pass" if n == 0 else "fail") for n, status in out.values())
    assert out["unique:mrd_tests"][0] > 0
    assert out["not_null:genotype_calls.chromosome"] == (0, "pass")
    assert os.path.isdir(f"{scratch}/dq/rows/genotype_calls")


def test_built_tables_report_every_broken_rule(spark, scratch):
    """Made-up tables: repeated, missing and unknown keys, a value out of range and an unknown code."""
    patients = spark.createDataFrame([("p1", True), ("p2", None)], "patient_sk string, is_current boolean")
    tables = {
        "dim_patient": patients,
        "patient_timeline": patients,
        "dim_variant": spark.createDataFrame([("v1", "k1"), ("v1", "k1"), ("v1", "k2")], "variant_sk string, variant_key string"),
        "fct_variant_observation": spark.createDataFrame(
            [("o1", "p1", "v1"), ("o2", None, "v1")], "observation_sk string, patient_sk string, variant_sk string"),
        "fct_mrd_test": spark.createDataFrame([("t1", "p2"), (None, "p9"), (None, "p1")], "test_sk string, patient_sk string"),
        "cohort_extract": spark.createDataFrame([("m",)], "patient_sk_masked string"),
        "int_variants_annotated": spark.createDataFrame([("k1", "SNV"), ("k2", "snv"), ("k3", None)], "variant_key string, variant_type string"),
        "int_patients_panel": spark.createDataFrame([("p1", 12), ("p2", 21), ("p3", None)], "patient_id string, panel_variant_count int"),
        "int_tests_with_panel": spark.createDataFrame([("t1", 0), ("t2", 16)], "test_id string, variants_detected_count int"),
    }
    out = {r.check_name: r.violations for r in check_built_tables(tables, f"{scratch}/failing").collect() if r.status == "fail"}
    assert out == {"unique:dim_variant.variant_sk": 1, "not_null:fct_mrd_test.test_sk": 2, "relationships:fct_mrd_test.patient_sk": 1,
                   "not_null:dim_patient.is_current": 1, "accepted_values:int_variants_annotated.variant_type": 1,
                   "accepted_range:int_patients_panel.panel_variant_count": 1}
    kept = {r.row for r in spark.read.parquet(f"{scratch}/failing").where("check_name like 'accepted_range%'").collect()}
    assert kept == {'{"patient_id":"p2","panel_variant_count":21}'}
    # Only the few failing keys meet the rows, which stay where they are.
    for name in ("unique:fct_variant_observation.observation_sk", "relationships:fct_variant_observation.variant_sk"):
        plan = failing_built_rows(tables)[name]._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, name
