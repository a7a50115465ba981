"""Landmarks, trajectories, incidence, staleness and lead-time statistics on hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np

from cohort_lake.plans.clinical import (build_timeline, cumulative_incidence, landmark_long,
                                        landmark_status, lead_time_quantiles_approx,
                                        lead_time_stats, recurrence_free_survival,
                                        stage_landmark_report, staleness_buckets, trajectory_summary)
from tests.conftest import rows

TESTS = "test_id string, patient_id string, test_date date, test_sequence_number int, days_since_surgery int, is_positive boolean"
S = dt.date(2024, 1, 1)


def _tests(spark, data):
    return spark.createDataFrame(
        [(f"{p}-{i}", p, S + dt.timedelta(days=d), i, d, pos) for i, (p, d, pos) in enumerate(data)], TESTS)


def test_landmark_any_and_nearest(spark):
    t = _tests(spark, [
        ("A", 60, True), ("A", 121, True),            # window edge 60 in, 121 out
        ("B", 85, False), ("B", 95, True),            # two in d90, equal distance -> earlier day
        ("C", 120, False), ("C", 335, True), ("C", 396, True),
        ("D", -5, True),                              # no window
    ])
    anyr = {r[0]: r[1:] for r in rows(landmark_status(t))}
    assert anyr["A"] == (True, None, None, None)
    assert anyr["B"] == (True, None, None, None)
    assert anyr["C"] == (False, None, True, None)
    assert anyr["D"] == (None, None, None, None)
    near = {r[0]: r[1:] for r in rows(landmark_status(t, rule="nearest"))}
    assert near["A"] == (True, None, None, None)
    assert near["B"] == (False, None, None, None)
    assert near["C"] == (False, None, True, None)


def test_nearest_prefers_positive_on_same_day(spark):
    t = _tests(spark, [("E", 100, False), ("E", 100, True)])
    assert rows(landmark_status(t, rule="nearest"), "mrd_status_d90") == [(True,)]


EVENTS = "event_id string, patient_id string, event_date date, event_type string"


def test_trajectory_and_timeline(spark):
    t = _tests(spark, [("A", 30, False), ("A", 90, True), ("B", 10, False)])
    e = spark.createDataFrame([("e1", "A", S + dt.timedelta(days=300), "recurrence"),
                               ("e2", "A", S + dt.timedelta(days=500), "recurrence"),
                               ("e3", "C", S + dt.timedelta(days=50), "Recurrence")], EVENTS)
    got = {r[0]: r[1:] for r in rows(trajectory_summary(t, e))}
    assert got["A"] == (S + dt.timedelta(days=90), 1, 2, S + dt.timedelta(days=90), S + dt.timedelta(days=300))
    assert got["B"] == (None, 0, 1, S + dt.timedelta(days=10), None)
    assert got["C"] == (None, 0, 0, None, None)
    dim = spark.createDataFrame(
        [("skA", "A", S, True, "x"), ("skC", "C", S, True, "y")],
        "patient_sk string, patient_id string, primary_surgery_date date, consented_for_research boolean, germline_sample_id string")
    for c in ("tumor_type", "stage_at_diagnosis", "age_at_diagnosis", "sex_at_birth",
              "ancestry_super_population", "diagnosis_date", "trial_id", "treatment_arm"):
        from pyspark.sql import functions as F
        dim = dim.withColumn(c, F.lit(None).cast("string"))
    tl = {r.patient_id: r for r in build_timeline(dim, t, e).collect()}
    assert tl["A"].days_to_recurrence == 300 and tl["A"].mrd_lead_time_days == 210
    assert tl["A"].has_recurred and tl["A"].mrd_status_d90 is True
    assert tl["C"].total_test_count is None and tl["C"].positive_test_count is None
    assert tl["C"].has_recurred is False
    long = rows(landmark_long(build_timeline(dim, t, e)), "patient_id", "landmark_days", "mrd_status")
    assert ("A", 90, True) in long and ("C", 730, None) in long and len(long) == 8


def test_cumulative_incidence_counts_event_on_landmark_twice(spark):
    tl = spark.createDataFrame([
        ("I", S, True, 90, None),      # event on the landmark: event and at risk
        ("I", S, False, None, S + dt.timedelta(days=180)),  # censored on day 180
        ("I", S, False, None, None),   # no tests: never at risk, no event
        ("II", None, True, 10, None),  # no surgery date: excluded
    ], "stage_at_diagnosis string, primary_surgery_date date, has_recurred boolean, days_to_recurrence int, last_test_date date")
    got = {(r[0], r[1]): r[2:] for r in rows(cumulative_incidence(tl))}
    assert got[("I", 90)] == (3.0, 1, 2, 3, 33.3, 66.7)
    assert got[("I", 180)] == (6.0, 1, 1, 3, 33.3, 33.3)
    assert got[("I", 1095)][1:3] == (1, 0)
    assert ("II", 90) not in got


def test_staleness_bucket_edges(spark):
    as_of = dt.date(2026, 11, 1)
    gaps = [7, 8, 14, 15, 30, 31, 60, 61, 181]
    t = spark.createDataFrame([(f"t{g}", f"P{g}", as_of - dt.timedelta(days=g)) for g in gaps],
                              "test_id string, patient_id string, test_date date")
    got = {r[0]: (r[1], r[4]) for r in rows(staleness_buckets(t, "2026-11-01"))}
    assert got == {"08-14 days": (2, 11.0), "15-30 days": (2, 23.0), "31-60 days": (2, 46.0),
                   "> 60 days": (1, 61.0)}


def test_lead_time_stats_match_numpy(spark):
    leads = [5, 17, 17, 40, 41, 100, 230, 231, 400, -3, 0]
    tl = spark.createDataFrame([("II", v) for v in leads] + [("II", None)],
                               "stage_at_diagnosis string, mrd_lead_time_days int")
    r = lead_time_stats(tl).collect()[0]
    pos = np.array([v for v in leads if v > 0])
    assert r.n_patients == len(pos)
    assert r.median_lead_time_days == np.median(pos)
    assert r.q1_lead_time_days == np.percentile(pos, 25)
    assert r.q3_lead_time_days == np.percentile(pos, 75)
    assert r.avg_lead_time_months == round(pos.mean() / 30.0, 1)
    a = lead_time_quantiles_approx(tl).collect()[0]
    s = sorted(pos)
    for q, v in ((0.25, a.q1_lead_time_days), (0.5, a.median_lead_time_days), (0.75, a.q3_lead_time_days)):
        assert v == s[int(np.ceil(q * len(s))) - 1]


def test_approx_quartiles_within_rank_error_on_a_large_skewed_group(spark):
    from pyspark.sql import functions as F
    n = 30_000
    # One stage holds most patients; lead times are heavily repeated at small values.
    tl = spark.range(n).select(
        F.when(F.col("id") % 10 < 8, F.lit("III")).otherwise(F.lit("I")).alias("stage_at_diagnosis"),
        ((F.col("id") * 7919) % 997 * (F.col("id") % 3) + 1).cast("int").alias("mrd_lead_time_days"))
    got = {r.stage_at_diagnosis: r for r in lead_time_quantiles_approx(tl).collect()}
    # Brute force over the test's own small table: every group's sorted values.
    for stage, s in tl.groupBy("stage_at_diagnosis").agg(
            F.sort_array(F.collect_list("mrd_lead_time_days")).alias("v")).collect():
        r = got[stage]
        assert r.n_patients == len(s)
        for q, v in ((0.25, r.q1_lead_time_days), (0.5, r.median_lead_time_days),
                     (0.75, r.q3_lead_time_days)):
            target = int(np.ceil(q * len(s)))
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(s)


def test_salted_mask(spark):
    from cohort_lake.plans.clinical import governed_extract
    tl = spark.createDataFrame([("sk1", True), ("sk2", False), ("sk3", None)],
                               "patient_sk string, consented_for_research boolean")
    plain = governed_extract(tl).collect()
    salted = governed_extract(tl, salt="s3cret").collect()
    assert [r.patient_sk for r in plain] == ["sk1"] == [r.patient_sk for r in salted]
    assert plain[0].patient_sk_masked != salted[0].patient_sk_masked
    assert len(salted[0].patient_sk_masked) == 32


def test_compliance_counting_only_the_first_year(spark):
    import datetime as dt
    from cohort_lake.plans.clinical import testing_compliance
    surgery = dt.date(2024, 1, 1)
    tl = spark.createDataFrame(
        [("P1", "crc", "II", surgery, dt.date(2025, 6, 1), 5), ("P2", "crc", "II", surgery,
                                                               dt.date(2025, 1, 10), 4)],
        "patient_id string, tumor_type string, stage_at_diagnosis string, "
        "primary_surgery_date date, last_test_date date, total_test_count bigint")
    # Made-up tests: P1 has three tests in the first year, P2 four.
    tests = spark.createDataFrame([("P1", d) for d in (30, 120, 300, 500, 520)]
                                  + [("P2", d) for d in (30, 90, 200, 365)],
                                  "patient_id string, days_since_surgery int")
    every = testing_compliance(tl).collect()[0]
    assert (every.n_eligible_patients, every.n_compliant) == (2, 2)
    first_year = testing_compliance(tl, tests=tests, within_days=365).collect()[0]
    assert (first_year.n_eligible_patients, first_year.n_compliant) == (2, 1)
    assert first_year.min_tests == 3 and first_year.max_tests == 4


def test_stage_report_keeps_untested_patients_in_the_denominator(spark):
    t = spark.createDataFrame(
        [("I", True, None, 10), ("I", None, True, -4), ("I", False, False, None), ("II", None, None, None)],
        "stage_at_diagnosis string, mrd_status_d90 boolean, mrd_status_d365 boolean, mrd_lead_time_days int")
    assert rows(stage_landmark_report(t)) == [("I", 3, 33.3, 33.3, 2, 3.0), ("II", 1, 0.0, 0.0, 0, None)]


def test_recurrence_free_survival(spark):
    """Two groups, with a patient censored on an event day and one who leaves inside the window."""
    day = lambda n: S + dt.timedelta(days=n)
    t = spark.createDataFrame([
        (True, S, True, 200, day(300)), (True, S, False, None, day(200)), (True, S, True, 400, day(150)),
        (True, S, True, 120, day(500)), (True, None, False, None, day(500)), (False, S, False, None, day(500)),
        (None, S, True, 300, day(500)), (False, S, True, 130, day(90)), (False, S, True, 130, day(90)),
    ], "mrd_status_d90 boolean, primary_surgery_date date, has_recurred boolean, days_to_recurrence int, last_test_date date")
    got = [(g, d, n, e, round(s, 9)) for g, d, n, e, s in rows(recurrence_free_survival(t))]
    assert got == [(False, 130, 3, 2, round(1 / 3, 9)), (True, 200, 3, 1, round(2 / 3, 9)), (True, 400, 1, 1, 0.0)]
