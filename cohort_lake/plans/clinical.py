"""Clinical layer: patient history, blood-test trajectories, landmark marts and analyses.

Landmark and trajectory summaries are computed in a single grouped aggregation
over tests and events together (one shuffle on ``patient_id``) and joined once
to the current patient dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.functions.columns import bucketize, md5_hex, pct, variant_key
from cohort_lake.operators.history import scd2_dimension, scd2_history
from cohort_lake.operators.relational import latest_n, lookup_key
from cohort_lake.plans.staging import (PATIENT_COLUMNS, current_patients, stg_detections,
                                       stg_events, stg_panels, stg_tests)
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import written_out

# Landmark days after surgery and the +/- tolerance of each landmark window.
LANDMARK_DAYS = (90, 180, 365, 730)
LANDMARK_TOLERANCE = 30
# Check columns whose change opens a new patient version.
DEFAULT_CHECK_COLUMNS = ("tumor_type", "stage_at_diagnosis", "trial_id", "treatment_arm")
CONSENT_CHECK_COLUMNS = (*DEFAULT_CHECK_COLUMNS, "consented_for_research")
# Landmarks of the cumulative-incidence grid, in days.
INCIDENCE_LANDMARKS = (90, 180, 365, 540, 730, 1095)
# Staleness: look-back window, overdue threshold, bucket bounds (inclusive) and labels.
STALENESS_WINDOW_DAYS = 180
STALE_AFTER_DAYS = 7
STALENESS_BOUNDS = (14, 30, 60)
STALENESS_LABELS = ("08-14 days", "15-30 days", "31-60 days", "> 60 days")
DEFAULT_AS_OF = "2026-11-01"
DEFAULT_TRIAL = "TRX-40017"
# Compliance: minimum follow-up days and minimum number of tests.
COMPLIANCE_MIN_DAYS = 335
COMPLIANCE_MIN_TESTS = 4
BASELINE_PANEL_SIZE = 16
TWO_YEARS_DAYS = 730


# Patient history ----------------------------------------------------------------------------

def patient_extracts(patients: DataFrame) -> DataFrame:
    """Patient extract rows with conformed column names and the extract timestamp."""
    return patients.select(
        "patient_id", "germline_sample_id", "tumor_type", "stage_at_diagnosis",
        F.col("age_at_diagnosis").cast("int").alias("age_at_diagnosis"), "sex_at_birth",
        F.col("ancestry_super_pop").alias("ancestry_super_population"),
        F.col("ancestry_pop").alias("ancestry_population_code"),
        F.col("diagnosis_date").cast("date").alias("diagnosis_date"),
        F.col("primary_surgery_date").cast("date").alias("primary_surgery_date"),
        "trial_id", "treatment_arm",
        F.col("consented_for_research").cast("boolean").alias("consented_for_research"),
        "ingested_at", "load_id",
    )


def patient_history(patients: DataFrame,
                    check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
    """Type-2 versions of every patient across all extracts."""
    return scd2_history(patient_extracts(patients), "patient_id", check_cols)


def snapshot_patients(patients: DataFrame,
                      check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
    h = patient_history(patients, check_cols)
    return h.select("patient_id", "valid_from", "valid_to", "tumor_type", "stage_at_diagnosis",
                    "trial_id", "treatment_arm", "consented_for_research", "germline_sample_id")


def dim_patient_full(patients: DataFrame,
                     check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
    """Patient dimension with every patient column (used by the marts)."""
    return scd2_dimension(patient_history(patients, check_cols), "patient_id", "patient_sk")


def dim_patient(patients: DataFrame,
                check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
    return dim_patient_full(patients, check_cols).select(
        "patient_sk", "patient_id", "eff_from", "eff_to", "is_current", "tumor_type",
        "stage_at_diagnosis", "trial_id", "treatment_arm", "consented_for_research",
        "germline_sample_id")


def current_dim_patient(patients: DataFrame,
                        check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
    return dim_patient_full(patients, check_cols).filter("is_current")


# Trajectory and landmarks ------------------------------------------------------------------

def _window_status(day: F.Column, positive: F.Column, landmark: int, tol: int) -> F.Column:
    """Any-positive status of one landmark window: max over the tests in it."""
    return F.max(F.when(day.between(landmark - tol, landmark + tol), positive))


def _nearest_status(day: F.Column, positive: F.Column, landmark: int, tol: int) -> F.Column:
    """Status of the test nearest the landmark; ties to the earlier day, then positive."""
    dist = F.abs(day - F.lit(landmark))
    order = F.when(dist <= tol, F.struct(dist, day, ~positive))
    return F.min_by(positive, order)


def _patient_summary(tests: DataFrame, events: DataFrame | None,
                     landmarks: Sequence[int], tol: int, rule: str) -> DataFrame:
    """Trajectory and landmark columns per patient from one grouped aggregation."""
    t = tests.select("patient_id", "test_date", "is_positive", "days_since_surgery",
                     F.lit(1).alias("__is_test"), F.lit(None).cast("date").alias("__rec"))
    if events is not None:
        e = events.select(
            "patient_id", F.lit(None).cast("date").alias("test_date"),
            F.lit(None).cast("boolean").alias("is_positive"),
            F.lit(None).cast("int").alias("days_since_surgery"), F.lit(0).alias("__is_test"),
            F.when(F.col("event_type") == "recurrence", F.col("event_date")).alias("__rec"))
        t = t.unionByName(e)
    day, pos = F.col("days_since_surgery"), F.col("is_positive")
    status = _window_status if rule == "any" else _nearest_status
    if rule not in ("any", "nearest"):
        raise ValueError("rule must be 'any' or 'nearest'")
    return t.groupBy("patient_id").agg(
        F.min(F.when(pos, F.col("test_date"))).alias("first_positive_date"),
        F.count_if(pos).alias("positive_test_count"),
        F.sum("__is_test").cast("bigint").alias("total_test_count"),
        F.max("test_date").alias("last_test_date"),
        *[status(day, pos, d, tol).alias(f"mrd_status_d{d}") for d in landmarks],
        F.min("__rec").alias("first_recurrence_date"),
    )


def landmark_status(tests: DataFrame, landmarks: Sequence[int] = LANDMARK_DAYS,
                    tolerance: int = LANDMARK_TOLERANCE, rule: str = "any") -> DataFrame:
    """Per patient with tests: status at each landmark window.

    ``rule='any'``: positive if any test in the window is positive, false if
    tests exist there and none is, null when none falls in it.
    ``rule='nearest'``: the single test nearest the landmark decides.
    """
    s = _patient_summary(tests, None, landmarks, tolerance, rule)
    return s.select("patient_id", *[f"mrd_status_d{d}" for d in landmarks])


def trajectory_summary(tests: DataFrame, events: DataFrame) -> DataFrame:
    """First positive, test counts, last test and first recurrence per patient."""
    s = _patient_summary(tests, events, (), LANDMARK_TOLERANCE, "any")
    return s.select("patient_id", "first_positive_date", "positive_test_count",
                    "total_test_count", "last_test_date", "first_recurrence_date")


def build_timeline(current_dim: DataFrame, tests: DataFrame, events: DataFrame,
                   landmarks: Sequence[int] = LANDMARK_DAYS) -> DataFrame:
    """Wide patient mart with consent and sample kept for the downstream extracts."""
    s = _patient_summary(tests, events, landmarks, LANDMARK_TOLERANCE, "any")
    has_tests = F.col("total_test_count") > 0
    p = current_dim.join(s, "patient_id", "left")
    rec, surgery, first_pos = (F.col("first_recurrence_date"), F.col("primary_surgery_date"),
                               F.col("first_positive_date"))
    return p.select(
        "patient_sk", "patient_id", "tumor_type", "stage_at_diagnosis", "age_at_diagnosis",
        "sex_at_birth", "ancestry_super_population", "diagnosis_date", "primary_surgery_date",
        "trial_id", "treatment_arm", "first_positive_date",
        F.when(has_tests, F.col("positive_test_count")).alias("positive_test_count"),
        F.when(has_tests, F.col("total_test_count")).alias("total_test_count"),
        "last_test_date",
        *[f"mrd_status_d{d}" for d in landmarks],
        "first_recurrence_date",
        rec.isNotNull().alias("has_recurred"),
        F.when(rec.isNotNull(), F.datediff(rec, surgery)).alias("days_to_recurrence"),
        F.when(rec.isNotNull() & first_pos.isNotNull(),
               F.datediff(rec, first_pos)).alias("mrd_lead_time_days"),
        "consented_for_research", "germline_sample_id",
    )


TIMELINE_COLUMNS = (
    "patient_sk", "patient_id", "tumor_type", "stage_at_diagnosis", "age_at_diagnosis",
    "sex_at_birth", "ancestry_super_population", "diagnosis_date", "primary_surgery_date",
    "trial_id", "treatment_arm", "first_positive_date", "positive_test_count", "total_test_count",
    "last_test_date", "mrd_status_d90", "mrd_status_d180", "mrd_status_d365", "mrd_status_d730",
    "first_recurrence_date", "has_recurred", "days_to_recurrence", "mrd_lead_time_days",
)


def patient_timeline(current_dim: DataFrame, tests: DataFrame, events: DataFrame) -> DataFrame:
    return build_timeline(current_dim, tests, events).select(*TIMELINE_COLUMNS)


def landmark_long(timeline: DataFrame, landmarks: Sequence[int] = LANDMARK_DAYS) -> DataFrame:
    """One row per patient and landmark (unpivot of the wide statuses)."""
    rows = F.array(*[F.struct(F.lit(d).cast("int").alias("landmark_days"),
                              F.col(f"mrd_status_d{d}").alias("mrd_status")) for d in landmarks])
    return (timeline.select("patient_id", "tumor_type", "stage_at_diagnosis",
                            F.inline(rows))
            .select("patient_id", "landmark_days", "mrd_status", "tumor_type",
                    "stage_at_diagnosis"))


# Research extracts ------------------------------------------------------------------------

def _recurrence_within(days: int) -> F.Column:
    return F.coalesce(F.col("has_recurred") & (F.col("days_to_recurrence") <= days), F.lit(False))


def _event_status() -> F.Column:
    return F.when(F.col("has_recurred"), F.lit("event")).otherwise(F.lit("censored"))


def governed_extract(timeline: DataFrame, consent_col: str = "consented_for_research",
                     id_col: str = "patient_sk", salt: str | None = None) -> DataFrame:
    """Consented rows only (null or false excluded), identifier replaced by its md5.

    The plain md5 of a key that can be derived again is linkable; a ``salt``
    (kept out of the extract) is prepended before hashing when given.
    """
    masked = md5_hex(id_col) if salt is None else F.md5(F.concat(F.lit(salt), F.col(id_col)))
    return (timeline.filter(F.col(consent_col) == F.lit(True))
            .withColumn(f"{id_col}_masked", masked))


def cohort_extract(timeline: DataFrame, salt: str | None = None) -> DataFrame:
    g = governed_extract(timeline, salt=salt)
    return g.select(
        "patient_sk_masked", "tumor_type", "stage_at_diagnosis", "age_at_diagnosis",
        "sex_at_birth", "ancestry_super_population", "trial_id", "treatment_arm",
        "mrd_status_d90", "mrd_status_d180", "mrd_status_d365", "has_recurred",
        "days_to_recurrence", "mrd_lead_time_days",
        _recurrence_within(TWO_YEARS_DAYS).alias("recurrence_within_2yr"),
        "last_test_date", _event_status().alias("event_status"))


def consent_withdrawal_extract(timeline_with_consent_history: DataFrame) -> DataFrame:
    g = governed_extract(timeline_with_consent_history)
    return g.select("patient_sk_masked", "tumor_type", "stage_at_diagnosis", "has_recurred",
                    "days_to_recurrence", _event_status().alias("event_status"))


def feature_matrix(extract: DataFrame, panel_size: int = BASELINE_PANEL_SIZE) -> DataFrame:
    return extract.select(
        "patient_sk_masked", "age_at_diagnosis", "sex_at_birth", "ancestry_super_population",
        "tumor_type", "stage_at_diagnosis", "trial_id", "treatment_arm",
        F.lit(panel_size).cast("int").alias("baseline_panel_size"),
        F.col("mrd_status_d90").cast("int").alias("mrd_status_d90_int"),
        F.col("mrd_status_d180").cast("int").alias("mrd_status_d180_int"),
        F.col("mrd_status_d365").cast("int").alias("mrd_status_d365_int"),
        F.col("has_recurred").cast("int").alias("event_observed"),
        F.col("days_to_recurrence").alias("time_to_event_days"),
        "recurrence_within_2yr", "event_status")


# Analyses over the timeline -----------------------------------------------------------------

def landmark_rates(timeline: DataFrame, by: Sequence[str] = ("tumor_type", "stage_at_diagnosis"),
                   landmarks: Sequence[int] = LANDMARK_DAYS) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n_patients")]
    for d in landmarks:
        s = F.col(f"mrd_status_d{d}")
        aggs += [F.count_if(s).alias(f"positive_d{d}"), F.count(s).alias(f"evaluable_d{d}")]
    out = timeline.groupBy(*by).agg(*aggs)
    cols = [*by, "n_patients"]
    for d in landmarks:
        out = out.withColumn(f"pct_positive_d{d}", pct(f"positive_d{d}", f"evaluable_d{d}"))
        cols += [f"positive_d{d}", f"evaluable_d{d}", f"pct_positive_d{d}"]
    return out.select(*cols)


def stage_landmark_report(timeline: DataFrame) -> DataFrame:
    """Per stage: percent of all patients positive at day 90 and day 365, and mean lead time.

    Patients without a test in a landmark's window stay in the denominator, unlike in
    :func:`landmark_rates`. The mean includes negative lead times (recurrence first).
    """
    n, lead = F.count(F.lit(1)), F.col("mrd_lead_time_days")
    return timeline.groupBy("stage_at_diagnosis").agg(
        n.alias("n_patients"),
        *[pct(F.count_if(F.col(f"mrd_status_d{d}")), n).alias(f"pct_pos_d{d}") for d in (90, 365)],
        F.count(lead).alias("n_with_lead_time"), F.avg(lead).alias("avg_lead_days"))


def recurrence_free_survival(timeline: DataFrame, landmark: int = 90,
                             tolerance: int = LANDMARK_TOLERANCE) -> DataFrame:
    """Kaplan-Meier curves after surgery, by the blood-test status at a landmark.

    A patient leaves at the first recurrence (event) or at the last test (censored), and
    takes part only when that is after the landmark's window, in which the groups are told
    apart. One row per group and day with an event; patients censored on a day are still at
    risk on it. Patients are counted per day first, so the windows run over days.
    """
    group, recurred = f"mrd_status_d{landmark}", F.col("has_recurred")
    time = F.when(recurred, F.col("days_to_recurrence")).otherwise(
        F.datediff("last_test_date", "primary_surgery_date"))
    days = (timeline.filter(F.col(group).isNotNull())
            .select(group, recurred, time.alias("days_after_surgery"))
            .filter(F.col("days_after_surgery") > landmark + tolerance)
            .groupBy(group, "days_after_surgery")
            .agg(F.count(F.lit(1)).alias("__leaving"), F.count_if(recurred).alias("n_events")))
    by_day = Window.partitionBy(group).orderBy("days_after_surgery")
    onwards = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = days.withColumn("n_at_risk", F.sum("__leaving").over(onwards)).filter("n_events > 0")
    return at_risk.select(
        group, "days_after_surgery", "n_at_risk", "n_events",
        F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(by_day).alias("survival"))


def _positive_lead(timeline: DataFrame) -> DataFrame:
    lead = F.col("mrd_lead_time_days")
    return timeline.filter(lead.isNotNull() & (lead > 0))


def lead_time_stats(timeline: DataFrame, by: Sequence[str] = ("stage_at_diagnosis",)) -> DataFrame:
    """Exact lead-time distribution per stratum (first positive test before recurrence).

    ``percentile`` keeps a value -> count map per group, so memory follows the
    number of distinct lead times (days), not the number of patients.
    """
    lead = F.col("mrd_lead_time_days")
    return _positive_lead(timeline).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_patients"),
        F.avg(lead).alias("avg_lead_time_days"),
        F.median(lead).cast("double").alias("median_lead_time_days"),
        F.min(lead).alias("min_lead_time_days"),
        F.max(lead).alias("max_lead_time_days"),
        F.round(F.avg(lead) / F.lit(30.0), 1).alias("avg_lead_time_months"),
        F.percentile(lead, 0.25).alias("q1_lead_time_days"),
        F.percentile(lead, 0.75).alias("q3_lead_time_days"),
    )


def lead_time_quantiles_approx(timeline: DataFrame, by: Sequence[str] = ("stage_at_diagnosis",),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from a mergeable sketch (rank error about ``n / accuracy``)."""
    lead = F.col("mrd_lead_time_days")
    q = F.percentile_approx(lead, [0.25, 0.5, 0.75], accuracy)
    return (_positive_lead(timeline).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n_patients"), q.alias("__q"))
            .select(*by, "n_patients",
                    F.col("__q")[0].cast("int").alias("q1_lead_time_days"),
                    F.col("__q")[1].cast("int").alias("median_lead_time_days"),
                    F.col("__q")[2].cast("int").alias("q3_lead_time_days")))


def trial_landmark_by_arm(extract: DataFrame, trial: str = DEFAULT_TRIAL) -> DataFrame:
    s = F.col("mrd_status_d90")
    r2y = F.col("recurrence_within_2yr")
    out = (extract.filter(F.col("trial_id") == trial)
           .groupBy("trial_id", "treatment_arm", "tumor_type", "stage_at_diagnosis")
           .agg(F.count(F.lit(1)).alias("n_enrolled"),
                F.count_if(s).alias("positive_d90"),
                F.count_if(~s).alias("negative_d90"),
                F.count_if(s.isNull()).alias("not_evaluable_d90"),
                F.count_if(r2y).alias("recurred_within_2yr"),
                F.median(F.when(r2y, F.col("days_to_recurrence"))).cast("double")
                .alias("median_days_to_recurrence")))
    return out.select(
        "trial_id", "treatment_arm", "tumor_type", "stage_at_diagnosis", "n_enrolled",
        "positive_d90", "negative_d90", "not_evaluable_d90",
        pct("positive_d90", F.col("positive_d90") + F.col("negative_d90")).alias("pct_positive_d90"),
        "recurred_within_2yr",
        pct("recurred_within_2yr", "n_enrolled").alias("pct_recurred_within_2yr"),
        "median_days_to_recurrence")


def cumulative_incidence(timeline: DataFrame, landmarks: Sequence[int] = INCIDENCE_LANDMARKS,
                         by: str = "stage_at_diagnosis") -> DataFrame:
    """Crude cumulative recurrence and patients at risk per stratum and landmark.

    Aggregates per stratum first (one partial + final aggregation), then
    unpivots the small result to one row per landmark.
    """
    rows = timeline.filter(F.col("primary_surgery_date").isNotNull())
    t = F.when(F.col("has_recurred"), F.col("days_to_recurrence")).otherwise(
        F.datediff(F.col("last_test_date"), F.col("primary_surgery_date")))
    rows = rows.select(by, F.col("has_recurred"), t.alias("__t"))
    aggs = [F.count(F.lit(1)).alias("total_in_stage")]
    for d in landmarks:
        aggs += [F.count_if(F.col("has_recurred") & (F.col("__t") <= d)).alias(f"__ev{d}"),
                 F.count_if(F.col("__t") >= d).alias(f"__ar{d}")]
    per = rows.groupBy(by).agg(*aggs)
    grid = F.array(*[F.struct(F.lit(d).cast("int").alias("landmark_days"),
                              F.col(f"__ev{d}").alias("cumulative_events"),
                              F.col(f"__ar{d}").alias("at_risk_at_landmark")) for d in landmarks])
    out = per.select(by, "total_in_stage", F.inline(grid))
    return out.select(
        by, "landmark_days",
        F.round(F.col("landmark_days") / F.lit(30.0), 1).alias("landmark_months"),
        "cumulative_events", "at_risk_at_landmark", "total_in_stage",
        pct("cumulative_events", "total_in_stage").alias("crude_cumulative_incidence_pct"),
        pct("at_risk_at_landmark", "total_in_stage").alias("pct_at_risk_at_landmark"))


def testing_compliance(timeline: DataFrame, min_tests: int = COMPLIANCE_MIN_TESTS,
                       min_days: int = COMPLIANCE_MIN_DAYS,
                       by: Sequence[str] = ("tumor_type", "stage_at_diagnosis"),
                       tests: DataFrame | None = None,
                       within_days: int | None = None) -> DataFrame:
    """Share of followed-up patients with at least ``min_tests`` tests, per stratum.

    By default every test counts. With ``tests`` and ``within_days``, only tests at
    most ``within_days`` after surgery count (for example the first year's schedule);
    eligibility still follows the last test of any date.
    """
    follow = F.datediff(F.col("last_test_date"), F.col("primary_surgery_date"))
    if within_days is not None:
        if tests is None:
            raise ValueError("within_days needs the tests")
        early = (tests.filter(F.col("days_since_surgery") <= within_days)
                 .groupBy("patient_id").agg(F.count(F.lit(1)).alias("__early")))
        timeline = (timeline.join(early, "patient_id", "left")
                    .withColumn("total_test_count",
                                F.when(F.col("total_test_count").isNotNull(),
                                       F.coalesce(F.col("__early"), F.lit(0)))))
    k = F.col("total_test_count")
    out = (timeline.filter(F.col("primary_surgery_date").isNotNull() & (follow >= min_days))
           .groupBy(*by)
           .agg(F.count(F.lit(1)).alias("n_eligible_patients"),
                F.count_if(F.coalesce(k >= min_tests, F.lit(False))).alias("n_compliant"),
                F.round(F.avg(k), 1).alias("avg_tests_per_patient"),
                F.median(k).cast("double").alias("median_tests_per_patient"),
                F.min(k).alias("min_tests"), F.max(k).alias("max_tests")))
    return out.select(*by, "n_eligible_patients", "n_compliant",
                      pct("n_compliant", "n_eligible_patients", None).alias("pct_compliant"),
                      "avg_tests_per_patient", "median_tests_per_patient", "min_tests",
                      "max_tests")


# Analyses over tests -----------------------------------------------------------------------

def staleness_buckets(tests: DataFrame, as_of: str = DEFAULT_AS_OF,
                      window_days: int = STALENESS_WINDOW_DAYS,
                      stale_after: int = STALE_AFTER_DAYS) -> DataFrame:
    as_of_d = F.to_date(F.lit(as_of))
    last = (tests.filter(F.col("test_date") >= F.date_sub(as_of_d, window_days))
            .groupBy("patient_id").agg(F.max("test_date").alias("last_test_date")))
    days = F.datediff(as_of_d, F.col("last_test_date"))
    overdue = last.withColumn("__days", days).filter(F.col("__days") > stale_after)
    out = (overdue.withColumn("bucket", bucketize("__days", STALENESS_BOUNDS, STALENESS_LABELS))
           .groupBy("bucket")
           .agg(F.count(F.lit(1)).alias("n_patients"),
                F.min("last_test_date").alias("oldest_test_date"),
                F.max("last_test_date").alias("newest_test_date"),
                F.round(F.avg("__days"), 0).alias("avg_days_pending"),
                F.min("__days").alias("__order")))
    return out.orderBy("__order").drop("__order")


def _recency_order() -> list[F.Column]:
    return [F.col("test_date").desc(), F.col("test_sequence_number").desc(),
            F.col("test_id").desc()]


def latest_tests_per_patient(tests: DataFrame, n: int = 3) -> DataFrame:
    r = latest_n(tests, ["patient_id"], _recency_order(), n, rank_col="recency_rank")
    return r.select("patient_id", "test_id", "test_date", "is_positive",
                    F.col("recency_rank").cast("int").alias("recency_rank"))


def recent_detections(mrd_tests: DataFrame, mrd_detections: DataFrame, panel_variants: DataFrame,
                      patient: str | None = None, n: int = 3) -> DataFrame:
    """Last ``n`` tests of one patient with every on-panel detection, from the bronze tables.

    Without ``patient`` the smallest patient id with tests is taken. The ``n`` tests are
    chosen first; detections and panels are cut to them while they are scanned, before
    anything is de-duplicated, so neither table is shuffled.
    """
    if patient is None:
        chosen = mrd_tests.agg(F.min("patient_id").alias("patient_id"))
        mine = mrd_tests.join(F.broadcast(chosen), "patient_id", "left_semi")
    else:
        mine = mrd_tests.filter(F.col("patient_id") == patient)
    last = written_out(latest_n(stg_tests(mine), ["patient_id"], _recency_order(), n).select(
        "patient_id", "test_id", "test_date", "test_sequence_number", "is_positive", "panel_id"), "last_tests")
    # At most n rows, whatever the tables hold.
    few = F.broadcast(last)
    d = stg_detections(mrd_detections.join(few, "test_id", "left_semi")).select(
        "test_id", "variant_key", "vaf_blood", "is_detected")
    p = stg_panels(panel_variants.join(few, "panel_id", "left_semi")).select(
        "panel_id", "variant_key", "variant_index", "simulated_tumor_vaf")
    j = d.join(few, "test_id").join(p, ["panel_id", "variant_key"])
    return j.select("patient_id", "test_id", "test_date", "test_sequence_number", "is_positive",
                    "variant_key", "variant_index", "simulated_tumor_vaf", "vaf_blood",
                    "is_detected")


def positivity_by_stage(tests: DataFrame, current: DataFrame,
                        by: str = "stage_at_diagnosis") -> DataFrame:
    j = tests.select("patient_id", "is_positive").join(
        current.select("patient_id", by), "patient_id")
    pos = F.col("is_positive")
    out = j.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.count_if(pos).alias("n_positive_tests"),
        F.count_distinct("patient_id").alias("n_patients"),
        F.count_distinct(F.when(pos, F.col("patient_id"))).alias("n_patients_ever_positive"))
    return out.select(by, "n_tests", "n_positive_tests",
                      pct("n_positive_tests", "n_tests").alias("pct_positive_tests"),
                      "n_patients", "n_patients_ever_positive")


def tests_per_patient_summary(tests: DataFrame) -> DataFrame:
    k = tests.groupBy("patient_id").agg(F.count(F.lit(1)).alias("k"))
    c = F.col("k")
    return k.agg(
        F.count(F.lit(1)).alias("n_patients"), F.avg(c).alias("mean_k"),
        F.stddev_samp(c).alias("stddev_k"), F.min(c).alias("min_k"),
        F.percentile(c, 0.25).alias("q1_k"), F.percentile(c, 0.5).alias("median_k"),
        F.percentile(c, 0.75).alias("q3_k"), F.max(c).alias("max_k"))


# Intermediate and fact tables ---------------------------------------------------------------

def panel_summary(panels: DataFrame) -> DataFrame:
    return (panels.filter(F.col("panel_id").isNotNull())
            .groupBy("panel_id")
            .agg(F.min("patient_id").alias("patient_id"),
                 F.count(F.lit(1)).alias("panel_variant_count"),
                 F.max("panel_design_date").alias("panel_design_date")))


def int_patients_panel(current: DataFrame, panel_variants: DataFrame) -> DataFrame:
    s = (panel_variants.groupBy("patient_id", "panel_id")
         .agg(F.count(F.lit(1)).alias("panel_variant_count"),
              F.max("panel_design_date").cast("date").alias("panel_design_date")))
    return (current.select("patient_id", "germline_sample_id", "tumor_type", "stage_at_diagnosis")
            .join(s, "patient_id", "left"))


def dim_panel(panel_variants: DataFrame) -> DataFrame:
    s = panel_summary(panel_variants.select(
        "panel_id", "patient_id", F.col("panel_design_date").cast("date").alias("panel_design_date")))
    return s.select(md5_hex("panel_id").alias("panel_sk"), "panel_id", "patient_id",
                    "panel_variant_count", "panel_design_date")


def detection_summary(detections: DataFrame) -> DataFrame:
    det = F.col("is_detected")
    return detections.groupBy("test_id").agg(
        F.count_if(det).alias("variants_detected_count"),
        F.max("vaf_blood").alias("max_vaf_blood"),
        F.avg(F.when(det, F.col("vaf_blood"))).alias("avg_detected_vaf_blood"))


def int_tests_with_panel(tests: DataFrame, detections: DataFrame, current: DataFrame) -> DataFrame:
    """Tests of known current patients with strata and a pre-aggregated detection summary."""
    p = current.select("patient_id", "tumor_type", "stage_at_diagnosis", "trial_id",
                       "treatment_arm", "primary_surgery_date")
    j = (tests.drop("load_id").join(p, "patient_id")
         .join(detection_summary(detections), "test_id", "left"))
    return j.select(
        "test_id", "patient_id", "panel_id", "test_date", "test_sequence_number",
        "days_since_surgery", "is_positive", "mtm_per_ml", "tumor_type", "stage_at_diagnosis",
        "trial_id", "treatment_arm", "primary_surgery_date",
        F.coalesce(F.col("variants_detected_count"), F.lit(0)).cast("bigint")
        .alias("variants_detected_count"),
        "max_vaf_blood", "avg_detected_vaf_blood")


def fct_mrd_test(int_tests: DataFrame, current_dim: DataFrame, panels_dim: DataFrame) -> DataFrame:
    f = int_tests.withColumn("test_sk", md5_hex("test_id"))
    f = lookup_key(f, current_dim, "patient_id", "patient_sk")
    f = lookup_key(f, panels_dim, "panel_id", "panel_sk")
    return f.select(
        "test_sk", "test_id", "patient_id", "patient_sk", "panel_sk", "test_date",
        "test_sequence_number", "days_since_surgery", "is_positive", "mtm_per_ml",
        "variants_detected_count", "max_vaf_blood", "avg_detected_vaf_blood", "tumor_type",
        "stage_at_diagnosis", "trial_id", "treatment_arm")


def fct_mrd_detection(detections: DataFrame, test_fact: DataFrame, variant_dim: DataFrame,
                      current_dim: DataFrame) -> DataFrame:
    f = lookup_key(detections, test_fact, "test_id", "test_sk")
    f = lookup_key(f, variant_dim, "variant_key", "variant_sk")
    f = lookup_key(f, current_dim, "patient_id", "patient_sk")
    return f.select("detection_id", "test_id", "test_sk", "patient_id", "patient_sk",
                    "variant_key", "variant_sk", "vaf_blood", "is_detected")


def fct_clinical_event(events: DataFrame, current_dim: DataFrame) -> DataFrame:
    f = lookup_key(events, current_dim, "patient_id", "patient_sk")
    return f.select("event_id", "patient_id", "patient_sk", "event_date", "event_type",
                    "event_subtype", "regimen", "outcome")


# Record checks ----------------------------------------------------------------------------

def orphan_records(patients: DataFrame, tests: DataFrame, events: DataFrame,
                   panels: DataFrame) -> DataFrame:
    known = patients.select("patient_id").distinct()

    def missing_parent(child: DataFrame, kind: str) -> DataFrame:
        return (child.select("patient_id").filter(F.col("patient_id").isNotNull())
                .join(known, "patient_id", "left_anti")
                .groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(kind).alias("kind"), "patient_id", "n_rows"))

    def missing_child(child: DataFrame, kind: str) -> DataFrame:
        return (known.join(child.select("patient_id"), "patient_id", "left_anti")
                .select(F.lit(kind).alias("kind"), "patient_id",
                        F.lit(1).cast("bigint").alias("n_rows")))

    return (missing_parent(tests, "test_without_patient")
            .unionByName(missing_parent(events, "event_without_patient"))
            .unionByName(missing_parent(panels, "panel_without_patient"))
            .unionByName(missing_child(tests, "patient_without_tests"))
            .unionByName(missing_child(panels, "patient_without_panel")))


def patient_change_log(patients: DataFrame) -> DataFrame:
    """Columns that changed for each patient between consecutive extracts of theirs."""
    value_cols = [c for c in PATIENT_COLUMNS if c != "patient_id"]
    rows = patients.select("patient_id", *value_cols, "ingested_at").dropDuplicates(
        ["patient_id", "ingested_at"])
    w = Window.partitionBy("patient_id").orderBy("ingested_at")
    has_prev = F.lag("ingested_at").over(w).isNotNull()
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.lag(F.col(c)).over(w).cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))).alias("__changed"))
        for c in value_cols])
    out = rows.select("patient_id", F.col("ingested_at").alias("changed_at"),
                      has_prev.alias("__has_prev"), changes.alias("__c"))
    return (out.filter("__has_prev").select("patient_id", "changed_at", F.inline("__c"))
            .filter("__changed")
            .select("patient_id", "changed_at", "column_name", "old_value", "new_value"))


# Jobs over a bronze root -------------------------------------------------------------------

class ClinicalInputs:
    """Typed clinical inputs of one bronze root, built lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.b = Bronze(spark, root)

    @property
    def tests(self) -> DataFrame:
        return stg_tests(self.b.mrd_tests)

    @property
    def events(self) -> DataFrame:
        return stg_events(self.b.clinical_events)

    @property
    def detections(self) -> DataFrame:
        return stg_detections(self.b.mrd_detections)

    @property
    def panels(self) -> DataFrame:
        return stg_panels(self.b.panel_variants)

    @property
    def current(self) -> DataFrame:
        return current_patients(self.b.patients)

    def current_dim(self, check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
        return current_dim_patient(self.b.patients, check_cols)

    def timeline(self, check_cols: Sequence[str] = DEFAULT_CHECK_COLUMNS) -> DataFrame:
        return build_timeline(self.current_dim(check_cols), self.tests, self.events)


def snapshot_patients_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_patients(Bronze(spark, root).patients)


def dim_patient_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_patient(Bronze(spark, root).patients)


def landmark_status_job(spark: SparkSession, root: str) -> DataFrame:
    return landmark_status(ClinicalInputs(spark, root).tests)


def landmark_status_nearest_job(spark: SparkSession, root: str) -> DataFrame:
    return landmark_status(ClinicalInputs(spark, root).tests, rule="nearest")


def trajectory_summary_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return trajectory_summary(c.tests, c.events)


def patient_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return ClinicalInputs(spark, root).timeline().select(*TIMELINE_COLUMNS)


def landmark_long_job(spark: SparkSession, root: str) -> DataFrame:
    return landmark_long(ClinicalInputs(spark, root).timeline())


def cohort_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return cohort_extract(ClinicalInputs(spark, root).timeline())


def consent_withdrawal_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return consent_withdrawal_extract(ClinicalInputs(spark, root).timeline(CONSENT_CHECK_COLUMNS))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_matrix(cohort_extract(ClinicalInputs(spark, root).timeline()))


def landmark_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return landmark_rates(ClinicalInputs(spark, root).timeline())


def stage_landmark_report_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_landmark_report(ClinicalInputs(spark, root).timeline())


def recurrence_free_survival_job(spark: SparkSession, root: str) -> DataFrame:
    return recurrence_free_survival(ClinicalInputs(spark, root).timeline())


def lead_time_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_time_stats(ClinicalInputs(spark, root).timeline())


def lead_time_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_time_quantiles_approx(ClinicalInputs(spark, root).timeline())


def trial_landmark_by_arm_job(spark: SparkSession, root: str) -> DataFrame:
    return trial_landmark_by_arm(cohort_extract(ClinicalInputs(spark, root).timeline()))


def staleness_buckets_job(spark: SparkSession, root: str) -> DataFrame:
    return staleness_buckets(ClinicalInputs(spark, root).tests)


def recent_detections_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return recent_detections(b.mrd_tests, b.mrd_detections, b.panel_variants)


def latest_tests_per_patient_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_tests_per_patient(ClinicalInputs(spark, root).tests)


def cumulative_incidence_job(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_incidence(ClinicalInputs(spark, root).timeline())


def testing_compliance_job(spark: SparkSession, root: str) -> DataFrame:
    return testing_compliance(ClinicalInputs(spark, root).timeline())


def positivity_by_stage_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return positivity_by_stage(c.tests, c.current)


def tests_per_patient_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return tests_per_patient_summary(ClinicalInputs(spark, root).tests)


def int_patients_panel_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return int_patients_panel(c.current, c.b.panel_variants)


def int_tests_with_panel_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return int_tests_with_panel(c.tests, c.b.mrd_detections, c.current)


def dim_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return dim_panel(Bronze(spark, root).panel_variants)


def fct_mrd_test_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return fct_mrd_test(int_tests_with_panel(c.tests, c.b.mrd_detections, c.current),
                        c.current_dim(), dim_panel(c.b.panel_variants))


def fct_clinical_event_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    return fct_clinical_event(c.events, c.current_dim())


def orphan_records_job(spark: SparkSession, root: str) -> DataFrame:
    b = Bronze(spark, root)
    return orphan_records(b.patients, b.mrd_tests, b.clinical_events, b.panel_variants)


def patient_change_log_job(spark: SparkSession, root: str) -> DataFrame:
    return patient_change_log(Bronze(spark, root).patients)


def variant_keys_of_calls(genotype_calls: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Distinct variant keys with their surrogate key (the key set of the variant dimension).

    With ``among`` (a frame with a ``variant_key`` column) only those keys are
    looked for: the call keys are semi-joined to it before the distinct, so a
    lookup for a few panel variants does not de-duplicate every call variant.
    """
    keys = genotype_calls.select(variant_key().alias("variant_key"))
    if among is not None:
        keys = keys.join(among.select("variant_key").distinct(), "variant_key", "left_semi")
    return (keys.distinct().filter(F.col("variant_key").isNotNull())
            .withColumn("variant_sk", md5_hex("variant_key")))


def fct_mrd_detection_job(spark: SparkSession, root: str) -> DataFrame:
    c = ClinicalInputs(spark, root)
    current_dim = c.current_dim()
    tests_fact = fct_mrd_test(int_tests_with_panel(c.tests, c.b.mrd_detections, c.current),
                              current_dim, dim_panel(c.b.panel_variants))
    # The variant dimension holds one row per distinct call variant with
    # variant_sk = md5(variant_key); the key lookup only needs that key set.
    variants = variant_keys_of_calls(c.b.genotype_calls, among=c.b.mrd_detections)
    return fct_mrd_detection(c.detections, tests_fact.select("test_id", "test_sk"), variants,
                             current_dim)

