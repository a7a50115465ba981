"""Full warehouse build: staging -> intermediate -> history -> dimensions -> facts -> marts -> checks.

The dependency order is plain Python; each layer is a set of DataFrame
functions and every published table is written once as Parquet and read back
by the layers above it, which cuts lineage at the layer boundary (the
``int_*`` and ``dim_*`` tables are read by several models). The two
incremental facts and the patient history share the files of their versions: the
observation fact rewrites the sample buckets in which a load has changed, the test
fact adds files with new tests, and new extracts meet only the open versions of the
history. A second build over the same bronze data writes none of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.operators.history import HistoryTable, scd2_dimension
from cohort_lake.operators.incremental import append_unseen, current_rows, merge_loads, withdraw_load
from cohort_lake.operators.relational import latest_by, lookup_key
from cohort_lake.plans import clinical as C
from cohort_lake.plans import genomics as G
from cohort_lake.plans.quality import check_built_tables, run_suite
from cohort_lake.plans.staging import current_patients, stg_detections, stg_events, stg_tests
from cohort_lake.session import new_run_dir
from cohort_lake.sources.audit import exclude_failed_loads
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import DEFAULT_WRITE_THREADS, FolderTable, run_together, write_parquet, written_out

OBSERVATION_KEYS = ("germline_sample_id", "variant_key")
TEST_BUCKETS = 16

# Day spine of the date dimension: first day, and the day the spine stops before.
DATE_SPINE_START = "2015-01-01"
DATE_SPINE_END = "2030-12-31"


def dim_date(spark: SparkSession, start: str = DATE_SPINE_START, end: str = DATE_SPINE_END) -> DataFrame:
    """One row per day in ``[start, end)`` with calendar parts (weekday 0 = Sunday)."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"), (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)).alias("is_weekend"))


def observation_table(spark: SparkSession, path: str) -> FolderTable:
    """The stored observation fact, in buckets of samples."""
    return FolderTable(spark, path, "germline_sample_id")


def merge_call_loads(table: FolderTable, calls: DataFrame, current_dim: DataFrame, complete: bool = False) -> int:
    """Merge the call loads that are new or have changed into the observation fact.

    Rows get the patient key that is current when their load is merged. With ``complete``, loads that
    ``calls`` lacks leave the fact. Returns the number of buckets written.
    """
    observations = G.call_observations(calls).withColumnRenamed("sample_id", "germline_sample_id")

    def with_patient(rows: DataFrame) -> DataFrame:
        return lookup_key(rows, current_dim, [("germline_sample_id", "germline_sample_id")], "patient_sk")

    return merge_loads(table, observations, OBSERVATION_KEYS, G.OBSERVATION_ORDER, complete=complete, prepare=with_patient,
                       derived=G.derived_observation_columns())


def merge_in_order(calls: DataFrame, merge: Callable[[DataFrame], int], at_once: int = 8, most_merges: int = 4) -> int:
    """Merge the loads of ``calls`` in the order in which they came, a few at a time.

    Each merge reads the calls once, so many loads make larger merges, not more of them.
    """
    loads = written_out(calls.groupBy("load_id").agg(F.min("ingested_at").alias("first")), "loads")
    merges = min(most_merges, -(-loads.count() // at_once))
    # One row for each load, however many calls it has.
    turns = written_out(loads.select("load_id", F.ntile(max(merges, 1)).over(Window.orderBy("first", "load_id")).alias("turn")), "turns")
    return sum(merge(calls.join(turns.where(F.col("turn") == turn), "load_id", "left_semi")) for turn in range(1, merges + 1))


def build_warehouse(spark: SparkSession, bronze_root: str, out_root: str,
                    run_checks: bool = True, threads: int = DEFAULT_WRITE_THREADS) -> DataFrame:
    """Build every table under ``out_root`` and return ``(table_name, n_rows)``.

    Tables are built level by level; the writes of one level do not depend on
    each other and run together (``threads`` at a time), each level reading
    the published tables of the levels below.
    """
    b = Bronze(spark, bronze_root)
    out = out_root.rstrip("/")
    published: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        write_parquet(df, path)
        published[name] = spark.read.parquet(path)
        return published[name]

    def step(name: str, build) -> Callable[[], DataFrame]:
        return lambda: publish(name, build())

    tests = stg_tests(b.mrd_tests)
    events = stg_events(b.clinical_events)
    detections = stg_detections(b.mrd_detections)
    variants = written_out(G.distinct_variants(b.genotype_calls), "variants")
    history = HistoryTable(spark, f"{out}/snap_dim_patient", "patient_id", C.DEFAULT_CHECK_COLUMNS)

    def write_history() -> None:
        history.update(C.patient_extracts(b.patients))
        published["snap_dim_patient"] = history.read()

    def run_checks_step() -> None:
        publish("dq_summary", run_suite(spark, bronze_root, f"{out}/dq_failures", threads))

    # Level 1: staging, intermediate and dimension tables read only bronze tables.
    level1 = [
        step("stg_patients", lambda: current_patients(b.patients)),
        step("int_variants_annotated", lambda: G.annotated_rows(variants, b.gene_spans, b.variant_annotations)),
        write_history,
        step("dim_gene", lambda: G.dim_gene(b.gene_spans)),
        step("dim_population", lambda: G.dim_population(b.cohort_samples)),
        step("dim_panel", lambda: C.dim_panel(b.panel_variants)),
        step("dim_date", lambda: dim_date(spark)),
    ]
    if run_checks:
        level1.append(run_checks_step)
    run_together(level1, threads)
    current = published["stg_patients"]
    populations = published["dim_population"]
    dim_panel = published["dim_panel"]

    # Level 2: models over the current patients and the history, and the variant dimension.
    run_together([
        step("int_patients_panel", lambda: C.int_patients_panel(current, b.panel_variants)),
        step("int_tests_with_panel", lambda: C.int_tests_with_panel(tests, detections, current)),
        step("dim_patient", lambda: scd2_dimension(history.read(), "patient_id", "patient_sk")),
        step("dim_variant", lambda: G.dim_variant(G.best_annotated(variants, b.gene_spans, b.variant_annotations))),
    ], threads)
    int_tests = published["int_tests_with_panel"]
    current_dim = published["dim_patient"].filter("is_current")
    dim_variant = published["dim_variant"]

    def append_tests() -> None:
        # Tests appended once per id.
        table = FolderTable(spark, f"{out}/fct_mrd_test", "test_id", TEST_BUCKETS)
        append_unseen(table, C.fct_mrd_test(int_tests, current_dim, dim_panel), "test_id")
        published["fct_mrd_test"] = table.read()

    def merge_observations() -> None:
        table = observation_table(spark, f"{out}/fct_variant_observation")
        merge_call_loads(table, b.genotype_calls, current_dim, complete=True)
        published["fct_variant_observation"] = current_rows(table)

    # Level 3: facts and the patient timeline.
    run_together([
        merge_observations,
        append_tests,
        step("fct_clinical_event", lambda: C.fct_clinical_event(events, current_dim)),
        step("mart_patient_timeline", lambda: C.build_timeline(current_dim, tests, events)),
    ], threads)
    # The fact keeps the patient key of the time of its load; reports go by the current one.
    fct_obs = lookup_key(published["fct_variant_observation"].drop("patient_sk"), current_dim,
                         [("germline_sample_id", "germline_sample_id")], "patient_sk")
    fct_test = published["fct_mrd_test"]
    timeline = published["mart_patient_timeline"]

    # Level 4: detection fact, research extract and the frequency report.
    run_together([
        step("fct_mrd_detection", lambda: C.fct_mrd_detection(detections, fct_test, dim_variant,
                                                               current_dim)),
        step("mart_cohort_extract", lambda: C.cohort_extract(timeline)),
        step("allele_frequency", lambda: G.allele_frequency(fct_obs, dim_variant, current_dim,
                                                            populations)),
    ], threads)
    if run_checks:
        tables = {name.removeprefix("mart_"): table for name, table in published.items()}
        publish("dq_built_tables", check_built_tables(tables, f"{out}/dq_built_failures"))

    parts = [table.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows") for name, table in published.items()]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def full_warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    return build_warehouse(spark, root, new_run_dir(spark, "warehouse"))


def built_table_checks_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then report whether its keys, references, ranges and codes hold."""
    out = new_run_dir(spark, "warehouse")
    build_warehouse(spark, root, out)
    return spark.read.parquet(f"{out}/dq_built_tables")


def all_calls(b: Bronze) -> DataFrame:
    """The calls of all loads, old and new; columns that only newer loads have are null for the others."""
    return b.genotype_calls.unionByName(b.call_updates, allowMissingColumns=True)


def fct_variant_observation_incremental_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the observation fact from loads as they came, then merge them all once more, which must change nothing."""
    b = Bronze(spark, root)
    current = scd2_dimension(C.patient_history(b.patients), "patient_id", "patient_sk").where("is_current")
    table = observation_table(spark, new_run_dir(spark, "observations_by_load"))

    def merge(calls: DataFrame) -> int:
        return merge_call_loads(table, calls, current)

    merge_in_order(b.genotype_calls, merge)
    merge_in_order(b.call_updates, merge)
    if merge_in_order(all_calls(b), merge):
        raise RuntimeError("loads that were merged before have changed the observation fact")
    return current_rows(table).select(*G.OBSERVATION_FACT_COLUMNS, "phase_set", "load_id")


def load_rollback_job(spark: SparkSession, root: str, load_id: str | None = None) -> DataFrame:
    """Merge all loads, then take one back, by default the latest."""
    calls = all_calls(Bronze(spark, root))
    table, keys = FolderTable(spark, new_run_dir(spark, "without_load"), "sample_id"), ["sample_id", "variant_key"]
    rows = G.call_observations(calls).select(*keys, *G.OBSERVATION_VALUE_COLUMNS, "load_id", "ingested_at")
    merge_loads(table, rows, keys, G.OBSERVATION_ORDER)
    if load_id is None:
        load_id = calls.agg(F.max(F.struct("ingested_at", "load_id"))["load_id"]).first()[0]
    withdraw_load(table, load_id, keys, G.OBSERVATION_ORDER)
    return current_rows(table)


def publish_repaired_calls_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the merged calls of all loads that did not fail in the end."""
    b, path = Bronze(spark, root), f"{new_run_dir(spark, 'repaired_calls')}/calls"
    standing = exclude_failed_loads(all_calls(b), b.load_events, "event_at", "event_no")
    rows = G.call_observations(standing).select("sample_id", "variant_key", *G.OBSERVATION_VALUE_COLUMNS, "load_id", "ingested_at")
    write_parquet(latest_by(rows, ["sample_id", "variant_key"], G.OBSERVATION_ORDER), path)
    return spark.read.parquet(path)
