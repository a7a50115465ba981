"""Bronze loads: partitioned calls with audit, skip and force, rejects, manifest; CSV ingest."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohort_lake.plans.ingest import call_load_audit_job, redelivered_calls_job
from cohort_lake.sources.audit import LoadAudit, exclude_failed_loads, load_audit_state
from cohort_lake.sources.bronze import read_table
from cohort_lake.sources.loads import (ingest_clinical_csvs, load_call_files, load_reference_lines, load_sample_sheet,
                                       read_sample_sheet)
from cohort_lake.sources.vcf import read_text_lines, vcf_lines_to_calls
from tests.conftest import rows

HEADER = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS"
# Made-up single-sample call files.
FILES = {
    "S1.region.vcf": ["##fileformat=VCFv4.2", "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
                      "chr1\t10\t.\tA\tG,T\t50\tPASS\t.\tGT:DP:AD\t1/2:20:2,8,10",
                      "chr1\t20\t.\tC\tT\t50\tPASS"],
    "S2.region.vcf": ["#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS2",
                      "chr1\t10\t.\tA\tG\t50\tPASS\t.\tGT:DP:AD\t0/1:20:10,10"],
}


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")


def test_call_load_skip_force_and_audit(spark, scratch):
    _write(f"{scratch}/in", FILES)
    lines = read_text_lines(spark, f"{scratch}/in")
    audit = LoadAudit(spark, f"{scratch}/audit")
    r = load_call_files(spark, lines, f"{scratch}/bronze", audit, f"{scratch}/run1")
    assert (r.files, r.rows_written, r.rows_failed) == (2, 3, 1)
    calls = spark.read.parquet(f"{scratch}/bronze/genotype_calls.parquet")
    parts = sorted(d for d in os.listdir(f"{scratch}/bronze/genotype_calls.parquet") if d.startswith("sample_id="))
    assert parts == ["sample_id=S1", "sample_id=S2"]
    assert calls.count() == 3 and calls.select("load_id").distinct().count() == 2
    state = rows(load_audit_state(audit.read()), "status", "rows_loaded", "rows_failed", "is_open")
    assert state == [("success", 1, 0, False), ("success_with_errors", 2, 1, False)]
    assert spark.read.parquet(f"{scratch}/bronze/vcf_rejects").count() == 1
    manifest = [json.loads(l) for f in os.listdir(f"{scratch}/run1/manifest_json") if f.endswith(".json")
                for l in open(f"{scratch}/run1/manifest_json/{f}")]
    assert sorted((m["sample_id"], m["rows_written"]) for m in manifest) == [("S1", 2), ("S2", 1)]
    assert all(m["bytes_written"] > 0 for m in manifest)
    totals = [json.loads(l) for f in os.listdir(f"{scratch}/run1/manifest_totals") if f.endswith(".json")
              for l in open(f"{scratch}/run1/manifest_totals/{f}")]
    assert totals[0]["rows_written"] == 3 and totals[0]["bytes_written"] == sum(
        m["bytes_written"] for m in manifest)
    # Everything already loaded: nothing to do.
    assert load_call_files(spark, lines, f"{scratch}/bronze", audit, f"{scratch}/run2").files == 0
    # A new sample loads alone; the others' partitions stay as they were.
    _write(f"{scratch}/in", {"S3.region.vcf": [HEADER, "chr1\t5\t.\tA\tC\t1\tPASS\t.\tGT\t0/1"]})
    lines = read_text_lines(spark, f"{scratch}/in")
    assert load_call_files(spark, lines, f"{scratch}/bronze", audit, f"{scratch}/run3").files == 1
    assert spark.read.parquet(f"{scratch}/bronze/genotype_calls.parquet").count() == 4
    # Forced reload replaces partitions instead of duplicating rows.
    load_call_files(spark, lines, f"{scratch}/bronze", audit, f"{scratch}/run4", force=True)
    assert spark.read.parquet(f"{scratch}/bronze/genotype_calls.parquet").count() == 4


def test_reload_of_one_file_keeps_the_samples_other_file(spark, scratch):
    record = "chr1\t{}\t.\tA\tG\t50\tPASS\t.\tGT:DP:AD\t0/1:20:10,10"
    _write(f"{scratch}/in", {"0012.region.vcf": [HEADER, record.format(10), record.format(20)],
                             "0012.hard-filtered.g.vcf": [HEADER, record.format(30)]})
    audit = LoadAudit(spark, f"{scratch}/audit")
    load_call_files(spark, read_text_lines(spark, f"{scratch}/in"), f"{scratch}/bronze", audit, f"{scratch}/run1")
    one = read_text_lines(spark, f"{scratch}/in/0012.region.vcf")
    load_call_files(spark, one, f"{scratch}/bronze", audit, f"{scratch}/run2", force=True)
    calls = read_table(spark, f"{scratch}/bronze", "genotype_calls")
    assert rows(calls, "sample_id", "position") == [("0012", 10), ("0012", 20), ("0012", 30)]
    assert all(uri.startswith("file:") for (uri,) in rows(calls, "source_uri"))


def test_redelivered_files_replace_exactly_their_rows(spark, scratch):
    """Made-up deliveries: fewer records, only headers, a lost header line, and an older one that comes late."""
    record = "chr1\t{}\t.\tA\tG\t50\tPASS\t.\tGT:DP:AD\t0/1:20:10,10"

    def lines(*deliveries):
        return spark.createDataFrame(
            [(file, number, i + 1, line) for file, number, text in deliveries for i, line in enumerate(text)],
            "source_file string, delivery_no long, line_no long, line string")

    audit = LoadAudit(spark, f"{scratch}/audit")

    def load(run, *deliveries):
        load_call_files(spark, lines(*deliveries), f"{scratch}/bronze", audit, f"{scratch}/{run}", force=True)
        calls = read_table(spark, f"{scratch}/bronze", "genotype_calls")
        return rows(calls, "source_file", "position", "delivery_no"), spark.read.parquet(f"{scratch}/bronze/vcf_rejects").count()

    first = [("7.region.vcf", 1, [HEADER, record.format(1), "chr1\tx"]), ("7.hard-filtered.g.vcf", 1, [HEADER, record.format(1)]),
             ("8.region.vcf", 1, [record.format(5)])]
    both = [("7.hard-filtered.g.vcf", 1, 1), ("7.region.vcf", 1, 1)]
    assert load("run1", *first) == (both, 1)
    assert load("run2", *first) == (both, 1)
    assert load("run3", ("7.region.vcf", 3, [HEADER]), ("7.region.vcf", 2, [HEADER, record.format(9)]),
                ("7.hard-filtered.g.vcf", 2, [record.format(2)])) == (both[:1], 0)
    assert load("run4", ("7.region.vcf", 2, [HEADER, record.format(9)])) == (both[:1], 0)
    assert load("run5", ("7.region.vcf", 4, [HEADER, record.format(4)])) == ([*both[:1], ("7.region.vcf", 4, 4)], 0)
    state = load_audit_state(audit.read())
    assert rows(state.groupBy("status").count()) == [("failed", 2), ("success", 4), ("success_with_errors", 1)]
    assert state.where("is_open or (status = 'failed') != (rows_loaded is null)").count() == 0


def test_all_deliveries_of_the_test_files(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = pd.read_parquet(f"{folder}/call_deliveries.parquet")
    readable = lines[lines["line"].str.startswith("#CHROM")].groupby("source_file")["delivery_no"].max()
    last = lines[lines["delivery_no"] == lines["source_file"].map(readable)]
    expected = vcf_lines_to_calls(spark.createDataFrame(last))
    loaded = redelivered_calls_job(spark, folder)
    assert rows(loaded.drop("delivery_no", "load_id")) == rows(expected)
    assert loaded.groupBy("source_file").agg(F.count_distinct("load_id")).where("`count(DISTINCT load_id)` > 1").count() == 0

    audit = call_load_audit_job(spark, folder).toPandas()
    single = pd.read_parquet(f"{folder}/vcf_lines.parquet")
    assert len(audit) == len(lines.drop_duplicates(["source_file", "delivery_no"])) + single["source_file"].nunique()
    assert audit["load_id"].is_unique and (audit["started_at"] <= audit["finished_at"]).all()
    unreadable = set(map(tuple, lines[["source_file", "delivery_no"]].drop_duplicates().to_numpy().tolist())) - set(
        map(tuple, lines[lines["line"].str.startswith("#CHROM")][["source_file", "delivery_no"]].to_numpy().tolist()))
    failed = audit[audit["status"] == "failed"]
    assert set(map(tuple, failed[["source_file", "delivery_no"]].to_numpy().tolist())) == unreadable
    assert failed["error_message"].notna().all() and failed["rows_loaded"].isna().all()


def test_failed_loads_are_excluded(spark):
    calls = spark.createDataFrame([(1, "L1"), (2, "L2"), (3, "L3"), (4, None), (5, "L5")], "x int, load_id string")
    audit = spark.createDataFrame(
        [("L1", "success", 1, 2), ("L1", "running", 3, None), ("L1", "failed", 3, 4), ("L2", "running", 1, None), ("L9", "failed", 1, 2),
         ("L5", "failed", 1, 2), ("L5", "running", 3, None), ("L5", "success", 3, 4)],
        "load_id string, status string, started_at int, finished_at int")
    assert rows(exclude_failed_loads(calls, audit), "x") == [(2,), (3,), (4,), (5,)]


def test_clinical_csv_ingest_skips_missing(spark, scratch):
    land = f"{scratch}/landing"
    spark.createDataFrame(
        [("T1", "P1", "PN", dt.date(2025, 1, 2), 1, 30, True, 1.5), ("T1", "P1", "PN", dt.date(2025, 1, 2), 1, 30, True, 1.5),
         ("T2", "P1", None, None, 2, None, False, None)],
        "test_id string, patient_id string, panel_id string, test_date date, test_sequence_number int, "
        "days_since_surgery int, is_positive boolean, mtm_per_ml double",
    ).write.option("header", True).csv(f"{land}/mrd_tests.csv")
    audit = LoadAudit(spark, f"{scratch}/audit")
    got = rows(ingest_clinical_csvs(spark, land, f"{scratch}/bronze", audit))
    assert got == [("mrd_tests", 3)]
    t = spark.read.parquet(f"{scratch}/bronze/mrd_tests.parquet")
    r = t.filter(F.col("test_id") == "T2").collect()[0]
    assert r.panel_id is None and r.test_date is None and r.mtm_per_ml is None
    assert dict(t.dtypes)["test_date"] == "date" and "load_id" in t.columns
    assert load_audit_state(audit.read()).count() == 1


def test_sample_sheet(spark, scratch):
    # Made-up sheet with mixed-case headers and an extra column.
    with open(f"{scratch}/panel.tsv", "w") as fh:
        fh.write("Sample\tPop\tSuper_Pop\tGender\tExtra\nS1\tGBR\tEUR\tFemale\tx\nS2\tYRI\tAFR\tmale\ty\n")
    got = rows(read_sample_sheet(spark, f"{scratch}/panel.tsv"))
    assert got == [("S1", "GBR", "EUR", "Female"), ("S2", "YRI", "AFR", "male")]


def test_sample_sheet_load_keeps_values_as_written(spark, scratch):
    # Made-up sheet: blanks, quotes, zeros and a text that looks like a missing value.
    with open(f"{scratch}/s.tsv", "w") as fh:
        fh.write('Sample\tPop\tSuper_Pop\tGender\n007\tNA\t EUR \tMale\n8\t"x\tÄ\tfemale\n')
    audit = LoadAudit(spark, f"{scratch}/audit")
    for _ in range(2):
        assert load_sample_sheet(spark, f"{scratch}/s.tsv", f"{scratch}/bronze", audit) == 2
        sheet = read_table(spark, f"{scratch}/bronze", "cohort_samples")
        assert rows(sheet, "sample", "pop", "super_pop", "gender") == [("007", "NA", " EUR ", "Male"), ("8", '"x', "Ä", "female")]
    assert rows(audit.read(), "status") == [("running",), ("running",), ("success",), ("success",)]


def test_a_broken_load_is_closed_as_failed(spark, scratch):
    audit = LoadAudit(spark, f"{scratch}/audit")
    broken = spark.range(1).select(F.raise_error(F.lit("no such gene")).cast("string").alias("line"))
    with pytest.raises(Exception, match="no such gene"):
        load_reference_lines(broken, "genes", f"{scratch}/bronze", "genes.gff3", audit)
    assert [(r.status, r.is_open) for r in load_audit_state(audit.read()).collect()] == [("failed", False)]


def test_glob_selection_of_several_patterns(spark, scratch):
    # Made-up files: two call files in different compressions and one unrelated file.
    for name, text in (("A.vcf", "#h\na\n"), ("B.g.vcf", "#h\nb\nc\n"), ("notes.txt", "x\n")):
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write(text)
    got = read_text_lines(spark, scratch, glob=["*.vcf", "*.g.vcf"])
    assert rows(got, "source_file", "line_no", "line") == [
        ("A.vcf", 1, "#h"), ("A.vcf", 2, "a"), ("B.g.vcf", 1, "#h"), ("B.g.vcf", 2, "b"),
        ("B.g.vcf", 3, "c")]
    assert read_text_lines(spark, scratch, glob="*.txt").count() == 1


def test_partitioned_calls_scan_prunes_to_one_sample(spark, data_dir, scratch):
    from cohort_lake.sources.bronze import read_sample_calls, read_table
    from cohort_lake.sources.sinks import write_partitioned
    calls = read_table(spark, f"{data_dir}/sf0.001", "genotype_calls")
    write_partitioned(calls, f"{scratch}/bronze/genotype_calls.parquet", "sample_id")
    sample = sorted(r[0] for r in calls.select("sample_id").distinct().collect())[-1]
    one = read_sample_calls(spark, f"{scratch}/bronze", sample)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sample_id" in plan and sample in plan
    assert one.count() == calls.filter(F.col("sample_id") == sample).count() > 0
    whole = read_table(spark, f"{scratch}/bronze", "genotype_calls")
    assert whole.count() == calls.count() and "sample_id" in whole.columns
