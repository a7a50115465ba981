"""Panel selection, seeded subsets, allele-aware dosage, region slices and plan shape."""

from __future__ import annotations

import importlib
import random

import pytest
from pyspark.sql import functions as F

from cohort_lake.functions.columns import (allele_aware_called, allele_aware_dosage,
                                           classify_variant, right_closed_bin)
from cohort_lake.plans.genomics import (annotated_rows, best_annotated, dim_variant, merged_observations, parse_region,
                                        sample_quality_report, seeded_sample_subset, select_panel, slice_region,
                                        variants_in_gene_lists)
from cohort_lake.sources.bronze import Bronze
from tests.conftest import rows

CALLS = ("sample_id string, chromosome string, position bigint, ref_allele string, alt_allele string, "
         "variant_type string, genotype string, filter_status string, read_depth int")


def _calls(spark, seed=3):
    rnd = random.Random(seed)
    data = []
    for s, n in (("S1", 200), ("S2", 5), ("S3", 40)):
        for i in range(n):
            pos = rnd.randint(1, 10_000_000)
            data.append((s, "chr1", pos, "A", "G", "SNV", rnd.choice(["0/1", "0|1", "1/0", "1|0"]),
                         "PASS", rnd.randint(20, 60)))
    # Rows that are never candidates.
    data += [("S2", "chr1", 7, "A", "G", "SNV", "1/1", "PASS", 50),
             ("S2", "chr1", 8, "A", "G", "SNV", "0/1", "LowQual", 50),
             ("S2", "chr1", 9, "A", "G", "SNV", "0/1", "PASS", 19),
             ("S2", "chr1", 10, "AT", "G", "DELETION", "0/1", "PASS", 50),
             ("S2", "chr1", 11, "A", "G", "SNV", "0/1", "PASS", None)]
    return spark.createDataFrame(data, CALLS)


def test_select_panel_spreads_and_repeats(spark):
    calls = _calls(spark)
    p1 = select_panel(calls, seed=11)
    got = rows(p1, "sample_id", "variant_key", "variant_index")
    by = {}
    for s, k, i in got:
        by.setdefault(s, []).append((k, i))
    assert len(by["S1"]) == 16 and len(by["S2"]) == 5 and len(by["S3"]) == 16
    assert sorted(i for _, i in by["S1"]) == list(range(16))
    # Same input and seed on a different partitioning gives the same choice.
    assert rows(select_panel(calls.repartition(7), seed=11), "sample_id", "variant_key") == rows(
        p1, "sample_id", "variant_key")
    # At most one per bin before any bin gets a second.
    cand = calls.filter(F.col("genotype").isin("0/1", "0|1", "1/0", "1|0") & (F.col("read_depth") >= 20)
                        & (F.col("filter_status") == "PASS") & (F.col("variant_type") == "SNV"))
    b = cand.groupBy("sample_id").agg(F.min("position").alias("lo"), F.max("position").alias("hi"))
    binned = cand.join(b, "sample_id").withColumn("bin", right_closed_bin("position", "lo", "hi", 16))
    picked = p1.select("sample_id", "position").join(binned, ["sample_id", "position"])
    for s in ("S1", "S3"):
        counts = [r["count"] for r in picked.filter(F.col("sample_id") == s).groupBy("bin").count().collect()]
        bins_with_candidates = binned.filter(F.col("sample_id") == s).select("bin").distinct().count()
        if max(counts) > 1:
            assert len(counts) == bins_with_candidates
    ordered = sorted((i, p) for s, p, i in rows(p1, "sample_id", "position", "variant_index") if s == "S1")
    assert [p for _, p in ordered] == sorted(p for _, p in ordered)


def test_seeded_subset_is_stable_and_nested(spark):
    s = spark.createDataFrame([(f"S{i}",) for i in range(100)] + [("S1",), (None,)], "sample string")
    a = {r[0] for r in seeded_sample_subset(s, 10, seed=5).collect()}
    b = {r[0] for r in seeded_sample_subset(s.repartition(5), 10, seed=5).collect()}
    c = {r[0] for r in seeded_sample_subset(s, 20, seed=5).collect()}
    assert a == b and len(a) == 10 and a <= c
    assert len({r[0] for r in seeded_sample_subset(s, 500, seed=5).collect()}) == 100


def test_allele_aware_dosage(spark):
    df = spark.createDataFrame([("1/2", 0), ("1/2", 1), ("0|2", 1), ("./.", 0), ("1/.", 0), ("2/2", 1)],
                               "g string, alt_idx int")
    got = [(r.d, r.c) for r in df.select(allele_aware_dosage("g", F.col("alt_idx") + 1).alias("d"),
                                         allele_aware_called("g").alias("c")).collect()]
    assert got == [(1, 2), (1, 2), (1, 2), (0, 0), (1, 0), (2, 2)]


def test_classify_and_bins(spark):
    df = spark.createDataFrame([("A", "G"), ("A", "AT"), ("AT", "A"), ("AT", "GC"), ("A", "*"), ("A", "<DEL>")],
                               "ref_allele string, alt_allele string")
    assert [r[0] for r in df.select(classify_variant()).collect()] == [
        "SNV", "INSERTION", "DELETION", "MNP", "OTHER", "OTHER"]
    b = spark.createDataFrame([(0,), (1,), (16,), (17,), (160,)], "p long").select(
        right_closed_bin("p", F.lit(0), F.lit(160), 16).alias("b"))
    assert [r.b for r in b.collect()] == [0, 0, 1, 1, 15]


def test_region_slices(spark):
    assert parse_region("chr22:17,000,000-18,000,000") == ("chr22", 17_000_000, 18_000_000)
    assert parse_region("chrX") == ("chrX", None, None)
    with pytest.raises(ValueError):
        parse_region("chr1:5-")
    df = spark.createDataFrame([("chr22", 10), ("chr22", 20), ("chr2", 15), ("22", 15)],
                               "chromosome string, position long")
    assert rows(slice_region(df, "chr22:10-15")) == [("chr22", 10)]
    assert len(rows(slice_region(df, "chr22"))) == 2


@pytest.mark.parametrize("module", ["clinical", "genomics", "staging", "quality", "ingest"])
def test_no_python_udf_or_cartesian_plans(spark, data_dir, module):
    mod = importlib.import_module(f"cohort_lake.plans.{module}")
    for name in [k for k in dir(mod) if k.endswith("_job") and k != "dq_suite_job"]:
        plan = getattr(mod, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


@pytest.mark.parametrize("job", ["genomics.annotated_carriers_job", "genomics.allele_frequency_job",
                                 "clinical.fct_mrd_detection_job"])
def test_call_table_is_cut_by_a_broadcast_semi_join(spark, data_dir, job):
    """Reports that need a few variants filter the calls through a broadcast key set,
    instead of shuffling the whole call table into a sort-merge semi-join."""
    module, name = job.split(".")
    fn = getattr(importlib.import_module(f"cohort_lake.plans.{module}"), name)
    plan = fn(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi), semi


def test_region_slice_publish_has_a_row_floor(spark, scratch):
    import os
    from cohort_lake.plans.genomics import publish_region_slice
    data = [("S1", "chr1", p, "A", "G") for p in range(1, 1201)] + [("S1", "chr2", p, "A", "G")
                                                                    for p in range(1, 6)]
    calls = spark.createDataFrame(data, "sample_id string, chromosome string, position bigint, "
                                        "ref_allele string, alt_allele string")
    assert publish_region_slice(calls, "chr1", f"{scratch}/chr1") == 1200
    assert spark.read.parquet(f"{scratch}/chr1").count() == 1200
    with pytest.raises(ValueError):
        publish_region_slice(calls, "chr2", f"{scratch}/chr2")
    with pytest.raises(ValueError):
        publish_region_slice(calls, "chr1:1-500", f"{scratch}/part")
    assert not os.path.exists(f"{scratch}/chr2") and not os.path.exists(f"{scratch}/part")


def test_panel_parts_reach_over_all_chromosomes(spark):
    """Two picks: the genome is cut between the chromosomes, so each gives one; the unnamed contig lies last."""
    row = lambda contig, position: ("S1", contig, position, "A", "G", "SNV", "0/1", "PASS", 30)
    data = [row("chr2", i) for i in range(1, 60)] + [row("chr10", i) for i in range(1, 60)] + [row("chr2", 100), row("chr10", 100)]
    got = rows(select_panel(spark.createDataFrame(data + data, CALLS), n=2), "chromosome", "variant_index")
    assert got == [("chr10", 0), ("chr2", 1)]
    three = data + [row("KI27", 1), row("KI27", 100)]
    got = rows(select_panel(spark.createDataFrame(three, CALLS), n=3), "chromosome")
    assert got == [("KI27",), ("chr10",), ("chr2",)]


def test_hot_samples_are_binned_without_moving_their_calls(spark, data_dir):
    """The bounds are broadcast while the call table is above the threshold: no sort-merge join."""
    from cohort_lake.plans.genomics import position_bins
    from cohort_lake.session import setting
    calls = spark.read.parquet(f"{data_dir}/sf0.01/genotype_calls.parquet")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "20000"):
        for df in (select_panel(calls), position_bins(calls)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_select_panel_properties_on_the_test_calls(spark, data_dir):
    """Brute force over sf0.01: count, candidacy, bin spread and index order per sample."""
    import math
    from collections import defaultdict
    calls = spark.read.parquet(f"{data_dir}/sf0.01/genotype_calls.parquet")
    picked = select_panel(calls).collect()
    cand, length = defaultdict(dict), defaultdict(int)
    for r in calls.collect():
        length[r.chromosome] = max(length[r.chromosome], r.position)
        if (r.genotype in ("0/1", "0|1", "1/0", "1|0") and r.filter_status == "PASS"
                and r.variant_type == "SNV" and r.read_depth is not None and r.read_depth >= 20):
            key = f"{r.chromosome}_{r.position}_{r.ref_allele}_{r.alt_allele}"
            cand[r.sample_id][key] = (r.chromosome, r.position)
    order, start, end = [f"chr{i}" for i in range(1, 23)] + ["chrX"], {}, 0
    for c in sorted(length, key=lambda c: (order.index(c) if c in order else len(order), c)):
        start[c], end = end, end + length[c]
    by_sample = defaultdict(list)
    for r in picked:
        by_sample[r.sample_id].append(r)
    assert set(by_sample) == {s for s, c in cand.items() if c}
    for s, rows_ in by_sample.items():
        c = cand[s]
        assert len(rows_) == min(len(c), 16) == len({r.variant_key for r in rows_})
        assert all(r.variant_key in c for r in rows_)
        lo = min(start[chrom] + p for chrom, p in c.values())
        hi = max(start[chrom] + p for chrom, p in c.values())
        w = (hi - lo) / 16

        def bin_of(p):
            return 0 if hi == lo else max(math.ceil((p - lo) / w), 1) - 1
        have = {bin_of(start[chrom] + p) for chrom, p in c.values()}
        got = defaultdict(int)
        for r in rows_:
            got[bin_of(start[r.chromosome] + r.position)] += 1
        if max(got.values()) > 1:
            assert set(got) == have
        in_order = sorted(rows_, key=lambda r: (r.chromosome, r.position, r.variant_key))
        assert [r.variant_index for r in in_order] == list(range(len(rows_)))


def test_exact_pathogenic_terms_and_blank_fields(spark):
    from cohort_lake.plans.genomics import dim_variant, is_pathogenic
    labels = spark.createDataFrame(
        [("Pathogenic",), ("Pathogenic/Likely_pathogenic",), ("likely_pathogenic",),
         ("Conflicting_classifications_of_pathogenicity",), ("Benign",), (None,)], "s string")
    got = labels.select("s", is_pathogenic(F.col("s")).alias("p"),
                        is_pathogenic(F.col("s"), exact_terms=True).alias("x")).collect()
    assert [(r.p, r.x) for r in got] == [(True, True), (True, True), (True, True), (True, False),
                                         (False, False), (None, None)]
    cols = ("variant_key string, chromosome string, position bigint, ref_allele string, "
            "alt_allele string, variant_type string, gene_symbol string, ensembl_id string, "
            "biotype string, rsid string, clinvar_significance string, "
            "clinvar_disease_names string, clinvar_review_status string")
    # Made-up rows: one variant with a blank-significance record and a filled one.
    rows_in = [("k", "chr1", 1, "A", "G", "SNV", "G1", "E1", "b", "rs1", "", "", "a"),
               ("k", "chr1", 1, "A", "G", "SNV", "G1", "E1", "b", "rs1", "Benign", "d", "b")]
    iv = spark.createDataFrame(rows_in, cols)
    assert dim_variant(iv).collect()[0].clinvar_significance == ""
    assert dim_variant(iv, blank_as_missing=True).collect()[0].clinvar_significance == "Benign"


def test_frequency_denominator_with_missing_as_reference(spark):
    import datetime as dt
    from cohort_lake.plans.cohort_variants import allele_frequency_missing_as_ref
    from cohort_lake.plans.genomics import allele_frequency_all_variants
    schema = ("sample_id string, chromosome string, position bigint, ref_allele string, "
              "alt_allele string, genotype string, read_depth int, variant_allele_count int, "
              "variant_allele_freq double, quality double, filter_status string, load_id string, "
              "ingested_at timestamp")
    t = dt.datetime(2025, 1, 1)
    call = lambda s, pos, gt: (s, "chr1", pos, "A", "G", gt, 10, 5, 0.5, 30.0, "PASS", "L1", t)
    # Made-up calls: S3 has a no-call at position 1; S4 is on the sheet but has no calls.
    calls = spark.createDataFrame([call("S1", 1, "0/1"), call("S2", 1, "1/1"), call("S3", 2, "0/1"),
                                   call("S3", 1, "./."), call("S5", 1, "0|1")], schema)
    sheet = spark.createDataFrame([("S1", "EUR"), ("S2", "EUR"), ("S3", "EUR"), ("S4", "EUR"),
                                   ("S5", "AFR")], "sample string, super_pop string")
    cols = ("variant_key", "super_pop", "n_samples", "alt_allele_total", "called_allele_total")
    plain = rows(allele_frequency_all_variants(calls, sheet), *cols)
    assert plain == [("chr1_1_A_G", "AFR", 1, 1, 2), ("chr1_1_A_G", "EUR", 2, 3, 4),
                     ("chr1_2_A_G", "EUR", 1, 1, 2)]
    ref = rows(allele_frequency_missing_as_ref(calls, sheet), *cols)
    assert ref == [("chr1_1_A_G", "AFR", 1, 1, 2), ("chr1_1_A_G", "EUR", 3, 3, 4),
                   ("chr1_2_A_G", "AFR", 1, 0, 2), ("chr1_2_A_G", "EUR", 3, 1, 6)]
    assert allele_frequency_missing_as_ref(calls.limit(0), sheet).count() == 0


def test_sample_quality_report(spark):
    """Repeated rows count once; lower-case bases, a missing allele and a non-base allele."""
    calls = [("S1", "chr1", 1, "A", "g", "SNV", "0/1", "PASS", 10), ("S1", "chr1", 1, "A", "g", "SNV", "0/1", "PASS", 10),
             ("S1", "chr1", 2, "C", "A", "SNV", "1|1", "q10", None), ("S1", "chr1", 3, "T", "C", "SNV", "1/2", "PASS", 20),
             ("S1", "chr1", 4, "T", "*", "OTHER", "./1", "PASS", 30), ("S2", "chr1", 1, "A", "G", "SNV", "0/0", "PASS", None)]
    assert rows(sample_quality_report(spark.createDataFrame(calls, CALLS))) == [
        ("S1", 4, 75.0, 20.0, 2.0, 25.0, 2.0), ("S2", 1, 100.0, None, None, 0.0, None)]


def test_variants_in_gene_lists(spark):
    """A symbol shared by two genes and a repeated, a null and a wrongly cased list entry."""
    calls = spark.createDataFrame([("S1", "chr1", p, "A", "G", "SNV", "0/1", "PASS", 9) for p in (15, 15, 500)], CALLS)
    genes = spark.createDataFrame([("chr1", 10, 20, "AAA", "E1", "b"), ("chr1", 15, 15, "AAA", "E2", "b"), ("chr1", 1, 900, "BBB", "E3", "b")],
                                  "chromosome string, start_position bigint, end_position bigint, gene_symbol string, ensembl_id string, biotype string")
    notes = spark.createDataFrame([("1", 15, "A", "G", "rs1", "Benign", "d", "r", "AAA:1")] * 2,
                                  "chromosome string, position bigint, ref_allele string, alt_allele string, rsid string, clnsig string, clndn string, clnrevstat string, geneinfo string")
    lists = spark.createDataFrame([("x", "AAA"), ("x", "AAA"), ("x", None), ("y", "bbb"), ("z", "BBB")], "list_name string, gene_symbol string")
    got = rows(variants_in_gene_lists(calls, genes, notes, lists), "list_name", "position", "ensembl_id", "rsid")
    assert got == [("x", 15, "E1", "rs1")] * 2 + [("x", 15, "E2", "rs1")] * 2 + [("z", 15, "E3", "rs1")] * 2 + [("z", 500, "E3", None)]


def test_variant_dimension_without_all_pairs_of_gene_and_record(spark):
    """The best row comes from one gene and one record for each variant, however many genes overlap."""
    genes = spark.createDataFrame(
        [("chr1", 10, 50, "B", "E1", "x"), ("chr1", 20, 60, "A", "E2", "x"), ("chr1", 20, 60, "A", "E0", None),
         ("chr1", 30, 30, None, "E3", "x"), ("chr1", 60, 250_000, "C", "E4", "x"), ("chr2", 1, 9, "D", "E5", "x")],
        "chromosome string, start_position long, end_position long, gene_symbol string, ensembl_id string, biotype string")
    variants = spark.createDataFrame(
        [(f"{c}_{p}_A_T", c, p, "A", "T", "SNV") for c in ("chr1", "chr2") for p in (9, 10, 19, 20, 30, 50, 51, 60, 61, 250_000, 250_001)],
        "variant_key string, chromosome string, position long, ref_allele string, alt_allele string, variant_type string")
    records = spark.createDataFrame(
        [("1", 20, "A", "T", "rs2", None, "d", "r"), ("1", 20, "A", "T", "rs1", "Benign", "d", "s"), ("1", 20, "A", "T", "rs3", "Benign", "d", None)],
        "chromosome string, position long, ref_allele string, alt_allele string, rsid string, clnsig string, clndn string, clnrevstat string")
    best, pairs = best_annotated(variants, genes, records), annotated_rows(variants, genes, records)
    assert best.count() == variants.count() < pairs.count()
    assert rows(dim_variant(best)) == rows(dim_variant(pairs))


def test_calls_are_not_sorted_before_they_reach_their_sample(spark, data_dir):
    plan = merged_observations(Bronze(spark, f"{data_dir}/odd").genotype_calls)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
