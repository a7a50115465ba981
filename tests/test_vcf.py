"""Call-file parsing: ALT split, FORMAT lookup, rejects, manifest and line numbering."""

from __future__ import annotations

import os

from cohort_lake.sources.vcf import (pending_inputs, read_text_lines, sample_manifest,
                                     vcf_lines_to_calls, vcf_rejects)
from tests.conftest import rows, sort_key

# Made-up call-file records covering the odd shapes a loader meets.
RECORDS = [
    "##fileformat=VCFv4.2",
    "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1",
    "chr22\t100\t.\tA\tT,C,<NON_REF>\t50.5\tPASS\t.\tGT:DP:AD\t1/2:30:5,10,15,0",  # 3
    "chr22\t200\t.\tG\t<NON_REF>\t.\t.\t.\tGT:DP:AD\t0/0:10:10,0",               # 4: no row
    "22\t300\trs1\tAT\tA\t.\t\t.\tGT:AD:DP\t0|1:7,3:0",                           # 5: DP 0
    "chr22\t400\t.\tA\t*\t10\tLowQual\t.\tDP:AD\t12:6,6",                         # 6: no GT
    "chr22\t500\t.\tAC\tGT\t10\tPASS\t.\tGT:DP:AD\t./.:.:4",                      # 7: AD short
    "chr22\t600\t.\tA\tAGG,<DEL>\t20\tq10;LowDP\t.\tGT:DP:AD\t1/1",               # 8: fields dropped
    "chr22\t700\t.\tA\tG\t20\tPASS",                                              # 9: truncated
    "chr22\tx70\t.\tA\tG\t20\tPASS\t.\tGT\t0/1",                                  # 10: bad POS
    "chr22\t0\t.\tA\tG\t20\tPASS\t.\tGT\t0/1",                                    # 11: POS 0
]


def _lines(spark, name="S1.hard-filtered.g.vcf.gz"):
    data = [(name, i + 1, line) for i, line in enumerate(RECORDS)]
    return spark.createDataFrame(data, "source_file string, line_no bigint, line string")


def test_calls_fields(spark):
    calls = vcf_lines_to_calls(_lines(spark))
    got = {(r.line_no, r.alt_idx): r for r in calls.collect()}
    assert sorted(got) == [(3, 0), (3, 1), (5, 0), (6, 0), (7, 0), (8, 0), (8, 1)]
    r = got[(3, 1)]
    assert (r.alt_allele, r.genotype, r.read_depth, r.variant_allele_count) == ("C", "1/2", 30, 15)
    assert r.variant_allele_freq == 0.5 and r.quality == 50.5 and r.variant_type == "SNV"
    assert r.sample_id == "S1" and r.filter_status == "PASS"
    r = got[(5, 0)]
    assert (r.chromosome, r.variant_type, r.genotype, r.read_depth) == ("22", "DELETION", "0|1", 0)
    assert r.variant_allele_count == 3 and r.variant_allele_freq is None
    assert r.quality is None and r.filter_status == "PASS"
    r = got[(6, 0)]
    assert (r.genotype, r.variant_type, r.read_depth, r.variant_allele_count) == ("./.", "OTHER", 12, 6)
    r = got[(7, 0)]
    assert (r.variant_type, r.read_depth, r.variant_allele_count, r.variant_allele_freq) == (
        "MNP", None, None, None)
    assert got[(8, 0)].variant_type == "INSERTION" and got[(8, 1)].variant_type == "OTHER"
    assert got[(8, 0)].read_depth is None and got[(8, 0)].filter_status == "q10;LowDP"


def test_rejects_and_manifest_agree(spark):
    lines = _lines(spark)
    rej = rows(vcf_rejects(lines), "line_no", "reason")
    assert rej == [(9, "too_few_fields"), (10, "bad_position"), (11, "bad_position")]
    m = sample_manifest(lines).collect()[0]
    assert (m.sample_id, m.records, m.rows_written, m.rows_failed) == ("S1", 9, 7, 3)
    assert m.rows_written == vcf_lines_to_calls(lines).count()


def test_header_only_file_gives_zeros(spark):
    df = spark.createDataFrame([("S9.region.vcf.gz", 1, "##x")], "source_file string, line_no bigint, line string")
    m = sample_manifest(df).collect()[0]
    assert (m.records, m.rows_written, m.rows_failed) == (0, 0, 0)


def test_pending_inputs(spark):
    lines = _lines(spark).unionByName(_lines(spark, "S2.region.vcf.gz"))
    loaded = spark.createDataFrame([("S1",), ("s2",)], "sample_id string")
    assert rows(pending_inputs(lines, loaded)) == [("S2.region.vcf.gz", "S2")]
    assert len(rows(pending_inputs(lines, loaded, force=True))) == 2


def test_read_text_lines_numbers_every_split(spark, scratch):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        expected = []
        for name in ("A.region.vcf", "B.region.vcf"):
            text = [f"chr1\t{i}\t.\tA\tG\t1\tPASS\t.\tGT\t0/1" for i in range(1, 700)]
            with open(os.path.join(scratch, name), "w") as fh:
                fh.write("\n".join(text) + "\n")
            expected += [(name, i + 1, t) for i, t in enumerate(text)]
        got = read_text_lines(spark, scratch)
        assert got.rdd.getNumPartitions() >= 1
        assert rows(got, "source_file", "line_no", "line") == sorted(expected, key=sort_key)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_calls_and_rejects_of_odd_records_match_reference_sql(spark, scratch):
    from cohort_lake.plans.reference_sql import reference_sql
    from tests.compare import diff
    _lines(spark).unionByName(_lines(spark, "S2.vcf")).write.parquet(f"{scratch}/vcf_lines.parquet")
    lines = spark.read.parquet(f"{scratch}/vcf_lines.parquet")
    for got, name in ((vcf_lines_to_calls(lines), "vcf_to_bronze_calls"),
                      (vcf_rejects(lines), "vcf_rejects")):
        missing, extra = diff(got, reference_sql(name), scratch)
        assert not missing and not extra, (name, list(missing.items())[:3], list(extra.items())[:3])
