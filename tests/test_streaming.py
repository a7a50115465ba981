"""Run-once streams: restart from the checkpoint adds nothing; late rows are merged."""

from __future__ import annotations

import datetime as dt

from cohort_lake.operators.incremental import current_rows
from cohort_lake.streaming.incremental import (append_tests_stream, merge_calls_stream,
                                               merge_calls_stream_into_buckets)
from tests.conftest import rows

TEST_SCHEMA = ("test_id string, patient_id string, test_date date, is_positive boolean, "
               "mtm_per_ml double, load_id string, ingested_at timestamp")
D = dt.date(2025, 1, 1)
T1, T2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 3, 1)


def test_append_once_with_restart(spark, scratch):
    src = f"{scratch}/src"
    first = [("T1", "P", D, True, 1.0, "L1", T1), ("T1", "P", D, True, 1.0, "L1", T1),
             ("T2", "P", D, False, 0.0, "L1", T1)]
    spark.createDataFrame(first, TEST_SCHEMA).write.parquet(f"{src}/a")
    out = append_tests_stream(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck")
    assert rows(out, "test_id") == [("T1",), ("T2",)]
    late = [("T0", "P", dt.date(2024, 12, 1), False, 0.0, "L2", T2), ("T2", "P", D, True, 5.0, "L2", T2)]
    spark.createDataFrame(late, TEST_SCHEMA).write.parquet(f"{src}/b")
    out = append_tests_stream(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck")
    assert rows(out, "test_id", "load_id") == [("T0", "L2"), ("T1", "L1"), ("T2", "L1")]
    again = append_tests_stream(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck")
    assert again.count() == 3


CALL_SCHEMA = ("chromosome string, position bigint, ref_allele string, alt_allele string, "
               "variant_type string, sample_id string, genotype string, read_depth int, "
               "variant_allele_count int, variant_allele_freq double, quality double, "
               "filter_status string, load_id string, source_uri string, ingested_at timestamp")


def _call(sample, pos, gt, load, ts):
    return ("chr1", pos, "A", "G", "SNV", sample, gt, 10, 5, 0.5, 30.0, "PASS", load, "u", ts)


def test_merge_keeps_latest_and_survives_restart(spark, scratch):
    src = f"{scratch}/calls"
    spark.createDataFrame([_call("S1", 1, "0/1", "L1", T1), _call("S1", 2, "0/1", "L1", T1),
                           _call("S1", 2, "0/1", "L1", T1)], CALL_SCHEMA).write.parquet(f"{src}/a")
    table = merge_calls_stream(spark, f"{src}/*", f"{scratch}/obs", f"{scratch}/ck")
    assert table.read().count() == 2
    spark.createDataFrame([_call("S1", 2, "1/1", "L2", T2), _call("S2", 2, "0/1", "L2", T2)],
                          CALL_SCHEMA).write.parquet(f"{src}/b")
    table = merge_calls_stream(spark, f"{src}/*", f"{scratch}/obs", f"{scratch}/ck")
    got = rows(table.read(), "sample_id", "variant_key", "genotype", "load_id")
    assert got == [("S1", "chr1_1_A_G", "0/1", "L1"), ("S1", "chr1_2_A_G", "1/1", "L2"),
                   ("S2", "chr1_2_A_G", "0/1", "L2")]
    versions = table.versions()
    merge_calls_stream(spark, f"{src}/*", f"{scratch}/obs", f"{scratch}/ck")
    assert table.versions() == versions


def test_bucketed_stream_over_two_tables_equals_the_versioned_one(spark, scratch):
    sources, updates = [f"{scratch}/calls/*", f"{scratch}/updates/*"], CALL_SCHEMA + ", phase_set bigint"

    def run(**options):
        table = merge_calls_stream_into_buckets(spark, sources, f"{scratch}/obs", f"{scratch}/ck", buckets=8, **options)
        return rows(current_rows(table), "sample_id", "variant_key", "genotype", "load_id"), dict(table.folders())

    first = [_call("S1", 1, "0/1", "L1", T1), _call("S1", 2, "0/1", "L1", T1), _call("S1", 2, "0/1", "L1", T1), _call("S3", 1, "0/1", "L1", T1)]
    spark.createDataFrame(first, CALL_SCHEMA).write.parquet(f"{scratch}/calls/a")
    spark.createDataFrame([], updates).write.parquet(f"{scratch}/updates/a")
    _, before = run()
    # A later file of the other table re-sends one key of S1 and brings S2.
    late = [_call("S1", 2, "1/1", "L2", T2), _call("S2", 2, "0/1", "L2", T2)]
    spark.createDataFrame([(*call, 1) for call in late], updates).write.parquet(f"{scratch}/updates/b")
    got, after = run(max_files=1)
    assert got == [("S1", "chr1_1_A_G", "0/1", "L1"), ("S1", "chr1_2_A_G", "1/1", "L2"),
                   ("S2", "chr1_2_A_G", "0/1", "L2"), ("S3", "chr1_1_A_G", "0/1", "L1")]
    assert len({folder for folder in before.values() if folder in after.values()}) == 1
    assert run() == (got, after)
