"""Incremental facts: loads merged, changed, withdrawn and replayed at the cost of their own buckets."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cohort_lake.operators import incremental
from cohort_lake.operators.incremental import (append_unseen, current_rows, mark_current, merge_batch_once, merge_loads,
                                               replace_changed, withdraw_load)
from cohort_lake.sources.sinks import FolderTable, publish_guarded
from tests.conftest import rows

SCHEMA = "s string, v string, x int, load_id string, ingested_at timestamp"
KEYS, ORDER = ["s", "v"], ["ingested_at", "load_id", "x"]
DAYS = [dt.datetime(2024, 5, day) for day in range(1, 9)]


def _files(root):
    return {f"{folder}/{name}": os.stat(f"{folder}/{name}").st_mtime_ns for folder, _, names in os.walk(root) for name in names}


def test_guarded_publish(spark, scratch):
    df = spark.createDataFrame([(i,) for i in range(5)], "x int")
    try:
        publish_guarded(df, f"{scratch}/small", 10)
        raise AssertionError("expected a refusal")
    except ValueError:
        pass
    assert not os.path.exists(f"{scratch}/small")
    assert [p for p in os.listdir(scratch) if "staging" in p] == []
    assert publish_guarded(df, f"{scratch}/ok", 5) == 5
    assert spark.read.parquet(f"{scratch}/ok").count() == 5


def test_loads_are_merged_changed_and_withdrawn(spark, scratch):
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=16)

    def merge(calls, schema=SCHEMA, **options):
        return merge_loads(table, spark.createDataFrame(calls, schema), KEYS, ORDER, **options)

    def held(*names):
        return rows(current_rows(table), "s", "v", "x", *names)

    first = [(s, v, 1, "L1", DAYS[0]) for s in "abcef" for v in ("v1", "v2")]
    assert merge([*first, first[0]]) > 1 and held() == sorted((s, v, 1) for s, v, *_ in first)
    before, parts = _files(scratch), dict(table.folders())
    assert merge([*first, first[0]]) == 0 and merge(first[:0]) == 0
    assert not [path for path in _files(scratch) if path not in before and "/fact/" in path]

    # A later load replaces one call, and an older one comes late: only their buckets get new folders.
    later = [("a", "v1", 2, "L2", DAYS[2]), ("d", "v1", 2, "L2", DAYS[2])]
    assert merge(later) == 2
    assert merge([("a", "v1", 9, "L0", DAYS[1])]) == 1
    assert [x for x in held() if x[2] > 1] == [("a", "v1", 2), ("d", "v1", 2)]
    touched = {row[0] for row in spark.createDataFrame(later, SCHEMA).select(table.bucket()).collect()}
    assert {bucket for bucket, folder in table.folders() if parts.get(bucket) != folder} == touched

    # Without the later load the older one counts, and merging it again gives the table from before.
    full = held("load_id")
    assert withdraw_load(table, "L2", KEYS, ORDER) == 2 and withdraw_load(table, "L2", KEYS, ORDER) == 0
    assert [x for x in held("load_id") if x[2] > 1] == [("a", "v1", 9, "L0")]
    assert withdraw_load(table, "unknown", KEYS, ORDER) == 0
    assert merge(later) == 2 and held("load_id") == full

    # A load comes again with a new column, a corrected call and without sample d; L0 is no longer there at all.
    again = [("a", "v1", 3, "L2", DAYS[3], "new")]
    assert merge(again, SCHEMA + ", note string") == 2
    assert [x for x in held("note") if x[2] > 1] == [("a", "v1", 3, "new")]
    assert merge([*((*row, None) for row in [*first, first[0]]), *again], SCHEMA + ", note string", complete=True) == 1
    assert table.read().where("load_id = 'L0'").count() == 0
    assert merge([], SCHEMA, complete=True) > 1 and table.read() is None


def test_a_replayed_batch_changes_no_file(spark, scratch):
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=4)
    parts = [[("a", "v1", 1, "L1", DAYS[0])], [("a", "v2", 1, "L1", DAYS[0]), ("a", "v1", 2, "L1", DAYS[0])]]
    for number, part in enumerate(parts):
        assert merge_batch_once(table, spark.createDataFrame(part, SCHEMA), number, KEYS, ORDER) == 1
    before = _files(f"{scratch}/fact")
    for number, part in enumerate(parts):
        assert merge_batch_once(table, spark.createDataFrame(part, SCHEMA), number, KEYS, ORDER) == 0
    assert _files(f"{scratch}/fact") == before
    assert rows(current_rows(table), "v", "x") == [("v1", 2), ("v2", 1)]


def test_a_batch_of_new_samples_rewrites_no_bucket(spark, scratch):
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=1)
    for number, sample in enumerate("abc"):
        before = table.folders()
        assert merge_batch_once(table, spark.createDataFrame([(sample, "v1", 1, "L1", DAYS[0])], SCHEMA), number, KEYS, ORDER) == 1
        assert set(before) < set(table.folders())
    assert rows(current_rows(table), "s") == [("a",), ("b",), ("c",)]


def test_append_unseen_writes_new_files_only(spark, scratch):
    table = FolderTable(spark, f"{scratch}/tests", "k", buckets=4)
    assert append_unseen(table, spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v")), "k") == 1000
    before = _files(f"{scratch}/tests/folders")
    late = spark.createDataFrame([("7", 9), ("new", 3)], "k string, v int")
    assert append_unseen(table, late, "k") == 1
    after = _files(f"{scratch}/tests/folders")
    assert before.items() <= after.items() and len([f for f in after if f not in before and f.endswith(".parquet")]) == 1
    assert table.read().count() == 1001 and rows(table.read().where("v > 1")) == [("new", 3)]
    assert append_unseen(table, late, "k") == 0 and _files(f"{scratch}/tests/folders") == after


def test_loads_of_new_samples_rewrite_no_bucket(spark, scratch):
    """Rows move once, to their buckets, and new samples only add files, also in a bucket with others."""
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=1)
    first = spark.createDataFrame([("a", "v1", 1, "L1", DAYS[0])], SCHEMA)
    plan = mark_current(table.dealt(first), [table.BUCKET, *KEYS], ORDER)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert merge_loads(table, first, KEYS, ORDER) == 1
    before = table.folders()
    assert merge_loads(table, spark.createDataFrame([("b", "v1", 2, "L2", DAYS[1])], SCHEMA), KEYS, ORDER) == 1
    assert set(before) < set(table.folders()) and rows(current_rows(table), "s", "x") == [("a", 1), ("b", 2)]
    assert merge_loads(table, spark.createDataFrame([("b", "v1", 3, "L3", DAYS[2])], SCHEMA), KEYS, ORDER) == 1
    assert not set(before) & set(table.folders()) and rows(current_rows(table), "s", "x") == [("a", 1), ("b", 3)]


def test_withdrawing_a_load_moves_rows_once(spark, scratch):
    """Taking a load back leaves samples of one bucket together, and old rows count again."""
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=2)
    loads = [(s, "v1", x, f"L{x}", DAYS[x]) for s in "abcdefgh" for x in (1, 2)]
    merge_loads(table, spark.createDataFrame(loads, SCHEMA), KEYS, ORDER, derived={"twice": F.col("x") * 2})
    assert withdraw_load(table, "L2", KEYS, ORDER) == 2
    assert rows(current_rows(table), "s", "x", "twice") == [(s, 1, 2) for s in "abcdefgh"]


def test_rows_that_a_withdrawn_load_leaves_alone_do_not_move(spark, scratch, monkeypatch):
    """Only the load's own rows and replaced ones are shuffled; the best of several replaced rows counts again."""
    table, moved, dealt = FolderTable(spark, f"{scratch}/fact", "s", buckets=2), [], FolderTable.dealt
    loads = [(s, f"v{n}", 0, "L0", DAYS[0]) for s in "abcd" for n in range(50)]
    loads += [("a", "v1", x, f"L{x}", DAYS[x]) for x in (1, 2, 3)] + [("b", "v1", x, f"L{x}", DAYS[x]) for x in (3, 4)] + [("e", None, 3, "L3", DAYS[3])]
    merge_loads(table, spark.createDataFrame(loads, SCHEMA), KEYS, ORDER)
    monkeypatch.setattr(FolderTable, "dealt", lambda self, part: moved.append(part.count()) or dealt(self, part))
    assert withdraw_load(table, "L3", KEYS, ORDER) == len({row[0] for row in spark.createDataFrame(loads, SCHEMA).where("load_id = 'L3'").select(table.bucket()).collect()})
    # Of a: its row of L3 and three replaced ones; of b: one replaced row, as that of L4 counts; of e: the row itself.
    assert sum(moved) <= 6
    held = rows(current_rows(table), "s", "v", "x", "load_id")
    assert len(held) == 200 and [row for row in held if row[2]] == [("a", "v1", 2, "L2"), ("b", "v1", 4, "L4")]
    assert table.read().count() == 203 and table.read().where("load_id = 'L3'").count() == 0


def test_marking_sorts_rows_once(spark, scratch):
    table = FolderTable(spark, f"{scratch}/fact", "s", buckets=4)
    calls = [("a", "v1", 1, "L1", DAYS[0]), ("a", "v1", 2, "L1", DAYS[1]), ("a", "v1", 3, "L2", DAYS[0]), ("a", None, 4, "L1", None)]
    marked = mark_current(table.dealt(spark.createDataFrame(calls, SCHEMA)), [table.BUCKET, *KEYS], ORDER)
    assert marked._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    assert rows(marked, "x", "is_current") == [(2, True), (3, False), (4, True)]


def test_a_new_table_is_not_compared_with_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "row_changes", None)
    table = FolderTable(spark, f"{scratch}/new", "k", buckets=4)
    assert replace_changed(table, spark.range(9).select(F.col("id").cast("string").alias("k")), ["k"]) == {"added": 9}
    assert table.read().count() == 9
