"""Type-2 history: the batch form equals folding extracts one at a time."""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark.sql import functions as F

from cohort_lake.operators.history import HistoryTable, scd2_apply, scd2_dimension, scd2_history
from tests.conftest import rows

SCHEMA = "patient_id string, stage string, arm string, consent boolean, ingested_at timestamp, load_id string"
T1, T2, T3 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1), dt.datetime(2026, 1, 1)
EXTRACTS = [
    [("P1", "I", None, True, T1, "a"), ("P2", "II", "x", True, T1, "a"), ("P3", "III", "y", True, T1, "a"),
     ("P3", "III", "y", True, T1, "a")],
    [("P1", "I", None, False, T2, "b"),     # only a non-check column changes
     ("P2", "III", "x", True, T2, "b"),     # stage changes
     ("P4", "I", None, True, T2, "b")],     # new key; P3 absent
    [("P1", "I", "z", False, T3, "c"),      # null -> value
     ("P2", "III", "x", True, T3, "c")],    # unchanged
]


def _fold(spark, extracts, check):
    h = None
    for rows_ in extracts:
        e = spark.createDataFrame(rows_, SCHEMA)
        h = scd2_apply(h, e, "patient_id", check, rows_[0][4])
    return h


def test_batch_history_equals_fold(spark):
    check = ["stage", "arm"]
    all_rows = spark.createDataFrame([r for e in EXTRACTS for r in e], SCHEMA)
    batch = scd2_history(all_rows, "patient_id", check)
    folded = _fold(spark, EXTRACTS, check)
    cols = ["patient_id", "valid_from", "valid_to", "stage", "arm", "consent"]
    assert rows(batch, *cols) == rows(folded, *cols)
    got = rows(batch, "patient_id", "valid_from", "valid_to")
    assert got == [("P1", T1, T3), ("P1", T3, None), ("P2", T1, T2), ("P2", T2, None),
                   ("P3", T1, None), ("P4", T2, None)]


def test_reapplying_an_extract_changes_nothing(spark):
    check = ["stage", "arm"]
    h = _fold(spark, EXTRACTS, check)
    again = scd2_apply(h, spark.createDataFrame(EXTRACTS[-1], SCHEMA), "patient_id", check, T3)
    assert rows(again) == rows(h)
    dup = spark.createDataFrame([r for e in EXTRACTS + [EXTRACTS[-1]] for r in e], SCHEMA)
    assert rows(scd2_history(dup, "patient_id", check)) == rows(
        scd2_history(spark.createDataFrame([r for e in EXTRACTS for r in e], SCHEMA), "patient_id", check))


def test_consent_as_check_column_tracks_withdrawal(spark):
    all_rows = spark.createDataFrame([r for e in EXTRACTS for r in e], SCHEMA)
    h = scd2_history(all_rows, "patient_id", ["stage", "arm", "consent"])
    current = {r.patient_id: r.consent for r in h.filter("valid_to is null").collect()}
    assert current["P1"] is False
    h2 = scd2_history(all_rows, "patient_id", ["stage", "arm"])
    assert {r.patient_id: r.consent for r in h2.filter("valid_to is null").collect()}["P1"] is False
    first = h2.filter((F.col("patient_id") == "P1") & (F.col("valid_from") == T1)).collect()[0]
    assert first.consent is True


def test_dimension_keys(spark):
    all_rows = spark.createDataFrame([r for e in EXTRACTS for r in e], SCHEMA)
    d = scd2_dimension(scd2_history(all_rows, "patient_id", ["stage", "arm"]), "patient_id", "patient_sk")
    assert d.filter("is_current").groupBy("patient_id").count().filter("count <> 1").count() == 0
    r = d.filter("patient_id = 'P3'").collect()[0]
    import hashlib
    assert r.patient_sk == hashlib.md5(f"P3_{T1:%Y-%m-%d %H:%M:%S}".encode()).hexdigest()
    assert r.eff_to == dt.datetime(9999, 12, 31)


def test_surrogate_keys_do_not_follow_the_session_time_zone(spark):
    from cohort_lake.session import setting
    history = spark.sql("select 'p' as id, timestamp_seconds(1700000000) as valid_from, cast(null as timestamp) as valid_to")
    keys = set()
    for zone in ("UTC", "America/New_York"):
        with setting(spark, "spark.sql.session.timeZone", zone):
            keys.add(scd2_dimension(history, "id", "sk").first()["sk"])
    assert keys == {hashlib.md5(b"p_2023-11-14 22:13:20").hexdigest()}


def test_stored_history_keeps_closed_versions_untouched(spark, scratch):
    """Extract by extract, two at once, again, and one that arrives late: always the history of all extracts."""
    check, extracts = ["stage", "arm"], [spark.createDataFrame(e, SCHEMA) for e in EXTRACTS]

    def upto(*numbers):
        out = extracts[numbers[0]]
        for n in numbers[1:]:
            out = out.union(extracts[n])
        return out

    def closed_folders(table):
        return {path for bucket, path in table.folders() if bucket == table.CLOSED}

    def same(table, held):
        want = scd2_history(held, "patient_id", check)
        assert rows(table.read(), *want.columns) == rows(want)

    table = HistoryTable(spark, f"{scratch}/by_one", "patient_id", check)
    assert table.update(upto(0)) == 1
    assert table.update(upto(0, 1)) == 1
    same(table, upto(0, 1))
    before = closed_folders(table)
    assert before and table.update(upto(0, 1, 2)) == 1
    same(table, upto(0, 1, 2))
    assert before < closed_folders(table)
    assert table.update(upto(0, 1, 2)) == 0

    late = HistoryTable(spark, f"{scratch}/late", "patient_id", check)
    assert late.update(upto(0, 2)) == 2
    assert late.update(upto(0, 1, 2)) == 1
    same(late, upto(0, 1, 2))

    at_once = HistoryTable(spark, f"{scratch}/at_once", "patient_id", check)
    at_once.update(upto(0))
    assert at_once.update(upto(0, 1, 2)) == 2
    same(at_once, upto(0, 1, 2))
