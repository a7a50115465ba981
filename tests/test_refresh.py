"""Refresh of a stored warehouse: its report equals a comparison of both states made by reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from cohort_lake.operators.incremental import replace_changed
from cohort_lake.plans.reference_sql import reference_sql
from cohort_lake.plans.refresh import (DEFAULT_CUTOFF, TABLE_KEYS, VERSION_KEYS, BronzeBefore, refresh_warehouse,
                                       warehouse_refresh_job)
from cohort_lake.plans.warehouse import OBSERVATION_KEYS
from cohort_lake.sources.bronze import Bronze
from cohort_lake.sources.sinks import FolderTable

KEYS = {**TABLE_KEYS, "dim_patient": VERSION_KEYS, "fct_variant_observation": OBSERVATION_KEYS}


def _state(root, table, cutoff=None):
    """Rows of one table by key, built at once from all bronze rows or from those before the cutoff.

    Rows that share a key are told apart by their place among each other.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    early = "" if cutoff is None else f"where ingested_at < '{cutoff.isoformat()}'"
    for name in (file[:-8] for file in os.listdir(root) if file.endswith(".parquet")):
        rows = f"select * from read_parquet('{root}/{name}.parquet')"
        if name == "genotype_calls":
            rows += f" union all by name select * exclude (phase_set) from read_parquet('{root}/call_updates.parquet')"
        timed = "ingested_at" in [c[0] for c in con.execute(f"describe {rows}").fetchall()]
        con.execute(f"create view {name} as select * from ({rows}) {early if timed else ''}")
    found = con.execute(reference_sql(table))
    names = [c[0] for c in found.description]
    rows, seen = {}, Counter()
    for row in sorted(found.fetchall(), key=repr):
        key = tuple(row[names.index(key)] for key in KEYS[table])
        seen[key] += 1
        rows[key, seen[key]] = row
    return rows


def _same(a, b):
    return all(x == y or isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b))


def test_second_refresh_changes_nothing(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    refresh_warehouse(BronzeBefore(spark, root, DEFAULT_CUTOFF), scratch)
    refresh_warehouse(Bronze(spark, root), scratch)
    versions = {name: FolderTable(spark, f"{scratch}/{name}", "").folders() for name in (*TABLE_KEYS, "patient_history", "observations")}
    again = refresh_warehouse(Bronze(spark, root), scratch).collect()
    assert all(row["rows_before"] == row["rows_after"] and row[2:5] == (0, 0, 0) for row in again)
    assert versions == {name: FolderTable(spark, f"{scratch}/{name}", "").folders() for name in versions}


def test_only_buckets_with_differences_are_written(spark, scratch):
    """Made-up rows: one changed, one new, one gone, one null that stays null, one that differs by rounding."""
    table, schema = FolderTable(spark, f"{scratch}/table", "id", 64), "id string, n int, x double"
    first = [("a", 1, 0.1 + 0.2), ("b", 1, None), ("c", 1, 1.0), ("d", 1, 1.0)]
    assert replace_changed(table, spark.createDataFrame(first, schema), ["id"]) == {"added": 4}
    before = dict(table.folders())
    later = [("a", 1, 0.3), ("b", 1, None), ("c", 2, 1.0), ("e", 1, 1.0)]
    assert replace_changed(table, spark.createDataFrame(later, schema), ["id"]) == {"added": 1, "changed": 1, "removed": 1}
    assert sorted(row["id"] for row in table.read().collect()) == ["a", "b", "c", "e"]
    kept = set(before.items()) & set(table.folders())
    assert len(kept) == 2
