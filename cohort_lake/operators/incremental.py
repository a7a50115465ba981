"""Incremental maintenance of fact tables, at a cost that follows the new rows.

Facts are stored as a :class:`~cohort_lake.sources.sinks.FolderTable`, in hash buckets of an entity
such as the sample. ``merge_loads`` keeps the rows of every load, marks the ones that count,
and rewrites only the buckets in which a load has changed; a load can therefore be taken back
(``withdraw_load``). ``merge_batch_once`` does the same for the batches of a stream, and
``append_unseen`` adds rows with new keys without touching any other file.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from cohort_lake.operators.relational import latest_by
from cohort_lake.session import new_run_dir, setting
from cohort_lake.sources.sinks import FolderTable, write_parquet, written_out

# Relative difference below which two numbers count as the same.
ROUNDING = 1e-9
LOAD = "load_id"
CURRENT = "is_current"
# Buckets that a task writes side by side; rows of any more are sorted by bucket first.
OPEN_FILES = 64
LEDGER = "load_id string, bucket int, n_rows bigint, last_ingested timestamp, batch bigint"


def current_rows(table: FolderTable, version: int | None = None) -> DataFrame | None:
    """The row that counts for each key."""
    rows = table.read(version)
    return None if rows is None else rows.where(CURRENT).drop(CURRENT)


def ledger_of(table: FolderTable) -> DataFrame:
    """How many rows each load brought to each bucket, and the last batch of a stream."""
    notes = table.notes()
    return table.spark.createDataFrame([], LEDGER) if notes is None else notes.select(*[part.split()[0] for part in LEDGER.split(", ")])


def mark_current(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key and load, of which the largest by ``order`` is marked.

    Rows that were dealt to their buckets stay where they are: ``keys`` then begin with the bucket.
    ``order`` names the load, so no two of the rows left for a key are equal in it. The rows are
    sorted once, for both steps.
    """
    best = latest_by(rows.drop(CURRENT), [*keys, LOAD], list(order))
    place = F.struct(*order)
    return best.withColumn(CURRENT, place.eqNullSafe(F.max(place).over(Window.partitionBy(*keys))))


def shared_buckets(table: FolderTable, new: DataFrame, buckets: list[int]) -> list[int]:
    """The buckets in which ``new`` has rows of a sample, or other entity, that the table holds already."""
    held = table.read(only=buckets)
    if held is None:
        return []
    found = new.select(table.column).distinct().join(held.select(table.column).distinct().withColumnRenamed(table.column, "held"),
                                                     F.col(table.column).eqNullSafe(F.col("held")), "left_semi")
    return sorted(row[0] for row in found.select(table.bucket()).distinct().collect())


def rebuild(table: FolderTable, new: DataFrame, gone: DataFrame | None, buckets: list[int], ledger: DataFrame,
            keys: Sequence[str], order: Sequence[str], derived: Mapping[str, Column] | None = None) -> int:
    """Rewrite some buckets with ``new`` rows and without those of ``gone`` (load and bucket).

    New rows of other buckets are added to them. The rows move once, to their buckets, and get
    their ``derived`` columns there.
    """
    derived = derived or {}
    old = table.read(only=buckets)
    old = None if old is None else old.drop(*derived)
    if old is not None and gone is not None:
        left = old.withColumn("bucket", table.bucket())
        same = left[LOAD].eqNullSafe(gone[LOAD]) & (left["bucket"] == gone["bucket"])
        old = left.join(gone, same, "left_anti").drop("bucket")
    rows = new if old is None else old.unionByName(new, allowMissingColumns=True)
    marked = mark_current(table.dealt(rows), [table.BUCKET, *keys], order)
    table.commit(marked.withColumns(dict(derived)), buckets, ledger)
    return len(buckets)


def merge_loads(table: FolderTable, rows: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                complete: bool = False, prepare: Callable[[DataFrame], DataFrame] | None = None,
                derived: Mapping[str, Column] | None = None) -> int:
    """Bring the stored rows of some loads to what ``rows`` has of them; returns the buckets written.

    ``rows`` has whole loads, told apart by ``load_id``. A load counts as changed in a bucket if
    its number of rows there or its latest ``ingested_at`` is not the one merged before, or if it has no
    rows there any more; all else is neither read beyond these columns nor written. With
    ``complete``, loads that ``rows`` lacks go as well. Of several rows with the same ``keys`` the
    largest by ``order`` counts. ``prepare`` adds columns to changed rows only, and must keep the keys;
    ``derived`` columns follow from a row's others and are worked out where the row is stored.
    A load of samples that the table lacks adds files to their buckets and rewrites none.
    """
    run = new_run_dir(table.spark, "merged_loads")
    dealt = rows.withColumn("bucket", table.bucket())
    write_parquet(dealt.groupBy(LOAD, "bucket").agg(F.count(F.lit(1)).alias("n_rows"), F.max("ingested_at").alias("last_ingested")), f"{run}/found")
    found, known = table.spark.read.parquet(f"{run}/found"), ledger_of(table)

    def same(a: DataFrame, b: DataFrame, *columns: str):
        return F.lit(True) if not columns else a[columns[0]].eqNullSafe(b[columns[0]]) & same(a, b, *columns[1:])

    changed = found.join(known, same(found, known, LOAD, "bucket", "n_rows", "last_ingested"), "left_anti")
    held = known.where("bucket is not null")
    missing = held.join(found, same(held, found, LOAD, "bucket"), "left_anti")
    if not complete:
        loads = found.select(LOAD).distinct()
        missing = missing.join(loads, same(missing, loads, LOAD), "left_semi")
    # Written out, so that Spark knows how small the list is when it joins the rows.
    write_parquet(changed.select(LOAD, "bucket", F.lit(True).alias("stays")).union(missing.select(LOAD, "bucket", F.lit(False))), f"{run}/changed")
    changed = table.spark.read.parquet(f"{run}/changed")
    buckets = sorted(row[0] for row in changed.select("bucket").distinct().collect())
    if not buckets:
        return 0
    new = dealt.join(changed.where("stays"), same(dealt, changed, LOAD, "bucket"), "left_semi").drop("bucket")
    ledger = known.join(changed, same(known, changed, LOAD, "bucket"), "left_anti").unionByName(
        found.join(changed.where("stays"), same(found, changed, LOAD, "bucket"), "left_semi"), allowMissingColumns=True)
    lost = changed.join(held, same(changed, held, LOAD, "bucket"), "left_semi").select("bucket").distinct()
    rewritten = sorted({row[0] for row in lost.collect()} | set(shared_buckets(table, new, buckets)))
    rebuild(table, prepare(new) if prepare else new, changed, rewritten, ledger, keys, order, derived)
    return len(buckets)


def withdraw_load(table: FolderTable, load_id: str, keys: Sequence[str], order: Sequence[str]) -> int:
    """Take one load back: rows it had replaced count again. Returns the buckets rewritten.

    Only the load's own rows and replaced ones meet by key. Rows that count and stay are written
    from where they are read, without a shuffle or a sort.
    """
    known = ledger_of(table)
    buckets = sorted(row[0] for row in known.where(F.col(LOAD) == load_id).select("bucket").distinct().collect())
    if not buckets:
        return 0
    held, gone = table.read(only=buckets), F.col(LOAD).eqNullSafe(F.lit(load_id))
    staying = held.where(F.col(CURRENT) & ~gone).withColumn(table.BUCKET, table.bucket())
    # A withdrawn row that counted comes first of its key, and the next one takes its place.
    place = Window.partitionBy(table.BUCKET, *keys).orderBy(F.desc(CURRENT), *[F.desc_nulls_last(c) for c in order])
    replaced = (table.dealt(held.where(F.col(CURRENT) == gone)).withColumn(CURRENT, F.lag(gone, 1, False).over(place))
                .where(~gone))
    ledger = known.where(~F.col(LOAD).eqNullSafe(F.lit(load_id)))
    with setting(table.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        table.commit(staying.unionByName(replaced), buckets, ledger)
    return len(buckets)


def merge_batch_once(table: FolderTable, rows: DataFrame, batch: int, keys: Sequence[str], order: Sequence[str]) -> int:
    """Merge a numbered batch of a stream; a batch that is merged already changes no file.

    Loads may be cut into several batches. New samples add files to their buckets, and only buckets
    of samples that the table holds are rewritten. Returns the buckets written.
    """
    last = ledger_of(table).agg(F.max("batch")).first()[0]
    if last is not None and batch <= last:
        return 0
    buckets = sorted(row[0] for row in rows.select(table.bucket()).distinct().collect())
    if not buckets:
        return 0
    ledger = table.spark.createDataFrame([(None, None, None, None, batch)], LEDGER)
    rebuild(table, rows, None, shared_buckets(table, rows, buckets), ledger, keys, order)
    return len(buckets)


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], unique: bool = True) -> DataFrame:
    """The keys whose rows differ between two states of a table, and how: added, changed or removed.

    Nulls equal nulls, and numbers that differ by rounding only are the same. Where several rows
    may share a key (``unique=False``), they are compared one by one, in the order of their values.
    """
    values = [field for field in after.schema if field.name not in keys]
    if not unique:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*[field.name for field in values]))
        before, after = before.withColumn("place", place), after.withColumn("place", place)
        keys = [*keys, "place"]

    def differs(name: str, kind: DataType) -> Column:
        a, b = F.col(f"old.{name}"), F.col(f"new.{name}")
        if not isinstance(kind, (DoubleType, FloatType)):
            return ~a.eqNullSafe(b)
        near = F.abs(a - b) < ROUNDING * F.greatest(F.abs(a), F.abs(b))
        return ~(a.eqNullSafe(b) | F.coalesce(near, F.lit(False)))

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*keys, F.struct(F.lit(True).alias("is_there"), *[field.name for field in values]).alias(name))

    changed = reduce(lambda found, field: found | differs(field.name, field.dataType), values, F.lit(False))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(changed, "changed")
    return packed(before, "old").join(packed(after, "new"), list(keys), "full_outer").select(*keys, change.alias("change")).where("change is not null")


def replace_changed(table: FolderTable, rows: DataFrame, keys: Sequence[str], unique: bool = True) -> dict[str, int]:
    """Make a stored table equal to ``rows``, writing only buckets with differences; counts them by kind."""
    held = table.read()
    found = rows.withColumn("change", F.lit("added")) if held is None else row_changes(held, rows, keys, unique)
    changes = written_out(found.groupBy("change", table.bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("n")), "changes").collect()
    buckets = sorted({row["bucket"] for row in changes})
    if buckets:
        table.commit(rows.where(table.bucket().isin(buckets)), buckets)
    counts = Counter()
    for row in changes:
        counts[row["change"]] += row["n"]
    return counts


def append_unseen(table: FolderTable, batch: DataFrame, key: str) -> int:
    """Add the rows whose ``key`` the table lacks, as new files only; returns their number."""
    held = table.read()
    new = batch if held is None else batch.join(held.select(key), key, "left_anti")
    path = f"{new_run_dir(table.spark, 'appended')}/rows"
    write_parquet(new, path)
    new = table.spark.read.parquet(path)
    count = new.count()
    if count or held is None:
        table.commit(new)
    return count
