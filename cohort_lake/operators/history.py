"""Type-2 history (slowly changing dimension) over successive extracts.

Three forms give the same history:

* ``scd2_history`` builds it from every extract at once with one shuffle on the
  business key and a window over that key's extracts (no driver loop);
* ``scd2_apply`` folds one new extract into an existing history, the way a
  scheduled load would, with a single full-outer join of open versions against
  the extract;
* ``HistoryTable`` keeps a stored history up to date: new extracts meet the open
  versions only, and files with closed versions are never read or written again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.functions.columns import surrogate_key, utc_text
from cohort_lake.operators.relational import null_safe_differs
from cohort_lake.sources.sinks import FolderTable, written_out

OPEN_END = "9999-12-31 00:00:00"


def scd2_history(extracts: DataFrame, key: str, check_cols: Sequence[str], *,
                 ts_col: str = "ingested_at", extract_col: str = "load_id",
                 keep_cols: Sequence[str] | None = None) -> DataFrame:
    """Versions of each key from all extracts, oldest first.

    A key opens a version in its first extract and whenever a check column
    differs (null equals null) from its previous extract; absent or unchanged
    keys keep their open version. ``valid_to`` is the ``ts_col`` of the extract
    that replaced the version, null while open. Repeated rows and a repeated
    extract change nothing.
    """
    keep = list(keep_cols) if keep_cols is not None else [
        c for c in extracts.columns if c not in (key, ts_col, extract_col)]
    cols = [key, *dict.fromkeys([*check_cols, *keep]), ts_col]
    # One row per key and extract time: re-sent copies of an extract collapse.
    rows = extracts.select(*cols).dropDuplicates([key, ts_col])
    w = Window.partitionBy(key).orderBy(ts_col)
    prev = [F.lag(c).over(w) for c in check_cols]
    opens = F.lag(ts_col).over(w).isNull() | null_safe_differs([F.col(c) for c in check_cols], prev)
    versions = rows.withColumn("__opens", opens).filter("__opens").drop("__opens")
    wv = Window.partitionBy(key).orderBy(ts_col)
    return (versions
            .withColumn("valid_to", F.lead(ts_col).over(wv))
            .withColumnRenamed(ts_col, "valid_from")
            .select(key, "valid_from", "valid_to", *[c for c in cols if c not in (key, ts_col)]))


def scd2_apply(history: DataFrame | None, extract: DataFrame, key: str,
               check_cols: Sequence[str], extract_ts, *, ts_col: str = "ingested_at") -> DataFrame:
    """Fold one extract into a history table and return the new history.

    ``extract_ts`` is the extract's timestamp (a Column or literal); rows of the
    extract are de-duplicated on the key first. New keys open a version, changed
    keys close the open one at ``extract_ts`` and open a new one, all other
    versions are carried over unchanged. Applying the same extract twice is a
    no-op.
    """
    ts = extract_ts if hasattr(extract_ts, "alias") else F.lit(extract_ts).cast("timestamp")
    value_cols = [c for c in extract.columns if c not in (key, ts_col, "load_id", "source_uri")]
    new = (extract.dropDuplicates([key]).select(key, *value_cols)
           .withColumn("valid_from", ts).withColumn("valid_to", F.lit(None).cast("timestamp")))
    new = new.select(key, "valid_from", "valid_to", *value_cols)
    if history is None:
        return new
    closed = history.filter(F.col("valid_to").isNotNull())
    open_ = history.filter(F.col("valid_to").isNull())
    o = open_.alias("o")
    n = new.alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    changed = null_safe_differs([F.col(f"o.{c}") for c in check_cols],
                                [F.col(f"n.{c}") for c in check_cols])
    has_open = F.col(f"o.{key}").isNotNull()
    has_new = F.col(f"n.{key}").isNotNull()
    # Open versions: kept as they are unless the extract changes them.
    kept = j.filter(has_open & (~has_new | ~changed)).select("o.*")
    closing = (j.filter(has_open & has_new & changed).select("o.*")
               .withColumn("valid_to", ts))
    opening = j.filter(has_new & (~has_open | changed)).select("n.*")
    cols = history.columns
    return (closed.select(*cols).unionByName(kept.select(*cols))
            .unionByName(closing.select(*cols)).unionByName(opening.select(*cols)))


class HistoryTable(FolderTable):
    """A stored type-2 history with its open and its closed versions in files of their own.

    The table notes which extracts it holds. An extract that is older than the latest of
    those would change closed versions, so it makes :meth:`update` build the history anew.
    """

    OPEN, CLOSED = 0, 1

    def __init__(self, spark: SparkSession, root: str, key: str, check_cols: Sequence[str]):
        super().__init__(spark, root, key, buckets=2)
        self.check_cols = list(check_cols)

    def bucket(self) -> Column:
        return F.when(F.col("valid_to").isNull(), self.OPEN).otherwise(self.CLOSED)

    def update(self, extracts: DataFrame, *, ts_col: str = "ingested_at", extract_col: str = "load_id") -> int:
        """Bring the history up to all of ``extracts``; returns how many of them were new."""
        listed = written_out(extracts.groupBy(extract_col, ts_col).agg(F.count(F.lit(1)).alias("n_rows")), "extracts")
        known, fresh = self.notes(), listed
        if known is not None:
            same = listed[extract_col].eqNullSafe(known[extract_col]) & listed[ts_col].eqNullSafe(known[ts_col]) & (listed["n_rows"] == known["n_rows"])
            fresh = listed.join(known, same, "left_anti")
        found = fresh.agg(F.count(F.lit(1)), F.min(ts_col)).first()
        if not found[0]:
            return 0
        last = None if known is None else known.agg(F.max(ts_col)).first()[0]
        if last is None or found[1] is None or found[1] <= last:
            self.commit(scd2_history(extracts, self.column, self.check_cols, ts_col=ts_col, extract_col=extract_col),
                        [self.OPEN, self.CLOSED], listed)
            return found[0]
        # An open version stands for the extract that opened it: later ones are compared with it.
        current = self.read(only=[self.OPEN])
        standing = current.withColumnRenamed("valid_from", ts_col).drop("valid_to")
        new = extracts.where(F.col(ts_col) > F.lit(last)).drop(extract_col)
        versions = scd2_history(standing.unionByName(new, allowMissingColumns=True), self.column, self.check_cols,
                                ts_col=ts_col, extract_col=extract_col)
        self.commit(versions, [self.OPEN], listed)
        return found[0]


def scd2_dimension(history: DataFrame, key: str, sk_name: str) -> DataFrame:
    """Presentation of a history: surrogate key, effective dates, current flag."""
    rest = [c for c in history.columns if c not in (key, "valid_from", "valid_to")]
    return history.select(
        surrogate_key(key, utc_text("valid_from")).alias(sk_name),
        key,
        F.col("valid_from").alias("eff_from"),
        F.coalesce(F.col("valid_to"), F.lit(OPEN_END).cast("timestamp")).alias("eff_to"),
        F.col("valid_to").isNull().alias("is_current"),
        *rest,
    )
