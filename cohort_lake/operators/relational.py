"""Generic relational operators expressed with the DataFrame API.

They add what Spark has no single call for: keep-best-row, last-N per key,
point-in-interval join, latest state per key, and dimension key lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def best_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (which should be a total order).

    Expressed as ``row_number() = 1``; Catalyst plans it as a WindowGroupLimit so
    each map task keeps only its best row per key before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def latest_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
             rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows per key under ``order``; optionally keep the rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def _first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` with every other column as tie-break.

    A ``row_number() = 1`` filter is planned as a WindowGroupLimit: each map
    task keeps only its best row per key before the shuffle, so a hot key costs
    one row per task in the exchange, and no struct aggregate (which would fall
    back to a sort-based aggregation) is needed.
    """
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    return best_row(df, keys, [*order, *rest])


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per key holding the row with the largest ``order`` tuple."""
    return _first_by(df, keys, [c.desc_nulls_last() for c in _cols(order)])


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]) -> DataFrame:
    """One row per key holding the row with the smallest ``order`` tuple."""
    return _first_by(df, keys, [c.asc_nulls_last() for c in _cols(order)])


def interval_join(points: DataFrame, intervals: DataFrame, *, contig: str = "chromosome",
                  point: str = "position", start: str = "start_position",
                  end: str = "end_position", how: str = "left",
                  bin_size: int = 100_000, interval_contig: str | None = None) -> DataFrame:
    """Join each point to every interval containing it (both ends inclusive).

    The interval side is exploded into fixed-width bins along its contig and the
    join is an equi-join on ``(contig, bin)`` plus the containment predicate, so
    there is never a nested loop and a whole chromosome never lands in one task.
    Each point falls in exactly one bin, so no de-duplication is needed. Spark
    broadcasts the interval side on its own when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides shuffle on
    ``(contig, bin)``. With ``how='left'`` points inside no interval are kept
    once with null interval columns.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    icontig = interval_contig or contig
    b = F.lit(int(bin_size))
    binned = (intervals
              .withColumn("__bin", F.explode(F.sequence(F.floor(F.col(start) / b),
                                                        F.floor(F.col(end) / b))))
              .withColumnRenamed(icontig, "__icontig"))
    p = points.withColumn("__pbin", F.floor(F.col(point) / b))
    cond = ((p[contig] == binned["__icontig"]) & (p["__pbin"] == binned["__bin"])
            & (binned[start] <= p[point]) & (p[point] <= binned[end]))
    joined = p.join(binned, cond, how)
    return joined.drop("__pbin", "__bin", "__icontig")


def lookup_key(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]] | str,
               key_col: str, alias: str | None = None) -> DataFrame:
    """Left-join a dimension's surrogate key onto a fact.

    ``on`` pairs fact columns with dimension columns. The dimension side is
    reduced to the join columns and the key, so only a narrow projection is
    shuffled or broadcast.
    """
    pairs = [(on, on)] if isinstance(on, str) else list(on)
    out_name = alias or key_col
    d = dim.select(*[F.col(dc).alias(f"__d{i}") for i, (_, dc) in enumerate(pairs)],
                   F.col(key_col).alias(f"__key_{out_name}"))
    cond = None
    for i, (fc, _) in enumerate(pairs):
        c = fact[fc] == d[f"__d{i}"]
        cond = c if cond is None else cond & c
    out = fact.join(d, cond, "left").withColumnRenamed(f"__key_{out_name}", out_name)
    return out.drop(*[f"__d{i}" for i in range(len(pairs))])


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, treating null as equal to null."""
    cond = F.lit(False)
    for a, b in zip(left, right):
        cond = cond | ~a.eqNullSafe(b)
    return cond
