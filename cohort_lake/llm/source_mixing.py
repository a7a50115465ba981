"""Mix document sources to target sizes by a hash threshold per source.

Every document has a fixed hash. A source that must give a share of its words gives the
documents whose hash lies below a threshold, so a smaller mix is always part of a larger
one and reruns agree. The threshold comes from a histogram of words by source and hash
bucket: whole buckets below the budget are taken, and only the bucket in which the budget
ends is looked at document by document. The documents themselves are never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.llm.common import count_words, read_table, stage

BUCKET_BITS = 12
HASH_BITS = 63


def document_hash(doc_id: Column, seed: int = 17) -> Column:
    """Non-negative 63-bit hash; rows that share an id (or have none) share the hash."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 64 - HASH_BITS)


def source_targets(totals: DataFrame, budget_share: float, weights: Sequence[float],
                   max_repeats: float) -> DataFrame:
    """Split a budget over sources by weight, none above ``max_repeats`` times its size.

    ``totals`` has one row per source: ``source``, ``source_size``. Weights repeat over the
    sources in code-point order, null last. What a capped source cannot take is shared by
    the others in proportion to their weights, which ends at ``min(cap, level * weight)``
    for one common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy("ratio", "place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.select("source", "source_size", (F.row_number().over(by_name) - 1).alias("place")).select(
        "*", F.get(cycle, F.col("place") % len(weights)).alias("weight"),
        (max_repeats * F.col("source_size")).alias("cap"))
    total = F.sum("source_size").over(Window.partitionBy())
    left = ranked.select(
        "*", (F.col("cap") / F.col("weight")).alias("ratio"), (budget_share * total).alias("budget"))
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = left.select("*", (
        (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ).alias("level"))
    level = F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "level"))).over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(level["level"] * F.col("weight"), F.col("cap"))).alias("target"))


def mixing_thresholds(docs: DataFrame, budget_share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                      max_repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Document sizes, and per source the whole repeats and the hash threshold of the mix.

    Returns ``(sizes, thresholds)``. ``sizes`` has doc_id, source, hash and size of every
    document. A document is taken ``whole`` times, and once more if its hash is at most
    ``cut``. The last document taken is the one that ends nearest to the target.
    """
    sizes = stage(docs.select("doc_id", "source", document_hash(F.col("doc_id")).alias("hash"),
                              count_words(F.col("text")).alias("size")), "document_sizes")
    bucket = F.shiftright("hash", HASH_BITS - BUCKET_BITS)
    histogram = stage(sizes.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "size_histogram")
    targets = source_targets(histogram.groupBy("source").agg(F.sum("words").alias("source_size")),
                             budget_share, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = stage(targets.select("*", whole.alias("whole")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest")), "source_targets")

    def running(order: str) -> Column:
        return F.sum("words").over(Window.partitionBy("source").orderBy(order))

    filled = histogram.select("source", "bucket", (running("bucket") - F.col("words")).alias("below"), "words")
    edge = (filled.alias("f").join(plan.alias("p"), F.col("f.source").eqNullSafe(F.col("p.source")))
            .where((F.col("below") <= F.col("rest")) & (F.col("rest") < F.col("below") + F.col("words")))
            .select("p.source", "bucket", "below", "rest"))
    in_edge = (sizes.alias("s").join(edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                                     & (F.shiftright("s.hash", HASH_BITS - BUCKET_BITS) == F.col("e.bucket")))
               .groupBy("e.source", "e.bucket", "e.below", "e.rest", "s.hash").agg(F.sum("size").alias("words")))
    reached = in_edge.select("source", "bucket", "rest", "hash", "words", (F.col("below") + running("hash")).alias("reached"))
    first_hash = F.shiftleft(F.col("bucket").cast("long"), HASH_BITS - BUCKET_BITS)
    cuts = reached.groupBy("source").agg(F.coalesce(
        F.max(F.when(2 * F.col("reached") - F.col("words") <= 2 * F.col("rest"), F.col("hash"))),
        F.min(first_hash) - 1).alias("cut"))
    thresholds = (plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
                  .select("p.source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")))
    return sizes, stage(thresholds, "source_thresholds")


def _repeats(hashed: Column, max_repeats: int) -> Column:
    return F.least(F.col("t.whole") + F.when(hashed <= F.col("t.cut"), 1).otherwise(0), F.lit(max_repeats))


def mix_sources(docs: DataFrame, budget_share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
                max_repeats: int = 2) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix takes it, columns unchanged.

    Rows without a source form a source of their own. Rows with equal ids are taken alike.
    Texts without words cost nothing and follow their hash like any other.
    """
    _, thresholds = mixing_thresholds(docs, budget_share, weights, max_repeats)
    times = _repeats(document_hash(F.col("d.doc_id")), max_repeats).cast("int")
    copy = "copy of the row"
    return (docs.alias("d").join(thresholds.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", F.explode(F.array_repeat(F.lit(1), times)).alias(copy)).drop(copy))


def mix_report(docs: DataFrame, budget_share: float = 1.5, weights: Sequence[float] = (3, 1, 2),
               max_repeats: int = 2) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes."""
    sizes, thresholds = mixing_thresholds(docs, budget_share, weights, max_repeats)
    return (sizes.alias("s").join(thresholds.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
            .select("s.doc_id", "s.size", "t.source_size", "t.target",
                    (F.col("s.size") * _repeats(F.col("s.hash"), max_repeats)).alias("taken")))


def mix_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents to 150 % of their words, sources weighted 3, 1, 2 in turn."""
    return mix_report(read_table(spark, sf_dir, "documents"))
