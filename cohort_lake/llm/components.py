"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohort_lake.llm.common import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected to.

    ``edges`` has the columns ``a`` and ``b``, in any direction and with any repeats; nodes
    without an edge to another are left out. Alternates the large-star and small-star steps, which
    hang every node below the smallest neighbour and end after about log(n) rounds. Only
    minima are gathered per node, never its neighbours. Each round is written to the shared
    folder, so a lost executor does not bring back earlier rounds.
    """
    links = stage(edges.where("a != b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "component_links")
    before = None
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        larger = both.where("other > node").join(least, "node").select(
            F.col("other").alias("high"), F.col("least").alias("low")).where("high != low").distinct()
        root = larger.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        smaller = larger.join(root, larger["high"] == root["node"]).select(
            F.col("low").alias("high"), F.col("least").alias("low")).where("high != low").union(
            root.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct()
        links = stage(smaller, "component_links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(members.select(F.col("component").alias("node"), "component").distinct())
