"""Point-in-interval join against a brute-force answer, and its physical plan."""

from __future__ import annotations

import random

from cohort_lake.operators.relational import interval_join
from tests.conftest import rows


def _data(spark, seed=7):
    rnd = random.Random(seed)
    genes = []
    for i in range(60):
        chrom = rnd.choice(["chr1", "chr2"])
        start = rnd.randint(1, 5000)
        genes.append((chrom, start, start + rnd.randint(0, 1500), f"G{i}"))
    genes.append(("chr1", 100, 100, "POINT"))         # a one-base gene
    genes.append(("chr1", 1, 9000, "OUTER"))          # nests many others
    points = {(rnd.choice(["chr1", "chr2", "chr3"]), rnd.randint(1, 9000)) for _ in range(400)}
    points |= {("chr1", 100), ("chr1", 9000), ("chr1", 9001)} | {(g[0], g[1]) for g in genes} | {(g[0], g[2]) for g in genes}
    return genes, sorted(points)


def _brute(genes, points):
    out = []
    for c, p in points:
        hits = [g[3] for g in genes if g[0] == c and g[1] <= p <= g[2]]
        out += [(c, p, h) for h in hits] or [(c, p, None)]
    return out


def test_matches_brute_force_for_several_bin_sizes(spark):
    genes, points = _data(spark)
    g = spark.createDataFrame(genes, "chromosome string, start_position long, end_position long, gene string")
    p = spark.createDataFrame(points, "chromosome string, position long")
    expected = sorted(_brute(genes, points), key=lambda r: (r[0], r[1], r[2] is None, r[2] or ""))
    for bin_size in (50, 1000, 100_000):
        got = interval_join(p, g, bin_size=bin_size).select("chromosome", "position", "gene")
        got = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1], r[2] is None, r[2] or ""))
        assert got == expected


def test_inner_join_drops_unmatched(spark):
    genes, points = _data(spark)
    g = spark.createDataFrame(genes, "chromosome string, start_position long, end_position long, gene string")
    p = spark.createDataFrame(points, "chromosome string, position long")
    got = interval_join(p, g, how="inner", bin_size=500)
    assert got.filter("gene is null").count() == 0
    assert got.count() == sum(1 for r in _brute(genes, points) if r[2] is not None)


def test_plan_is_an_equi_join(spark):
    genes, points = _data(spark)
    g = spark.createDataFrame(genes, "chromosome string, start_position long, end_position long, gene string")
    p = spark.createDataFrame(points, "chromosome string, position long")
    plan = interval_join(p, g)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert rows(interval_join(p, g).filter("position = 100 and chromosome = 'chr1'"), "gene")
