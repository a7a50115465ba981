"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from cohort_lake.llm.components import connected_components
from pyspark.sql import functions as F

from cohort_lake.llm.jaccard_join import likely_among, near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def components_by_pairs(texts: dict[int, str | None], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc, text in texts.items():
        words = (text or "").encode().lower().split()
        size = min(width, len(words))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    root = {doc: doc for doc in texts}

    def find(doc: int) -> int:
        return doc if root[doc] == doc else find(root[doc])

    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in texts}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_same_components_as_all_pairs(spark, width, percent):
    """Families of edited copies of made-up texts, with a line that many texts share."""
    draw = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(900)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one two", 4: "ONE two", 5: "one two three", 6: "Ünï x y z"}
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([4, 30, 120, 260]))]
        for edits in [0, 0, 1, 1, 2, 3, 5, 8, 12]:
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            texts[len(texts)] = " ".join(copy) + "\na line that many of the texts have in common" * draw.choice([0, 1])
    docs = spark.createDataFrame([(doc, text, "x") for doc, text in texts.items()], SCHEMA)
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates(docs, width, percent).collect()}
    assert found == components_by_pairs(texts, width, percent)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d", ""), (7, "a b c d", ""), (None, "a b c d", ""), (None, "q r s t", ""), (9, None, "")], SCHEMA)
    found = sorted((row.doc_id or 0, row.n_shingles, row.component_id or 0) for row in near_duplicates(docs, 3, 90).collect())
    assert found == [(0, 2, 0), (0, 2, 7), (7, 2, 7), (7, 2, 7), (9, 0, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 100L, 101L"))
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**{node: 0 for node in range(41)}, 100: 100, 101: 100}


def test_key_filter_lets_every_key_pass_and_few_others(spark):
    table = spark.range(20_000).select("id", F.xxhash64("id").alias("text_key"))
    passed = {r.id for r in table.where(likely_among(table.where("id < 5000"))("text_key")).select("id").collect()}
    assert set(range(5000)) <= passed
    assert len(passed) < 5100
