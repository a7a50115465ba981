"""Language, toxicity and neighbour search: held-out accuracy, recall and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohort_lake.llm.language_id import detect_languages, language_job, learn_languages
from cohort_lake.llm.neighbour_graph import nearest_neighbours, split_leaf
from cohort_lake.llm.toxicity import learn_toxicity, toxicity_job


def test_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    known = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null and length(text) > 100").select("doc_id", "lang")
    right = language_job(spark, folder).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_two_languages_in_one_text_and_odd_rows(spark):
    """Two invented languages over different letters."""
    rows = [("aa", "abab baba abba " * 20), ("bb", "xyxy yxyx xyyx " * 20), (None, "zz"), ("aa", None)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    docs = spark.createDataFrame([(1, "abab baba " * 30 + "xyxy yxyx " * 10), (2, None), (3, "123 !?"), (None, "")], "doc_id long, text string")
    found = {row.doc_id: row for row in detect_languages(docs, model, ["doc_id"]).collect()}
    assert found[1].lang_pred == "aa" and 0.7 < found[1].score < 0.8 and set(found[1].lang_shares) == {"aa", "bb"}
    assert [(found[i].lang_pred, found[i].score) for i in (2, 3, None)] == [("und", 0.0)] * 3
    assert detect_languages(docs, learn_languages(docs.limit(0).withColumn("lang", F.lit("x"))), ["doc_id"]).first().lang_pred == "und"


def test_held_out_toxicity(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    caught = found[found["predicted"] == 1]
    assert caught["toxic"].mean() > 0.9 and caught["toxic"].sum() > 0.7 * found["toxic"].sum()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    score = learn_toxicity(docs.limit(0).withColumn("toxic", F.lit(1)))
    assert [row.score for row in score(docs).collect()] == [0.0, 0.0]


def test_neighbours_of_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(60)]
    rows = [(i, vector) for i, vector in enumerate(vectors)] + [(100 + i, vectors[0]) for i in range(30)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [1.0, None] * 4), (204, [1.0]), (None, vectors[1]), (5, vectors[5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, count=7).toPandas()
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    for query, own in found.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        best = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != query][:7]
        assert own.sort_values("rank")["vec_id"].tolist() == best
    assert found["query_id"].nunique() == 9
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_beyond_the_leaves(spark):
    """Leaves far smaller than the table, and a sample too small to split it that far."""
    vectors = np.random.default_rng(2).normal(size=(3000, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, count=10, trees=2, leaf_size=50, sample_rows=40).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = {(20 * i, int(k)) for i, row in enumerate(scores) for k in np.argsort(-row)[:10]}
    assert len(best & set(zip(found["query_id"], found["vec_id"], strict=True))) > 0.98 * len(best)


def test_each_length_is_searched_among_its_own(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [3.0, 1.0]), (3, [5.0]), (4, [-2.0]), (5, [])]
    table = spark.createDataFrame([(i, vector, "x") for i, vector in rows], "vec_id long, embedding array<float>, node string")
    found = nearest_neighbours(table, F.lit(True), count=3).collect()
    assert sorted((row["query_id"], row["rank"], row["vec_id"], row["score"]) for row in found) == [
        (0, 1, 2, 3.0), (0, 2, 1, 2.0), (1, 1, 2, 6.0), (1, 2, 0, 2.0), (2, 1, 1, 6.0), (2, 2, 0, 3.0), (3, 1, 4, -10.0), (4, 1, 3, -10.0)]


def test_a_large_leaf_is_split_by_place_not_by_row():
    """Two far groups whose rows alternate: each ends in parts of its own."""
    side = np.arange(200) % 2
    vectors = np.random.default_rng(4).normal(size=(200, 4)) * 0.01 + np.where(side, 9, -9)[:, None]
    parts = list(split_leaf(vectors, 25, np.random.default_rng(0)))
    assert sorted(np.concatenate(parts)) == list(range(200)) and max(map(len, parts)) <= 25
    assert sum(len(set(side[part])) == 1 for part in parts) >= len(parts) - 2
