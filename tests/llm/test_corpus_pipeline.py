"""Stages of the corpus pipeline on rows that share a doc_id or have none."""

from __future__ import annotations

from corpus_pipeline import distinct_documents


def test_texts_that_share_an_id_are_judged_each_for_itself(spark):
    # Texts made up for the test.
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(100))
    other = "zebras graze quietly near the old stone bridge at dawn"
    rows = [(3, long), (5, "a " + long), (5, other), (5, other), (None, long + " b"), (None, "nobody has numbered this one yet")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {tuple(row) for row in distinct_documents(spark, docs, "").collect()}
    assert kept == {rows[0], rows[2], rows[5]}
