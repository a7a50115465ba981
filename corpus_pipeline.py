"""From raw documents to tokens for training, stage by stage.

Every stage works on all documents that its predecessor kept, and is written before the
next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.llm.common import read_table, stage
from cohort_lake.llm.jaccard_join import near_duplicates
from cohort_lake.llm.quality_cascade import keep_good_documents
from cohort_lake.llm.source_mixing import mix_sources
from cohort_lake.llm.suffix_dedup import remove_repeats
from cohort_lake.llm.unigram_tokenizer import default_model, tokenize


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts with one doc_id, or without
    any, are judged each for itself. Rows equal in both count as one.
    """
    keyed = docs.withColumn("row key", F.concat_ws("|", F.col("doc_id").cast("string"), F.md5("text")))
    groups = near_duplicates(keyed.select(F.col("row key").alias("doc_id"), "text")).distinct().select(
        F.col("doc_id").alias("row key"), "component_id")
    first = F.row_number().over(Window.partitionBy("component_id").orderBy(F.asc_nulls_last("doc_id"), "row key"))
    chosen = groups.join(keyed.select("row key", "doc_id").distinct(), "row key").withColumn("place", first).where("place = 1")
    copy = F.row_number().over(Window.partitionBy("row key").orderBy("row key"))
    kept = keyed.join(chosen.select("row key"), "row key", "left_semi").withColumn("copy of the row", copy)
    return kept.where("`copy of the row` = 1").select(*docs.columns)


def unrepeated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones; documents left empty go."""
    left = remove_repeats(docs).where("length(text) > 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_sources(docs)


def document_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids to train on, with the document's id, source and language."""
    return tokenize(docs, default_model(), ["doc_id", "source", "lang"])


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", unrepeated_documents),
    ("source mix", mixed_documents),
    ("pieces", document_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, work in STAGES:
        docs = stage(work(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
