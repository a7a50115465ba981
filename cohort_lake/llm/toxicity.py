"""Toxicity scores from boosted trees over a few dense text features, then calibrated.

The features are rates, so they hold for any length: words of a learned lexicon, how near
they stand to a second-person pronoun, capitals, punctuation and obfuscated words. The
lexicon is learned from the labels too: words that most often stand in toxic documents.
Isotonic regression on rows the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import read_table, stage
from cohort_lake.llm.language_id import is_held_out

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes".split())
# Digits and signs that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!*", "oieastasi*")
EDGE = ".,;:!?\"'()[]{}<>*#%&$|-_"
OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")


def learn_lexicon(train: DataFrame, least_documents: int = 8, least_rate: float = 0.5) -> frozenset[str]:
    """Words whose documents are toxic at a rate surely above ``least_rate``.

    ``train`` has ``text`` and ``toxic``. The rate is the lower end of a two-sigma interval,
    so a word needs many documents or a clear majority.
    """
    letters = F.regexp_replace(F.lower("text"), "[^\\p{L}\\p{M}]+", " ")
    words = train.select("toxic", F.explode(F.array_distinct(F.split(letters, " "))).alias("word")).where("word != ''")
    counted = words.groupBy("word").agg(F.count("*").alias("n"), F.avg("toxic").alias("rate")).where(
        F.col("n") >= least_documents)
    low = F.col("rate") - 2 * F.sqrt((F.col("rate") * (1 - F.col("rate")) + 1 / F.col("n")) / F.col("n"))
    return frozenset(row["word"] for row in counted.where(low > least_rate).select("word").collect())


def text_features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Feature values of one text; all zero when it is null or blank."""
    words = (text or "").lower().split()
    if not words:
        return [0.0] * 7
    bare = [word.strip(EDGE) for word in words]
    hits = [i for i, word in enumerate(bare) if word in lexicon]
    odd = [m.group() for m in OBFUSCATED.finditer(text)]
    hidden = sum(word.translate(LOOKALIKES) in lexicon for word in bare if OBFUSCATED.search(word)) if odd else 0
    near = 0.0
    if hits:
        persons = np.array([i for i, word in enumerate(bare) if word in SECOND_PERSON])
        if persons.size:
            near = 1.0 / (1.0 + min(int(np.abs(persons - i).min()) for i in hits))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capitals = int(((raw >= 65) & (raw <= 90)).sum())
    marks = int((raw == 33).sum() + (raw == 63).sum())
    return [float(len(hits) + hidden), (len(hits) + hidden) / len(words), float(len({bare[i] for i in hits})), near,
            capitals / raw.size, marks / raw.size, len(odd) / len(words)]


def with_features(docs: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``docs`` without its text, with the vector column ``features``."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(text, lexicon) for text in texts])

    return docs.withColumn("features", array_to_vector(features("text"))).drop("text")


def learn_toxicity(train: DataFrame, rounds: int = 20, depth: int = 3, seed: int = 5) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``score`` (0 to 1) to documents, fitted on ``text`` and ``toxic``.

    Without training rows, or with one label only, the score is the share of label 1.
    """
    train = stage(train.select("text", F.col("toxic").cast("double").alias("toxic")), "toxicity_train")
    rate, labels = train.agg(F.avg("toxic"), F.countDistinct("toxic")).first()
    if labels < 2:
        return lambda docs: docs.drop("text").withColumn("score", F.lit(float(rate or 0.0)))
    lexicon = learn_lexicon(train)
    rows = stage(with_features(train.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3))), lexicon), "toxicity_features")
    fitted, unseen = rows.where("part > 0"), rows.where("part = 0")
    if fitted.agg(F.countDistinct("toxic")).first()[0] < 2 or unseen.isEmpty():
        fitted = unseen = rows
    trees = GBTClassifier(labelCol="toxic", maxIter=rounds, maxDepth=depth, seed=seed).fit(fitted)

    def tree_score(docs: DataFrame) -> DataFrame:
        return trees.transform(docs).withColumn("tree_score", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    steps = IsotonicRegression(featuresCol="tree_score", labelCol="toxic", predictionCol="score").fit(tree_score(unseen))
    return lambda docs: steps.transform(tree_score(with_features(docs, lexicon))).drop("tree_score")


def sample_labelled(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> DataFrame:
    """``text`` and ``toxic`` of about ``sample_rows`` labelled documents, chosen by id hash.

    A document labelled more than once counts as toxic if any of its labels says so.
    """
    known = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stage(known, "toxicity_labels")
    share = min(1.0, sample_rows / max(1, known.count()))
    chosen = stage(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000), "toxicity_sample")
    return docs.join(chosen, "doc_id").where(F.col("text").isNotNull()).select("text", "toxic")


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", is_held_out(F.col("doc_id"), 3, 1).alias("held_out"))
    labels = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id"), 3, 1))
    score = learn_toxicity(sample_labelled(docs, labels))
    return score(docs).select("doc_id", "held_out", F.col("score").cast("double").alias("score"),
                              (F.col("score") >= 0.7).cast("int").alias("predicted"))
