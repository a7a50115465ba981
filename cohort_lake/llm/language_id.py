"""Language proportions of whole documents, by expectation-maximisation.

A language is a distribution over hashed letter trigrams. A document's trigrams are taken
as drawn from a mixture of languages, whose proportions EM estimates. The set of languages
grows from the single best one: another is added only while it raises the log-likelihood
by more than a penalty, so foreign names and quotes do not make a document bilingual.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import read_table, stage

SLOT_BITS = 15
SLOTS = 1 << SLOT_BITS
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    probabilities: np.ndarray  # languages x trigram slots


def letter_table() -> np.ndarray:
    """For each of the first 65,536 code points, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x10000)), bool, 0x10000)


def trigram_slots(text: str, letters: np.ndarray) -> np.ndarray:
    """Hash slots of the lower-cased letter trigrams; everything else counts as a blank."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(letters[np.minimum(codes, 0xFFFF)], codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return (mixed >> np.uint32(32 - SLOT_BITS))[codes[1:-1] != 32]


def learn_languages(labelled: DataFrame, documents_per_language: int = 1000) -> LanguageModel:
    """Trigram distributions from rows of ``text`` and ``lang`` (nulls are left out).

    Fits on a sample of about ``documents_per_language`` documents of each language, chosen
    by a hash of the text; the driver receives the summed trigram counts only.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = stage(known.groupBy("lang").agg(F.count("*").alias("documents")), "language_sizes")
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.join(sizes, "lang").where(share * F.col("documents") < documents_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters, totals = letter_table(), {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                seen = np.bincount(trigram_slots(text, letters), minlength=SLOTS)
                totals[lang] = totals.get(lang, 0) + seen
        for lang, seen in totals.items():
            slots = np.flatnonzero(seen)
            yield pd.DataFrame({"lang": lang, "slot": slots, "seen": seen[slots]})

    counted = sample.mapInPandas(count, "lang string, slot long, seen long").groupBy("lang", "slot").agg(
        F.sum("seen").alias("seen")).toPandas()
    languages = sorted(counted["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    rows = counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(int)
    np.add.at(table, (rows, counted["slot"].to_numpy(int)), counted["seen"].to_numpy(float))
    return LanguageModel(languages, (table / table.sum(axis=1, keepdims=True)).astype(np.float32))


def proportions(counts: np.ndarray, likely: np.ndarray, penalty: float, steps: int = 12) -> dict[int, float]:
    """Share of each language in a document, for the set with the best penalised likelihood.

    ``counts`` are trigram counts and ``likely`` their probabilities by language. The
    log-likelihood is concave in the proportions, so its slope towards a new language
    bounds what adding it can gain; EM only runs where that bound exceeds the penalty.
    """
    total = float(counts.sum())
    price = penalty * np.log(total + 1)
    score = np.log(likely) @ counts
    chosen = [int(score.argmax())]
    shares, best = np.ones(1), float(score.max())
    while len(chosen) < len(likely):
        slope = likely @ (counts / (shares @ likely[chosen])) - total
        slope[chosen] = -np.inf
        if slope.max() <= price:
            break
        tried = [*chosen, int(slope.argmax())]
        mix, part = np.append(shares * 0.8, 0.2), likely[tried]
        for _ in range(steps):
            mix = mix * (part @ (counts / (mix @ part))) / total
        value = float(np.log(mix @ part) @ counts)
        if value - best <= price:
            break
        chosen, shares, best = tried, mix, value
    return dict(zip(chosen, (float(share) for share in shares), strict=True))


def detect_languages(docs: DataFrame, model: LanguageModel, keep: list[str], penalty: float = 6.0) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred``, its ``score`` and all ``lang_shares``.

    ``score`` is the share of the predicted language. Texts that are null or hold no letter
    get ``und`` with score 0, and so does every text when the model knows no language.
    """
    languages, probabilities = model

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = letter_table()
        for batch in batches:
            found = []
            for text in batch["text"]:
                if not languages or text is None or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0, {}))
                    continue
                seen = np.bincount(trigram_slots(text, letters), minlength=SLOTS)
                slots = np.flatnonzero(seen)
                shares = proportions(seen[slots].astype(np.float32), probabilities[:, slots], penalty)
                top = max(shares, key=shares.get)
                found.append((languages[top], min(shares[top], 1.0), {languages[k]: v for k, v in shares.items()}))
            result = pd.DataFrame(found, columns=["lang_pred", "score", "lang_shares"])
            yield pd.concat([batch[keep].reset_index(drop=True), result], axis=1)

    kept = docs.select(*keep).schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*keep, "text").mapInPandas(
        detect, f"{schema}, lang_pred string, score double, lang_shares map<string, double>")


def is_held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")).select("text", "lang"))
    return detect_languages(docs.select("doc_id", "held_out", "text"), model, ["doc_id", "held_out"])
