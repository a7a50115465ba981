"""Text quality rules run as a short-circuit cascade in the cheapest order.

A document is kept when it passes every rule, so the order of the rules cannot change a
verdict, only its price. :func:`order_rules` times each rule on a sample, counts what it
rejects there and sorts by rejections per second; :func:`passes_all` then chains the rules
so that a rule is evaluated only for documents which all earlier ones let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import let, read_table, split_words, stage

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """A named test; ``passes`` builds the condition from a text and its word array."""

    name: str
    passes: Callable[[Column, Column], Column]


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def count_symbols(text: Column) -> Column:
    return F.coalesce(F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")), F.lit(0)).cast("long")


def count_repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def count_repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside any run of ``window`` words that occurs at least twice in the text.

    Runs are compared by 64-bit hash. Texts without a repeated run, the great majority,
    stop at a distinct count; only the others sort their runs to find the repeated ones.
    """
    def start_of_repeat(runs: Column) -> Callable[[Column, Column], Column]:
        return lambda run, i: F.when(
            (run["print"] == F.get(runs, i - 1)["print"]) | (run["print"] == F.get(runs, i + 1)["print"]), run["at"])

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(
            F.coalesce(F.get(starts, i + 1) - at, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(prints: Column) -> Column:
        runs = F.sort_array(F.transform(prints, lambda p, i: F.struct(p.alias("print"), i.alias("at"))))
        starts = let(runs, lambda x: F.array_compact(F.transform(x, start_of_repeat(x))))
        return let(F.sort_array(starts), covered)

    prints = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, window)))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(let(
        prints, lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0)).otherwise(repeated(p)),
    )).cast("long")


def _share_at_most(part: Column, whole: Column, percent: int) -> Column:
    return 100 * part <= percent * whole


def _length_without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


ENOUGH_WORDS = Rule("enough_words", lambda text, words: F.size(words) >= 20)
FEW_REPEATED_WORDS = Rule("few_repeated_words", lambda text, words: _share_at_most(
    count_repeated_words(words), F.size(words), 30))
BASE_RULES = (ENOUGH_WORDS, FEW_REPEATED_WORDS)

EXTRA_RULES = (
    Rule("few_symbols", lambda text, words: _share_at_most(count_symbols(text), F.size(words), 10)),
    Rule("word_length", lambda text, words: word_chars(words).between(2 * F.size(words), 15 * F.size(words))),
    Rule("few_repeated_lines", lambda text, words: _share_at_most(
        count_repeated_lines(text), F.size(F.split(text, "\n")), 50)),
    Rule("few_capitals", lambda text, words: _share_at_most(
        _length_without(text, "[^\\p{Lu}]+"), _length_without(text, "[^\\p{L}]+"), 30)),
    Rule("mostly_letters", lambda text, words: _share_at_most(
        _length_without(text, "[\\p{L}\\p{M} \\t-\\r]+"), F.length(text), 30)),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 3000, seed: int = 11) -> list[Rule]:
    """Rules by rejections per second of evaluation, best first, measured on a sample.

    The sample holds about ``sample_rows`` texts from all over the table. A rule's cost is
    the time of a count over the sample less that of a count that runs no rule.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    words = stage(docs.select("text").sample(share, seed), "rule_sample").select("text", split_words(F.col("text")).alias("words"))

    def timed(condition: Column) -> tuple[float, int]:
        began = time.monotonic()
        rejected = words.agg(F.count_if(~condition), F.count_if(F.size("words") < 0)).first()[0]
        return time.monotonic() - began, rejected

    timed(F.lit(True))
    idle, _ = timed(F.lit(True))
    value = {}
    for rule in rules:
        seconds, rejected = timed(F.coalesce(rule.passes(F.col("text"), F.col("words")), F.lit(False)))
        value[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda rule: -value[rule.name])


def passes_all(rules: Sequence[Rule], text: Column, words: Column) -> Column:
    """True when every rule passes; evaluation stops at the first that does not.

    A rule whose condition is null (a null text) counts as failed.
    """
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.passes(text, words), verdict).otherwise(F.lit(False))
    return verdict


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + EXTRA_RULES) -> DataFrame:
    """Rows of ``docs`` whose ``text`` passes all ``rules``, with their columns unchanged.

    Null, blank and short texts go; repeated rows are judged alike, so all or none stay.
    """
    ordered = order_rules(docs, rules)
    # Spark moves filters below the columns they use; bound by let, the words are still split once.
    return docs.where(let(split_words(docs["text"]), lambda words: passes_all(ordered, docs["text"], words)))


def quality_report(docs: DataFrame, rules: Sequence[Rule] = EXTRA_RULES) -> DataFrame:
    """Per document: the base measures, whether the base rules fail, and the verdict.

    ``base_failed`` is true below 20 words or when over 30 % of the words lie in repeated
    runs of eight. ``kept`` also needs every rule of ``rules``. One row per input row; a
    null text has no words and is not kept.
    """
    ordered = order_rules(docs, rules)
    text, words = F.col("text"), F.col("words")
    measured = docs.select("doc_id", "text", split_words(text).alias("words")).select(
        "doc_id", "text", "words",
        F.size(words).cast("long").alias("n_words"),
        word_chars(words).alias("word_chars"),
        count_symbols(text).alias("n_symbols"),
        count_repeated_lines(text).alias("n_dup_lines"),
        count_repeated_words(words).alias("n_repeat_words"),
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"),
        F.when(base_failed, F.lit(False)).otherwise(passes_all(ordered, text, words)).alias("kept"),
    )


def quality_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_report(read_table(spark, sf_dir, "documents"))
