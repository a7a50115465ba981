"""Mined phrases against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cohort_lake.llm.phrase_mining import Slices, mine_phrases

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_phrases(rows, least, percent, most):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in candidates.items():
            for i in range(len(phrase)):
                for j in range(i + 1, len(phrase) + 1):
                    if j - i < len(phrase):
                        longer[phrase[i:j]] = max(longer[phrase[i:j]], a)
        ranked = []
        for phrase, a in candidates.items():
            if 100 * longer[phrase] < percent * a:
                score, k = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(found)


def test_phrases_equal_a_plain_count(spark):
    rng = random.Random(7)
    words = ["the", "The", "of", "New", "york", "São", "x", "漢字", "a'b", "-"]
    rows = [(" ".join(rng.choices(words, [9, 3, 5, 3, 3, 2, 1, 1, 1, 1], k=rng.randrange(60))), rng.choice(["en", "de", None, "und", ""]))
            for _ in range(120)]
    rows += [("new york. city,new\tyork\r\nNEW YORK", "en")] * 9 + [(None, "en"), ("", None), (" ,; ", "fr"), ("one two " * 20_000, "es")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, phrase int, word string")
    for least, percent, most in ((4, 80, 2000), (2, 50, 7)):
        got = sorted(map(tuple, mine_phrases(docs, least, percent, most).select(*COLUMNS).collect()))
        assert got == plain_phrases(rows, least, percent, most)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "text string, lang string")).columns == COLUMNS
    assert mine_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0


def test_stripes_of_frequent_words_are_cut_into_slices():
    slices = Slices(np.array([5], np.uint64), np.array([4]))
    following = (np.arange(8, dtype=np.uint64) << np.uint64(61))
    assert slices.of(np.full(8, 5, np.uint64), following).tolist() == [0, 0, 1, 1, 2, 2, 3, 3]
    assert slices.of(np.full(8, 6, np.uint64), following).tolist() == [0] * 8
