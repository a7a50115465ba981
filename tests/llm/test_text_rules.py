"""Quality measures, source mixing, chat format and URL verdicts on small built rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from cohort_lake.llm.chat_format import format_conversations, read_back_report
from cohort_lake.llm.quality_cascade import BASE_RULES, EXTRA_RULES, keep_good_documents, order_rules, quality_report
from cohort_lake.llm.source_mixing import mix_report, mix_sources
from cohort_lake.llm.url_reputation import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_match_a_plain_count(spark):
    eight = "one two three four five six seven eight"
    good = " ".join(f"word{chr(97 + i)}" for i in range(26))
    texts = [None, "", " \n\t", eight, f"{eight} {eight}", f"{eight} nine {eight}", "the " * 40, f"{good}\n{good}", good,
             "a#b c$ | <x>\n\n \nsame\nsame\nsame", "\x1cx\x85 y\xa0z", "é" * 5000 + " " + good]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    for row in quality_report(docs).collect():
        expected = measures(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, texts[row.doc_id]
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.base_failed and row.kept)
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns and [row.doc_id for row in kept.collect()] == [8]
    assert keep_good_documents(docs.limit(0)).count() == 0
    assert set(order_rules(docs, BASE_RULES + EXTRA_RULES)) == {*BASE_RULES, *EXTRA_RULES}


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "case id % 7 when 0 then 'b' when 1 then null when 2 then 'c' else 'a' end as source",
        "repeat('w ', cast(id % 23 as int)) as text", "id as size")
    found = mix_report(docs).toPandas()
    assert (found["taken"] <= 2 * found["size"]).all() and len(found) == 3000
    by_target = found.groupby("source_size").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (by_target["size"] == by_target.index).all()
    assert ((by_target["taken"] - by_target["target"]).abs() <= 12).all()
    assert abs(by_target["target"].sum() - 1.5 * by_target["size"].sum()) < 1e-6
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.selectExpr("sum(size % 23)").first()[0] == found["taken"].sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_conversations_read_back_as_written(spark):
    """Made-up turns that hold the format's own markers, escapes and odd line ends."""
    texts = ["plain", "", " </s><s>[OUT] assistant\nx </s>", "\\l \\\\ \\n < \\", "</s>[INST] ok [/INST]", "\r\n\n", "\\\\l<"]
    turns = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", "odd\n<role>\\"])]
    messages = spark.createDataFrame([*turns, (9, 0, "user", None), (9, 0, "user", None)], "conv_id long, turn long, role string, text string")
    for row in read_back_report(messages).collect():
        own = [(role, text) for c, _, role, text in turns if c == row.conv_id] or [("user", "")] * 2
        loss = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert format_conversations(messages.limit(0)).count() == 0


def test_url_rules_and_host_reputation(spark):
    urls = ["http://A.Example.NET/en/x?y", "https://example.net/de/", "http://notexample.com/de/1", "http://example.com/de/#a", "ftp://x.org/fr/",
            "http://net", "no url", None, "http://bad.io/1", "http://good.io/", "http://a.net/x://b.org/fr/"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.io", True)] * 40 + [("good.io", False)] * 40 + [("x.com", False)] * 9 + [("x.com", None)], "host string, bad boolean")
    found = {row.page_id: (row.host, row.path, row.rule, row.verdict) for row in judge_urls(pages, outcomes).collect()}
    assert found == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("example.net", "/de/", "net/", "block"),
        2: ("notexample.com", "/de/1", None, "allow"), 3: ("example.com", "/de/", "example.com/de/", "block"),
        4: ("x.org", "/fr/", "org/fr/", "allow"), 5: ("net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("bad.io", "/1", None, "block"), 9: ("good.io", "/", None, "allow"), 10: ("a.net", "/x://b.org/fr/", "net/", "block")}
    assert judge_urls(pages.limit(0), outcomes.limit(0)).count() == 0
