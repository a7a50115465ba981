"""Removed passages against a plain scan for strings seen earlier."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohort_lake.llm import suffix_dedup


def scan(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    seen, found = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone[start:start + 100] = [True] * 100
            seen.add(raw[start:start + 100])
        left = bytes(byte for byte, out in zip(raw, gone, strict=True) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone], strict=False))
        found.append((len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return found


@pytest.mark.parametrize("block_bytes", [700, 4 << 20])
def test_same_bytes_as_a_plain_scan(spark, monkeypatch, block_bytes):
    """Made-up texts with copied passages around the length that counts, and runs of one letter."""
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    draw = random.Random(4)
    passage = "".join(draw.choice("abcdé ") for _ in range(400))
    texts: list[str | None] = [None, "", "z" * 350, passage[:99], passage[:100], passage, passage]
    for length in [98, 99, 100, 101, 130, 156, 157, 158, 250]:
        start = draw.randrange(100)
        texts.append("".join(draw.choice("uvwxyz") for _ in range(draw.randrange(150))) + passage[start:start + length] + "tail" * 9)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = suffix_dedup.remove_repeats(docs, keep_text=False).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == scan(texts)


def test_text_that_is_left_and_other_columns(spark):
    draw = random.Random(8)
    long_text = "".join(draw.choice("abcdefgh") for _ in range(180))
    docs = spark.createDataFrame([(None, long_text, "a", 1), (2, long_text + "é!", "b", 2), (2, None, "c", 3)],
                                 "doc_id long, text string, source string, n_bytes int")
    rows = {row.source: row for row in suffix_dedup.remove_repeats(docs).collect()}
    assert (rows["a"].text, rows["b"].text, rows["c"].text) == (long_text, "é!", None)
    assert rows["b"].n_bytes == 183
    assert suffix_dedup.remove_repeats(docs.limit(0)).count() == 0
