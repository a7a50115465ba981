"""The encoder against SentencePiece's own unigram search over the same pieces and scores."""

from __future__ import annotations

import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cohort_lake.llm.unigram_tokenizer import MARKER, Encoder, decode, default_model, load_vocabulary, tokenize

TEXTS = [
    "The and attion to thanedble the, anea.", "", " ", "  two  blanks ", "line\n\nline\n", "tab\tand\r\n",
    "Ünï çödé 漢字 \U0001f600", "abcdefgh" * 40, "x" + " " * 40 + "y", "</s> <s> <0x41>", "don't, stop-it 3.14",
]


def field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field of a small number."""
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model())


@pytest.fixture(scope="module")
def reference(vocabulary) -> SentencePieceProcessor:
    """A unigram model with the vocabulary's pieces and log scores."""
    bpe = SentencePieceProcessor(model_file=default_model())
    pieces = b"".join(field(1, field(1, bpe.id_to_piece(i).encode()) + field(2, float(vocabulary.scores[i])) + field(
        3, 2 if bpe.is_unknown(i) else 3 if bpe.is_control(i) else 6 if bpe.is_byte(i) else 1)) for i in range(bpe.vocab_size()))
    trainer = field(2, field(3, 1) + field(4, bpe.vocab_size()) + field(35, 1))
    normalizer = field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    return SentencePieceProcessor(model_proto=pieces + trainer + normalizer)


def test_same_pieces_as_sentencepiece(vocabulary, reference):
    for text, ids in zip(TEXTS, Encoder(vocabulary).encode(TEXTS), strict=True):
        assert [reference.id_to_piece(i) for i in ids.tolist()] == reference.encode(text, out_type=str), text


def test_same_pieces_on_documents(spark, data_dir, vocabulary, reference):
    texts = [row.text for row in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").limit(60).collect()]
    for text, ids in zip(texts, Encoder(vocabulary, cache_size=10).encode(texts), strict=True):
        expected = reference.encode(text)
        if ids.tolist() != expected:  # ties and rounding may differ, the total score may not
            assert np.isclose(vocabulary.scores[ids].sum(), vocabulary.scores[expected].sum(), rtol=1e-5)


def test_round_trip_of_odd_rows(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "a b", None), (3, "", "b"), (4, MARKER, "c"), (5, "w" * 50_000, "c")],
                                 "doc_id long, text string, pieces string")
    found = tokenize(docs, default_model(), ["doc_id"]).collect()
    assert sorted((row.doc_id or 0, row.n_pieces > 0, row.round_trip) for row in found) == [
        (0, True, True), (1, False, True), (1, False, True), (3, False, True), (4, True, False), (5, True, True)]
    assert tokenize(docs.limit(0), default_model(), ["doc_id"]).count() == 0


def test_decoding_broken_bytes(vocabulary):
    assert decode(np.array([vocabulary.first_byte + 32, vocabulary.first_byte + 0xE6]), vocabulary) == "�"
