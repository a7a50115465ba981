"""Token ids against the tokenizers library, and texts read back from them."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from cohort_lake.llm.pair_merging import Encoder, decode, encode_texts, load_vocabulary

ODD = ["", " ", "   \n\n  a", "<|endoftext|>", "a <|endoftext|>  <|endoftext|><|endoftext|> x'll 12३", "a" * 3000, " " * 2001,
       "՘՘a 1￿", "\U0001f389é" * 300, "\x85\x1c a　b"]


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library(vocabulary_file):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("abest' \n\t1é漢.S", k=rng.randrange(60))) for _ in range(1500)]
    library, vocabulary = Tokenizer.from_file(vocabulary_file), load_vocabulary(vocabulary_file)
    encoder = Encoder(vocabulary, cache_size=500)
    ids = [found for i in range(0, len(texts), 100) for found in encoder.encode(texts[i:i + 100])]
    assert [found.tolist() for found in ids] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [decode(found, vocabulary) for found in ids] == texts


def test_cut_characters_decode_as_in_the_library(vocabulary_file):
    library, vocabulary = Tokenizer.from_file(vocabulary_file), load_vocabulary(vocabulary_file)
    ids = Encoder(vocabulary).encode(["漢字\U0001f389"])[0]
    for cut in range(ids.size):
        assert decode(ids[cut:], vocabulary) == library.decode(ids[cut:].tolist(), skip_special_tokens=False)


def test_rows_keep_their_columns(spark, vocabulary_file):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    encoded = encode_texts(docs, vocabulary_file, ["doc_id", "n_tokens"], texts_at_once=1).collect()
    assert sorted((row["doc_id"] or 0, row["n_tokens"] or "", len(row["ids"]), row["decoded"]) for row in encoded) == [
        (0, "", 0, ""), (1, "x", 2, "one two"), (1, "x", 2, "one two"), (2, "y", 0, "")]
    assert encode_texts(docs.limit(0), vocabulary_file, ["doc_id"]).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
