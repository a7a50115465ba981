"""Encode and decode text with a byte-level BPE vocabulary.

A text is cut at special tokens and into words, and each word starts as its bytes. A segment
tree over the adjacent pairs of a word holds the ranks of their merges: its root names the
leftmost pair of the lowest rank. Merging it changes three leaves and the nodes above them,
and the word is done when no pair in its tree can merge. Trees of many words are worked on
together, one merge each at a time. A worker merges each distinct word once.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import read_table

# How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = np.iinfo(np.int64).max
PLACE_BITS = 32
CELLS_AT_ONCE = 1 << 16


class Vocabulary(NamedTuple):
    tokens: list[bytes]  # what each id decodes to
    byte_ids: np.ndarray  # id of each single byte
    pairs: np.ndarray  # merges as left id * number of ids + right id, sorted
    ranks: np.ndarray  # the rank of each of them
    merged: np.ndarray  # id that the merge of each rank makes
    special: dict[str, int]
    unassigned: str  # class of characters that are letters or numbers in newer versions of Unicode only


def byte_characters() -> dict[str, int]:
    """The visible character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


def newer_characters() -> str:
    """Letters and numbers that Python's own Unicode tables do not know yet, as a regex class.

    Tokenizers split as the older tables do, while ``regex`` already knows these characters.
    """
    known = regex.compile(r"[\p{L}\p{N}]")
    newer = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Cn" and known.match(chr(c))]
    breaks = [i for i in range(len(newer)) if i == 0 or newer[i] != newer[i - 1] + 1]
    return "".join(f"\\U{newer[a]:08x}-\\U{newer[b - 1]:08x}" for a, b in zip(breaks, [*breaks[1:], len(newer)], strict=True))


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, added = stored["model"], stored["added_tokens"]
    plain = (stored["normalizer"] is None and stored["pre_tokenizer"]["type"] == "ByteLevel" and stored["pre_tokenizer"]["use_regex"]
             and not stored["pre_tokenizer"]["add_prefix_space"] and not model["dropout"] and not model["ignore_merges"])
    if not plain or any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"{path}: only plain byte-level vocabularies can be read")
    ids, to_byte = model["vocab"], byte_characters()
    tokens = [b""] * (1 + max([*ids.values(), *(token["id"] for token in added)]))
    for text, number in ids.items():
        tokens[number] = bytes(to_byte[char] for char in text)
    for token in added:
        tokens[token["id"]] = token["content"].encode()
    merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    pairs = np.array([ids[left] * len(tokens) + ids[right] for left, right in merges], np.int64)
    order = np.argsort(pairs)
    single = {to_byte[text]: number for text, number in ids.items() if len(text) == 1}
    return Vocabulary(tokens, np.array([single[byte] for byte in range(256)]), pairs[order], order,
                      np.array([ids[left + right] for left, right in merges]),
                      {token["content"]: token["id"] for token in added}, newer_characters())


class PairTrees:
    """Segment trees over the adjacent pairs of some words, each with ``width`` leaves.

    A node holds the least ``rank * 2**32 + place`` of the pairs below it, so a root names the
    leftmost of the pairs with the lowest rank. Words and trees lie one after the other in
    flat arrays: the place of a token counts from the first word on.
    """

    def __init__(self, words: list[bytes], width: int, vocabulary: Vocabulary):
        self.vocabulary, self.width = vocabulary, width
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        places = np.arange(width)
        inside = (places < sizes[:, None]).ravel()
        self.ids = np.full(inside.size, -1, np.int64)
        self.ids[inside] = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        # The tokens around each one; -1 before the first and after the last.
        every = np.arange(inside.size)
        self.after = np.where((places + 1 < sizes[:, None]).ravel(), every + 1, -1)
        self.before = np.where(every % width > 0, every - 1, -1)
        nodes = np.full((len(words), 2 * width), NO_PAIR)
        nodes[:, width:] = self.priority(every).reshape(len(words), width)
        for first in (1 << level for level in reversed(range(width.bit_length() - 1))):
            nodes[:, first:2 * first] = nodes[:, 2 * first:4 * first].reshape(len(words), first, 2).min(axis=2)
        self.nodes = nodes.ravel()

    def priority(self, at: np.ndarray) -> np.ndarray:
        """Leaf values of the pairs that start at these places."""
        pairs, after = self.vocabulary.pairs, self.after[at]
        wanted = self.ids[at] * len(self.vocabulary.tokens) + self.ids[after]
        found = np.minimum(np.searchsorted(pairs, wanted), pairs.size - 1)
        known = (after >= 0) & (pairs[found] == wanted)
        return np.where(known, self.vocabulary.ranks[found] << PLACE_BITS | at, NO_PAIR)

    def update(self, at: np.ndarray, values: np.ndarray) -> None:
        """Set leaves, then the nodes on their ways to the roots."""
        place = at % self.width
        tree, node = 2 * (at - place), self.width + place
        self.nodes[tree + node] = values
        for _ in range(self.width.bit_length() - 1):
            node = node >> 1
            children = tree + 2 * node
            self.nodes[tree + node] = np.minimum(self.nodes[children], self.nodes[children + 1])

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left: all ids, word by word, and their number in each word."""
        roots = np.arange(1, self.nodes.size, 2 * self.width)
        while True:
            best = self.nodes[roots]
            open_ = best != NO_PAIR
            roots, best = roots[open_], best[open_]
            if not roots.size:
                break
            at = best & ((1 << PLACE_BITS) - 1)
            gone = self.after[at]
            after, before = self.after[gone], self.before[at]
            self.ids[at] = self.vocabulary.merged[best >> PLACE_BITS]
            self.ids[gone] = -1
            self.after[at] = after
            follows = after >= 0
            self.before[after[follows]] = at[follows]
            changed = np.append(at, before[before >= 0])
            self.update(np.append(changed, gone), np.append(self.priority(changed), np.full(gone.size, NO_PAIR)))
        left = self.ids >= 0
        return self.ids[left], left.reshape(-1, self.width).sum(axis=1)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray]]:
    """Place and token ids of each word, in any order."""
    widths = np.array([1 << (len(word) - 1).bit_length() for word in words], np.int64)
    for width in np.unique(widths).tolist():
        places = np.flatnonzero(widths == width).tolist()
        step = max(CELLS_AT_ONCE // width, 1)
        for first in range(0, len(places), step):
            part = places[first:first + step]
            ids, sizes = PairTrees([words[i] for i in part], width, vocabulary).merge()
            yield from zip(part, np.split(ids.astype(np.int32), np.cumsum(sizes)[:-1]), strict=True)


class Encoder:
    """Encodes texts; remembers the ids of up to ``cache_size`` distinct words between calls."""

    def __init__(self, vocabulary: Vocabulary, cache_size: int = 400_000):
        self.vocabulary, self.cache_size = vocabulary, cache_size
        self.known: dict[str, bytes] = {}
        self.words = regex.compile(WORDS)
        self.newer = re.compile(f"[{vocabulary.unassigned}]") if vocabulary.unassigned else None
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or "(?!)")

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order."""
        if self.special.search(text):
            cuts = [(m.start(), m.end()) for m in self.special.finditer(text)]
            ends = [0, *(b for _, b in cuts)]
            parts = [self.split(text[a:b]) for a, b in zip(ends, [*(a for a, _ in cuts), len(text)], strict=True)]
            return parts[0] + [word for (a, b), part in zip(cuts, parts[1:], strict=True) for word in (text[a:b], *part)]
        if self.newer and not text.isascii() and self.newer.search(text):
            return [text[m.start():m.end()] for m in self.words.finditer(self.newer.sub("￿", text))]
        return self.words.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. An empty text has none."""
        if len(self.known) > self.cache_size:
            self.known = {}
        if not self.known:
            self.known = {text: np.int32(number).tobytes() for text, number in self.vocabulary.special.items()}
        split = [self.split(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        for place, ids in merge_words([word.encode("utf-8", "surrogatepass") for word in new], self.vocabulary):
            self.known[new[place]] = ids.tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32) for words in split]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """Text of a sequence of ids; bytes that form no character become U+FFFD."""
    return b"".join(map(vocabulary.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary_file: str, keep: list[str], texts_at_once: int = 500) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the ``ids`` of the text and the text ``decoded`` from them.

    Special tokens in a text become their own ids. Null texts count as empty, which have no
    ids; repeated rows stay. Kept columns may not be called ``ids`` or ``decoded``.
    ``vocabulary_file`` is read once, on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for first in range(0, len(batch), texts_at_once):
                part = batch.iloc[first:first + texts_at_once]
                ids = encoder.encode([text or "" for text in part["text"]])
                yield part[keep].assign(ids=ids, decoded=[decode(found, vocabulary.value) for found in ids])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, *(["text"] if "text" not in keep else [])).mapInPandas(
        encode, f"{schema}, ids array<int>, decoded string")


def token_digests_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    encoded = encode_texts(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), ["doc_id"])
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
