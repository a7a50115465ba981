"""Encode and decode text with a SentencePiece vocabulary as a unigram model.

The pieces lie in a double-array trie and Viterbi search picks the segmentation with the
highest sum of log scores. Blanks become the marker U+2581, as SentencePiece does; a
character that no piece covers falls back to its UTF-8 bytes. No piece continues after a
marker or spans a newline, so a text splits into short stretches at these places without
changing the best segmentation. A worker encodes each distinct stretch once, many at a
time: the search advances through all of them in step.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cohort_lake.llm.common import read_table

MARKER = "▁"
STRETCH = re.compile(f"{MARKER}+[^{MARKER}\n]*|[^{MARKER}\n]+|\n")
UNKNOWN_PRICE = 10.0


class Trie(NamedTuple):
    """Double-array trie over character codes: a child of ``node`` by ``code`` is at
    ``base[node] + code`` if ``parent`` there names ``node``. ``piece`` is -1 at inner nodes."""

    codes: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray


class Vocabulary(NamedTuple):
    trie: Trie
    scores: np.ndarray
    pieces: list[bytes]  # what each id decodes to
    first_byte: int  # id of the piece for byte 0; the other 255 follow
    unknown_score: float


def build_trie(pieces: dict[str, int]) -> Trie:
    alphabet = sorted(set("".join(pieces)))
    codes = np.zeros(0x110000, np.int32)
    codes[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
    tree: dict = {}
    for text, number in pieces.items():
        node = tree
        for char in text:
            node = node.setdefault(int(codes[ord(char)]), {})
        node[0] = number
    size = 4 * sum(map(len, pieces)) + len(alphabet) + 2
    base, parent, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    parent[0] = 0
    free = 1
    todo = [(0, tree)]
    while todo:
        at, node = todo.pop()
        piece[at] = node.get(0, -1)
        keys = np.array(sorted(key for key in node if key), np.int64)
        if not keys.size:
            continue
        while parent[free] != -1:
            free += 1
        start = max(free - int(keys[0]), 0)
        while (parent[start + keys] != -1).any():
            start += 1
        base[at] = start
        parent[start + keys] = at
        todo.extend((start + key, node[key]) for key in keys.tolist())
    return Trie(codes, base, parent, piece)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    A BPE vocabulary has merge ranks in place of log-probabilities. Ranks are turned into
    the log-probabilities of Zipf's law, ``-log(rank) - log(sum of 1 / rank)``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    byte_ids = [i for i in range(size) if model.is_byte(i)]
    normal = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if len(byte_ids) != 256 or any(MARKER in names[i].lstrip(MARKER) or "\n" in names[i] for i in normal):
        raise ValueError("the vocabulary needs byte pieces, and no piece may go on after a blank or hold a newline")
    scores = np.zeros(size)
    scores[normal] = [model.get_score(i) for i in normal]
    if (scores == np.round(scores)).all():
        order = sorted(normal, key=lambda i: (-scores[i], i))
        harmonic = math.log(len(order)) + 0.5772
        scores[order] = -np.log(np.arange(1, len(order) + 1)) - harmonic
    pieces = [b""] * size
    for i in normal:
        pieces[i] = names[i].replace(MARKER, " ").encode()
    for value, i in enumerate(byte_ids):
        pieces[i] = bytes([value])
    return Vocabulary(build_trie({names[i]: i for i in normal}), scores, pieces, byte_ids[0],
                      float(scores[normal].min()) - UNKNOWN_PRICE)


def encode_stretches(stretches: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Best piece ids of every stretch, one after the other, and the number of ids of each."""
    trie, scores, _, first_byte, unknown_score = vocabulary
    text = "".join(stretches)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = trie.codes[points]
    lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    # One more cell than characters for each stretch: the position after its last one.
    shift = np.arange(len(stretches))
    best = np.full(points.size + len(stretches), -np.inf)
    best[starts + shift] = 0.0
    came_from, by_piece = np.zeros(best.size, np.int64), np.full(best.size, -1, np.int64)
    longest_first = np.argsort(-lengths, kind="stable")
    starts, ends, shift, by_length = starts[longest_first], ends[longest_first], shift[longest_first], -lengths[longest_first]
    for step in range(int(lengths.max(initial=0))):
        active = int(np.searchsorted(by_length, -step))
        at, stop, cell = starts[:active] + step, ends[:active], starts[:active] + step + shift[:active]
        value, single = best[cell], np.zeros(active, bool)
        node, row, depth = np.zeros(active, np.int64), np.arange(active), 0
        while row.size:
            code = codes[at[row] + depth]
            child = trie.base[node] + code
            alive = (code > 0) & (trie.parent[child] == node) & (child > 0)
            row, node = row[alive], child[alive]
            depth += 1
            piece = trie.piece[node]
            ending = piece >= 0
            done, piece = row[ending], piece[ending]
            if depth == 1:
                single[done] = True
            target, reached = cell[done] + depth, value[done] + scores[piece]
            better = reached > best[target]
            target = target[better]
            best[target], came_from[target], by_piece[target] = reached[better], cell[done][better], piece[better]
            inside = at[row] + depth < stop[row]
            row, node = row[inside], node[inside]
        target, reached = cell[~single] + 1, value[~single] + unknown_score
        better = reached > best[target]
        target = target[better]
        best[target], came_from[target], by_piece[target] = reached[better], cell[~single][better], -1
    # Walk back from all ends at once, marking the cells on the best paths.
    on_path = np.zeros(best.size, bool)
    cell = ends + shift
    first = starts + shift
    while cell.size:
        open_ = cell > first
        cell, first = cell[open_], first[open_]
        on_path[cell] = True
        cell = came_from[cell]
    cells = np.flatnonzero(on_path)
    owner = np.searchsorted(np.cumsum(lengths + 1), cells, side="right")
    ids = by_piece[cells]
    unknown = ids < 0
    chars = "".join(map(chr, points[cells[unknown] - owner[unknown] - 1]))
    width = np.ones(cells.size, np.int64)
    width[unknown] = [len(char.encode("utf-8", "surrogatepass")) for char in chars]
    ids, spread = np.repeat(ids, width), np.repeat(unknown, width)
    ids[spread] = first_byte + np.frombuffer(chars.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
    return ids.astype(np.int32), np.bincount(np.repeat(owner, width), minlength=len(stretches))


class Index(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts; remembers up to ``cache_size`` distinct stretches between calls."""

    def __init__(self, vocabulary: Vocabulary, cache_size: int = 300_000):
        self.vocabulary, self.cache_size = vocabulary, cache_size
        self.forget()

    def forget(self) -> None:
        self.index = Index()
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. An empty text has none."""
        if len(self.index) > self.cache_size:
            self.forget()
        found = [STRETCH.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        known = len(self.index)
        rows = np.fromiter(map(self.index.__getitem__, chain.from_iterable(found)), np.int64)
        if len(self.index) > known:
            ids, sizes = encode_stretches(list(islice(self.index, known, None)), self.vocabulary)
            self.starts = np.append(self.starts, self.ids.size + np.cumsum(sizes) - sizes)
            self.sizes, self.ids = np.append(self.sizes, sizes), np.append(self.ids, ids)
        sizes = self.sizes[rows]
        reached = np.cumsum(sizes)
        take = np.repeat(self.starts[rows] - reached + sizes, sizes) + np.arange(reached[-1] if rows.size else 0)
        cuts = np.append(0, reached)[np.cumsum([len(stretches) for stretches in found])] if texts else []
        return np.split(self.ids[take], cuts[:-1]) if texts else []


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """Text of a sequence of ids; bytes that form no character become U+FFFD."""
    return b"".join(map(vocabulary.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def tokenize(docs: DataFrame, model_file: str, keep: list[str], texts_at_once: int = 500) -> DataFrame:
    """Columns ``keep`` of ``docs`` with the ``pieces`` of the text, their number and ``round_trip``.

    ``round_trip`` tells whether the pieces decode to the same text. It is false for texts
    that hold the marker character itself, which decodes to a blank. Null texts are treated
    as empty. ``model_file`` is read once, on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for first in range(0, len(batch), texts_at_once):
                part = batch.iloc[first:first + texts_at_once]
                texts = [text or "" for text in part["text"]]
                pieces = encoder.encode(texts)
                yield part[keep].assign(
                    n_pieces=[ids.size for ids in pieces], pieces=pieces,
                    round_trip=[decode(ids, vocabulary.value) == text for ids, text in zip(pieces, texts, strict=True)])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, *(["text"] if "text" not in keep else [])).mapInPandas(
        encode, f"{schema}, n_pieces long, pieces array<int>, round_trip boolean")


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenize_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document, with the vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return tokenize(read_table(spark, sf_dir, "documents"), default_model(), ["doc_id"])
