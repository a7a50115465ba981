"""Fixed phrases of each language, mined with stripes.

A stripe holds, for one prefix, how often each word follows it. The stripe of the empty
prefix counts single words, those of one to three words count longer phrases. Tasks build
stripes for their own texts, and equal prefixes are merged element by element. The merged
stripes answer everything else: an element is the count of a phrase and the total of the
prefix it extends to, and the largest elements around a phrase tell whether it is only a
part of a longer one.

A phrase is never more frequent than its parts. A word is therefore counted after a prefix
only if both are frequent, and longer prefixes only if all their pairs of words are. Bitmaps
of bounded size test this; they let through some others, which the exact counts remove.
The stripes of very frequent prefixes are cut into slices, so no task merges a whole one.

Words travel as 64-bit hashes of language and word. Among a billion different words the
chance that any two share a hash is about 3 %; such words would be counted together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.llm.common import ARROW_ROWS, read_table, stage
from cohort_lake.llm.shingles import Powers, groups_of_equals, mixed, running_hash
from cohort_lake.session import setting

UNKNOWN_LANGUAGE = "und"
# What each byte is: 0 part of a word, 1 a blank between words, 2 the end of a piece.
KIND = np.zeros(256, np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
CHUNK_BYTES = 2 << 20
TEXTS_AT_ONCE = 1000
MOST_ENTRIES = 1_000_000
BITMAP_BITS = 15  # of the bitmaps that Spark builds


class Words(NamedTuple):
    """The words of some texts in order."""

    ids: np.ndarray
    follows: np.ndarray  # whether the word stands after the previous one in the same piece
    owners: np.ndarray  # place of its text
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray


def language_salt(lang: str, powers: Powers) -> np.uint64:
    raw = np.frombuffer(lang.encode() + b"\0", np.uint8)
    return mixed(running_hash(raw, powers)[0][-1:])[0]


def read_words(texts: list[str], langs: list[str], powers: Powers) -> Words:
    """Split texts into words; A-Z count as a-z. A text always ends a piece."""
    encoded = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    kinds = KIND[raw]
    inside = np.zeros(raw.size + 1, np.int8)
    inside[1:] = kinds == 0
    edges = np.flatnonzero(np.diff(inside, append=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    sums, down = running_hash(raw, powers)
    owners = np.searchsorted(np.cumsum([len(part) + 1 for part in encoded]), starts, side="right")
    salts = {lang: language_salt(lang, powers) for lang in set(langs)}
    salt = np.array([salts[lang] for lang in langs], np.uint64)
    ids = mixed((sums[ends] - sums[starts]) * down[starts] + salt[owners])
    return Words(ids, np.diff(pieces, prepend=-1) == 0, owners, starts, ends, raw)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[str]]]:
    """Texts and their languages, a few megabytes at a time."""
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
            if not text:
                continue
            texts.append(text)
            langs.append(UNKNOWN_LANGUAGE if lang is None else lang)
            size += len(text)
            if size >= CHUNK_BYTES:
                yield texts, langs
                texts, langs, size = [], [], 0
    if texts:
        yield texts, langs


def count_words(docs: DataFrame, least: int) -> DataFrame:
    """The empty prefix's stripe of each language: ``lang``, ``word``, ``id`` and ``n``.

    Holds words that occur at least ``least`` times, and a row without a word for the total.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for texts, langs in chunks(batches):
            words = read_words(texts, langs, powers)
            order, groups, sizes = groups_of_equals(words.ids)
            first = order[groups]
            lengths = words.ends[first] - words.starts[first]
            offsets = np.append(0, np.cumsum(lengths))
            places = np.repeat(words.starts[first] - offsets[:-1], lengths) + np.arange(offsets[-1])
            names = pa.LargeStringArray.from_buffers(
                len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.raw[places].tobytes())).cast(pa.string())
            owned = np.bincount(words.owners, minlength=len(texts))
            totals: dict[str, int] = {}
            for lang, size in zip(langs, owned.tolist(), strict=True):
                totals[lang] = totals.get(lang, 0) + size
            yield pa.RecordBatch.from_arrays([
                pa.array([langs[i] for i in words.owners[first].tolist()] + list(totals), pa.string()),
                pa.concat_arrays([names, pa.nulls(len(totals), pa.string())]),
                pa.array(np.append(words.ids[first], np.zeros(len(totals), np.uint64)).view(np.int64)),
                pa.array(np.append(sizes, list(totals.values())).astype(np.int64))], ["lang", "word", "id", "n"])

    counted = docs.select("text", "lang").mapInArrow(count, "lang string, word string, id long, n long")
    return counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull())


class Bitmap(NamedTuple):
    """A test of 64-bit hashes that is true for all it was built from, and for few others."""

    table: np.ndarray
    bits: int

    def test(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(64 - self.bits)
        return self.table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1


def build_bitmap(hashes: DataFrame, most_bits: int = 30) -> Bitmap:
    """Bitmap of the column ``hash``: 16 to 32 bits for each row, and 2**``most_bits`` (128 MB) at most."""
    bits = min(max((16 * hashes.count()).bit_length(), 20), most_bits)
    slot = F.shiftrightunsigned("hash", 64 - bits)
    parts = hashes.groupBy(F.shiftright(slot, BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))).alias("bits"))
    table = np.zeros((1 << bits - BITMAP_BITS, 1 << BITMAP_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return Bitmap(table.ravel(), bits)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + second)


class Slices(NamedTuple):
    """How many slices the stripes of the most frequent first words have; all others have one."""

    words: np.ndarray
    parts: np.ndarray

    def of(self, first: np.ndarray, following: np.ndarray) -> np.ndarray:
        """The slice in which ``following`` is counted; it grows with the hash of the word."""
        if not self.words.size:
            return np.zeros(first.size, np.int64)
        at = np.minimum(np.searchsorted(self.words, first), self.words.size - 1)
        parts = np.where(self.words[at] == first, self.parts[at], 1).astype(np.uint64)
        return ((following >> np.uint64(32)) * parts >> np.uint64(32)).astype(np.int64)


def plan_slices(words: DataFrame, shares: int) -> Slices:
    """Slices for words that make up more than one part in ``shares`` of all; at most ``shares`` do."""
    total = words.where("word is null").agg(F.sum("n")).first()[0] or 0
    often = words.where("word is not null").where(F.col("n") * F.lit(shares).cast("decimal(20,0)") > total)
    found = sorted((row["id"] % 2**64, -(-row["n"] * shares // total)) for row in often.select("id", "n").toLocalIterator())
    return Slices(np.array([i for i, _ in found], np.uint64), np.array([parts for _, parts in found], np.int64))


class Stripes:
    """Counts of the words after each prefix of one length, merged as texts come in."""

    def __init__(self, slices: Slices):
        self.slices, self.parts, self.size = slices, [], 0

    def add(self, columns: list[np.ndarray], counts: np.ndarray) -> None:
        """Merge phrases, given as their first words, second words and so on."""
        if not counts.size:
            return
        order = np.lexsort(columns[::-1])
        columns = [column[order] for column in columns]
        new = np.append(True, np.any([column[1:] != column[:-1] for column in columns], axis=0))
        starts = np.flatnonzero(new)
        self.parts.append(([column[starts] for column in columns], np.add.reduceat(counts[order], starts)))
        self.size += starts.size

    def merge(self) -> None:
        parts, self.parts, self.size = self.parts, [], 0
        if len(parts) == 1:
            self.parts, self.size = parts, parts[0][1].size
        elif parts:
            self.add([np.concatenate(column) for column in zip(*(p for p, _ in parts), strict=True)],
                     np.concatenate([c for _, c in parts]))

    def give(self) -> Iterator[pa.RecordBatch]:
        """One row for each slice of a prefix, then forget them."""
        self.merge()
        for columns, counts in self.parts:
            *prefix, following = columns
            part = self.slices.of(prefix[0], following)
            new = np.append(True, np.any([column[1:] != column[:-1] for column in [*prefix, part]], axis=0))
            starts = np.flatnonzero(new)
            offsets = pa.array(np.append(starts, counts.size).astype(np.int32))
            flat = np.stack([column[starts] for column in prefix], axis=1).ravel().view(np.int64)
            rows = pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(np.arange(starts.size + 1, dtype=np.int32) * len(prefix)), pa.array(flat)),
                pa.array(part[starts]), pa.ListArray.from_arrays(offsets, pa.array(following.view(np.int64))),
                pa.ListArray.from_arrays(offsets, pa.array(counts))], ["prefix", "slice", "following", "counts"])
            for first in range(0, rows.num_rows, 20_000):
                yield rows.slice(first, 20_000)
        self.parts, self.size = [], 0


def count_phrases(docs: DataFrame, known: Bitmap, slices: Slices, pairs: bool, least: int) -> DataFrame:
    """``phrase`` (word ids) and ``a``, its count, for phrases that occur at least ``least`` times.

    With ``pairs``, phrases of two words that ``known`` holds; else phrases of three and four
    words of which ``known`` holds all pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, slices))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, slices = shared.value
        powers, stripes = Powers(), {size: Stripes(slices) for size in ((2,) if pairs else (3, 4))}
        for texts, langs in chunks(batches):
            words = read_words(texts, langs, powers)
            ids = words.ids
            if pairs:
                frequent = known.test(ids)
                joined = words.follows[1:] & frequent[1:] & frequent[:-1]
            else:
                joined = words.follows[1:] & known.test(pair_hash(ids[:-1], ids[1:]))
            for size, found in stripes.items():
                links = size - 1
                whole = np.ones(max(ids.size - links, 0), bool)
                for i in range(links):
                    whole &= joined[i:i + whole.size]
                at = np.flatnonzero(whole)
                found.add([ids[at + i] for i in range(size)], np.ones(at.size, np.int64))
                if found.size > MOST_ENTRIES:
                    found.merge()
                    if found.size > MOST_ENTRIES // 2:
                        yield from found.give()
        for found in stripes.values():
            yield from found.give()

    stripes = docs.select("text", "lang").mapInArrow(
        count, "prefix array<long>, slice long, following array<long>, counts array<long>")
    # The slices of a prefix meet in one task, which then adds up the elements.
    element = F.explode(F.arrays_zip("following", "counts")).alias("element")
    return stripes.repartition("prefix", "slice").select("prefix", "slice", element).groupBy(
        "prefix", "slice", F.col("element.following").alias("word")).agg(F.sum("element.counts").alias("a")).where(
        F.col("a") >= least).select(F.concat("prefix", F.array("word")).alias("phrase"), "a")


def lowest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score of each phrase at its weakest cut, with the counts ``l`` and ``r`` of both parts."""
    size = F.size("phrase")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "phrase", "a", "k", F.slice("phrase", 1, F.col("k")).alias("left"), F.slice("phrase", F.col("k") + 1, size).alias("right"))
    both = cuts.join(totals.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left").join(
        totals.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)").cast("long")
    return both.groupBy("phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "phrase", "a", "cut.score", "cut.l", "cut.r")


def complete_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases without those that are mostly part of a longer one.

    It is enough to look at phrases one word longer: none that is longer still occurs more often.
    """
    size = F.size("phrase")
    inner = phrases.where(size > 2).select(
        F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase"), "a")
    longest = inner.groupBy("phrase").agg(F.max("a").alias("longer"))
    return phrases.join(longest, "phrase", "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).select("phrase", "a")


def spelled(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Adds ``lang`` and replaces the ids in ``phrase`` by the words."""
    others = [c for c in phrases.columns if c != "phrase"]
    named = phrases.select(F.monotonically_increasing_id().alias("row"), "*").select(
        "row", *others, F.posexplode("phrase").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    joined: Column = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ")
    return named.groupBy("row", "lang", *others).agg(joined.alias("phrase")).drop("row")


def count_sequences(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words, as of :func:`count_words`, and frequent phrases of two to four words; both are written."""
    words = stage(count_words(docs, least), "word_stripe")
    slices = plan_slices(words, min(4 * max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 256), 1 << 18))
    known = build_bitmap(words.where("word is not null").select(F.col("id").alias("hash")))
    pairs = stage(count_phrases(docs, known, slices, True, least), "pair_stripes")

    def hash_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("phrase").flatten().to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(pair_hash(ids[::2], ids[1::2]).view(np.int64))], ["hash"])

    known = build_bitmap(pairs.select("phrase").mapInArrow(hash_pairs, "hash long"))
    return words, pairs.union(stage(count_phrases(docs, known, slices, False, least), "phrase_stripes"))


def mine_phrases(docs: DataFrame, least: int = 30, percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language.

    Words stand between blanks, within pieces that end at a line end or one of ``.,;:!?``.
    Phrases occur at least ``least`` times. ``score`` is 2,000,000 times their count ``a``
    divided by the counts ``l`` and ``r`` of the two parts, at the cut where this is lowest.
    A phrase goes if a longer one holds it in at least ``percent`` % of its occurrences.
    ``rank`` goes by score, then count, then spelling. ``n`` counts all words of the language.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count as
    often as they stand there. Other columns of ``docs`` are ignored.
    """
    with setting(docs.sparkSession, ARROW_ROWS, str(TEXTS_AT_ONCE)):
        words, phrases = count_sequences(docs, least)
    named = words.where("word is not null")
    totals = phrases.union(named.select(F.array("id"), "n"))
    best = spelled(lowest_cuts(complete_phrases(phrases, percent), totals), named)
    # The best of several parts first, so the task that ranks a language gets few rows at any size.
    for part in (F.pmod(F.xxhash64("phrase"), F.lit(16)), F.lit(0)):
        order = Window.partitionBy("lang", part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(words.where("word is null").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrases_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))
