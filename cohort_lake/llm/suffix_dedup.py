"""Remove passages that occurred earlier, by sorting suffixes one bucket at a time.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in the corpus
goes. To find these strings, the suffixes of all documents are sorted by their first
``LENGTH`` bytes, in buckets, so that memory and disk hold one part of them at a time. A
difference cover keeps most suffixes out of that sort: of every ``PERIOD`` positions only
those in ``COVER`` are ranked beforehand, by the ``SAMPLE`` bytes that follow. For any two
equal strings, some shift below ``PERIOD`` takes both starts to cover positions, so a
suffix whose cover samples are all unique repeats nothing and is left out.

Equal strings have equal 64-bit hashes, which stand in for ranks: sorting by hash brings
equal suffixes together in any order of the buckets. Documents travel in blocks, in the
order of their ids; a block sends each bucket its hashes, and gets back one bit for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_lake.llm.common import ARROW_ROWS, read_table, stage
from cohort_lake.llm.shingles import Powers, distinct, groups_of_equals, mixed, running_hash
from cohort_lake.session import setting

LENGTH = 100
PERIOD = 57
# A perfect difference set: every remainder modulo 57 is the difference of two of its members.
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
SAMPLE = LENGTH - PERIOD + 1
BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 16
ROUNDS = 3


class Block:
    """The joined bytes of some documents, with running hashes and document ends."""

    def __init__(self, docs: pa.StructArray, powers: Powers):
        texts = docs.field("text").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = texts.buffers()[2]
        self.raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0]
        self.sums, self.down = running_hash(self.raw, powers)
        self.ends = np.repeat(self.bounds[1:].astype(np.int32), np.diff(self.bounds))

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.down[starts])

    def samples(self) -> tuple[np.ndarray, np.ndarray]:
        """Cover positions with enough bytes left in their document, and their hashes."""
        starts = (np.arange(0, self.raw.size, PERIOD)[:, None] + COVER).ravel()
        starts = starts[starts < self.raw.size]
        starts = starts[starts + SAMPLE <= self.ends[starts]]
        return starts, self.hashes(starts, SAMPLE)

    def suffixes(self, bits: int, received: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes that hold a repeated sample within ``LENGTH`` bytes, and their hashes.

        ``received`` has the buckets' answers: which distinct samples other blocks have too.
        """
        starts, values = self.samples()
        order, groups, sizes = groups_of_equals(values)
        again = answers(values[order[groups]], bits, received) | (sizes > 1)
        marked = starts[order[np.repeat(again, sizes)]]
        steps = np.zeros(self.raw.size + 1, np.int32)
        np.add.at(steps, np.maximum(marked - PERIOD + 1, 0), 1)
        np.add.at(steps, marked + 1, -1)
        near = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
        near = near[near + LENGTH <= self.ends[near]]
        return near, self.hashes(near, LENGTH)


def split_by_bucket(ordered: np.ndarray, bits: int) -> list[np.ndarray]:
    """Ordered hashes by their first ``bits`` bits."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.split(ordered, np.searchsorted(ordered, edges))


def answers(ordered: np.ndarray, bits: int, received: list | None) -> np.ndarray:
    """The bits that the buckets sent back, in the order of the distinct hashes."""
    parts = split_by_bucket(ordered, bits)
    told = {row["bucket"]: row["told"] for row in received or []}
    return np.concatenate([np.unpackbits(np.frombuffer(told[i], np.uint8), count=part.size).astype(bool) if part.size else
                           np.zeros(0, bool) for i, part in enumerate(parts)])


def seen_elsewhere(blocks: list[np.ndarray]) -> np.ndarray:
    """For the distinct hashes of several blocks in a row: whether another block has them."""
    order, _, sizes = groups_of_equals(np.concatenate(blocks))
    elsewhere = np.empty(order.size, bool)
    elsewhere[order] = np.repeat(sizes > 1, sizes)
    return elsewhere


def all_but_first(order: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each value: whether an equal one stands before it."""
    later = np.ones(order.size, bool)
    if order.size:
        later[np.minimum.reduceat(order, groups)] = False
    return later


def seen_earlier(blocks: list[np.ndarray]) -> np.ndarray:
    """For the distinct hashes of several blocks in a row: whether an earlier block has them."""
    order, groups, _ = groups_of_equals(np.concatenate(blocks))
    return all_but_first(order, groups)


def pack_blocks(docs: DataFrame) -> DataFrame:
    """``block`` and its ``docs``; blocks are numbered in the order of doc_id, nulls first."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            docs = batch.column(0)
            texts = docs.field("text")
            sizes = np.array([0 if size is None else size for size in pa.compute.binary_length(texts).to_pylist()], np.int64)
            places = np.cumsum(sizes) // BLOCK_BYTES
            cuts = np.append(np.flatnonzero(np.diff(places, prepend=-1)), len(docs))
            for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                # A copy: a slice would take the texts of the whole batch along.
                part = docs.take(pa.array(np.arange(first, last)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)],
                    ["block", "docs"])
                number += 1

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    packed = ordered.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    kind = packed.schema["doc"].dataType.simpleString()
    return packed.mapInArrow(pack, f"block long, docs array<{kind}>")


def ask_buckets(sent: DataFrame, judge: Callable[[list[np.ndarray]], np.ndarray]) -> DataFrame:
    """Sort each bucket's hashes and answer every block: ``block``, ``bucket`` and ``told``."""
    def answer(bucket: int, blocks: list[int], hashes: list[np.ndarray]) -> pd.DataFrame:
        told = np.split(judge(hashes), np.cumsum([part.size for part in hashes])[:-1])
        return pd.DataFrame({"block": blocks, "bucket": bucket, "told": [np.packbits(part).tobytes() for part in told]})

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, blocks, hashes = None, [], []
        for batch in batches:
            for bucket, block, part in zip(batch["bucket"], batch["block"], batch["hashes"], strict=True):
                if bucket != current and blocks:
                    yield answer(current, blocks, hashes)
                    blocks, hashes = [], []
                current = bucket
                blocks.append(block)
                hashes.append(np.frombuffer(part, np.uint64))
        if blocks:
            yield answer(current, blocks, hashes)

    return sent.repartition("bucket").sortWithinPartitions("bucket", "block").mapInPandas(
        collect, "block long, bucket int, told binary")


def send_hashes(blocks: DataFrame, bits: int, turn: int, rounds: int,
                find: Callable[[Block, dict], np.ndarray]) -> DataFrame:
    """Distinct hashes of every block for the buckets whose turn it is."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i in range(batch.num_rows):
                others = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name != "docs"}
                parts = split_by_bucket(distinct(find(Block(batch.column("docs")[i].values, powers), others)), bits)
                chosen = [k for k, part in enumerate(parts) if part.size and k % rounds == turn]
                yield pa.RecordBatch.from_arrays([
                    pa.array(chosen, pa.int32()), pa.array([others["block"]] * len(chosen), pa.int64()),
                    pa.array([parts[k].tobytes() for k in chosen], pa.binary())], ["bucket", "block", "hashes"])

    return blocks.mapInArrow(send, "bucket int, block long, hashes binary")


def by_block(told: DataFrame, name: str) -> DataFrame:
    return told.groupBy("block").agg(F.collect_list(F.struct("bucket", "told")).alias(name))


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` without the bytes that repeat earlier ones, and what was removed.

    The order is that of doc_id, then text. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept_sha256``. ``text`` holds what is left, without characters cut
    in part, or is dropped with ``keep_text=False``. Null and empty texts stay and have no bytes;
    repeated rows keep their text once. Columns of ``docs`` by the added names are replaced.
    """
    spark = docs.sparkSession
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    kept_columns = [c for c in docs.columns if c not in added and (keep_text or c != "text")]
    with setting(spark, ARROW_ROWS, "1000"):
        blocks = stage(pack_blocks(docs.drop(*added)), "document_blocks")
    bits = max(3, (blocks.count() // BLOCKS_PER_BUCKET).bit_length())
    with setting(spark, ARROW_ROWS, "4"):
        samples = stage(by_block(ask_buckets(
            send_hashes(blocks, bits, 0, 1, lambda block, _: block.samples()[1]), seen_elsewhere), "samples"), "cover_ranks")
        ranked = blocks.join(samples, "block", "left")

        def suffixes(block: Block, others: dict) -> np.ndarray:
            return block.suffixes(bits, others["samples"])[1]

        told = None
        for turn in range(ROUNDS):
            part = stage(ask_buckets(send_hashes(ranked, bits, turn, ROUNDS, suffixes), seen_earlier), "suffix_bucket")
            told = part if told is None else told.union(part)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for i in range(batch.num_rows):
                rows = batch.column("docs")[i].values
                block = Block(rows, powers)
                starts, values = block.suffixes(bits, batch.column("samples")[i].as_py())
                order, groups, sizes = groups_of_equals(values)
                repeats = all_but_first(order, groups)
                repeats[order] |= np.repeat(answers(values[order[groups]], bits, batch.column("suffixes")[i].as_py()), sizes)
                steps = np.zeros(block.raw.size + 1, np.int32)
                gone = starts[repeats]
                steps[gone] += 1
                steps[gone + LENGTH] -= 1
                removed = np.cumsum(steps[:-1]) > 0
                found = []
                for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                    out = removed[a:b]
                    left = block.raw[a:b][~out].tobytes()
                    spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
                    found.append((b - a, int(out.sum()), spans, hashlib.sha256(left).hexdigest(), left))
                sizes, gone, spans, digests, texts = map(list, zip(*found, strict=True))
                columns = {c: rows.field(c) for c in kept_columns}
                if keep_text:
                    missing = rows.field("text").is_null().to_pylist()
                    columns["text"] = pa.array([None if m else t.decode("utf-8", "ignore") for m, t in zip(missing, texts, strict=True)], pa.string())
                columns |= {"n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                            "n_spans": pa.array(spans, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{c}`" for c in kept_columns]).schema)
    with setting(spark, ARROW_ROWS, "4"):
        return stage(ranked.join(by_block(told, "suffixes"), "block", "left").mapInArrow(
            cut, f"{kinds}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"), "unrepeated_documents")


def repeated_passages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes seen earlier are removed."""
    return remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"), keep_text=False)
