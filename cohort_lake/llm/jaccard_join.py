"""Near duplicates by Jaccard similarity of word shingles, through a token-group matrix.

The result is exact: every pair of texts at or above the threshold is in one component.
Comparing all pairs is avoided as follows.

1. Equal shingle sets become one node, however many copies there are.
2. Two sets of similarity t share k of the first ``n - ceil(t * n) + k`` shingles of both, in
   any fixed order and for any k. The order puts rare shingles first, so boilerplate is not
   looked at. Only these shingles are shuffled, and only nodes go on of whose first
   shingles at least k have another holder.
3. Each shared shingle proposes its most typical node as a partner for the others. Links
   that hold form groups of similar documents.
4. The matrix of shingles and groups gives, for each group, the larger groups it may still
   be linked with. Its documents are compared with the shingle union of a group's piece
   first, and only a piece with enough overlap is opened and compared one by one.
   A group needs one link at most, so no group's pairs are ever listed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohort_lake.llm.common import ARROW_ROWS, read_table, stage
from cohort_lake.llm.components import connected_components
from cohort_lake.llm.shingles import Powers, set_key, shingle_set
from cohort_lake.session import setting

SLOT_BITS = 20
REST_BITS = 64 - SLOT_BITS
CHUNKS = 64
PIECE_SIZE = 256
FILTER_BITS = 26
BITMAP_BITS = 15  # of the bitmaps that Spark builds
TEXTS_AT_ONCE = 500


def rarity_ranks(docs: DataFrame, width: int) -> np.ndarray:
    """Rank of each of 2**20 hash slots by the number of documents with a shingle there.

    The table has a fixed size. Each task sends its own counts in pieces, which are added
    up as they arrive.
    """
    size = (1 << SLOT_BITS) // CHUNKS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers, seen = Powers(), np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                slots = (shingle_set(text, width, powers) >> np.uint64(REST_BITS)).astype(np.int64)
                np.add.at(seen, slots, 1)
        for chunk, part in enumerate(np.split(seen, CHUNKS)):
            if part.any():
                yield pd.DataFrame({"chunk": [chunk], "seen": [part.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch["chunk"], batch["seen"], strict=True):
                totals[chunk] = totals.get(chunk, np.zeros(size, np.int64)) + np.frombuffer(part, np.int64)
        for chunk, part in totals.items():
            yield pd.DataFrame({"chunk": [chunk], "seen": [part.tobytes()]})

    schema = "chunk int, seen binary"
    totals = np.zeros((CHUNKS, size), np.int64)
    for row in docs.select("text").mapInPandas(count, schema).repartition("chunk").mapInPandas(add, schema).collect():
        totals[row["chunk"]] = np.frombuffer(row["seen"], np.int64)
    ranks = np.empty(1 << SLOT_BITS, np.uint64)
    ranks[np.argsort(totals.ravel(), kind="stable")] = np.arange(1 << SLOT_BITS, dtype=np.uint64)
    return ranks


def likely_among(keys: DataFrame) -> Callable[[str], Column]:
    """Test of a 64-bit hash column: true for every ``text_key`` of ``keys`` and for few others.

    It looks up one bit in 8 MB, whatever the number of keys. With very many keys more others
    pass, so an exact join has to follow; the test keeps most texts out of its shuffle.
    """
    slot = F.shiftrightunsigned("text_key", 64 - FILTER_BITS)
    parts = keys.groupBy(F.shiftright(slot, BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))).alias("bits"))
    table = np.zeros((1 << FILTER_BITS - BITMAP_BITS, 1 << BITMAP_BITS - 3), np.uint8)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(table.ravel())

    @F.pandas_udf("boolean")
    def likely(hashes: pd.Series) -> pd.Series:
        slots = hashes.to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return pd.Series(shared.value[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 == 1)

    return likely


def ordered_shingles(text: str | None, width: int, powers: Powers, ranks: np.ndarray) -> np.ndarray:
    """The shingle set renamed so that numeric order is the order by rarity."""
    values = shingle_set(text, width, powers)
    slots = (values >> np.uint64(REST_BITS)).astype(np.int64)
    return np.sort(ranks[slots] << np.uint64(REST_BITS) | values & np.uint64((1 << REST_BITS) - 1))


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` must share with any partner."""
    return -(-percent * size // 100)


def least_common(size: int | Column) -> int | Column:
    """Shingles among the first ones that a set of ``size`` has in common with a partner as large."""
    return 1 + size // 20 if isinstance(size, int) else 1 + F.floor(size / 20)


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    return (100 * a >= percent * b) & (100 * b >= percent * a)


def few_before(a: Column, b: Column, sizes: Column, percent: int) -> Column:
    """Whether the shingles that stand before the first common one leave room for the overlap."""
    return (100 + percent) * (a + b) <= (100 - percent) * sizes


def linked(a: Column, b: Column, percent: int) -> Column:
    """Whether two shingle arrays reach the similarity."""
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_shingles"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_shingles"))
    return pairs.join(left, "a").join(right, "b").where(
        linked(F.col("a_shingles"), F.col("b_shingles"), percent)).select("a", "b")


def open_groups(rows: DataFrame, percent: int) -> DataFrame:
    """Links between queries and the groups they were sent to, one for each piece at most.

    ``rows`` has ``group``, ``piece``, ``is_query``, ``node`` and ``shingles``. A piece's members
    arrive first and stay in memory; its queries stream past them.
    """
    columns = rows.columns

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members, index = None, [], None
        for batch in batches:
            found = []
            for group, piece, is_query, node, shingles in zip(*(batch[c] for c in columns), strict=True):
                if (group, piece) != key:
                    key, members, index = (group, piece), [], None
                if not is_query:
                    members.append((node, shingles))
                    continue
                if not members:
                    continue
                if index is None:
                    sizes = np.array([len(s) for _, s in members])
                    held = np.concatenate([s for _, s in members])
                    order = np.argsort(held, kind="stable")
                    index = held[order], np.repeat(np.arange(sizes.size), sizes)[order], sizes
                held, owners, sizes = index
                first, last = np.searchsorted(held, shingles, "left"), np.searchsorted(held, shingles, "right")
                hit = last > first
                if hit.sum() < least_overlap(len(shingles), percent):
                    continue
                first, length = first[hit], (last - first)[hit]
                places = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
                common = np.bincount(owners[places], minlength=sizes.size)
                similar = np.flatnonzero(100 * common >= percent * (sizes + len(shingles) - common))
                if similar.size:
                    found.append((node, members[similar[0]][0]))
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return rows.repartition("group", "piece").sortWithinPartitions("group", "piece", "is_query").mapInPandas(
        compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``n_shingles`` and ``component_id``.

    Two documents are linked when the sets of their ``width``-word shingles (A-Z in lower
    case) have a Jaccard similarity of at least ``percent`` %. ``component_id`` is the
    smallest doc_id reachable by links. A text with fewer words is one shingle; a null or
    blank text has none, is linked with nothing and is its own component. Rows without a
    doc_id take part but never name a component, unless all its rows lack one.
    """
    with setting(docs.sparkSession, ARROW_ROWS, str(TEXTS_AT_ONCE)):
        return label_components(docs, width, percent)


def label_components(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The work of :func:`near_duplicates`; all Python steps are written before it returns."""
    ranks = docs.sparkSession.sparkContext.broadcast(rarity_ranks(docs, width))

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            keys, sizes, firsts = [], [], []
            for text in batch["text"]:
                shingles = ordered_shingles(text, width, powers, ranks.value)
                keys.append(set_key(shingles))
                sizes.append(shingles.size)
                firsts.append(shingles[:shingles.size - least_overlap(shingles.size, percent) + least_common(shingles.size)].view(np.int64))
            yield batch[["doc_id", "text_key"]].assign(node=keys, n_shingles=sizes, firsts=firsts)

    def whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        powers = Powers()
        for batch in batches:
            found = [ordered_shingles(text, width, powers, ranks.value) for text in batch["text"]]
            yield pd.DataFrame({"node": map(set_key, found), "shingles": [s.view(np.int64) for s in found]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = stage(keyed.mapInPandas(
        profile, f"doc_id {id_type}, text_key long, node long, n_shingles long, firsts array<long>"), "shingle_profiles")
    nodes = profiles.where("n_shingles > 0").dropDuplicates(["node"])
    tokens = nodes.select("node", "text_key", F.col("n_shingles").alias("size"), F.posexplode("firsts").alias("place", "token"))
    holders = Window.partitionBy("token")
    held_twice = stage(tokens.repartition("token").select(
        "*", F.min("node").over(holders).alias("least"), F.max("node").over(holders).alias("most"),
        F.min(F.struct("place", "node", "size")).over(holders).alias("typical"),
    ).where("least < most").drop("least", "most"), "shared_shingles")
    smallest_partner = F.ceil(percent * F.col("size") / 100)
    wanted = stage(held_twice.groupBy("node", "text_key", "size").agg(F.count("*").alias("common")).where(
        F.col("common") >= least_common(smallest_partner)).select("node", "text_key"), "possible_duplicates")
    shared = held_twice.join(wanted.select("node"), "node", "left_semi")

    sets = stage(keyed.where(likely_among(wanted)("text_key")).join(wanted.select("text_key"), "text_key", "left_semi").select("text").mapInPandas(
        whole_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "shingle_sets")
    typical = F.col("typical")
    stars = shared.where(
        (F.col("node") != typical["node"]) & similar_sizes(F.col("size"), typical["size"], percent)
        & few_before(F.col("place"), typical["place"], F.col("size") + typical["size"], percent)
    ).select(F.col("node").alias("a"), typical["node"].alias("b")).distinct()
    links = stage(verified(stars, sets, percent), "similar_links")

    grouped = connected_components(links)
    member = shared.select("node").distinct().join(grouped, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"))
    counted = member.groupBy("group").agg(F.count("*").alias("members"))
    member = stage(member.join(counted, "group"), "similar_groups")
    matrix = stage(shared.join(member, "node").groupBy("token", "group", "members").agg(
        F.min("place").alias("place"), F.min("size").alias("smallest"), F.max("size").alias("largest")), "shingle_groups")
    small, large = matrix.alias("s"), matrix.alias("l")
    open_pairs = stage(small.join(large, "token").where(
        (F.struct("s.members", "s.group") < F.struct("l.members", "l.group"))
        & (100 * F.col("s.largest") >= percent * F.col("l.smallest")) & (100 * F.col("l.largest") >= percent * F.col("s.smallest"))
        & few_before(F.col("s.place"), F.col("l.place"), F.col("s.largest") + F.col("l.largest"), percent)
    ).select(F.col("s.group").alias("asking"), F.col("l.group").alias("group"), F.col("l.members").alias("members")).distinct(), "group_pairs")

    pieces = F.ceil(F.col("members") / PIECE_SIZE)
    asked = open_pairs.select("group").distinct()
    members = member.join(asked, "group", "left_semi").select(
        "group", F.pmod(F.xxhash64("node"), pieces).alias("piece"), F.lit(False).alias("is_query"), "node")
    queries = open_pairs.join(member.select(F.col("group").alias("asking"), "node"), "asking").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1)).alias("piece"), F.lit(True).alias("is_query"), "node")
    rows = members.union(queries).join(sets, "node").select("group", "piece", "is_query", "node", "shingles")
    component = connected_components(links.union(open_groups(rows, percent)))

    labelled = profiles.join(component, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("class"))
    names = labelled.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(names, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, 90 % similar."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=90)
