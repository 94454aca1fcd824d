"""Exact similarity join of documents on their word n-grams, with adaptive prefixes.

All n-grams are put into one order, rare ones first. Two sets that are similar enough
share many elements, so some of them lie among the first elements of both: a document
only posts such a prefix. Each document chooses how far its prefix reaches. A longer one
costs more postings, but a partner must then share more of them before the pair is
checked on the full sets, which pays off for documents whose rare n-grams are not rare.

No step lists all pairs of a group. Documents that follow each other under an n-gram are
checked first, in several orders, which joins most members of a group of near copies.
After that only documents of different groups are still compared, and n-grams with the
same holders are compared once, with their number as weight. Of the pairs between two
groups, those that share most are checked first: if one is linked, the others are not needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.llm._groups import with_first_of_equals
from tailcat.llm._tables import stored
from tailcat.llm._text import BASE, NO_ID, cut_binary, documents_in_blocks, mix
from tailcat.llm.components import connected_components
from tailcat.llm.near_dedup import shingle_sets
from tailcat.sources.tables import read_table

# Bytes of text whose words a task holds at once, each as an object of several times its length.
BLOCK_BYTES = 3_000_000
# Size of the table of n-gram frequencies, whatever the corpus; n-grams of a slot are counted together.
SLOTS = 1 << 20
# Most elements by which a prefix is lengthened, and orders in which neighbours are paired.
MOST_EXTRA, ORDERS = 16, 8

_PREFIXES = "doc_key bigint, size bigint, rest bigint, print_a bigint, print_b bigint, prefix binary"
_POST = "shingle bigint, place bigint, doc_key bigint, size bigint, rest bigint"
_MET = _POST + ", next_key bigint, next_size bigint, next_rest bigint"
_PAIRS = "a bigint, b bigint"


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            values, sizes = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays([pa.array(ids), cut_binary(values, np.cumsum(sizes))], names=["doc_key", "shingles"])
    return run


def slot_counts(docs: DataFrame, width: int, parts: int = 64) -> np.ndarray:
    """How many documents hold the n-grams of each slot."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for _, texts in documents_in_blocks(batches, BLOCK_BYTES):
            total += np.bincount((shingle_sets(texts, width)[0] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield packed(dict(enumerate(np.split(total, parts))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in unpacked(*batch.columns):
                sums[part] = sums.get(part, 0) + counts
        yield packed(sums)

    def packed(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
        """Each part as bytes of the narrowest numbers that hold it."""
        narrow = [c.astype(np.min_scalar_type(c.max())) for c in counts.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array([c.tobytes() for c in narrow], pa.binary())],
                                          names=["part", "counts"])

    def unpacked(numbers: pa.Array, packs: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        for part, pack in zip(numbers.to_pylist(), packs.to_pylist()):
            yield part, np.frombuffer(pack, f"u{len(pack) * parts // SLOTS}").astype(np.int64)

    schema = "part int, counts binary"
    rows = docs.mapInArrow(count, schema).repartition(parts, "part").mapInArrow(merge, schema).collect()
    found = dict(unpacked(pa.array([r["part"] for r in rows], pa.int32()), pa.array([bytes(r["counts"]) for r in rows], pa.binary())))
    return np.concatenate([found.get(p, np.zeros(SLOTS // parts, np.int64)) for p in range(parts)])


def prefix_lengths(load: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first elements each set posts, given the number of holders of every element in order.

    A set of n elements shares t = ceil(n * percent / 100) with any partner, so at least x lie
    among the first n - t + x of both. Of all x up to ``MOST_EXTRA`` the cheapest is taken: the
    postings met are the sum of holders, and at most that sum divided by x documents can share
    x of them and need a check, which costs as much as reading the set.
    """
    common = -(-sizes * percent // 100)
    before = np.concatenate([[0], np.cumsum(load, dtype=np.float64)])
    first = np.cumsum(sizes) - sizes
    best, least = np.ones(len(sizes), dtype=np.int64), np.full(len(sizes), np.inf)
    for extra in range(1, MOST_EXTRA + 1):
        allowed = extra <= common
        met = before[first + np.where(allowed, sizes - common + extra, 0)] - before[first]
        cost = np.where(allowed, met * (1 + sizes / extra), np.inf)
        best, least = np.where(cost < least, extra, best), np.minimum(cost, least)
    return np.where(sizes > 0, sizes - common + best, 0)


def _prefixes(rank: np.ndarray, percent: int, width: int):
    """Per document: the size and a fingerprint of its set, its first elements, rare ones first, and the number of the others."""
    holders = np.exp2(rank / 8.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            values, sizes = shingle_sets(texts, width)
            prints = np.frombuffer(b"".join(hashlib.blake2b(s.as_buffer(), digest_size=16).digest()
                                            for s in cut_binary(values, np.cumsum(sizes))), "<i8").reshape(-1, 2)
            slots = (values % np.uint64(SLOTS)).astype(np.int64)
            order = np.lexsort((values, rank[slots], np.repeat(np.arange(len(sizes)), sizes)))
            length = prefix_lengths(holders[slots[order]], sizes, percent)
            inside = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(length, sizes)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(sizes.astype(np.int64)), pa.array((sizes - length).astype(np.int64)), pa.array(prints[:, 0]),
                pa.array(prints[:, 1]), cut_binary(values[order[inside]], np.cumsum(length))],
                names=["doc_key", "size", "rest", "print_a", "print_b", "prefix"])
    return run


def _values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all binary sets of a column, and how many each holds."""
    return (np.frombuffer(b"".join(column.to_pylist()), np.uint64),
            np.array([len(s.as_buffer()) // 8 for s in column], dtype=np.int64))


def _posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each element of each prefix; documents stand in one of several orders under it."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            part = batch.slice(at, 2000)
            values, sizes = _values(part.column("prefix"))
            keys, size, rest = (np.repeat(part.column(c).to_numpy(), sizes) for c in ("doc_key", "size", "rest"))
            # Few bits, as most elements have one holder and all are moved.
            place = mix(keys.astype(np.uint64) + mix(values) % np.uint64(ORDERS) * BASE) >> np.uint64(44)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(place.view(np.int64)), pa.array(keys),
                                              pa.array(size), pa.array(rest)], names=["shingle", "place", "doc_key", "size", "rest"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The postings whose element has other holders, each with the next document under it.

    The first and last postings of a task stay in any case, as their element may go on in another task.
    """
    held, opens = None, True
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        if not rows.num_rows:
            continue
        shingle = rows.column("shingle").to_numpy()
        same = np.concatenate([shingle[1:] == shingle[:-1], [False]])
        keep = same | np.concatenate([[opens], same[:-1]])
        # The last row waits for the next batch.
        last = rows.num_rows - 1
        yield _with_next(rows, np.flatnonzero(keep[:last]), same)
        held, opens = rows.slice(last), bool(keep[last])
    if held is not None:
        yield _with_next(held, np.zeros(1, np.int64), np.zeros(1, bool))


def _with_next(rows: pa.RecordBatch, kept: np.ndarray, has_next: np.ndarray) -> pa.RecordBatch:
    after = rows.select(["doc_key", "size", "rest"]).take(pa.array(kept + 1, mask=~has_next[kept]))
    return pa.RecordBatch.from_arrays([*rows.take(pa.array(kept)).columns, *after.columns],
                                      names=[*rows.schema.names, "next_key", "next_size", "next_rest"])


def _needed(size_a, size_b, rest_a, rest_b, percent: int):
    """How many posted elements a linked pair has in common, at least.

    The whole overlap is percent / (100 + percent) of both sizes. What lies beyond the prefix that
    ends first in the common order is at most the rest of that set; all other common elements are posted by both.
    """
    return percent * (size_a + size_b) / (100 + percent) - np.maximum(rest_a, rest_b)


def _candidates(percent: int, bins: int, at_once: int = 500_000):
    """Pairs of documents that meet in a cell, from different groups and of fitting sizes, dealt to bins by pair."""
    def run(table: pa.Table) -> pa.Table:
        left, right = (table.filter(m) for m in (table["is_left"], pc.invert(table["is_left"])))
        right = right.sort_by("cell")
        low, high = (np.searchsorted(right["cell"].to_numpy(), left["cell"].to_numpy(), side) for side in ("left", "right"))
        turn = np.cumsum(high - low) // at_once
        found = [met(left, right, rows, low, high) for rows in np.split(np.arange(len(turn)), np.flatnonzero(np.diff(turn)) + 1)]
        a, b, need, weight = (np.concatenate(x) for x in zip(*found))
        place = (mix(a.astype(np.uint64) * BASE + b.astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        used, count = np.unique(place, return_counts=True)
        ends = np.cumsum(count)
        return pa.table({"bin": pa.array(used)} | {name: cut_binary(x[order], ends) for name, x in
                                                   (("a", a), ("b", b), ("need", need), ("weight", weight))})

    def met(left: pa.Table, right: pa.Table, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        count = (high - low)[rows]
        x = np.repeat(rows, count)
        y = np.repeat(low[rows] - (np.cumsum(count) - count), count) + np.arange(len(x))
        key_x, comp_x, size_x, rest_x = (left[c].to_numpy()[x] for c in ("doc_key", "component", "size", "rest"))
        key_y, comp_y, size_y, rest_y = (right[c].to_numpy()[y] for c in ("doc_key", "component", "size", "rest"))
        # Two documents outside the main group meet from both sides; the one with the larger key reports it.
        keep = ((comp_x != comp_y) & ((comp_y == right["main"].to_numpy()[y]) | (key_y < key_x))
                & (100 * np.minimum(size_x, size_y) >= percent * np.maximum(size_x, size_y)))
        need = np.ceil(_needed(size_x, size_y, rest_x, rest_y, percent)[keep] - 1e-9).astype(np.int32)
        key_x, key_y = key_x[keep], key_y[keep]
        return np.minimum(key_x, key_y), np.maximum(key_x, key_y), need, left["weight"].to_numpy()[x[keep]].astype(np.int32)
    return run


def _enough(table: pa.Table) -> pa.Table:
    """The pairs of a bin that share as many posted elements as a link needs, and how many more they share."""
    a, b, need, weight = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in
                          (("a", np.int64), ("b", np.int64), ("need", np.int32), ("weight", np.int32)))
    order = np.lexsort((b, a))
    a, b, need, weight = a[order], b[order], need[order], weight[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    spare = np.add.reduceat(weight, first) - need[first]
    enough = first[spare >= 0]
    return pa.table({"a": a[enough], "b": b[enough], "spare": spare[spare >= 0]})


def _linked(percent: int):
    """Keep pairs with 100 * intersection >= percent * union, counted on the full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = np.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), True))
                               for x, y in zip(batch.column("set_a"), batch.column("set_b"))], dtype=np.int64)
            both = np.array([(len(x.as_buffer()) + len(y.as_buffer())) // 8 for x, y in zip(batch.column("set_a"), batch.column("set_b"))],
                            dtype=np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= percent * (both - common)))
    return run


class _Join:
    """Candidate pairs from postings, and their check on the full sets."""

    def __init__(self, docs: DataFrame, met: DataFrame, percent: int, width: int):
        self.docs, self.met, self.percent, self.width = docs, met, percent, width

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs that are linked; only their documents' sets are made."""
        pairs = stored(pairs, "pairs")
        # As a table of its own its size is known, so that a short list does not move the texts.
        members = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_key")).distinct(), "members")
        held = self.docs.join(members, "doc_key", "left_semi")
        sets = stored(held.mapInArrow(_sets(self.width), "doc_key bigint, shingles binary"), "ngram_sets")
        side = {s: sets.select(F.col("doc_key").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"}
        return stored(pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_linked(self.percent), _PAIRS), "links")

    def neighbours(self) -> DataFrame:
        """Documents next to each other under enough elements that a link is likely."""
        a, b = F.least("doc_key", "next_key").alias("a"), F.greatest("doc_key", "next_key").alias("b")
        fits = 100 * F.least("size", "next_size") >= self.percent * F.greatest("size", "next_size")
        need = self.percent * (F.col("size") + F.col("next_size")) / (100 + self.percent) - F.greatest("rest", "next_rest")
        pairs = self.met.where(fits & (F.col("doc_key") != F.col("next_key"))).groupBy(a, b).agg(F.count("*").alias("n"), F.max(need).alias("need"))
        # They are next to each other in one order, so under about that part of what they share.
        return pairs.where(F.col("n") * 2 * ORDERS >= F.col("need")).select("a", "b")

    def between_groups(self, components: DataFrame, block: int = 1000, task_pairs: int = 2_000_000) -> DataFrame:
        """Pairs from different components that share enough posted elements.

        Under an element, documents outside the largest component are compared with all
        others, in cells of ``block`` by ``block``. Elements with equal holders take part once.
        """
        label = components.select(F.col("node").alias("doc_key"), "component")
        members = stored(self.met.select("shingle", "doc_key", "size", "rest").distinct().join(label, "doc_key", "left")
                         .withColumn("component", F.coalesce("component", "doc_key")), "holders")
        groups = members.groupBy("shingle", "component").agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_key", "rest")).alias("x"), F.bit_xor(F.xxhash64("rest", "doc_key", "size")).alias("y"))
        lists = groups.groupBy("shingle").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"),
                                              F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).where("all > main.n")
        merged = stored(lists.groupBy("all", "main", "x", "y").agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight")).select(
            "shingle", "weight", F.col("main.component").alias("main"), F.expr("all * (all - main.n + 10)").alias("work"),
            F.ceil(F.col("all") / block).cast("int").alias("right_blocks"),
            F.ceil(F.expr("all - main.n") / block).cast("int").alias("left_blocks")), "open_lists")
        tasks = int((merged.agg(F.sum("work")).first()[0] or 0) // task_pairs + 1)
        rows = members.join(merged.drop("work"), "shingle")

        def dealt(frame: DataFrame, is_left: bool) -> DataFrame:
            own, other = ("left", "right") if is_left else ("right", "left")
            return (frame.withColumn(own, F.pmod(F.xxhash64("doc_key"), F.col(f"{own}_blocks")).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                    .select(F.xxhash64("shingle", "left", "right").alias("cell"), F.lit(is_left).alias("is_left"), "doc_key",
                            "component", "main", "size", "rest", "weight"))

        cells = dealt(rows.where("component != main"), True).union(dealt(rows, False))
        binned = cells.groupBy(F.pmod("cell", F.lit(tasks)).alias("task")).applyInArrow(
            _candidates(self.percent, tasks), "bin bigint, a binary, b binary, need binary, weight binary")
        return binned.groupBy("bin").applyInArrow(_enough, f"{_PAIRS}, spare bigint")

    def links_between(self, components: DataFrame, first_pairs: int = 32) -> DataFrame:
        """Links that join different components: through a few promising pairs of each two, then through all pairs of those still apart."""
        pairs = self.between_groups(components)
        for side in "ab":
            label = components.select(F.col("node").alias(side), F.col("component").alias(f"group_{side}"))
            pairs = pairs.join(label, side, "left").withColumn(f"group_{side}", F.coalesce(f"group_{side}", side))
        pairs = stored(pairs.select("a", "b", "spare", F.least("group_a", "group_b").alias("low"), F.greatest("group_a", "group_b").alias("high")), "rivals")
        if pairs.isEmpty():
            return pairs.select("a", "b")
        place = F.row_number().over(Window.partitionBy("low", "high").orderBy(F.desc("spare"), "a", "b"))
        best = stored(pairs.withColumn("place", place).where(F.col("place") <= first_pairs).select("low", "high", "a", "b"), "best_pairs")
        first = self.links(best.select("a", "b"))
        joined = connected_components(best.join(first, ["a", "b"]).select(F.col("low").alias("a"), F.col("high").alias("b")))
        apart = best.select("low", "high").distinct()
        for side in ("low", "high"):
            apart = apart.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_now")), side, "left")
        apart = apart.where(F.coalesce("low_now", "low") != F.coalesce("high_now", "high"))
        return first.union(self.links(pairs.join(apart, ["low", "high"], "left_semi").join(best, ["a", "b"], "left_anti").select("a", "b")))


def similar_groups(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by 100 * intersection >= ``percent`` * union.

    Sets hold a document's distinct runs of ``width`` words, A to Z in lower case; a shorter
    text is one element. Returns one row per input row: the id, ``n_shingles`` and
    ``component_id``, the smallest id of the group. No link is missed: every pair that
    shares enough posted elements and is not yet in one group is checked.

    Null and empty texts have no elements and are linked with nothing. So are rows without an
    id, whose ``component_id`` is null. Rows that repeat an id are grouped by their own texts,
    so the id may be in several groups. Other columns are ignored. N-grams are compared by
    64-bit hashes.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"), F.col(text_col).alias("text"))
    rank = np.round(8 * np.log2(np.maximum(slot_counts(keyed, width), 1))).astype(np.int16)
    prefixes = stored(keyed.mapInArrow(_prefixes(rank, percent, width), _PREFIXES), "prefixes")
    linkable = (F.col("size") > 0) & (F.col("doc_key") != NO_ID)
    # Equal sets take part once, through their smallest id.
    classes = stored(with_first_of_equals(prefixes.where(linkable).select("doc_key", F.col("size").alias("n_shingles"), "print_a", "print_b"),
                                          ["print_a", "print_b"], "doc_key").drop("print_b"), "ngram_classes")
    copies = stored(classes.where("doc_key != first_id").select("doc_key", "print_a"), "copies")
    posted = prefixes.where(linkable).join(copies, ["doc_key", "print_a"], "left_anti").select("doc_key", "size", "rest", "prefix").mapInArrow(_posted, _POST)
    met = stored(posted.repartitionByRange("shingle", "place").sortWithinPartitions("shingle", "place", "doc_key").mapInArrow(_meetings, _MET), "meetings")
    join = _Join(keyed, met, percent, width)
    links = join.links(join.neighbours())
    components = connected_components(links)
    more = join.links_between(components)
    if not more.isEmpty():
        components = connected_components(links.union(more))
    named = (classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("doc_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    alone = prefixes.where(~linkable).select("doc_key", F.col("size").alias("n_shingles"), F.col("doc_key").alias("component_id"))
    return named.union(alone).select(*[F.when(F.col(c) != NO_ID, F.col(c)).alias(name) for c, name in
                                       (("doc_key", id_col), ("n_shingles", "n_shingles"), ("component_id", "component_id"))])


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked at a similarity of 0.8 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"))
