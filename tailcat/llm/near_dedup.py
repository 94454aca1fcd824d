"""Near-duplicate documents by SetSketch registers.

A document is the set of its word shingles. Each set gets a sketch: registers that
hold the exponentially spaced, truncated minima of random draws over the set. Equal
registers are as likely as the sets are similar, and sketches of parts merge by
their maximum. Bands of registers bring candidates together; the similarity of a
candidate pair is first estimated from all registers by maximum likelihood and,
unless that rules a link out, checked on the full sets.

No step lists all pairs of a group. Neighbours in each band are checked first, which
joins the members of a true group into one component. Only documents that share a
band and still lie in different components are then compared with each other, and of
those only the ones whose rarest shingles leave room for a link: texts made from one
template, alike but below the threshold, differ in too many of these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._groups import with_first_of_equals
from tailcat.llm._tables import stored
from tailcat.llm._text import BASE, NO_ID, binary_texts, documents_in_blocks, hash_words, int_ids, mix, rolling, times
from tailcat.llm.components import connected_components
from tailcat.sources.tables import read_table

# At most 64 bands: a band key ends with the band's number.
BANDS, BAND_ROWS = 40, 6
REGISTERS = BANDS * BAND_ROWS
# Spacing of the register values, and the rate of the draws (registers start at 20 times the mean).
SPACING, RATE = 1.001, 20.0
BLOCK_BYTES = 12_000_000

_SKETCH = "doc_key bigint, n_shingles bigint, print_a bigint, print_b bigint, registers binary"


def shingle_sets(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the number per text.

    Words are split at ASCII white space, A to Z in lower case. A text with fewer than
    ``width`` words is one shingle; without words it has none.
    """
    split = [(t or b"").lower().split() for t in texts]
    lengths = np.array([len(x) for x in split], dtype=np.int64)
    hashes = hash_words([w for x in split for w in x])
    ends = np.cumsum(lengths)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    position = np.arange(len(hashes)) - np.repeat(ends - lengths, lengths)
    whole = position[:max(0, len(hashes) - width + 1)] + width <= lengths[text_of[:max(0, len(hashes) - width + 1)]]
    values, owner = mix(rolling(hashes, width)[whole]), text_of[:len(whole)][whole]
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    if len(short):
        single = [mix(rolling(hashes[ends[i] - lengths[i]:ends[i]], int(lengths[i])) + np.uint64(lengths[i]))[0] for i in short]
        values = np.concatenate([values, np.array(single, dtype=np.uint64)])
        owner = np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    if len(values):
        fresh = np.concatenate([[True], (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])])
        values, owner = values[fresh], owner[fresh]
    return values, np.bincount(owner, minlength=len(texts))


def sketch(values: np.ndarray, sizes: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """Registers of each set as a row of 16-bit values; an empty set has zeros.

    Every element draws a rising series of exponential points, each for a random
    register; it stops once a point lies above all minima of its set.
    """
    lowest = np.full((len(sizes), registers), np.inf)
    owner, element, point = np.repeat(np.arange(len(sizes)), sizes), values, np.zeros(len(values))
    step = 0
    while len(element):
        step += 1
        draw = mix(element + times(step, BASE))
        point = point - np.log(((draw >> np.uint64(24)) + np.uint64(1)).astype(np.float64) * 2.0**-40) / registers
        place = ((draw & np.uint64(0xFFFFFF)) * np.uint64(registers)) >> np.uint64(24)
        np.minimum.at(lowest.reshape(-1), owner * registers + place.astype(np.int64), point)
        present = np.flatnonzero(np.bincount(owner, minlength=len(sizes)))
        limit = np.zeros(len(sizes))
        limit[present] = lowest[present].max(axis=1)
        active = point < limit[owner]
        owner, element, point = owner[active], element[active], point[active]
    with np.errstate(divide="ignore"):
        level = np.floor(1 - np.log(lowest / RATE) / np.log(SPACING))
    return np.clip(level, 0, 65535).astype("<u2")


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of sets of known sizes, given their registers.

    With shares u and v of the sizes, a register is larger on side a with probability
    u - vJ, on side b with v - uJ, and equal with J; the likelihood peaks at the root
    of a quadratic equation.
    """
    equal = (a == b).sum(axis=-1)
    above = (a > b).sum(axis=-1)
    below = a.shape[-1] - equal - above
    u = size_a / (size_a + size_b)
    v = 1 - u
    square = u * v * a.shape[-1]
    linear = equal * (u * u + v * v) + v * v * above + u * u * below
    root = np.sqrt(np.maximum(linear * linear - 4 * square * equal * u * v, 0))
    return (linear - root) / (2 * square)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            values, sizes = shingle_sets(texts, width)
            registers = sketch(values, sizes)
            ends = np.cumsum(sizes)
            raw = memoryview(values.tobytes())
            prints = np.frombuffer(b"".join(hashlib.blake2b(raw[8 * (e - n):8 * e], digest_size=16).digest()
                                            for e, n in zip(ends.tolist(), sizes.tolist())), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(sizes.astype(np.int64)), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                pa.array([r.tobytes() for r in registers], pa.binary())],
                names=["doc_key", "n_shingles", "print_a", "print_b", "registers"])
    return run


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(len(column), -1)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document once per band, under a hash of the band's registers and in an order of its own per band."""
    for batch in batches:
        ids = int_ids(batch.column(0))
        registers = _matrix(batch.column(1)).astype(np.uint64)
        for band in range(BANDS):
            part = registers[:, band * BAND_ROWS:(band + 1) * BAND_ROWS]
            key = np.full(len(ids), band + 1, dtype=np.uint64)
            for column in part.T:
                key = mix(key * BASE + column)
            key = key & ~np.uint64(63) | np.uint64(band)
            place = mix(ids.astype(np.uint64) + times(band, BASE)) >> np.uint64(33)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(place.astype(np.int32)),
                                              pa.array(ids), batch.column(2)], names=["band_key", "place", "doc_key", "n_shingles"])


def _neighbours(percent: int):
    """Pairs of documents that follow each other under one band key, and whether their sizes allow a link."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 0), dtype=np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("band_key", "doc_key", "n_shingles")])
            rows = np.concatenate([last, rows], axis=1)
            same = np.flatnonzero((rows[0, 1:] == rows[0, :-1]) & (rows[1, 1:] != rows[1, :-1]))
            last = rows[:, -1:]
            (a, b), (m, n) = ((x[same], x[same + 1]) for x in rows[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0, same]), pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)),
                 pa.array(100 * np.minimum(m, n) >= percent * np.maximum(m, n))], names=["band_key", "a", "b", "fits"])
    return run


def _likely(least: float):
    """Keep pairs whose estimated similarity does not rule a link out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = batch.column("size_a").to_numpy(), batch.column("size_b").to_numpy()
            found = estimated_similarity(_matrix(batch.column("registers_a")), _matrix(batch.column("registers_b")),
                                         size_a, size_b) if batch.num_rows else np.zeros(0)
            yield batch.select(["a", "b"]).filter(pa.array(found >= least))
    return run


def _confirmed(percent: int):
    """Keep pairs with 100 * intersection >= percent * union, counted on the full sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_texts(batch.column("text"))
            for at in range(0, len(texts), 500):
                values, sizes = shingle_sets(texts[at:at + 500], width)
                cuts = np.split(values, np.cumsum(sizes)[:-1])
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column("doc_key"), pa.array([c.tobytes() for c in cuts], pa.binary())],
                                                 names=["doc_key", "shingles"])
    return run


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each set."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            sizes = [len(s.as_buffer()) // 8 for s in part.column("shingles")]
            values = np.frombuffer(b"".join(part.column("shingles").to_pylist()), np.int64)
            owners = (np.repeat(part.column(c).to_numpy(), sizes) for c in ("doc_key", "set_id"))
            yield pa.RecordBatch.from_arrays([*map(pa.array, owners), pa.array(values)], names=["doc_key", "set_id", "shingle"])


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Per document as many of its rarest shingles that any linked document must share one of its own.

    Two sets of m and n elements linked at ``percent`` have at least that share of
    either in common. If all are ordered alike, one common element is therefore among
    the first m - ceil(m * percent / 100) + 1 of one and the same kind of start of the
    other. Any order gives right results; rare ones first leaves the fewest pairs.
    """
    listed = sets.withColumn("set_id", F.xxhash64("shingles")).select("doc_key", "set_id", "shingles").mapInArrow(
        _listed, "doc_key bigint, set_id bigint, shingle bigint")
    held = listed.groupBy("shingle").agg(F.count("*").alias("n"))
    ordered = listed.join(held, "shingle").groupBy("doc_key", "set_id").agg(
        F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("ordered"))
    size = F.size("ordered")
    first = (size - F.ceil(size * percent / 100) + 1).cast("int")
    return ordered.select("doc_key", F.slice("ordered", 1, first)["shingle"].alias("rarest"))


def _most_in_common(own: np.ndarray, size: int, sizes: np.ndarray, posted: tuple[np.ndarray, ...]) -> np.ndarray:
    """The most elements each set can share with one of ``size`` elements that begins with ``own``.

    ``posted`` lists the starts of the sets as (element, set, place), sorted by element.
    Beyond the last element found in both starts, the rest of the shorter set may be common.
    """
    values, holders, places = posted
    low = np.searchsorted(values, own)
    count = np.searchsorted(values, own, "right") - low
    at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
    found = np.bincount(holders[at], minlength=len(sizes))
    rest = np.zeros((2, len(sizes)), dtype=np.int64)
    # Both starts have the same order, so what is written last belongs to the last common element.
    rest[0, holders[at]] = size - 1 - np.repeat(np.arange(len(own)), count)
    rest[1, holders[at]] = sizes[holders[at]] - 1 - places[at]
    return found + rest.min(axis=0)


def _strangers(least: float, percent: int):
    """Within one band key: pairs from different components whose rare shingles and estimate allow a link.

    A pair that shares several bands is reported by the first of them only.
    """
    def run(table: pa.Table) -> pa.Table:
        band = table["band_key"][0].as_py() & 63
        stray = table["is_left"].to_numpy()
        ids, comp, size = (table[c].to_numpy() for c in ("doc_key", "component", "n_shingles"))
        registers = _matrix(table["registers"].combine_chunks())
        rarest = table["rarest"].combine_chunks()
        lengths = rarest.value_lengths().to_numpy()
        ends = np.cumsum(lengths)
        shingles, owner = rarest.flatten().to_numpy(), np.repeat(np.arange(len(ids)), lengths)
        place = np.arange(len(owner)) - np.repeat(ends - lengths, lengths)
        right = np.flatnonzero(~stray[owner])
        right = right[np.argsort(shingles[right], kind="stable")]
        posted = shingles[right], owner[right], place[right]
        pairs = [np.zeros((2, 0), dtype=np.int64)]
        for i in np.flatnonzero(stray):
            common = _most_in_common(shingles[ends[i] - lengths[i]:ends[i]], size[i], size, posted)
            other = np.flatnonzero((common > 0) & (comp != comp[i]) & ((100 + percent) * common >= percent * (size + size[i])))
            if len(other):
                near = other[estimated_similarity(registers[i][None], registers[other], size[i], size[other]) >= least]
                shared = (registers[near, :band * BAND_ROWS] == registers[i, :band * BAND_ROWS]).reshape(len(near), band, BAND_ROWS)
                near = near[~shared.all(axis=2).any(axis=1)]
                pairs.append(np.stack([np.minimum(ids[i], ids[near]), np.maximum(ids[i], ids[near])]))
        a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": a, "b": b})
    return run


class _Linker:
    """Checks candidate pairs on registers, then on full shingle sets."""

    def __init__(self, sketches: DataFrame, sets: DataFrame, percent: int):
        self.sketches, self.sets, self.percent = sketches, sets, percent
        # Four standard errors below the threshold.
        share = percent / 100
        self.least = share - 4 * (share * (1 - share) / REGISTERS) ** 0.5

    def estimate(self, pairs: DataFrame) -> DataFrame:
        side = {s: self.sketches.select(F.col("doc_key").alias(s), F.col("n_shingles").alias(f"size_{s}"),
                                        F.col("registers").alias(f"registers_{s}")) for s in "ab"}
        both = pairs.join(side["a"], "a").join(side["b"], "b")
        return both.mapInArrow(_likely(self.least), "a bigint, b bigint")

    def confirm(self, pairs: DataFrame) -> DataFrame:
        side = {s: self.sets.select(F.col("doc_key").alias(s), F.col("shingles").alias(f"set_{s}")) for s in "ab"}
        return pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_confirmed(self.percent), "a bigint, b bigint")

    def cross_pairs(self, neighbours: DataFrame, components: DataFrame, block: int = 2000) -> DataFrame:
        """Likely pairs between components that share a band, compared in blocks.

        Members of a band's largest component are compared with the others only.
        """
        label = components.select(F.col("node").alias("doc_key"), "component")
        ends = neighbours.select("band_key", F.explode(F.array("a", "b")).alias("doc_key")).distinct()
        members = stored(ends.join(label, "doc_key", "left").withColumn("component", F.coalesce("component", "doc_key")),
                         "band_members")
        sizes = members.groupBy("band_key", "component").agg(F.count("*").alias("n"))
        bands = sizes.groupBy("band_key").agg(F.sum("n").alias("all"), F.max(F.struct("n", "component")).alias("main"))
        open_bands = bands.where("all > main.n").select(
            "band_key", F.col("main.component").alias("main"), F.ceil(F.col("all") / block).cast("int").alias("right_blocks"),
            F.ceil((F.col("all") - F.col("main.n")) / block).cast("int").alias("left_blocks"))
        rows = members.join(open_bands, "band_key")
        compared = self.sets.join(rows.select("doc_key").distinct(), "doc_key", "left_semi")
        profiles = stored(self.sketches.select("doc_key", "n_shingles", "registers")
                          .join(rarest_shingles(compared, self.percent), "doc_key"), "profiles")
        rows = rows.join(profiles, "doc_key")

        def dealt(frame: DataFrame, is_left: bool) -> DataFrame:
            own, other = ("left", "right") if is_left else ("right", "left")
            return (frame.withColumn(own, F.pmod(F.xxhash64("doc_key"), F.col(f"{own}_blocks")).cast("int"))
                    .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)))
                    .select("band_key", "left", "right", F.lit(is_left).alias("is_left"), "doc_key", "component",
                            "n_shingles", "registers", "rarest"))

        grouped = dealt(rows.where("component != main"), True).union(dealt(rows, False)).groupBy("band_key", "left", "right")
        return grouped.applyInArrow(_strangers(self.least, self.percent), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if 100 * intersection >= ``percent`` * union of their
    sets of ``width``-word shingles. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and ``kept``
    (true for that document).

    Null and empty texts have no shingles and are linked with nothing. Rows without an
    id count as one last document and get a null component of their own unless linked;
    rows that repeat an id are one document. A link at the threshold is missed with a
    chance of about 6e-9 at 85 percent and 5e-6 at 80.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"), F.col(text_col).alias("text"))
    sketches = stored(keyed.mapInArrow(_sketches(width), _SKETCH), "sketches")
    # Equal sets form a class, which takes part through its smallest id.
    classes = with_first_of_equals(sketches.where("n_shingles > 0").select("doc_key", "n_shingles", "print_a", "print_b"),
                                   ["print_a", "print_b"], "doc_key").select("doc_key", "n_shingles", "first_id")
    classes = stored(classes, "classes")
    heads = classes.where("doc_key = first_id").select("doc_key").distinct()
    firsts = stored(sketches.join(heads, "doc_key", "left_semi").select("doc_key", "n_shingles", "registers"), "class_sketches")
    by_band = firsts.select("doc_key", "registers", "n_shingles").mapInArrow(
        _band_keys, "band_key bigint, place int, doc_key bigint, n_shingles bigint")
    neighbours = stored(by_band.repartitionByRange("band_key", "place").sortWithinPartitions("band_key", "place", "doc_key")
                        .mapInArrow(_neighbours(percent), "band_key bigint, a bigint, b bigint, fits boolean"), "neighbours")
    involved = neighbours.select(F.explode(F.array("a", "b")).alias("doc_key")).distinct()
    sets = stored(keyed.join(involved, "doc_key", "left_semi").mapInArrow(_sets(width), "doc_key bigint, shingles binary"), "sets")
    linker = _Linker(firsts, sets, percent)
    links = stored(linker.confirm(linker.estimate(neighbours.where("fits").select("a", "b").distinct())), "links")
    components = connected_components(links)
    more = stored(linker.confirm(linker.cross_pairs(neighbours, components)), "links")
    if not more.isEmpty():
        components = connected_components(links.union(more))
    named = (classes.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("doc_key", "n_shingles", F.coalesce("component", "first_id").alias("component")))
    empty = sketches.where("n_shingles = 0").select("doc_key", "n_shingles", F.col("doc_key").alias("component"))
    return named.union(empty).select(
        *[F.when(F.col(c) != NO_ID, F.col(c)).alias(n) for c, n in (("doc_key", id_col),)], "n_shingles",
        F.when(F.col("component") != NO_ID, F.col("component")).alias("component_id"),
        (F.col("doc_key") == F.col("component")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` linked at a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=85)
