"""Removal of word sequences that already occur earlier in the corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A first
Spark stage hashes documents in blocks and settles repeats inside a block on the
spot, so a passage that fills a third of the corpus still sends one row per
block and window. A second stage groups the remaining windows, finds the earliest
occurrence of each and reports the others. Windows are dealt to groups by the
smallest hash of the half-windows inside them: equal windows meet, and neighbouring
windows mostly stay together, which keeps the rows few and small. A phrase that is common
in varied surroundings would draw all its windows into one group; groups are therefore
counted first, and large ones are split by the hash of the whole window. Per document the
repeated windows then merge into maximal removal intervals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._text import NO_ID, SECOND_BASE, cut_binary, documents_in_blocks, hash_words, mix, rolling, sliding_least
from tailcat.sources.tables import read_table

# Text hashed at once in a task, and text whose windows one group of the second stage receives.
BLOCK_BYTES = 6_000_000
GROUP_BYTES = 12_000_000

_WINDOWS = "bucket int, doc_ids binary, runs binary, starts binary, hashes binary"
_REPEATS = "home bigint, doc_ids binary, starts binary"
_RESULT = "doc_key bigint, n_words bigint, n_removed bigint, spans array<struct<start:bigint,end:bigint>>, kept_text string"
_RESULT_COLUMNS = ["doc_key", "n_words", "n_removed", "spans", "kept_text"]


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return first, np.diff(np.concatenate([first, [len(keys)]]))


def _steps(starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Distances between successive starts (mostly 1, so they compress well), afresh from each row's first."""
    starts = starts.astype(np.uint32 if len(starts) and starts.max() > 65535 else np.uint16)
    steps = np.diff(starts, prepend=starts.dtype.type(0))
    steps[first] = starts[first]
    return steps


def _window_rows(bucket: np.ndarray, ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray | None) -> pa.RecordBatch:
    """One row per bucket with its windows, document ids run-length encoded."""
    first, length = _runs(bucket)
    run_first, run_length = _runs(np.stack([bucket, ids], axis=1).view("i8,i8").ravel()) if len(ids) else _runs(ids)
    run_ends = np.searchsorted(run_first, first + length)
    ends = first + length
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[first].astype(np.int32)),
        cut_binary(ids[run_first], run_ends),
        cut_binary(run_length.astype(np.uint32), run_ends),
        cut_binary(_steps(starts, first), ends),
        cut_binary(hashes, ends) if hashes is not None else pa.array([None] * len(ends), pa.binary()),
    ], names=["bucket", "doc_ids", "runs", "starts", "hashes"])


def _block_windows(ids: np.ndarray, texts: list, window: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Document, start, hash and bucket of all windows of a block, in the order of document and start."""
    order = np.argsort(ids, kind="stable")
    split = [(texts[i] or b"").split() for i in order]
    lengths = np.array([len(x) for x in split], dtype=np.int64)
    hashes = hash_words([w for x in split for w in x])
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first_word = np.repeat(np.cumsum(lengths) - lengths, lengths)
    position = np.arange(len(hashes)) - first_word
    inside = np.flatnonzero(position + window <= np.repeat(lengths, lengths))
    value = mix(rolling(hashes, window)[inside])
    half = (window + 1) // 2
    anchor = sliding_least(mix(rolling(hashes, half, SECOND_BASE)), window - half + 1)[inside]
    return np.repeat(ids[order], lengths)[inside], position[inside], value, (mix(anchor) % np.uint64(buckets)).astype(np.int64)


def _count_windows(window: int, buckets: int):
    """Different windows of each block per bucket, which is what the second stage will receive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            _, _, value, bucket = _block_windows(ids, texts, window, buckets)
            found, count = np.unique(bucket[np.unique(value, return_index=True)[1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(count)], names=["bucket", "n"])
    return run


class _Split:
    """Buckets that hold far more windows than others, each divided into parts by window hash."""

    def __init__(self, large: list[tuple[int, int]], buckets: int):
        self.bucket = np.array([b for b, _ in large], dtype=np.int64)
        self.parts = np.array([p for _, p in large], dtype=np.int64)
        self.first = buckets + np.cumsum(self.parts) - self.parts

    def deal(self, bucket: np.ndarray, value: np.ndarray) -> np.ndarray:
        if not len(self.bucket):
            return bucket
        at = np.minimum(np.searchsorted(self.bucket, bucket), len(self.bucket) - 1)
        part = (mix(value) % self.parts[at].astype(np.uint64)).astype(np.int64)
        return np.where(self.bucket[at] == bucket, self.first[at] + part, bucket)


def _large_buckets(keyed: DataFrame, window: int, buckets: int, times_average: int = 3) -> _Split:
    counts = keyed.mapInArrow(_count_windows(window, buckets), "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    average = (counts.agg(F.sum("n")).first()[0] or 0) / buckets + 1
    # Fewer than one bucket in ``times_average`` can be that large.
    rows = counts.where(F.col("n") > times_average * average).orderBy("bucket").collect()
    return _Split([(r["bucket"], math.ceil(r["n"] / average)) for r in rows], buckets)


def _hash_windows(window: int, buckets: int, split: _Split):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            doc, start, value, bucket = _block_windows(ids, texts, window, buckets)
            if not len(doc):
                continue
            bucket = split.deal(bucket, value)
            # Windows stand in (document, start) order, so the first of equal hashes is the earliest.
            by_value = np.argsort(value, kind="stable")
            head, size = _runs(value[by_value])
            earliest = np.empty(len(value), dtype=np.int64)
            earliest[by_value] = np.repeat(by_value[head], size)
            later = (doc != doc[earliest]) | (start != start[earliest])
            new = np.flatnonzero(~later)
            new = new[np.argsort(bucket[new], kind="stable")]
            yield _window_rows(bucket[new], doc[new], start[new], value[new])
            if later.any():
                home = doc[later] % buckets
                by_home = np.argsort(home, kind="stable")
                yield _window_rows(home[by_home], doc[later][by_home], start[later][by_home], None)
    return run


def _later_windows(table: pa.Table) -> pa.Table:
    """Of one group: the windows that occur earlier elsewhere, in one row for each group of documents."""
    parts: dict[bool, list] = {True: [], False: []}
    for row in table.select(["doc_ids", "runs", "starts", "hashes"]).to_pylist():
        runs = np.frombuffer(row["runs"], np.uint32)
        ids = np.repeat(np.frombuffer(row["doc_ids"], np.int64), runs)
        kind = np.uint32 if len(row["starts"]) == 4 * len(ids) else np.uint16
        starts = np.cumsum(np.frombuffer(row["starts"], kind), dtype=kind).astype(np.uint32)
        fresh = row["hashes"] is not None
        parts[fresh].append((ids, starts, np.frombuffer(row["hashes"], np.uint64)) if fresh else (ids, starts))
    found_ids, found_starts = [x[0] for x in parts[False]], [x[1] for x in parts[False]]
    if parts[True]:
        ids, starts, hashes = (np.concatenate(x) for x in zip(*parts[True]))
        order = np.argsort(hashes, kind="stable")
        head, size = _runs(hashes[order])
        again = np.repeat(size > 1, size)
        order = order[again]
        ids, starts, hashes = ids[order], starts[order], hashes[order]
        order = np.lexsort((starts, ids, hashes))
        ids, starts = ids[order], starts[order]
        head, size = _runs(hashes[order])
        first = np.repeat(head, size)
        later = (ids != ids[first]) | (starts != starts[first])
        found_ids.append(ids[later])
        found_starts.append(starts[later])
    ids = np.concatenate(found_ids) if found_ids else np.zeros(0, np.int64)
    starts = np.concatenate(found_starts) if found_starts else np.zeros(0, np.uint32)
    home = ids % table["buckets"][0].as_py()
    order = np.lexsort((ids, home))
    first, length = _runs(home[order])
    return pa.table({"home": pa.array(home[order][first], pa.int64()), "doc_ids": cut_binary(ids[order], first + length),
                     "starts": cut_binary(starts[order], first + length)})


def _spans(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Merge windows that touch or overlap into maximal intervals."""
    starts = np.unique(starts).astype(np.int64)
    new = np.concatenate([[True], starts[1:] > starts[:-1] + window])
    return list(zip(starts[new].tolist(), (starts[np.concatenate([new[1:], [True]])] + window).tolist()))


def _cut(window: int):
    """Cut the repeated windows found for a group of documents out of their words."""
    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        ids = np.frombuffer(b"".join(repeats["doc_ids"].to_pylist()), np.int64)
        starts = np.frombuffer(b"".join(repeats["starts"].to_pylist()), np.uint32)
        order = np.argsort(ids, kind="stable")
        first, length = _runs(ids[order])
        found = {int(ids[order[f]]): starts[order[f:f + n]] for f, n in zip(first, length)}
        out: dict[str, list] = {name: [] for name in _RESULT_COLUMNS}
        for key, text in zip(docs["doc_key"].to_pylist(), docs["text"]):
            words = (text.as_py() or "").encode().split()
            own = found.get(key, starts[:0])
            own = own[own + window <= len(words)]
            spans = _spans(own, window) if len(own) else []
            edges = [0, *(x for s in spans for x in s), len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]] if spans else words
            for name, value in zip(_RESULT_COLUMNS, (key, len(words), len(words) - len(kept),
                                                     [{"start": a, "end": b} for a, b in spans], b" ".join(kept))):
                out[name].append(value)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), span, pa.binary())
        table = pa.table({name: pa.array(out[name], kind) for name, kind in zip(_RESULT_COLUMNS, kinds)})
        return table.set_column(4, "kept_text", table["kept_text"].cast(pa.string()))
    return run


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Drop every word covered by a window of words that also starts earlier.

    Earlier means in a document with a smaller id, or in the same document at an
    earlier word; all windows are judged on the input. Returns one row per input
    row: the id, ``n_words``, ``n_removed``, ``spans`` (maximal removed word
    intervals, end exclusive) and ``kept_text`` (kept words joined by a space).

    Null or empty texts have no words and an empty ``kept_text``. Rows without an
    id count as one last document; rows that repeat an id are one document to the
    comparison, so exact repeats of a row do not remove each other. Other columns
    are ignored. Two different windows are taken for equal with a chance of about
    2**-40 each, whatever the corpus size, as hash ranges narrow with it.
    """
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"),
                        F.col(text_col).alias("text"))
    total = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-total // GROUP_BYTES)) | 1
    split = _large_buckets(keyed, window, buckets)
    windows = keyed.mapInArrow(_hash_windows(window, buckets, split), _WINDOWS).withColumn("buckets", F.lit(buckets))
    repeats = windows.groupBy("bucket").applyInArrow(_later_windows, _REPEATS)
    homed = keyed.withColumn("home", F.pmod("doc_key", F.lit(buckets)))
    cut = homed.groupBy("home").cogroup(repeats.groupBy("home")).applyInArrow(_cut(window), _RESULT)
    return cut.select(
        F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias(id_col), "n_words", "n_removed", "spans", "kept_text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many repeat an earlier passage, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
