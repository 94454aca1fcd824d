"""Nearest neighbours through a permutation index.

Every vector is described by the order in which it sees a fixed set of pivots.
It is posted in the inverted files of its nearest pivots; a query opens the files
of its own nearest pivots, ranks their entries by the footrule distance between
the two orders, and measures the true distance of the best-ranked part only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.sources.tables import read_table

_POSTS = "file int, is_query boolean, id bigint, vector binary"
_FOUND = "query_id bigint, vec_id bigint, score double"


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows whose vector is not null or zero and holds finite numbers only."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))


def choose_pivots(vectors: DataFrame, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, drawn by a hash of their ids; reads at most 8 x ``count`` rows."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(8 * count).collect()
    if not rows:
        return np.zeros((0, 0))
    width = len(rows[0]["vector"])
    return np.array(list(dict.fromkeys(tuple(r["vector"]) for r in rows if len(r["vector"]) == width))[:count])


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T


def _ranks(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """The place of each pivot in a vector's order; places from ``prefix`` on count alike."""
    order = np.argsort(_squared(vectors, pivots), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.minimum(places, prefix)


def _post(pivots: np.ndarray, posts: int, probes: int, every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            fits = np.flatnonzero(lengths == pivots.shape[1])
            if not len(fits):
                continue
            vectors = np.stack(batch.column(1).take(pa.array(fits)).to_numpy(zero_copy_only=False))
            ids = ids[fits]
            order = np.argsort(_squared(vectors, pivots), axis=1, kind="stable")
            packed = np.array([v.tobytes() for v in vectors.astype("<f8")], dtype=object)
            for is_query, rows, width in ((False, np.arange(len(ids)), posts),
                                          (True, np.flatnonzero(ids % every == 0), probes)):
                files = order[rows, :width]
                again = np.repeat(rows, files.shape[1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(files.ravel().astype(np.int32)), pa.array(np.full(len(again), is_query)),
                    pa.array(ids[again]), pa.array(packed[again], pa.binary())],
                    names=["file", "is_query", "id", "vector"])
    return run


def _search(pivots: np.ndarray, prefix: int, keep: float, k: int):
    def run(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        ids = table["id"].to_numpy()
        packed = b"".join(table["vector"].to_pylist())
        vectors = np.frombuffer(packed, "<f8").reshape(len(ids), -1)
        places = _ranks(vectors, pivots, prefix)
        entries = np.flatnonzero(~is_query)
        entries = entries[np.argsort(ids[entries], kind="stable")]
        out: list[tuple] = []
        for q in np.flatnonzero(is_query):
            own = entries[ids[entries] != ids[q]]
            if len(own) > k:
                footrule = np.abs(places[own] - places[q]).sum(axis=1, dtype=np.int32)
                last = max(k, int(np.ceil(keep * len(own)))) - 1
                own = own[footrule <= np.partition(footrule, last)[last]]
            score = np.sqrt(((vectors[own] - vectors[q]) ** 2).sum(axis=1))
            best = np.argsort(score, kind="stable")[:k]
            out.append((np.full(len(best), ids[q]), ids[own[best]], score[best]))
        query, vec, score = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})
    return run


def nearest_neighbours(vectors: DataFrame, k: int = 10, every: int = 100, pivot_count: int = 256, prefix: int = 64,
                       posts: int = 4, probes: int = 48, keep: float = 0.6, block_rows: int = 20_000,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors (Euclidean) of every vector whose id is divisible by ``every``.

    Each vector is posted in the files of its ``posts`` nearest pivots; a query
    opens ``probes`` files and measures the part ``keep`` of their entries with the
    smallest footrule distance over the first ``prefix`` pivots (entries at the
    limit included). More probes and a larger part raise recall and cost. Files and
    query sets larger than ``block_rows`` are searched in blocks, so a much-repeated
    vector cannot fill one task.

    Returns query_id, rank (from 1), vec_id and score (the distance, in double
    precision), ties to the smaller id. Rows without an id and vectors that are
    null, zero, not finite or of another width than the pivots take no part; equal
    vectors are neighbours at distance 0. A table without usable vectors, or
    with one only, gives no rows.
    """
    usable = usable_vectors(vectors, id_col, vector_col)
    pivots = choose_pivots(usable, pivot_count)
    spark = vectors.sparkSession
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if not len(pivots):
        return spark.createDataFrame([], empty)
    posted = usable.mapInArrow(_post(pivots, posts, probes, every), _POSTS)
    # At most two rows per pivot, whatever the number of vectors.
    counts = {(r["file"], r["is_query"]): r["count"] for r in posted.groupBy("file", "is_query").count().collect()}
    blocks = [[-(-counts.get((f, kind), 0) // block_rows) or 1 for f in range(len(pivots))] for kind in (False, True)]
    entry_blocks, query_blocks = (F.element_at(F.array(*map(F.lit, b)), F.col("file") + 1) for b in blocks)
    own = F.pmod(F.xxhash64("id"), F.when(F.col("is_query"), query_blocks).otherwise(entry_blocks)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("is_query"), entry_blocks).otherwise(query_blocks) - 1)
    dealt = (posted.withColumn("own", own).withColumn("other", F.explode(others))
             .withColumn("entry_block", F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own")))
             .withColumn("query_block", F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other"))))
    found = (dealt.groupBy("file", "entry_block", "query_block")
             .applyInArrow(_search(pivots, prefix, keep, k), _FOUND))
    best = found.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.vec_id").alias("vec_id"),
        F.col("near.score").alias("score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of ``embeddings``."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
