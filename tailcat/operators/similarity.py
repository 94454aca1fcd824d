"""The most similar sets of each query set."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Counters of shared items held at a time while a block is compared.
COUNTERS = 1_000_000


def _best(found: pd.DataFrame, k: int, ties: bool) -> pd.DataFrame:
    """The ``k`` best rows of each query in ``found``, with all that equal the last of them if ``ties``."""
    found = found.iloc[np.lexsort((found["place"], -found["similarity"], found["query"]))]
    rank = found.groupby("query").cumcount()
    if not ties:
        return found[rank < k]
    last = found[rank == k - 1].set_index("query")["similarity"]
    return found[found["similarity"] >= found["query"].map(last).fillna(0.0)]


def _compare(queries: pd.DataFrame, entries: pd.DataFrame, k: int, ties: bool) -> pd.DataFrame:
    """The best entries of a block for each query of a block.

    Common items are counted through lists of the entries that hold an item. The first
    entries, a few, give each query a limit that most of the later ones do not reach.
    """
    query_size, entry_size = (side["items"].map(len).to_numpy(np.int64) for side in (queries, entries))
    codes, names = pd.factorize(np.concatenate([*entries["items"], *queries["items"]]))
    entry_codes, query_codes = np.split(codes, [entry_size.sum()])
    entry_end, query_end = (np.concatenate([[0], np.cumsum(size)]) for size in (entry_size, query_size))
    places = entries["place"].to_numpy()
    best = pd.DataFrame({"query": np.zeros(0, np.int64), "entry": np.zeros(0, np.int64), "place": places[:0],
                         "shared": np.zeros(0, np.int64), "similarity": np.zeros(0)})
    least = np.zeros(len(queries))
    first, width = 0, 100
    while first < len(entries):
        last = min(first + width, len(entries))
        own = entry_codes[entry_end[first]:entry_end[last]]
        holders = np.repeat(np.arange(last - first), entry_size[first:last])[np.argsort(own, kind="stable")]
        held = np.bincount(own, minlength=len(names))
        start = np.cumsum(held) - held
        new = [best]
        step = max(1, COUNTERS // (last - first))
        for low in range(0, len(queries), step):
            high = min(low + step, len(queries))
            items = query_codes[query_end[low]:query_end[high]]
            often = held[items]
            row = np.repeat(np.arange(high - low) * (last - first), query_size[low:high])
            at = np.repeat(start[items] - (np.cumsum(often) - often), often) + np.arange(often.sum())
            shared = np.bincount(np.repeat(row, often) + holders[at], minlength=(high - low) * (last - first)).reshape(high - low, -1)
            # At least this many items are common to sets of that similarity.
            enough = np.maximum(np.ceil(least[low:high] * query_size[low:high] - 1e-9), 1).astype(np.int64)
            query, entry = np.divmod(np.flatnonzero(shared >= enough[:, None]), last - first)
            common, query, entry = shared[query, entry], query + low, entry + first
            similarity = common / (query_size[query] + entry_size[entry] - common)
            good = similarity >= least[query]
            new.append(pd.DataFrame({"query": query[good], "entry": entry[good], "place": places[entry[good]],
                                     "shared": common[good], "similarity": similarity[good]}))
        best = _best(pd.concat(new), k, ties)
        full = best[best.groupby("query").cumcount() == k - 1]
        least[full["query"]] = full["similarity"]
        first, width = last, width * 4
    return pd.DataFrame({"query_id": queries["set_id"].to_numpy()[best["query"]], "entry_id": entries["set_id"].to_numpy()[best["entry"]],
                         "place": best["place"].to_numpy(), "shared": best["shared"].to_numpy(), "similarity": best["similarity"].to_numpy()})


def most_similar_sets(queries: DataFrame, entries: DataFrame, k: int, slice_rows: int = 50_000, query_rows: int = 20_000,
                      order: str | None = None) -> DataFrame:
    """For each query set, every entry set at least as similar as its ``k``-th best, by the share of common items.

    Both inputs have the columns ``set_id`` and ``items`` (distinct, not null). Returns
    ``query_id``, ``entry_id``, ``shared`` and ``similarity`` (shared items by all items of
    either); ties with the ``k``-th are all there, and entries without a common item never.
    With ``order``, a column of different numbers in ``entries``, the smaller ones win
    ties and each query has at most ``k`` entries.

    Queries are dealt to blocks of about ``query_rows`` and entries to blocks of about
    ``slice_rows``; each pair of blocks is compared in one task, from which only its best
    entries leave. Pairs of sets are never stored or shuffled, however frequent an item is.
    """
    blocks = {"query": max(1, -(-queries.count() // query_rows)), "entry": max(1, -(-entries.count() // slice_rows))}
    cells = blocks["query"] * blocks["entry"]

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.where(F.size("items") > 0).select(
            "*", F.pmod(F.xxhash64("set_id"), F.lit(blocks[own])).cast("int").alias(f"{own}_block"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1))).alias(f"{other}_block")).repartition(
                cells, "query_block", "entry_block").groupBy("query_block", "entry_block")

    placed = entries.select("set_id", "items", (F.col(order) if order else F.lit(0)).cast("bigint").alias("place"))
    ties = order is None

    def compare(query_block: pd.DataFrame, entry_block: pd.DataFrame) -> pd.DataFrame:
        if query_block.empty or entry_block.empty:
            return pd.DataFrame({"query_id": [], "entry_id": [], "place": [], "shared": [], "similarity": []})
        return _compare(query_block, entry_block, k, ties)

    kinds = {side: frame.schema["set_id"].dataType.simpleString() for side, frame in (("query", queries), ("entry", entries))}
    found = dealt(queries.select("set_id", "items"), "query", "entry").cogroup(dealt(placed, "entry", "query")).applyInPandas(
        compare, f"query_id {kinds['query']}, entry_id {kinds['entry']}, place bigint, shared bigint, similarity double")
    own = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), *([] if ties else ["place"]))
    return found.withColumn("rank", (F.rank() if ties else F.row_number()).over(own)).where(F.col("rank") <= k).drop("rank", "place")
