"""A random forest for numbers and many 0/1 indicators, of which each row has only a few.

Trees are grown level by level, all in one pass over the rows. A task sums labels by node
and value for the indicators that a row has; the sums for 0 are what is left of the node's.
Its work thus follows from the items a row lists, not from the number of indicators.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chance of a row to be drawn at most 0, 1, 2, ... times into a sample of the same size.
DRAWN = np.cumsum([np.exp(-1) / np.prod(np.arange(1, n + 1)) for n in range(12)])
# The same by the first ten bits of the chance; -1 where these do not settle it.
SETTLED = np.searchsorted(DRAWN, np.arange(1025) / 1024, side="right").astype(np.float64)
SETTLED = np.where(SETTLED[:-1] == SETTLED[1:], SETTLED[:-1], -1.0)
NODES = "tree int, node int, feature int, threshold double, gain double, value double"


def _draws(keys: np.ndarray, trees: int, first: int = 0) -> np.ndarray:
    """How often each tree from ``first`` up to ``trees`` draws each row, from the row's key."""
    x = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(first + 1, trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    drawn = SETTLED.take((x >> np.uint64(54)).view(np.int64))
    unsettled = np.nonzero(drawn < 0)
    drawn[unsettled] = np.searchsorted(DRAWN, (x[unsettled] >> np.uint64(11)) / 2.0**53, side="right")
    return drawn


def _values(numbers: np.ndarray, present: pd.Series, indicators: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of the rows as one table, and row and number of each indicator that is 1."""
    row = np.repeat(np.arange(len(numbers)), present.map(len))
    item = np.concatenate([*present, []]).astype(np.int64)
    table = np.zeros((len(numbers), numbers.shape[1] + indicators))
    table[:, :numbers.shape[1]] = numbers
    table[row, numbers.shape[1] + item] = 1.0
    return table, row, item


def _table_of_bins(bins: np.ndarray, row: np.ndarray, item: np.ndarray, indicators: int) -> np.ndarray:
    """One line per feature: the bins of each number, then 0 or 1 for each indicator."""
    table = np.zeros((len(bins) + indicators, bins.shape[1]), np.int16)
    table[:len(bins)] = bins
    table[len(bins) + item, row] = 1
    return table


def _at_level(table: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Those of the rows that get through ``level`` splits of one tree, and the nodes that they reach."""
    node, begin = np.ones(len(rows), np.int64), feature * table.shape[1]
    for _ in range(level):
        at = begin.take(node, mode="clip")
        if at.min(initial=0) < 0:
            goes_on = np.flatnonzero(at >= 0)
            rows, node, at = rows.take(goes_on), node.take(goes_on), at.take(goes_on)
        at += rows
        right = table.take(at, mode="clip") > cut.take(node, mode="clip")
        node += node
        node += right
    return rows, node


def _reached(table: np.ndarray, feature: np.ndarray, threshold: np.ndarray, levels: int) -> np.ndarray:
    """The node of each row in each tree after ``levels`` splits; node n has the children 2n and 2n + 1."""
    first_node, first_value = np.arange(len(feature))[None] * feature.shape[1], np.arange(len(table))[:, None] * table.shape[1]
    node = np.ones((len(table), len(feature)), np.int64)
    for _ in range(levels):
        at = first_node + node
        by = feature.take(at)
        right = table.take(first_value + np.maximum(by, 0)) > threshold.take(at)
        node = np.where(by < 0, node, 2 * node + right)
    return node


def _arrays(nodes: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shape = nodes["tree"].max() + 1, nodes["node"].max() + 1
    feature, threshold, value = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    at = nodes["tree"], nodes["node"]
    feature[at], threshold[at], value[at] = nodes["feature"], nodes["threshold"], nodes["value"]
    return feature, threshold, value


def _grid(labels: DataFrame) -> float:
    """A power of two, so fine that multiples of it near the labels add up exactly, however often rows are drawn."""
    rows, largest = labels.agg(F.count(F.lit(1)), F.max(F.abs("label"))).first()
    return 2.0 ** (np.ceil(np.log2(max(rows, 1) * len(DRAWN) * (largest or 1.0))) - 52)


def _chunks(batches: Iterator[pa.RecordBatch], least: int = 1 << 15) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer, larger batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= least:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _places(batch: pa.RecordBatch, numbers: Sequence[str], edges: Sequence[np.ndarray], indicators: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The rows by falling number of indicators: their order, their table of bins, and the places of their values in a line of sums.

    There is one array of places for each number, then one for the first indicator of each row, one for the second, and so on,
    which are shorter, as the rows with fewer indicators come last.
    """
    present = batch.column("present")
    ends = present.offsets.to_numpy()
    items, length = present.values.to_numpy(zero_copy_only=False).astype(np.int64), np.diff(ends)
    order = np.argsort(-length, kind="stable")
    begin, length = ends[:-1][order], length[order]
    listed = [items[begin[:n] + i] for i, n in enumerate(np.searchsorted(-length, -np.arange(length.max(initial=0)), side="left"))]
    bins = np.stack([np.searchsorted(e, batch.column(n).to_numpy(zero_copy_only=False)[order]) for n, e in zip(numbers, edges)])
    table = _table_of_bins(bins, np.concatenate([np.arange(len(i)) for i in [*listed, []]]).astype(np.int64), np.concatenate([*listed, []]).astype(np.int64), indicators)
    first = np.cumsum([0, *[len(e) + 1 for e in edges]])
    return order, table, [*(bins + first[:-1, None]), *(first[-1] + i for i in listed)]


def fit_forest(rows: DataFrame, numbers: Sequence[str], indicators: int, trees: int = 100, max_depth: int = 8, bins: int = 32) -> pd.DataFrame:
    """Grow regression trees on ``label``, each on its own sample with replacement; return their nodes.

    ``rows`` has the columns ``numbers``, ``present`` (the numbers of the indicators that are 1)
    and ``key``, which seeds the samples. Every split is the best of all features; numbers are cut at
    up to ``bins`` - 1 quantiles. ``feature`` counts numbers first, and is -1 for a leaf. ``gain`` is the
    decrease of the squared error. ``rows`` is read once per level, so it should be persisted.

    Of the two children of a node only the smaller one's rows are summed; the other has the rest of the
    node's sums. These stay on the executors from one level to the next. Labels are rounded to a grid on which sums are exact,
    so the rest is exact too, and the trees do not depend on the order of the rows.
    """
    edges = [np.unique(q) for q in rows.approxQuantile(list(numbers), [i / bins for i in range(1, bins)], 0.002)]
    begin = np.cumsum([0, *[len(e) + 1 for e in edges]])
    width = int(begin[-1]) + indicators
    # Feature and threshold of the split behind each bin; nothing lies behind a number's last one.
    features = np.concatenate([np.repeat(np.arange(len(edges)), [len(e) + 1 for e in edges]), len(edges) + np.arange(indicators)])
    limits = np.concatenate([*[[*e, np.inf] for e in edges], np.full(indicators, 0.5)])
    nodes = pd.DataFrame({"tree": np.arange(trees), "node": 1, "feature": -1, "threshold": 0.0, "gain": 0.0, "value": 0.0})
    grid, known = _grid(rows), None
    # Where a node's sums stand among those of its tree: at its parent's place in the level above; -1 if its rows are not summed.
    place = np.tile([-1, 0], (trees, 1))

    try:
        for level in range(max_depth):
            feature, threshold, _ = _arrays(nodes)
            first, summed = 2**level, max(2**level // 2, 1)
            # A number is above a threshold where its bin is above the threshold's.
            cut = np.zeros(feature.shape, np.int16)
            for i, e in enumerate(edges):
                cut[feature == i] = np.searchsorted(e, threshold[feature == i])

            def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                # How many rows, and the sum of their labels as the imaginary part.
                total = np.zeros((trees, summed * width), np.complex128)
                for batch in _chunks(batches):
                    order, table, values = _places(batch, numbers, edges, indicators)
                    keys, label = batch.column("key").to_numpy()[order], np.rint(batch.column("label").to_numpy()[order] / grid) * grid
                    once = 1 + 1j * label
                    # One tree after the other, so that its few values per row stay in the processor's cache.
                    for tree in np.flatnonzero((place >= 0).any(axis=1)):
                        drawn = _draws(keys, tree + 1, tree)[:, 0]
                        rows_in, node = _at_level(table, np.flatnonzero(drawn), feature[tree], cut[tree], level)
                        start = place[tree].take(node)
                        counts = np.flatnonzero(start >= 0)
                        rows_in, start = rows_in.take(counts), start.take(counts) * width
                        weight = drawn.take(rows_in) * once.take(rows_in)
                        for value, n in zip(values, np.searchsorted(rows_in, [len(v) for v in values])):
                            np.add.at(total[tree], value.take(rows_in[:n]) + start[:n], weight[:n])
                for tree in np.flatnonzero(total.any(axis=1)):
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "node": pa.array([0], pa.int32()), "sums": [total[tree].tobytes()]})

            def split(parts: pd.DataFrame) -> pd.DataFrame:
                tree, above = parts["tree"].iat[0], parts[parts["node"] > 0]
                part = sum((np.frombuffer(p, np.complex128) for p in parts["sums"][parts["node"] == 0]), np.zeros(summed * width)).reshape(summed, width)
                both = np.zeros((first, width), np.complex128)
                for child in np.flatnonzero(place[tree] >= 0):
                    both[child - first] = part[place[tree, child]]
                for node, whole in zip(above["node"], above["sums"]):
                    child = 2 * node + (place[tree, 2 * node] < 0)
                    if place[tree, child] >= 0:
                        both[(child ^ 1) - first] = np.frombuffer(whole, np.complex128) - both[child - first]

                def left(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    whole = x[:, :begin[1]].sum(axis=1, keepdims=True)
                    return whole, np.concatenate([*[x[:, a:b].cumsum(axis=1) for a, b in zip(begin, begin[1:])], whole - x[:, begin[-1]:]], axis=1)
                (n, n_left), (s, s_left) = left(both.real), left(both.imag)
                n_right, s_right = n - n_left, s - s_left
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where((n_left > 0.5) & (n_right > 0.5), s_left**2 / n_left + s_right**2 / n_right - s**2 / n, -1.0)
                    best = gain.argmax(axis=1)
                    at = np.arange(first), best
                    out = pd.DataFrame({"tree": tree, "node": first + at[0], "feature": features[best], "threshold": limits[best],
                                        "gain": gain[at], "value": (s / n)[:, 0], "left": s_left[at] / n_left[at], "right": s_right[at] / n_right[at],
                                        "smaller": (n_right[at] < n_left[at]).astype(int), "sums": [x.tobytes() for x in both]})
                return out[n[:, 0] > 0.5]

            parts = rows.select("key", "label", "present", *numbers).mapInArrow(sums, "tree int, node int, sums binary")
            if known is not None:
                parts = parts.unionByName(known.select("tree", "node", "sums"))
            above, known = known, parts.repartition(-(-trees // 4), "tree").groupBy("tree").applyInPandas(
                split, f"{NODES}, left double, right double, smaller int, sums binary").persist(StorageLevel.MEMORY_AND_DISK)
            found = known.drop("sums").toPandas()
            if above is not None:
                above.unpersist()
            useful = found["gain"] > 1e-9 * np.maximum(1.0, found["value"] ** 2)
            if level == 0:
                nodes = found.assign(feature=-1, threshold=0.0, gain=0.0)[nodes.columns]
            found = found[useful]
            if found.empty:
                break
            children = [found.assign(node=2 * found["node"] + i, feature=-1, threshold=0.0, gain=0.0, value=found[side]) for i, side in enumerate(("left", "right"))]
            nodes = pd.concat([nodes, found, *children])[nodes.columns].drop_duplicates(["tree", "node"], keep="last")
            place = np.full((trees, 4 * first), -1)
            place[found["tree"], 2 * found["node"] + found["smaller"]] = found["node"] - first
    finally:
        if known is not None:
            known.unpersist()
    return nodes.sort_values(["tree", "node"], ignore_index=True)


def forest_importances(nodes: pd.DataFrame, features: int) -> np.ndarray:
    """Each feature's part in the decrease of the error, averaged over the trees that split; the parts add up to 1."""
    split = nodes[nodes["feature"] >= 0]
    parts = split["gain"] / split.groupby("tree")["gain"].transform("sum")
    return np.bincount(split["feature"], parts, features) / max(split["tree"].nunique(), 1)


def forest_prediction(nodes: pd.DataFrame, numbers: Sequence[str], indicators: int) -> Column:
    """The mean prediction of the trees for rows with the columns ``numbers`` and ``present``."""
    feature, threshold, value = _arrays(nodes)
    levels = int(nodes["node"].max()).bit_length() - 1

    @F.pandas_udf("double")
    def predicted(own: pd.DataFrame, present: pd.Series) -> pd.Series:
        table = _values(own.to_numpy(np.float64), present, indicators)[0]
        return pd.Series(value[np.arange(len(value))[None], _reached(table, feature, threshold, levels)].mean(axis=1))

    return predicted(F.struct(*numbers), F.col("present"))
