"""Clustering, features and the rating model on planted data and brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from tailcat.operators.forest import _at_level, _draws, _table_of_bins, fit_forest, forest_importances, forest_prediction

NODE_COLUMNS = ["tree", "node", "feature", "threshold", "gain", "value"]


def test_forest_splits_like_brute_force(spark):
    rng = random.Random(5)
    rows = [(i, float(rng.randint(0, 9)), sorted(rng.sample(range(5), rng.randint(0, 3)))) for i in range(400)]
    rows = [(key, x, present, x + 7.0 * (3 in present)) for key, x, present in rows]
    data = spark.createDataFrame(rows, "key bigint, x double, present array<int>, label double")
    nodes = fit_forest(data, ["x"], 5, trees=3, max_depth=2)
    drawn = _draws(np.array([r[0] for r in rows]), 3)
    label, table = np.array([r[3] for r in rows]), np.array([[r[1], *[float(i in r[2]) for i in range(5)]] for r in rows])
    def error(at, weight):
        return (weight[at] * (label[at] - np.average(label[at], weights=weight[at])) ** 2).sum() if weight[at].sum() else 0.0
    for tree in range(3):
        weight, root = drawn[:, tree], nodes[(nodes.tree == tree) & (nodes.node == 1)].iloc[0]
        gains = {(f, c): error(label > -1, weight) - error(table[:, f] <= c, weight) - error(table[:, f] > c, weight)
                 for f in range(6) for c in ({0.5} if f else set(range(9)))}
        best = max(gains, key=gains.get)
        assert (root.feature, root.threshold) == best and math.isclose(root.gain, gains[best], rel_tol=1e-9)


@pytest.mark.parametrize("size", [3, 500])
def test_forest_sums_every_node_exactly_in_any_order(spark, size):
    rng = random.Random(6)
    rows = [(key, float(rng.randint(0, 9)), sorted(rng.sample(range(5), rng.randint(0, 3))), rng.randint(1, 99) / 10) for key in range(size)]
    schema = "key bigint, x double, present array<int>, label double"
    nodes, again = (fit_forest(spark.createDataFrame(r, schema).repartition(n), ["x"], 5, trees=6, max_depth=5) for r, n in ((rows, 1), (rows[::-1], 3)))
    pd.testing.assert_frame_equal(nodes, again, check_exact=True)
    drawn = _draws(np.arange(size), 6)
    for tree, own in nodes.groupby("tree"):
        split, at = own.set_index("node"), {}
        for key, x, present, label in rows:
            node = 1
            while drawn[key, tree]:
                at.setdefault(node, []).append((label, drawn[key, tree]))
                feature, threshold = split.loc[node, ["feature", "threshold"]]
                if feature < 0:
                    break
                node = 2 * node + ((x if feature == 0 else float(feature - 1 in present)) > threshold)
        assert set(at) == set(split.index)
        assert all(math.isclose(split.value[n], sum(l * w for l, w in found) / sum(w for _, w in found), rel_tol=1e-9)
                   for n, found in at.items())


def test_rows_reach_their_nodes_by_the_bins_of_their_numbers():
    table = _table_of_bins(np.array([[0, 1, 2, 3]]), np.array([1, 3]), np.array([0, 0]), 1)
    feature, cut = np.array([-1, 0, -1, 1, -1, -1, -1, -1]), np.array([0, 0, 0, 0, 0, 0, 0, 0])
    assert [x.tolist() for x in _at_level(table, np.arange(4), feature, cut, 1)] == [[0, 1, 2, 3], [2, 3, 3, 3]]
    assert [x.tolist() for x in _at_level(table, np.arange(4), feature, cut, 2)] == [[1, 2, 3], [7, 6, 7]]


def test_importances_are_shares_of_each_tree():
    nodes = pd.DataFrame([(0, 1, 0, 1.5, 3.0, 3.0), (0, 2, 1, 0.5, 1.0, 2.0), (1, 1, 0, 1.5, 5.0, 3.0), (2, 1, -1, 0.0, 0.0, 3.0)], columns=NODE_COLUMNS)
    assert forest_importances(nodes, 3).tolist() == [0.875, 0.125, 0.0]


def test_a_stored_forest_predicts_the_mean_of_its_trees(spark):
    nodes = pd.DataFrame([(0, 1, 0, 1.5, 1.0, 3.0), (0, 2, -1, 0.0, 0.0, 2.0), (0, 3, 1, 0.5, 1.0, 4.0), (0, 6, -1, 0.0, 0.0, 3.0),
                          (0, 7, -1, 0.0, 0.0, 8.0), (1, 1, -1, 0.0, 0.0, 6.0)], columns=NODE_COLUMNS)
    rows = spark.createDataFrame([(1.5, [0]), (2.0, []), (2.0, [0])], "x double, present array<int>")
    assert [r.p for r in rows.select(forest_prediction(nodes, ["x"], 1).alias("p")).collect()] == [4.0, 4.5, 7.0]
