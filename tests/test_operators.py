"""Operators checked against brute-force computations on small made-up inputs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tailcat.operators.feeds import late_rows
from tailcat.operators.impute import impute_from_donors
from tailcat.operators.ranking import global_row_number, top_k
from tailcat.operators.segments import segment_label, with_segment
from tailcat.operators.stats import box_stats, describe_long, gaussian_kde_grid, histogram_bins, quantiles


def test_segment_rules_on_a_small_example(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 0, 2, 4, 14, None])], "id int, v long")
    inc = {r.id: r.segment for r in with_segment(df, "v", "inclusive").collect()}
    strict = {r.id: r.segment for r in with_segment(df, "v", "strict").collect()}
    rated = {r.id: r.segment for r in with_segment(df, "v", "rated").collect()}
    assert inc == {0: "tail", 1: "tail", 2: "tail", 3: "head", 4: "head", 5: None}
    assert strict == {0: None, 1: None, 2: "tail", 3: "tail", 4: "head", 5: None}
    assert rated == {0: None, 1: None, 2: "tail", 3: "tail", 4: "head", 5: None}


def test_segment_label_null_cut_gives_null(spark):
    df = spark.createDataFrame([(1,)], "v long")
    assert df.select(segment_label(F.col("v"), F.lit(None).cast("double")).alias("s")).first().s is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10]], "v double")
    q = df.agg(quantiles(F.col("v"), [0.5, 0.75]).alias("q")).first().q
    assert q == [2.5, 4.75]


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]] + [("b", None)], "g string, v double")
    row = box_stats(df, ["g"], "v").where("g = 'a'").first()
    assert (row.q1, row.median, row.q3) == (2.0, 3.0, 4.0)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 4.0, 1)


def test_describe_matches_pandas(spark):
    rng = random.Random(3)
    values = [rng.choice([None, float("nan")] + [float(rng.randint(0, 50)) for _ in range(20)]) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    row = describe_long(df, ["v"]).first()
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    assert row.n == len(clean)
    assert math.isclose(row.mean, clean.mean())
    assert math.isclose(row.std, clean.std(ddof=1))
    assert math.isclose(row.q75, float(np.percentile(clean, 75)))


def test_describe_sorts_measures_of_many_distinct_values(spark):
    rng = np.random.default_rng(11)
    wide, narrow = rng.normal(size=5001), rng.integers(0, 3, 5001).astype(float)
    df = spark.createDataFrame([(float(a), float(b), None) for a, b in zip(wide, narrow)], "wide double, narrow double, none double")
    rows = {r.measure: r for r in describe_long(df.repartition(7), ["wide", "narrow", "none"]).collect()}
    for name, values in (("wide", wide), ("narrow", narrow)):
        assert np.allclose([rows[name].q25, rows[name].q50, rows[name].q75], np.percentile(values, [25, 50, 75]))
    assert rows["none"].n == 0 and rows["none"].q50 is None
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert describe_long(four, ["v"]).first().q75 == 4.75


def test_histogram_bins_follow_numpy_auto(spark):
    rng = np.random.default_rng(7)
    for sample in [rng.normal(7.8, 0.5, 400), rng.integers(70, 100, 57) / 10.0]:
        df = spark.createDataFrame([(float(v),) for v in sample], "v double")
        b = histogram_bins(df, "v").first()
        edges = np.histogram_bin_edges(sample, bins="auto")
        assert b.bins == len(edges) - 1
        assert math.isclose(b.lo, edges[0])
        assert b.lo + (b.bins - 1) * b.width <= sample.max() <= b.lo + b.bins * b.width + 1e-9


def test_kde_grid_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    values = np.round(rng.normal(6, 1, 80), 1)
    df = spark.createDataFrame([("x", float(v)) for v in values] + [("flat", 5.0), ("flat", 5.0), ("one", 1.0)],
                               "band string, rating double")
    out = gaussian_kde_grid(df, "band", "rating", points=100).orderBy("point").collect()
    assert {r.band for r in out} == {"x"}
    h = 0.5 * values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 2 * h, values.max() + 2 * h, 100)
    dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).sum(axis=1) / (len(values) * h * math.sqrt(2 * math.pi))
    for r in out:
        assert math.isclose(r.rating, grid[r.point], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.density, dens[r.point], rel_tol=1e-6, abs_tol=1e-9)


def test_global_row_number_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(2, 5), (1, 5), (3, 9)], "id long, votes long")
    ranked = global_row_number(df, [F.col("votes").desc(), F.col("id").asc()]).orderBy("rank").collect()
    assert [r.id for r in ranked] == [3, 1, 2]
    assert [r.rank for r in ranked] == [1, 2, 3]


def test_global_row_number_is_a_permutation_across_partitions(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice([0, 0, 0, 1, 2, 50])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, votes long").repartition(13)
    ranked = global_row_number(df, [F.col("votes").desc(), F.col("id").asc()])
    got = [r.id for r in ranked.orderBy("rank").collect()]
    want = [i for i, _ in sorted(rows, key=lambda t: (-t[1], t[0]))]
    assert got == want
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 5001))


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "k string, n long")
    got = [(r.rank, r.k) for r in top_k(df, 3, [F.col("n").desc(), F.col("k")]).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_imputation_draws_only_donor_values_and_follows_their_shares(spark):
    rng = random.Random(1)
    donors = [float(rng.choice([5.0, 6.0, 6.0, 7.0, 8.5])) for _ in range(2000)]
    rows = [(i, 1, v) for i, v in enumerate(donors)] + [(10_000 + i, 0, 0.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, votes long, rating double")
    out = impute_from_donors(df, df.where("votes > 0"), "rating", F.col("votes") == 0, seed=42, out="imp")
    imputed = [r.imp for r in out.where("votes = 0").collect()]
    assert set(imputed) <= set(donors)
    for value in set(donors):
        p = donors.count(value) / len(donors)
        share = imputed.count(value) / len(imputed)
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / len(imputed)) + 1e-9
    again = impute_from_donors(df.repartition(7), df.where("votes > 0"), "rating", F.col("votes") == 0, 42, "imp")
    assert sorted((r.id, r.imp) for r in again.collect()) == sorted((r.id, r.imp) for r in out.collect())


def test_late_rows_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for rid in range(600):
        entity = rng.choice([1, 1, 1, 2, 3])
        event = rng.randint(0, 10_000)
        arrival = event + rng.choice([0, 1, 2, 5, 3000])
        rows.append((rid, entity, event, arrival))
    df = spark.createDataFrame(rows, "rid long, e long, ev long, arr long").select(
        "rid", "e", F.timestamp_seconds("ev").alias("ev"), F.timestamp_seconds("arr").alias("arr"))
    got = {r.rid for r in late_rows(df, "e", "ev", "arr", bucket_seconds=700).collect()}
    want = {a[0] for a in rows if any(b[1] == a[1] and b[2] > a[2] and b[3] < a[3] for b in rows)}
    assert got == want


def test_split_at_rank_equals_mean_split(spark):
    from tailcat.operators.ranking import split_at_rank
    rows = [(i, v) for i, v in enumerate([0, 0, 2, 4, 14, 9, 9])]
    df = spark.createDataFrame(rows, "id long, v long")
    ranked = global_row_number(df, [F.col("v").desc(), F.col("id")])
    mean = sum(v for _, v in rows) / len(rows)
    cut = sum(1 for _, v in rows if v >= mean)
    got = {r.id: r.s for r in ranked.select("id", split_at_rank(F.col("rank"), F.lit(cut)).alias("s")).collect()}
    assert got == {i: ("head" if v >= mean else "tail") for i, v in rows}
