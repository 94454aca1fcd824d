"""Quality scores, benchmark search, nearest neighbours and shards."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tailcat.llm.decontamination import find_benchmark_items
from tailcat.llm.permutation_index import nearest_neighbours
from tailcat.llm.quality import LineField, document_quality, fit_line_field, marginals, score_quality
from tailcat.llm.sharding import latest_version, read_map, shard_documents
from tailcat.sources.tables import read_table


def test_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    counts, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    score = rng.normal(size=counts.sum())
    weight = np.repeat(rng.random(len(counts)), counts)
    good, expected, total = marginals(score, counts, moves, weight)
    begin, log_sums, moved = 0, 0.0, np.zeros((2, 2))
    for n in counts:
        weights = {}
        for code in range(2**n):
            y = [code >> i & 1 for i in range(n)]
            weights[tuple(y)] = np.exp(sum(score[begin + i] * y[i] for i in range(n)) + sum(moves[a, b] for a, b in zip(y, y[1:])))
        z = sum(weights.values())
        want = [sum(w for y, w in weights.items() if y[i]) / z for i in range(n)]
        assert np.allclose(good[begin:begin + n], want)
        for y, w in weights.items():
            for a, b in zip(y, y[1:]):
                moved[a, b] += weight[begin] * w / z
        begin, log_sums = begin + n, log_sums + np.log(z)
    assert np.isclose(total, log_sums) and np.allclose(expected, moved)


def test_held_out_documents_are_judged_right(spark, sf001):
    labels = read_table(spark, sf001, "labels").where("quality IS NOT NULL")
    rows = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 80 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_of_odd_tables(make_docs):
    model = fit_line_field([b"Good words here.", b"$$$ ||| ###"], np.array([1, 0]), rounds=30)
    assert isinstance(model, LineField) and score_quality(make_docs([]), model).count() == 0
    rows = score_quality(make_docs([(None, "x"), (1, None), (1, None), (2, "\n\n")]), model, keep_columns=True).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows) and all(r.hash == "x" for r in rows)


def test_benchmark_items_are_found(spark, make_docs):
    rng = random.Random(5)
    def salad(n):
        return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))

    items = [(i, salad(30)) for i in range(20)] + [(90, "too short"), (91, None)]
    docs = [(i, f"{salad(3000)}\n{items[i][1].upper()}! {salad(50)}") for i in range(10)]
    docs += [(50 + i, salad(500)) for i in range(10)] + [(70, " ".join(items[3][1].split()[:15])), (71, None), (None, items[4][1])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(make_docs(docs), benchmark).collect()}
    assert got == {(i, i) for i in range(10)} | {(None, 4)}
    assert find_benchmark_items(make_docs([]), benchmark).count() == 0
    assert find_benchmark_items(make_docs(docs), benchmark.limit(0)).count() == 0


def test_containment_at_the_threshold_matches_brute_force(spark, make_docs):
    rng = random.Random(8)
    items = {i: [f"i{i}w{rng.randrange(50)}x{j}" for j in range(rng.choice([6, 9, 14, 29, 54, 104, 204]))] for i in range(60)}
    docs = {}
    for i, words in items.items():
        size = len(words) - 4
        for step in (-1, 0, 1):  # one shingle too few, just enough, one more
            held = min(size, -(-size * 4 // 5) + step)
            if held > 0:
                docs[len(docs)] = ["start", *words[:held + 4], *(f"d{len(docs)}o{j}" for j in range(rng.choice([0, 30])))]

    def shingles(words):
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    want = {(d, i) for d, words in docs.items() for i, item in items.items()
            if 5 * len(shingles(item) & shingles(words)) >= 4 * len(shingles(item))}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    found = find_benchmark_items(make_docs([(d, " ".join(w)) for d, w in docs.items()]), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 100


def test_neighbours_recall_and_order(spark, sf001):
    rows = read_table(spark, sf001, "embeddings").toPandas()
    vectors, ids = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy()
    found = nearest_neighbours(read_table(spark, sf001, "embeddings"), block_rows=100).toPandas()
    hits = total = 0
    for q in np.flatnonzero(ids % 100 == 0):
        own = found[found.query_id == ids[q]].sort_values("rank")
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        want = [ids[j] for j in np.lexsort((ids, distance)) if j != q][:10]
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_increasing
        hits, total = hits + len(set(want) & set(own.vec_id)), total + 10
    assert hits >= 0.9 * total


def test_neighbours_of_odd_vectors(spark):
    bad = [(1, None), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0])]
    same = [(100 * i, [1.0, 2.0]) for i in range(12)]
    table = spark.createDataFrame(bad + same, "vec_id bigint, embedding array<float>")
    rows = nearest_neighbours(table).where("query_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [100 * i for i in range(1, 11)] and all(r.score == 0 for r in rows)
    assert nearest_neighbours(table.limit(0)).count() == 0


@pytest.mark.parametrize("shards", [4])
def test_shards_are_even_and_move_little(make_docs, corpus, scratch_dir, shards):
    path = os.path.join(scratch_dir, "map")
    rows = [*corpus, (None, "x"), (None, None)] + [(1000 + i, "words " * (i % 50)) for i in range(2000)]
    placed = shard_documents(make_docs(rows), path, shards).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])
    texts = {k: (t or "").encode() for k, t in rows if k is not None}
    own = placed.dropna(subset="doc_id")
    assert all((s, c) == (len(texts[k]) + 16, zlib.crc32(texts[k])) for k, s, c in zip(own.doc_id, own["size"], own.text_crc32))
    before = dict(read_map(make_docs([]).sparkSession, path).collect())
    shard_documents(make_docs(rows), path, shards + 1)
    after = dict(read_map(make_docs([]).sparkSession, path).collect())
    assert latest_version(make_docs([]).sparkSession, path) == 2
    moved = placed[placed.virtual_slot.map(lambda slot: after[slot] != before[slot])]["size"].sum()
    assert 0.15 < moved / placed["size"].sum() < 0.25  # a fifth must move to fill the fifth shard
    assert shard_documents(make_docs([]), os.path.join(scratch_dir, "other"), shards).count() == 0
