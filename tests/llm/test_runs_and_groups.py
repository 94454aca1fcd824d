"""Periodic runs, the n-gram join and centroid clusters against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tailcat.llm import ngram_join
from tailcat.llm.centroid_clusters import cluster_vectors
from tailcat.llm.ngram_join import similar_groups
from tailcat.llm.periodic_runs import collapse_periodic_runs, find_runs, lyndon_lengths, run_summary


def _is_lyndon(word):
    return all(word < word[k:] for k in range(1, len(word)))


def _all_runs(symbols, repeats, least):
    found = set()
    for p in range(1, len(symbols) // repeats + 1):
        start = 0
        while start + p < len(symbols):
            end = start
            while end + p < len(symbols) and symbols[end] == symbols[end + p]:
                end += 1
            part = symbols[start:end + p]
            smaller = any(all(part[k] == part[k + q] for k in range(len(part) - q)) for q in range(1, p))
            if len(part) >= max(least, repeats * p) and not smaller:
                found.add((start, len(part), p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _blocks(rng, most):
    out = []
    while len(out) < most:
        out += [rng.randrange(3) for _ in range(rng.randrange(1, 5))] * rng.randrange(1, 8)
    return out


def test_lyndon_lengths_match_their_definition():
    rng = random.Random(3)
    for _ in range(500):
        s = [rng.randrange(rng.choice([2, 3, 5])) for _ in range(rng.randrange(13))]
        assert lyndon_lengths(s) == [max(n for n in range(1, len(s) - i + 1) if _is_lyndon(s[i:i + n])) for i in range(len(s))]


@pytest.mark.parametrize("repeats,least", [(4, 6), (3, 3), (4, 20)])
def test_runs_match_brute_force(repeats, least):
    rng = random.Random(repeats * least)
    for _ in range(300):
        s = _blocks(rng, rng.randrange(60))
        assert find_runs(np.array(s, dtype=np.int64), repeats, least) == _all_runs(s, repeats, least)


def test_documents_keep_one_period_of_each_run(make_docs, corpus):
    rng = random.Random(11)
    rows = [*corpus, (None, "a b " * 9)] + [(900 + i, " \n".join("xyz"[s] * 2 for s in _blocks(rng, 80))) for i in range(40)]
    got = {r.doc_id: r for r in collapse_periodic_runs(make_docs(rows)).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        words = (text or "").encode().split()
        runs = _all_runs(words, 4, 6) if len(words) < 1000 else []
        stays = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        row = got[key]
        assert [tuple(r) for r in row.runs] == runs and row.kept_text == b" ".join(stays).decode()
        assert (row.n_words, row.n_dropped) == (len(words), len(words) - len(stays))
    assert collapse_periodic_runs(make_docs([])).count() == 0


def test_run_summary_reports_the_longest_run_and_digests(make_docs):
    rows = {r.doc_id: r for r in run_summary(make_docs([(1, "go " * 7 + "x " + "a b " * 5 + "a"), (2, None)])).collect()}
    one, none = rows[1], rows[2]
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 8, 11, 2, 5500)
    assert one.runs_sha256 == hashlib.sha256(b"0,7,1\n8,11,2\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"go x a b").hexdigest()
    assert none.n_runs == 0 and none.start is None and none.exponent_milli is None
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def _grams(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())


def _groups(rows, percent):
    sets = {k: _grams(t) for k, t in rows}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def _template_copies(rng, count, edits):
    base = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    out = []
    for _ in range(count):
        words = list(base)
        for at in rng.sample(range(len(words)), rng.choice(edits)):
            words[at] = f"e{rng.randrange(10**6)}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("percent", [60, 80])
def test_groups_match_comparing_all_pairs(make_docs, corpus, percent):
    # Copies with two to four edits lie around the threshold, so many similar pairs are no links.
    rng = random.Random(percent)
    rows = corpus + [(1000 + i, t) for i, t in enumerate(_template_copies(rng, 80, [2, 3, 4, 5]) + _template_copies(rng, 30, [1, 3, 6]))]
    got = similar_groups(make_docs([*rows, (None, rows[0][1])]), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == _groups(rows, percent)
    assert [r.component_id for r in got if r.doc_id is None] == [None] and len(got) == len(rows) + 1
    assert similar_groups(make_docs([])).count() == 0


def test_groups_do_not_depend_on_blocks_or_first_links(make_docs, monkeypatch):
    rng = random.Random(1)
    rows = list(enumerate(_template_copies(rng, 60, [2, 3, 4])))
    split = ngram_join._Join.between_groups
    monkeypatch.setattr(ngram_join._Join, "between_groups", lambda self, found: split(self, found, block=7, task_pairs=500))
    monkeypatch.setattr(ngram_join._Join, "neighbours", lambda self: self.met.select(F.lit(0).alias("a"), F.lit(0).alias("b")).limit(0))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(make_docs(rows)).collect()}
    assert got == _groups(rows, 80)


def test_a_large_group_is_not_compared_in_full_with_each_of_its_late_members(make_docs, monkeypatch):
    rows = list(enumerate(_template_copies(random.Random(3), 330, [1])))
    checked, links = [], ngram_join._Join.links
    # 300 copies are joined at first, 30 are not; each of those could be linked with all others.
    monkeypatch.setattr(ngram_join._Join, "neighbours", lambda self: self.met.sparkSession.range(299).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")))
    monkeypatch.setattr(ngram_join._Join, "links", lambda self, pairs: checked.append(pairs.count()) or links(self, pairs))
    got = {r.component_id for r in similar_groups(make_docs(rows)).collect()}
    assert got == {0} and sum(checked) < 2000


def _clusters(rows, k, rounds):
    vectors = np.array([[int(np.floor(64 * x)) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0], vectors[i].tolist()))[:k]
    centroids = vectors[order]
    for turn in range(rounds + 1):
        distance = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([vectors[label == c].sum(0) // (label == c).sum() if (label == c).any() else old
                                  for c, old in enumerate(centroids)])
    return sorted(zip((r[0] for r in rows), label.tolist(), distance.min(axis=1).tolist())), centroids.tolist()


def test_clusters_match_measuring_every_distance(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 4)) * 3
    rows = [(i, (middles[i % 5] + rng.normal(size=4) * rng.choice([0.0, 0.3])).tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0]), (902, [None, 1.0, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, [1e30] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<double>, vector string").repartition(3)
    labels, centroids = cluster_vectors(table, F.col("id"), k=7, width=4)
    want, middles = _clusters(rows, 7, 3)
    assert sorted(tuple(r) for r in labels.collect()) == want and centroids.tolist() == middles
    labels, centroids = cluster_vectors(table.where("vec_id < 2"), F.col("id"), k=7, width=4)
    assert sorted(r.cluster for r in labels.collect()) == [0, 1] and len(centroids) == 2
    assert cluster_vectors(table.limit(0), F.col("id"), width=4)[0].count() == 0


def test_sets_of_a_long_batch_are_made_in_little_memory():
    text = " ".join(map(str, range(100_000, 102_000)))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(900)), "text": [text] * 900})
    tracemalloc.start()
    try:
        rows = sum(made.num_rows for made in ngram_join._sets(5)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 900
    assert peak < 8 * batch.nbytes
