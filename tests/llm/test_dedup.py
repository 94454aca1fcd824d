"""Passage, line and near dedup against brute force, and on odd tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailcat.llm import substring_dedup
from tailcat.llm.components import connected_components
from tailcat.llm.line_dedup import drop_common_lines
from tailcat.llm.near_dedup import estimated_similarity, near_duplicates, sketch
from tailcat.llm.substring_dedup import remove_repeated_passages

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_passages_match_brute_force(make_docs, corpus):
    got = {r.doc_id: r for r in remove_repeated_passages(make_docs(corpus), window=8).collect()}
    seen = set()
    for key, text in sorted(corpus):
        own = words(text)
        gone = [False] * len(own)
        for i in range(len(own) - 7):
            window = tuple(own[i:i + 8])
            if window in seen:
                gone[i:i + 8] = [True] * 8
            seen.add(window)
        assert got[key].kept_text == " ".join(w for w, g in zip(own, gone) if not g)
        assert (got[key].n_words, got[key].n_removed) == (len(own), sum(gone))
        assert sum(s.end - s.start for s in got[key].spans) == sum(gone)


def test_a_common_phrase_does_not_fill_one_group(make_docs, monkeypatch):
    rng = random.Random(2)
    phrase = " ".join(f"p{i}" for i in range(10))
    rows = [(i, " ".join([*(str(rng.random()) for _ in range(30)), phrase if i % 3 == 0 else "", *(str(rng.random()) for _ in range(30))]))
            for i in range(3000)]
    rows += [(5000 + i, rows[3 * i][1]) for i in range(20)]
    docs = make_docs(rows)
    monkeypatch.setattr(substring_dedup, "GROUP_BYTES", 60_000)
    sizes = []
    hash_windows = substring_dedup._hash_windows

    def counted(window, buckets, split):
        keyed = docs.selectExpr("doc_id AS doc_key", "text")
        groups = keyed.mapInArrow(hash_windows(window, buckets, split), substring_dedup._WINDOWS).groupBy("bucket")
        sizes.extend(r.n for r in groups.agg(F.sum(F.octet_length("hashes") / 8).alias("n")).collect() if r.n)
        return hash_windows(window, buckets, split)

    monkeypatch.setattr(substring_dedup, "_hash_windows", counted)
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect()}
    assert {k for k, n in got.items() if n} == {5000 + i for i in range(20)}
    assert all(got[5000 + i] == len(rows[3 * i][1].split()) for i in range(20))
    assert max(sizes) < 4 * np.mean(sizes)


def test_common_lines_match_brute_force(make_docs, corpus):
    got = {r.doc_id: r for r in drop_common_lines(make_docs(corpus)).collect()}
    holders = defaultdict(set)
    for key, text in corpus:
        for line in (text or "").split("\n"):
            holders[line.strip(" \t\n\x0b\x0c\r").translate(LOWER)].add(key)
    for key, text in corpus:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            held = line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
            if len(held) < 20 or len(holders[held]) < 3 or max(holders[held]) == key:
                kept.append(line)
        assert (got[key].text or "") == "\n".join(kept)
        assert (got[key].n_lines, got[key].n_dropped) == (len(lines), len(lines) - len(kept))
        assert (got[key].hash, got[key].line, got[key].score) == ("x", 1, 0.5)


def groups(rows, percent):
    """(shingles, group, kept) per id, found by comparing all pairs."""
    sets = {}
    for key, text in rows:
        own = words((text or "").translate(LOWER))
        sets[key] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_brute_force(make_docs, corpus, percent):
    got = near_duplicates(make_docs(corpus), percent=percent).collect()
    expected = groups(corpus, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected
    assert max(Counter(g for _, g, _ in expected.values()).values()) >= 10


@pytest.mark.parametrize("percent", [80, 85])
def test_texts_from_one_template_match_brute_force(make_docs, percent):
    """Most pairs lie just below or above the threshold, in one band."""
    rng = random.Random(3)
    rows = []
    for i in range(150):
        own = [f"word{n}" for n in range(rng.choice([110, 120]))]
        for _ in range(rng.choice([1, 2, 2, 3, 3, 4])):
            own[rng.randrange(len(own))] = rng.choice(["common", f"rare{i}"])
        rows.append((i, " ".join(own)))
    expected = groups(rows, percent)
    got = near_duplicates(make_docs(rows), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected
    assert len({g for _, g, _ in expected.values()}) > 3


def test_estimates_are_close():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 2**63, 1000, dtype=np.uint64)
    b = np.concatenate([a[:900], rng.integers(0, 2**63, 100, dtype=np.uint64)])
    both = sketch(np.concatenate([a, b]), np.array([1000, 1000]))
    found = estimated_similarity(both[:1], both[1:], np.array([1000.0]), np.array([1000.0]))
    assert abs(found[0] - 900 / 1100) < 0.08


def test_sketches_merge_by_maximum():
    a, b = np.arange(50, dtype=np.uint64), np.arange(30, 90, dtype=np.uint64)
    parts = sketch(np.concatenate([a, b]), np.array([len(a), len(b)]))
    whole = sketch(np.arange(90, dtype=np.uint64), np.array([90]))
    assert (np.maximum(parts[0], parts[1]) == whole[0]).all()


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 120)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("operator", [remove_repeated_passages, drop_common_lines, near_duplicates])
def test_odd_tables(make_docs, operator):
    assert operator(make_docs([])).count() == 0
    text = "the same words again and again in a row that is long enough to count for all of them here and now, " * 2
    odd = [(None, None), (None, text), (1, text), (1, text), (2, None)]
    assert operator(make_docs(odd)).count() == len(odd)
