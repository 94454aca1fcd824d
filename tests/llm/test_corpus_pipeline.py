"""The stages of the corpus pipeline on small made-up tables."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id bigint, text string, score string, n_lines int, row string, document string, hash string, n_chars bigint"


@pytest.fixture(scope="module")
def make_rows(spark):
    def make(rows):
        table = [(i, t, "s", 7, "r", "d", "h", len(t or "")) for i, t in rows]
        return spark.createDataFrame(table, COLUMNS).coalesce(2)
    return make


def _salad(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def _untouched(out):
    return all((r.score, r.n_lines, r.row, r.document, r.hash) == ("s", 7, "r", "d", "h") for r in out)


def test_similar_rows_leave_one_whatever_their_ids(spark, make_rows):
    rng = random.Random(1)
    a, b, c = (_salad(rng, 80) for _ in range(3))
    out = pipeline.keep_one_of_similar(spark, make_rows([(1, a), (1, a), (None, a + " end"), (2, b), (None, c), (None, None), (3, None)]), "").collect()
    assert len(out) == 5 and _untouched(out) and out[0].asDict().keys() == {c.split()[0] for c in COLUMNS.split(", ")}
    assert sum((r.text or "").startswith(a) for r in out) == 1 and {b, c, None} <= {r.text for r in out}


def test_benchmark_holders_without_an_id_go_too(spark, make_rows, scratch_dir):
    rng = random.Random(2)
    item, clean = _salad(rng, 30), _salad(rng, 60)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    rows = make_rows([(1, f"x {item} y"), (None, f"{item} z"), (None, clean), (2, clean), (2, None)])
    out = pipeline.drop_benchmark_holders(spark, rows, scratch_dir).collect()
    assert sorted(str(r.text) for r in out) == sorted([clean, clean, "None"]) and _untouched(out)


def test_shared_lines_go_and_other_columns_stay(spark, make_rows):
    line = "A line that several documents hold"
    out = pipeline.drop_shared_lines(spark, make_rows([(i, f"own {i}\n{line}") for i in range(4)] + [(9, None)]), "").collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in out} == {(i, f"own {i}", 5) for i in range(3)} | {(3, f"own 3\n{line}", 6 + len(line)), (9, None, None)}
    assert _untouched(out)


def test_run_keeps_only_the_results_of_its_stages(spark, sf0001):
    tables = os.path.join(spark.conf.get("spark.checkpoint.dir"), "tables")
    before = {f for f, _, files in os.walk(tables) if files}
    assert pipeline.run(spark, sf0001).count() > 0
    after = {f for f, _, files in os.walk(tables) if files} - before
    assert len(after) == len(pipeline.STAGES)
