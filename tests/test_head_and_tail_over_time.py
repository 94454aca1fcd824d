"""Recommendations, histories, segment tests, cluster counts, stored predictions and the published catalog, on made-up titles."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from helpers import FILM_SCHEMA, film_row, films_dir, write_tables
from tailcat.functions.chi_square import chi_square_cdf
from tailcat.operators.similarity import most_similar_sets
from tailcat.plans import comparisons, history, publish, recommend
from tailcat.sources.published import publish_table, read_published

REVISIONS = "revision_id bigint, film_id bigint, scraped_at timestamp, loaded_at timestamp, vote_count bigint, vote_average double, popularity double, source string"


def test_similar_sets_match_brute_force(spark):
    rng = random.Random(4)
    # One item lies in most sets, others are rare.
    def items():
        return sorted({"common"} - ({"common"} if rng.random() < 0.3 else set()) | {f"i{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randint(1, 9))})
    queries, entries = ([(f"{side}{i}", items()) for i in range(n)] for side, n in (("q", 80), ("e", 400)))
    tables = [spark.createDataFrame(rows, "set_id string, items array<string>") for rows in (queries, entries)]
    got = defaultdict(dict)
    for r in most_similar_sets(*tables, 5, slice_rows=30).collect():
        got[r.query_id][r.entry_id] = (r.shared, r.similarity)
    for name, own in queries:
        scored = {e: (len({*own} & {*other}), len({*own} & {*other}) / len({*own} | {*other})) for e, other in entries if {*own} & {*other}}
        limit = sorted((s for _, s in scored.values()), reverse=True)[:5][-1]
        assert got[name] == {e: v for e, v in scored.items() if v[1] >= limit}


def test_ordered_similar_sets_are_few_whatever_the_ties(spark):
    # Every set holds the same two items and one of its own: all are equally similar.
    entries = [(f"e{i}", ["a", "b", f"own {i}"], 2 * i + 1) for i in range(900)]
    tables = spark.createDataFrame([(f"q{i}", ["a", "b"]) for i in range(30)], "set_id string, items array<string>"), \
        spark.createDataFrame(entries[::-1], "set_id string, items array<string>, place bigint")
    got = most_similar_sets(*tables, 3, slice_rows=200, query_rows=7, order="place").collect()
    assert sorted((r.query_id, r.entry_id, r.shared) for r in got) == sorted((f"q{i}", f"e{j}", 2) for i in range(30) for j in range(3))
    assert len(most_similar_sets(*tables, 3, slice_rows=200, query_rows=7).collect()) == 30 * 900


def test_niche_titles_are_ranked_by_similarity_then_rating(spark):
    rows = [film_row(id=1, vote_count=10_000, keywords="Ghost, sea,ghost"), film_row(id=2, vote_count=10_000, keywords="[]"),
            *[film_row(id=10 + i, vote_count=30, runtime=90, vote_average=float(i), keywords="sea, ghost") for i in range(7)],
            film_row(id=20, vote_count=30, runtime=90, keywords="sea"), film_row(id=21, vote_count=10, runtime=90, keywords="sea, ghost"),
            film_row(id=22, vote_count=30, runtime=0, keywords="sea, ghost")]
    got = recommend.niche_recommendations(spark, films_dir(spark, rows)).orderBy("rank").collect()
    assert [(r.film_id, r.niche_id, r.shared, r.similarity) for r in got] == [(1, i, 2, 1.0) for i in (16, 15, 14, 13, 12)]


def test_versions_survive_late_rows_ties_and_returning_values(spark):
    day = datetime(2025, 3, 1)
    def row(i, hours, votes, late=0):
        return i, 11, day + timedelta(hours=hours), day + timedelta(hours=hours + late), votes, None if votes is None else 5.0, float("nan"), None
    rows = [row(1, 0, 10), row(2, 1, 10), row(3, 50, 12), row(4, 2, 11, late=90), row(5, 60, 10), row(5, 60, 10), row(6, 60, 13, late=1), row(7, 70, None)]
    data = write_tables(spark, film_revisions=(rows, REVISIONS))
    got = history.title_stats_history(spark, data).orderBy("version").collect()
    assert [(r.version, r.vote_count, r.scrapes) for r in got] == [(1, 10, 2), (2, 11, 1), (3, 12, 1), (4, 13, 1), (5, None, 1)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]


def test_months_without_scrapes_are_listed(spark):
    at = datetime(2025, 1, 31, 23)
    films = [film_row(id=1, vote_count=100), film_row(id=2, vote_count=10), film_row(id=3), film_row(id=3)]
    rows = [(1, 2, at, at, 500, 5.0, 1.0, None), (2, 3, at + timedelta(days=70), at + timedelta(days=99), 0, 5.0, 1.0, None),
            (3, 99, at + timedelta(days=120), at + timedelta(days=120), 9, 5.0, 1.0, None)]
    data = write_tables(spark, films=(films, FILM_SCHEMA), film_revisions=(rows, REVISIONS))
    got = history.head_tail_by_month(spark, data).orderBy("month").collect()
    assert [r.month.month for r in got] == [1, 2, 3, 4, 5]
    assert [(r.titles, r.head_titles, r.entered, r.left_head) for r in got] == [(2, 1, 1, 1), (2, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (3, 1, 0, 0)]


@pytest.mark.parametrize("degrees,limit", [(1, 3.841459), (2, 5.991465), (10, 18.307038), (100, 124.342113)])
def test_chi_square_matches_published_quantiles(degrees, limit):
    assert abs(chi_square_cdf(limit, degrees) - 0.95) < 1e-7


def test_a_planted_difference_is_found(spark):
    rows = [film_row(id=i, vote_count=1000 if i % 4 == 0 else 1, genres="Drama" if i % 4 == 0 else "Comedy, Drama",
                     original_language="en" if i % 3 else "fr") for i in range(240)]
    got = {r.attribute: r for r in comparisons.head_tail_differences(spark, films_dir(spark, rows)).collect()}
    assert got["genre"]["rank"] == 1 and got["genre"].significant and not got["language"].significant
    # Head: 60 Drama. Tail: 180 Drama and 180 Comedy.
    expected = {("h", 240): 60 * 240 / 420, ("h", 180): 60 * 180 / 420, ("t", 240): 360 * 240 / 420, ("t", 180): 360 * 180 / 420}
    counts = {("h", 240): 60, ("h", 180): 0, ("t", 240): 180, ("t", 180): 180}
    assert abs(got["genre"].chi2 - sum((counts[c] - e) ** 2 / e for c, e in expected.items())) < 1e-9
    assert (got["country"].n, got["country"].levels, got["country"].chi2, got["country"].significant) == (0, 0, None, None)


def test_head_titles_are_compared_with_their_own_kind(spark):
    rows = [film_row(id=1, vote_count=900, vote_average=8.0, genres="Drama"), film_row(id=2, vote_count=900, vote_average=6.0, genres="War"),
            film_row(id=3, vote_count=1, vote_average=7.0, genres="Drama, War"), film_row(id=4, vote_count=2, vote_average=5.0, genres="Drama"),
            film_row(id=5, vote_count=2, vote_average=1.0, genres="Crime"), film_row(id=6, vote_count=0, vote_average=9.0, genres="War")]
    got = comparisons.like_for_like_ratings(spark, films_dir(spark, rows)).first()
    assert tuple(got) == (2, 7.0, 13 / 3, 1, 8.0, 6.0)


def test_one_current_row_per_title_is_published(spark):
    films = [film_row(id=1, title="b", vote_count=5, adult="False"), film_row(id=1, title="a", vote_count=5, adult="FALSE"),
             film_row(id=1, title="z", vote_count=4, adult="False"), film_row(id=2, adult="True"), film_row(id=3, adult=" False"),
             film_row(id=4, vote_average=float("nan"), popularity=2.0, adult="false", release_date="1999-1-2"), film_row(adult="False")]
    at = datetime(2025, 5, 5)
    revisions = [(1, 4, at, at, None, None, 3.0, None), (2, 9, at, at, 1, 1.0, 1.0, None)]
    lines = [("x.csv", 1, "id,title,adult"), ("x.csv", 2, "7,new,false"), ("x.csv", 3, "8,long,false,more")]
    data = write_tables(spark, films=(films, FILM_SCHEMA), film_revisions=(revisions, REVISIONS),
                        catalog_lines=(lines, "file_name string, line_no bigint, line string"))
    for _ in range(2):
        got = publish.publish_catalog(spark, data).orderBy("id").collect()
        assert [(r.id, r.title, r.popularity, r.year, r.stats_as_of) for r in got] == [
            (1, "a", None, None, None), (4, None, 3.0, 1999, at), (7, "new", None, None, None)]


def test_readers_see_whole_versions_only(spark, scratch_dir):
    root = f"{scratch_dir}/table"
    publish_table(spark.range(3), root)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/version=2")  # a run that broke off
    assert read_published(spark, root).count() == 3
    publish_table(spark.range(5), root)
    assert read_published(spark, root).count() == 5
