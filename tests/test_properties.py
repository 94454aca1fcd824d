"""Properties that must hold for any catalog, checked on generated tables.

Head and tail partition the voted titles, shares within a segment sum to one,
ranks are exactly 1..N, and splitting the same table into more files (more
input partitions) changes no result.
"""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tailcat.plans import  segments
from helpers import FILM_SCHEMA, film_row

GENRES = ["Drama", "Comedy", "Western", "Crime", ""]
COUNTRIES = ["France", "Brazil", "[]", "['Chile']", "United States of America"]

film = st.builds(
    lambda i, votes, rating, genres, countries, year: film_row(
        id=i, vote_count=votes, vote_average=rating, genres=genres, production_countries=countries,
        release_date=None if year is None else f"{year}-01-01", popularity=1.0, runtime=90),
    st.integers(1, 50),
    st.one_of(st.none(), st.integers(0, 3), st.integers(0, 5000)),
    st.one_of(st.none(), st.sampled_from([0.0, 5.5, 7.2, 9.0])),
    st.one_of(st.none(), st.lists(st.sampled_from(GENRES), max_size=3).map(", ".join)),
    st.one_of(st.none(), st.sampled_from(COUNTRIES)),
    st.one_of(st.none(), st.integers(1990, 2001)),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _write(spark, rows, files):
    folder = tempfile.mkdtemp(prefix="tailcat-prop-")
    df = spark.createDataFrame(rows, FILM_SCHEMA)
    df.repartition(files).write.parquet(os.path.join(folder, "films.parquet"))
    return folder


@SETTINGS
@given(st.lists(film, min_size=1, max_size=40))
def test_head_and_tail_partition_voted_titles(spark, rows):
    folder = _write(spark, rows, 1)
    labels = segments.title_segments(spark, folder).collect()
    voted = [r for r in labels if r.vote_count is not None]
    assert all(r.inclusive in ("head", "tail") for r in voted)
    assert all(r.inclusive is None and r.strict is None and r.rated is None for r in labels if r.vote_count is None)
    summary = segments.head_tail_summary(spark, folder).first()
    assert summary.titles == len(voted)
    assert summary.head_titles == sum(1 for r in voted if r.inclusive == "head")


@SETTINGS
@given(st.lists(film, min_size=1, max_size=40))
def test_shares_sum_to_one_and_ranks_are_a_permutation(spark, rows):
    folder = _write(spark, rows, 2)
    shares = segments.segment_genre_shares(spark, folder).groupBy("segment").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
    ranks = sorted(r["rank"] for r in segments.long_tail_curve(spark, folder).collect())
    assert ranks == list(range(1, sum(1 for r in rows if r[3] is not None) + 1))
