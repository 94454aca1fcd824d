"""Binned counts and overall means against their reference queries."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows
from tailcat.plans import distributions as d

PAIRS = [(d.titles_by_year_and_runtime, d.TITLES_BY_YEAR_AND_RUNTIME_SQL),
         (d.titles_by_runtime_and_rating, d.TITLES_BY_RUNTIME_AND_RATING_SQL),
         (d.overall_mean_ratings, d.OVERALL_MEAN_RATINGS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", PAIRS, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
