"""Every analysis runs on an empty catalog and on one whose measures are all null."""

from __future__ import annotations

import os
import tempfile

import pytest

from tailcat.__main__ import jobs
from helpers import FILM_SCHEMA, film_row


def _tables(spark, data_root, films_rows):
    folder = tempfile.mkdtemp(prefix="tailcat-degenerate-")
    source = os.path.join(data_root, "sf0.001")
    for name in ("film_revisions", "catalog_lines", "stop_phrases"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    spark.createDataFrame(films_rows, FILM_SCHEMA).write.parquet(os.path.join(folder, "films.parquet"))
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    return _tables(spark, data_root, [])


@pytest.fixture(scope="module")
def null_dir(spark, data_root):
    return _tables(spark, data_root, [film_row(id=i) for i in range(6)])


# the strict load refuses these exports on purpose (they hold over-long records)
CHECKED_ELSEWHERE = {"strict_ingest"}


@pytest.mark.parametrize("name", sorted(set(jobs()) - CHECKED_ELSEWHERE))
def test_runs_on_empty_and_all_null_catalogs(spark, empty_dir, null_dir, name):
    job = jobs()[name]
    job(spark, empty_dir).collect()
    job(spark, null_dir).collect()
