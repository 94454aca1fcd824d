"""Where the package keeps durable state and written tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tailcat.session import durable_dir, table_path


def test_durable_dir_comes_from_the_session(spark):
    assert durable_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_table_paths_are_keyed_by_input(spark):
    a = table_path(spark, "t", "/data/one")
    assert a == table_path(spark, "t", "/data/one")
    assert a != table_path(spark, "t", "/data/two")
    assert a.startswith(durable_dir(spark) + "/tables/t/")
    assert table_path(spark, "t", run_scoped=True) != table_path(spark, "t", run_scoped=True)


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        durable_dir(session)
