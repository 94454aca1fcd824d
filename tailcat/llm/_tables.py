"""Intermediate results kept as tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tailcat.session import table_path

_temporary: list[list[str]] = []


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a fresh folder and read it back: computed once, with no lineage to lose."""
    path = table_path(frame.sparkSession, name, run_scoped=True)
    if _temporary:
        _temporary[-1].append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end the tables that ``stored`` wrote meanwhile; what is still needed must be written elsewhere by then."""
    _temporary.append([])
    try:
        yield
    finally:
        for path in _temporary.pop():
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
