"""Build small catalog tables for tests."""

from __future__ import annotations

import os
import tempfile

from tailcat.sources.tables import FILM_COLUMNS

FILM_SCHEMA = ", ".join(f"{name} {t}" for name, t in FILM_COLUMNS)


def film_row(**values):
    """A films row with every column null except the given ones."""
    return tuple(values.get(name) for name, _ in FILM_COLUMNS)


def write_tables(spark, **tables) -> str:
    """Write each ``name=(rows, schema)`` as ``<dir>/<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="tailcat-data-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def films_dir(spark, rows) -> str:
    return write_tables(spark, films=(rows, FILM_SCHEMA))
