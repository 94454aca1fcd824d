"""Typed access to the catalog tables stored as Parquet in one folder.

``films`` is the catalog (one row per listing, ids may repeat), ``film_revisions``
the re-scraped title statistics, ``catalog_lines`` raw CSV export files one line
per row, and ``stop_phrases`` the phrase lists left out of keyword counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 15 catalog columns, in table order, with their Spark SQL types.
FILM_COLUMNS = [
    ("id", "bigint"),
    ("title", "string"),
    ("vote_average", "double"),
    ("vote_count", "bigint"),
    ("popularity", "double"),
    ("runtime", "bigint"),
    ("budget", "bigint"),
    ("revenue", "string"),
    ("release_date", "string"),
    ("adult", "string"),
    ("original_language", "string"),
    ("genres", "string"),
    ("production_countries", "string"),
    ("production_companies", "string"),
    ("keywords", "string"),
]
FILM_COLUMN_NAMES = [name for name, _ in FILM_COLUMNS]
LIST_COLUMNS = ["genres", "production_countries", "production_companies", "keywords"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog: one row per listing; ids may repeat."""
    return read_table(spark, data_dir, "films")


def film_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-scraped title statistics in load order; redelivered copies share a revision_id."""
    return read_table(spark, data_dir, "film_revisions")


def catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export files, one row per physical line (file_name, line_no, line)."""
    return read_table(spark, data_dir, "catalog_lines")


def stop_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases left out of keyword counts, by list (base, brazil, usa)."""
    return read_table(spark, data_dir, "stop_phrases")
