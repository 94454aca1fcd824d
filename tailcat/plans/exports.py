"""Ingesting the raw CSV exports: typed catalog, rejects, file checks, cleaning.

All jobs read the ``catalog_lines`` table (every export file line by line) and
share one parse (``tailcat.sources.exports``). Records with more fields than
their header are skipped and quarantined; short records are padded with nulls.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.session import table_path
from tailcat.sources.csv_files import read_csv, write_csv
from tailcat.sources.exports import export_records, file_checks, file_headers, over_long, typed_catalog, with_headers
from tailcat.sources.tables import FILM_COLUMN_NAMES, catalog_lines

log = logging.getLogger(__name__)

CATALOG_COLUMNS = ["source_file", "source_line", *FILM_COLUMN_NAMES]


def parsed_catalog(lines: DataFrame) -> DataFrame:
    """Typed catalog rows (with source position) from export lines."""
    return typed_catalog(with_headers(export_records(lines), file_headers(lines)))


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every ``*.csv`` export into one typed catalog table and write it."""
    path = table_path(spark, "catalog_ingested", run_scoped=True)
    parsed_catalog(catalog_lines(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records with more fields than their header, written to a quarantine table."""
    lines = catalog_lines(spark, data_dir)
    rejects = over_long(with_headers(export_records(lines), file_headers(lines)))
    path = table_path(spark, "catalog_quarantine", run_scoped=True)
    rejects.write.mode("overwrite").parquet(path)
    out = spark.read.parquet(path)
    log.info("quarantined %d over-long export records", out.count())
    return out


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: header check, record counts, and whether a strict load accepts it."""
    lines = catalog_lines(spark, data_dir)
    return file_checks(export_records(lines), file_headers(lines))


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only when every export file passes the checks; otherwise raise and name the files."""
    checks = validate_export_files(spark, data_dir)
    refused = [r.file_name for r in checks.where(~F.col("accepted")).select("file_name").collect()]
    if refused:
        raise ValueError(f"strict load refused {len(refused)} export file(s): {', '.join(sorted(refused))}")
    return ingest_catalog(spark, data_dir)


def first_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of the first export file only (smallest ``*.csv`` name in byte order)."""
    lines = catalog_lines(spark, data_dir)
    first = lines.where(F.col("file_name").endswith(".csv")).agg(F.min("file_name")).scalar()
    rows = parsed_catalog(lines.where(F.col("file_name") == first))
    return rows.select("source_line", *FILM_COLUMN_NAMES)


def adult_values(catalog: DataFrame) -> DataFrame:
    """Rows per exact adult-flag value (null included), counted before filtering."""
    return catalog.groupBy("adult").agg(F.count(F.lit(1)).alias("rows"))


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop adult titles from the raw exports and write the rest as headed CSV.

    Counts each adult value first, keeps records whose flag lower-cased is
    exactly ``false``, overwrites the CSV output, reads it back (the returned
    rows are the round-tripped file) and logs how many rows were removed.
    """
    catalog = parsed_catalog(catalog_lines(spark, data_dir))
    staged = table_path(spark, "catalog_cleaning_input", run_scoped=True)
    catalog.write.mode("overwrite").parquet(staged)
    catalog = spark.read.parquet(staged)
    flags_path = table_path(spark, "adult_values", run_scoped=True)
    adult_values(catalog).write.parquet(flags_path)
    log.info("rows per adult value before cleaning: %s", flags_path)
    kept = catalog.where(F.lower(F.col("adult")) == "false")
    path = table_path(spark, "catalog_clean_csv", data_dir)
    write_csv(kept, path)
    out = read_csv(spark, path, kept.schema)
    total = catalog.count()
    log.info("cleaning removed %d of %d rows", total - out.count(), total)
    return out
