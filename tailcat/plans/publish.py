"""The analysis-ready catalog: one current row per title from the old catalog, new exports and re-scraped statistics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import release_year
from tailcat.functions.numbers import nan_to_null
from tailcat.operators.feeds import latest_by_key
from tailcat.plans.exports import parsed_catalog, quarantine_bad_lines
from tailcat.session import table_path
from tailcat.sources.published import publish_table
from tailcat.sources.tables import FILM_COLUMNS, catalog_lines, film_revisions, films

log = logging.getLogger(__name__)

STATS = ["vote_count", "vote_average", "popularity"]
NAMES = [name for name, _ in FILM_COLUMNS]


def _last_if_null(value: Column) -> list[Column]:
    return [value.isNull(), value]


def one_row_per_id(rows: DataFrame) -> DataFrame:
    """The best of all rows with one id: most votes, fewest missing values, most popular.

    Rows that tie in all of these are told apart by their other columns, the smallest first,
    so the choice depends on nothing but the rows. The minimum of one ordered key merges on
    every partition before the shuffle.
    """
    missing = sum(F.col(name).isNull().cast("int") for name in NAMES)
    key = [*_last_if_null(-F.col("vote_count")), missing, *_last_if_null(-F.col("popularity"))]
    rest = [c for name in NAMES if name not in ("id", "vote_count", "popularity") for c in _last_if_null(F.col(name))]
    fields = [c.alias(f"k{i}") for i, c in enumerate(key + rest)] + [F.col(name) for name in NAMES]
    return rows.groupBy("id").agg(F.min(F.struct(*fields)).alias("best")).select(*[F.col(f"best.{name}") for name in NAMES])


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources into one row per title, without adult titles, and replace the published catalog.

    Export records with too many fields are quarantined. The log tells how many rows were
    removed and why, and how many revisions match no title.
    """
    quarantine_bad_lines(spark, data_dir)
    exports = parsed_catalog(catalog_lines(spark, data_dir)).select(*NAMES)
    candidates = films(spark, data_dir).select(*NAMES).unionByName(exports)
    candidates = candidates.select(*[nan_to_null(name).alias(name) if kind == "double" else name for name, kind in FILM_COLUMNS])
    staged = table_path(spark, "catalog_candidates", run_scoped=True)
    candidates.write.parquet(staged)
    candidates = spark.read.parquet(staged)

    is_clean = F.coalesce(F.lower("adult") == "false", F.lit(False))
    titles = one_row_per_id(candidates.where(F.col("id").isNotNull() & is_clean))
    revisions = film_revisions(spark, data_dir)
    latest = latest_by_key(revisions, "film_id", ["scraped_at", "loaded_at", "revision_id"], STATS, prefix="new_")
    merged = titles.join(latest, titles["id"] == latest["film_id"], "left")
    current = merged.select(
        *[F.coalesce(nan_to_null(f"new_{name}") if kind == "double" else F.col(f"new_{name}"), name).alias(name) if name in STATS else name
          for name, kind in FILM_COLUMNS],
        release_year("release_date").alias("year"), F.col("new_scraped_at").alias("stats_as_of"))
    published = publish_table(current, table_path(spark, "catalog_published", data_dir))

    seen = candidates.agg(F.count("*").alias("all"), F.count_if(~is_clean).alias("adult"),
                          F.count_if(is_clean & F.col("id").isNull()).alias("no_id")).first()
    repeated = seen["all"] - seen["adult"] - seen["no_id"] - published.count()
    unmatched = revisions.join(published, revisions["film_id"] == published["id"], "left_anti").select("revision_id").distinct().count()
    log.info("catalog published: %d rows removed as adult, %d without id, %d as repeated; %d revisions match no title",
             seen["adult"], seen["no_id"], repeated, unmatched)
    return published
