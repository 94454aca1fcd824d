"""Binned counts behind scatter plots of single titles, and the overall means drawn over trend charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import release_year
from tailcat.functions.numbers import nan_to_null
from tailcat.plans.models import cluster_members
from tailcat.sources.tables import films


def _bin(value: str, width: float) -> Column:
    """The greatest multiple of ``width`` not above the value."""
    return F.floor(F.col(value) / width) * width


def titles_by_year_and_runtime(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Titles per release year (1900 to 2023) and runtime bin, implausible runtimes left out."""
    rows = films(spark, data_dir).select(release_year("release_date").cast("int").alias("year"), "runtime")
    rows = rows.where(F.col("year").between(1900, 2023) & (F.col("runtime") > 10) & (F.col("runtime") < 300))
    return rows.groupBy("year", _bin("runtime", minutes).cast("bigint").alias("runtime_from")).agg(
        F.count(F.lit(1)).alias("titles"))


def titles_by_runtime_and_rating(spark: SparkSession, data_dir: str, minutes: int = 10, step: float = 0.5) -> DataFrame:
    """Titles with more than ten votes and a known runtime per runtime and rating bin."""
    rows = films(spark, data_dir).select("runtime", nan_to_null("vote_average").alias("rating"), "vote_count")
    rows = rows.where((F.col("runtime") != 0) & F.col("rating").isNotNull() & (F.col("vote_count") > 10))
    return rows.groupBy(_bin("runtime", minutes).cast("bigint").alias("runtime_from"),
                        _bin("rating", step).cast("double").alias("rating_from")).agg(F.count(F.lit(1)).alias("titles"))


def clusters_by_popularity_and_rating(spark: SparkSession, data_dir: str, width: int = 10, step: float = 0.5) -> DataFrame:
    """Titles of each cluster per popularity and rating bin."""
    return cluster_members(spark, data_dir).groupBy(
        "cluster", _bin("popularity", width).cast("double").alias("popularity_from"),
        _bin("vote_average", step).cast("double").alias("rating_from")).agg(F.count(F.lit(1)).alias("titles"))


def overall_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of dated titles with enough votes, and of niche titles; always two rows."""
    rows = films(spark, data_dir).select(release_year("release_date").alias("year"), "vote_count", "runtime",
                                         nan_to_null("vote_average").alias("rating"))
    dated = rows.where(F.col("year").isNotNull())
    known = dated.where(F.col("vote_count") >= dated.agg(F.avg("vote_count")).scalar() - 12)
    niche = rows.where((F.col("vote_count") > 20) & (F.col("vote_count") < rows.agg(F.avg("vote_count")).scalar())
                       & (F.col("runtime") > 0))

    def mean(population: DataFrame, name: str) -> DataFrame:
        return population.agg(F.count(F.lit(1)).alias("titles"), F.avg("rating").alias("mean_rating")).select(
            F.lit(name).alias("population"), "titles", "mean_rating")

    return mean(known, "enough_votes").union(mean(niche, "niche"))


TITLES_BY_YEAR_AND_RUNTIME_SQL = """
WITH t AS (SELECT CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN year(try_strptime(release_date, '%Y-%m-%d')) END::INT AS year, runtime FROM films)
SELECT year, runtime - runtime % 10 AS runtime_from, count(*) AS titles FROM t
WHERE year BETWEEN 1900 AND 2023 AND runtime > 10 AND runtime < 300 GROUP BY ALL
"""

TITLES_BY_RUNTIME_AND_RATING_SQL = """
SELECT runtime - runtime % 10 AS runtime_from, floor(vote_average * 2) / 2 AS rating_from, count(*) AS titles FROM films
WHERE runtime <> 0 AND vote_average IS NOT NULL AND NOT isnan(vote_average) AND vote_count > 10 GROUP BY ALL
"""

OVERALL_MEAN_RATINGS_SQL = """
WITH t AS (SELECT vote_count, runtime, CASE WHEN NOT isnan(vote_average) THEN vote_average END AS rating,
                  regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL AS dated FROM films)
SELECT 'enough_votes' AS population, count(*) AS titles, avg(rating) AS mean_rating FROM t
WHERE dated AND vote_count >= (SELECT avg(vote_count) FROM t WHERE dated) - 12
UNION ALL SELECT 'niche', count(*), avg(rating) FROM t
WHERE vote_count > 20 AND vote_count < (SELECT avg(vote_count) FROM t) AND runtime > 0
"""
