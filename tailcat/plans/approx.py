"""Approximate statistics, cheap enough for the full catalog.

``percentile_approx`` keeps a bounded-size quantile summary per group (relative
rank error ``1 / accuracy``) and ``hll_sketch_agg`` a HyperLogLog
sketch; both merge map-side, so a group holding a third of all rows costs no
more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import list_pieces, release_year
from tailcat.sources.tables import films

QUANTILES = [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9), ("q99", 0.99)]


def approx_vote_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate vote-count quantiles per original language, with exact row counts."""
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull() & F.col("original_language").isNotNull())
    out = rows.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("titles"),
        F.percentile_approx("vote_count", [p for _, p in QUANTILES], accuracy).alias("_q"))
    return out.select("original_language", "titles",
                      *[F.col("_q")[i].cast("bigint").alias(name) for i, (name, _) in enumerate(QUANTILES)])


def approx_distinct_keywords_by_year(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Approximate number of distinct lower-cased keyword phrases per release year.

    One sketch of ``2**precision`` registers per year counts small and large years
    alike; its standard error is 0.8 % at the default precision.
    """
    rows = films(spark, data_dir).select(release_year("release_date").alias("year"), "keywords")
    rows = rows.where(F.col("year").isNotNull())
    titles = rows.groupBy("year").agg(F.count(F.lit(1)).alias("titles"))
    phrases = rows.select("year", F.explode(list_pieces("keywords")).alias("phrase"))
    sketched = phrases.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.lower("phrase"), precision)).alias("distinct"))
    return titles.join(sketched, "year", "left").select(
        "year", "titles", F.coalesce("distinct", F.lit(0)).cast("bigint").alias("distinct_phrases"))


def approx_country_medians(spark: SparkSession, data_dir: str, min_listings: int = 20,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median rating and votes of every country with at least twenty listings."""
    rows = films(spark, data_dir).select("vote_average", "vote_count",
                                         F.explode(list_pieces("production_countries")).alias("country"))
    out = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("listings"),
        F.percentile_approx("vote_average", 0.5, accuracy).alias("median_rating"),
        F.percentile_approx("vote_count", 0.5, accuracy).alias("median_votes"))
    return out.where(F.col("listings") >= min_listings).select(
        "country", "listings", F.col("median_rating").cast("double"), F.col("median_votes").cast("bigint"))
