"""Niche titles: some audience (more than 20 votes) but below the mean vote
count, with a known runtime. How they split by language and duration band,
and how their ratings are distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.operators.segments import niche_filter
from tailcat.operators.stats import bin_index, box_stats, gaussian_kde_grid, histogram_bins
from tailcat.sources.tables import films

LANGUAGE_GROUPS = ["en", "other"]
# Duration bands, right-closed: short <= 40 < medium <= 90 < long.
DURATION_BANDS = [("short", 40), ("medium", 90), ("long", None)]


def _language_group():
    return F.when(F.col("original_language") == "en", "en").otherwise("other")


def _band():
    runtime = F.col("runtime")
    return F.when(runtime <= 40, "short").when(runtime <= 90, "medium").otherwise("long")


def niche_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every niche row: 20 < votes < mean votes and runtime > 0."""
    rows = niche_filter(films(spark, data_dir), min_votes=20)
    return rows.select("id", "title", "vote_count", "vote_average", "runtime", "original_language")


NICHE_TITLES_SQL = """
SELECT id, title, vote_count, vote_average, runtime, original_language FROM films
WHERE vote_count > 20 AND vote_count < (SELECT avg(vote_count) FROM films) AND runtime > 0
"""


def niche_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-rated niche titles (rating > 7) in English against all other languages; always two rows."""
    rows = niche_filter(films(spark, data_dir), min_votes=20, min_rating=7)
    g = _language_group()
    wide = rows.agg(*[F.count_if(g == name).alias(name) for name in LANGUAGE_GROUPS], F.count(F.lit(1)).alias("_all"))
    out = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("language_group"), F.col(name).alias("titles")) for name in LANGUAGE_GROUPS
    ])).alias("r"), "_all").select("r.*", "_all")
    pct = F.when(F.col("_all") > 0, F.try_divide(100.0 * F.col("titles"), F.col("_all")))
    return out.select("language_group", "titles", pct.alias("pct"))


NICHE_BY_LANGUAGE_SQL = """
WITH s AS (SELECT CASE WHEN original_language = 'en' THEN 'en' ELSE 'other' END AS g FROM films
           WHERE vote_average > 7 AND vote_count > 20 AND vote_count < (SELECT avg(vote_count) FROM films) AND runtime > 0),
n AS (SELECT * FROM (VALUES ('en'), ('other')) t(language_group))
SELECT language_group, count(s.g) AS titles,
       CASE WHEN (SELECT count(*) FROM s) > 0 THEN 100.0 * count(s.g) / (SELECT count(*) FROM s) END AS pct
FROM n LEFT JOIN s ON n.language_group = s.g GROUP BY language_group
"""


def niche_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating histogram of well-rated niche titles (> 15 votes), English against other, on shared bins."""
    rows = niche_filter(films(spark, data_dir), min_votes=15, min_rating=7)
    rows = rows.select(F.col("vote_average").alias("v"), _language_group().alias("language_group"))
    bins = histogram_bins(rows, "v")
    b = bins.select(F.struct("lo", "width", "bins").alias("b")).scalar()
    counts = (rows.withColumn("bin", bin_index(F.col("v"), b.lo, b.width, b.bins))
              .groupBy("bin", "language_group").agg(F.count(F.lit(1)).alias("titles")))
    grid = bins.select(F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"), "lo", "width",
                       F.explode(F.array(*[F.lit(g) for g in LANGUAGE_GROUPS])).alias("language_group"))
    grid = grid.select(F.col("bin").cast("int").alias("bin"),
                       (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_low"),
                       (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_high"), "language_group")
    out = grid.join(counts, ["bin", "language_group"], "left")
    return out.select("bin", "bin_low", "bin_high", "language_group",
                      F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles"))


def niche_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Niche titles per duration band (always three rows): counts and rating box statistics."""
    rows = niche_filter(films(spark, data_dir), min_votes=20).withColumn("band", _band())
    wide = rows.agg(*[F.count_if(F.col("band") == name).alias(name) for name, _ in DURATION_BANDS])
    sizes = wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("band"), F.col(name).alias("titles")) for name, _ in DURATION_BANDS
    ])).alias("r")).select("r.*")
    rated = rows.where(F.col("vote_average").isNotNull())
    boxes = box_stats(rated, ["band"], "vote_average")
    means = rated.groupBy("band").agg(F.avg("vote_average").alias("mean_rating"))
    out = sizes.join(means, "band", "left").join(boxes, "band", "left")
    return out.select("band", "titles", "mean_rating", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def niche_duration_density(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Kernel density of niche ratings per duration band on 100 grid points (violin data)."""
    rows = niche_filter(films(spark, data_dir), min_votes=20).withColumn("band", _band())
    return gaussian_kde_grid(rows.select("band", "vote_average"), "band", "vote_average", points)
