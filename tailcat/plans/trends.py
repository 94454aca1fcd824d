"""Trends over release years and genre / keyword frequencies.

Release years come from ``tailcat.functions.release_year`` (valid ``yyyy-M-d``
dates only). Yearly tables are small (one row per year, or per year and
genre), so the smoothing and share windows run over aggregates, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.functions import decade_of, exact_pieces, list_pieces, release_year
from tailcat.functions.numbers import nan_to_null
from tailcat.operators.ranking import top_k, top_k_per_group
from tailcat.operators.segments import mean_cut
from tailcat.operators.stats import quantiles
from tailcat.plans import _sql
from tailcat.sources.tables import films, stop_phrases

def _dated(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = films(spark, data_dir).withColumn("year", release_year("release_date"))
    return rows.where(F.col("year").isNotNull())


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity per release year and its five-row trailing mean."""
    yearly = _dated(spark, data_dir).groupBy("year").agg(F.avg(nan_to_null("popularity")).alias("mean_popularity"))
    w = Window.orderBy("year").rowsBetween(-4, 0)
    return yearly.withColumn("smoothed", F.avg("mean_popularity").over(w))


POPULARITY_TREND_SQL = f"""
WITH a AS (SELECT {_sql.YEAR} AS year, avg(CASE WHEN NOT isnan(popularity) THEN popularity END) AS mean_popularity
           FROM films GROUP BY 1)
SELECT year, mean_popularity,
       avg(mean_popularity) OVER (ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smoothed
FROM a WHERE year IS NOT NULL
"""


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per year among dated titles with votes >= (mean votes of dated titles - 12)."""
    rows = _dated(spark, data_dir)
    cut = mean_cut(rows, "vote_count")
    kept = rows.where(F.col("vote_count") >= cut - 12)
    return kept.groupBy("year").agg(F.count(F.lit(1)).alias("titles"), F.avg("vote_average").alias("mean_rating"))


RATING_BY_YEAR_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, vote_count, vote_average FROM films),
d2 AS (SELECT * FROM d WHERE year IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM d2)
SELECT year, count(*) AS titles, avg(vote_average) AS mean_rating FROM d2, m
WHERE vote_count >= m - 12 GROUP BY year
"""


def runtime_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean runtime per year, 1900-2023, over runtimes strictly between 10 and 300 minutes."""
    rows = _dated(spark, data_dir).where(F.col("year").between(1900, 2023)
                                         & (F.col("runtime") > 10) & (F.col("runtime") < 300))
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("titles"), F.avg("runtime").alias("mean_runtime"))


RUNTIME_BY_YEAR_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, runtime FROM films)
SELECT year, count(*) AS titles, avg(runtime) AS mean_runtime FROM d
WHERE year BETWEEN 1900 AND 2023 AND runtime > 10 AND runtime < 300 GROUP BY year
"""


def genre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 most listed genre pieces (every trimmed piece counts, even empty ones)."""
    pieces = list_pieces("genres", drop_empty=False, blank_is_empty=False)
    items = films(spark, data_dir).select(F.explode(pieces).alias("genre"))
    counts = items.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    return top_k(counts, 19, [F.col("titles").desc(), F.col("genre").asc()]).select("rank", "genre", "titles")


GENRE_RANKING_SQL = f"""
WITH g AS (SELECT unnest({_sql.pieces('genres', drop_empty=False, blank_is_empty=False)}) AS genre FROM films),
c AS (SELECT genre, count(*) AS titles FROM g GROUP BY genre)
SELECT CAST(row_number() OVER (ORDER BY titles DESC, genre) AS INTEGER) AS rank, genre, titles
FROM c ORDER BY titles DESC, genre LIMIT 19
"""

EVOLUTION_GENRES = ["Drama", "Crime", "Western", "Comedy"]


def genre_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts of Drama, Crime, Western and Comedy among US productions, 1920-2000."""
    us = F.coalesce(F.col("production_countries").contains("United States"), F.lit(False))
    rows = _dated(spark, data_dir).where(us & F.col("year").between(1920, 2000))
    pairs = rows.select("year", F.explode(exact_pieces("genres", ", ")).alias("genre"))
    pairs = pairs.where(F.col("genre").isin(*EVOLUTION_GENRES))
    return pairs.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("titles"))


GENRE_EVOLUTION_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, genres FROM films
           WHERE coalesce(contains(production_countries, 'United States'), false)),
g AS (SELECT year, unnest(CASE WHEN genres IS NULL THEN []::VARCHAR[] ELSE string_split(genres, ', ') END) AS genre
      FROM d WHERE year BETWEEN 1920 AND 2000)
SELECT year, genre, count(*) AS titles FROM g WHERE genre IN ('Drama', 'Crime', 'Western', 'Comedy') GROUP BY ALL
"""


def genre_era_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Westerns per year, with totals before 2000 and from 2000 on."""
    rows = _dated(spark, data_dir).where(F.col("genres").isNotNull())
    pieces = list_pieces("genres", drop_empty=False, blank_is_empty=False)
    westerns = F.size(F.filter(pieces, lambda p: p == "Western"))
    yearly = rows.groupBy("year").agg(F.sum(westerns).alias("westerns")).where(F.col("westerns") > 0)
    yearly = yearly.withColumn("era", F.when(F.col("year") < 2000, "before_2000").otherwise("from_2000"))
    return yearly.withColumn("era_westerns", F.sum("westerns").over(Window.partitionBy("era")))


GENRE_ERA_COUNTS_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, genres FROM films WHERE genres IS NOT NULL),
g AS (SELECT year, unnest({_sql.pieces('genres', drop_empty=False, blank_is_empty=False)}) AS genre
      FROM d WHERE year IS NOT NULL),
y AS (SELECT year, count(*) AS westerns, CASE WHEN year < 2000 THEN 'before_2000' ELSE 'from_2000' END AS era
      FROM g WHERE genre = 'Western' GROUP BY year)
SELECT year, westerns, era, CAST(sum(westerns) OVER (PARTITION BY era) AS BIGINT) AS era_westerns FROM y
"""


def _genre_year_shares(spark: SparkSession, data_dir: str, min_pairs: int = 100):
    """(year, genre, titles, share) over valid years, and genre totals over all dated rows."""
    rows = _dated(spark, data_dir).where(F.col("genres").isNotNull())
    pairs = rows.select("year", F.explode(list_pieces("genres", drop_empty=False, blank_is_empty=False)).alias("genre"))
    counts = pairs.groupBy("year", "genre").agg(F.count(F.lit(1)).alias("titles"))
    per_year = F.sum("titles").over(Window.partitionBy("year"))
    shares = counts.withColumn("_pairs", per_year).where(F.col("_pairs") >= min_pairs)
    shares = shares.withColumn("share", F.col("titles") / F.col("_pairs")).drop("_pairs")
    totals = counts.groupBy("genre").agg(F.sum("titles").alias("_total"))
    return shares, totals


def genre_share_by_year(spark: SparkSession, data_dir: str, min_pairs: int = 100) -> DataFrame:
    """Each genre's share of its year's genre listings (years with >= 100), for the ten commonest genres."""
    shares, totals = _genre_year_shares(spark, data_dir, min_pairs)
    top10 = top_k(totals, 10, [F.col("_total").desc(), F.col("genre").asc()]).select("genre")
    # ten rows at most: a bounded side, broadcast explicitly
    return shares.join(F.broadcast(top10), "genre", "left_semi").select("year", "genre", "titles", "share")


GENRE_SHARE_BY_YEAR_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, genres FROM films WHERE genres IS NOT NULL),
g AS (SELECT year, unnest({_sql.pieces('genres', drop_empty=False, blank_is_empty=False)}) AS genre
      FROM d WHERE year IS NOT NULL),
c AS (SELECT year, genre, count(*) AS titles FROM g GROUP BY ALL),
p AS (SELECT *, sum(titles) OVER (PARTITION BY year) AS pairs FROM c),
t AS (SELECT genre FROM c GROUP BY genre ORDER BY sum(titles) DESC, genre LIMIT 10)
SELECT year, genre, titles, titles / pairs AS share FROM p WHERE pairs >= 100 AND genre IN (SELECT genre FROM t)
"""


def genre_share_shift(spark: SparkSession, data_dir: str, min_pairs: int = 100,
                      end_years: tuple[int, int] = (2019, 2023)) -> DataFrame:
    """Mean genre share in the first five valid years against 2019-2023, with rise and fall ranks."""
    shares, _ = _genre_year_shares(spark, data_dir, min_pairs)
    first = F.min("year").over(Window.partitionBy())
    shares = shares.withColumn("_first", first)
    in_start = F.col("year").between(F.col("_first"), F.col("_first") + 4)
    in_end = F.col("year").between(*end_years)
    per_genre = shares.where(in_start | in_end).groupBy("genre").agg(
        F.avg(F.when(in_start, F.col("share"))).alias("start_share"),
        F.avg(F.when(in_end, F.col("share"))).alias("end_share"))
    per_genre = per_genre.withColumn("change", F.col("end_share") - F.col("start_share"))
    has = F.col("change").isNotNull()
    rise = F.when(has, F.row_number().over(Window.orderBy(F.col("change").desc_nulls_last(), F.col("genre"))))
    fall = F.when(has, F.row_number().over(Window.orderBy(F.col("change").asc_nulls_last(), F.col("genre"))))
    out = per_genre.withColumn("_rise", rise).withColumn("_fall", fall)
    return out.select("genre", "start_share", "end_share", "change",
                      F.when(F.col("_rise") <= 10, F.col("_rise")).cast("int").alias("rise_rank"),
                      F.when(F.col("_fall") <= 10, F.col("_fall")).cast("int").alias("fall_rank"))


GENRE_SHARE_SHIFT_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, genres FROM films WHERE genres IS NOT NULL),
g AS (SELECT year, unnest({_sql.pieces('genres', drop_empty=False, blank_is_empty=False)}) AS genre
      FROM d WHERE year IS NOT NULL),
c AS (SELECT year, genre, count(*) AS titles FROM g GROUP BY ALL),
p AS (SELECT *, sum(titles) OVER (PARTITION BY year) AS pairs FROM c),
s AS (SELECT year, genre, titles / pairs AS share FROM p WHERE pairs >= 100),
f AS (SELECT min(year) AS f FROM s),
a AS (SELECT genre, avg(share) FILTER (WHERE year BETWEEN f AND f + 4) AS start_share,
             avg(share) FILTER (WHERE year BETWEEN 2019 AND 2023) AS end_share
      FROM s, f WHERE year BETWEEN f AND f + 4 OR year BETWEEN 2019 AND 2023 GROUP BY genre),
b AS (SELECT *, end_share - start_share AS change FROM a),
r AS (SELECT *, CASE WHEN change IS NOT NULL THEN row_number() OVER (ORDER BY change DESC NULLS LAST, genre) END AS rr,
             CASE WHEN change IS NOT NULL THEN row_number() OVER (ORDER BY change ASC NULLS LAST, genre) END AS fr FROM b)
SELECT genre, start_share, end_share, change, CAST(CASE WHEN rr <= 10 THEN rr END AS INTEGER) AS rise_rank,
       CAST(CASE WHEN fr <= 10 THEN fr END AS INTEGER) AS fall_rank FROM r
"""


def genre_quantile_by_year(spark: SparkSession, data_dir: str, genre: str = "Western", q: float = 0.75) -> DataFrame:
    """Third quartile (interpolated) of a genre's ratings per release year, zeros included."""
    rows = _dated(spark, data_dir)
    hits = F.size(F.filter(list_pieces("genres"), lambda p: p == genre))
    rows = rows.select("year", "vote_average", F.explode(F.array_repeat(F.lit(1), hits)).alias("_k"))
    rows = rows.where(F.col("vote_average").isNotNull())
    return rows.groupBy("year").agg(quantiles(F.col("vote_average"), [q])[0].cast("double").alias("q75"))


GENRE_QUANTILE_BY_YEAR_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, vote_average, unnest({_sql.pieces('genres')}) AS genre FROM films)
SELECT year, quantile_cont(vote_average, 0.75) AS q75 FROM d
WHERE year IS NOT NULL AND genre = 'Western' AND vote_average IS NOT NULL GROUP BY year
"""

# Runtime bands: right-closed, the first also holding its lower edge.
RUNTIME_BANDS = [("<90 min", 90), ("90-120 min", 120), ("120-150 min", 150), ("150-180 min", 180),
                 ("180-240 min", 240), (">240 min", None)]


def rating_by_runtime_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per runtime band (always six bands) for titles with known runtime and > 10 votes."""
    rows = films(spark, data_dir).where(F.col("runtime").isNotNull() & (F.col("runtime") != 0)
                                        & F.col("vote_average").isNotNull() & (F.col("vote_count") > 10))
    band = None
    for i, (_, upper) in enumerate(RUNTIME_BANDS):
        cond = F.col("runtime") <= upper if upper is not None else F.lit(True)
        band = F.when(cond, F.lit(i)) if band is None else band.when(cond, F.lit(i))
    rows = rows.withColumn("_band", band)
    aggs = []
    for i, _ in enumerate(RUNTIME_BANDS):
        aggs += [F.count_if(F.col("_band") == i).alias(f"n{i}"),
                 F.avg(F.when(F.col("_band") == i, F.col("vote_average"))).alias(f"m{i}")]
    wide = rows.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("band_index"), F.lit(name).alias("band"), F.col(f"n{i}").alias("titles"),
                 F.col(f"m{i}").alias("mean_rating")) for i, (name, _) in enumerate(RUNTIME_BANDS)
    ])).alias("b")).select("b.*")


RATING_BY_RUNTIME_BAND_SQL = """
WITH k AS (SELECT runtime, vote_average FROM films
           WHERE runtime IS NOT NULL AND runtime <> 0 AND vote_average IS NOT NULL AND vote_count > 10),
b AS (SELECT CASE WHEN runtime <= 90 THEN 0 WHEN runtime <= 120 THEN 1 WHEN runtime <= 150 THEN 2
                  WHEN runtime <= 180 THEN 3 WHEN runtime <= 240 THEN 4 ELSE 5 END AS band_index, vote_average FROM k),
n AS (SELECT * FROM (VALUES (0, '<90 min'), (1, '90-120 min'), (2, '120-150 min'), (3, '150-180 min'),
                            (4, '180-240 min'), (5, '>240 min')) t(band_index, band))
SELECT CAST(n.band_index AS INTEGER) AS band_index, n.band, count(b.vote_average) AS titles, avg(b.vote_average) AS mean_rating
FROM n LEFT JOIN b ON n.band_index = b.band_index GROUP BY n.band_index, n.band
"""


def keyword_frequency(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent keyword phrases (case-sensitive) with word-cloud weights."""
    phrases = films(spark, data_dir).select(
        F.explode(list_pieces("keywords", blank_is_empty=False)).alias("phrase"))
    counts = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"))
    top = top_k(counts, k, [F.col("n").desc(), F.col("phrase").asc()])
    weight = F.col("n") / F.max("n").over(Window.partitionBy())
    return top.select("rank", "phrase", "n", weight.alias("weight"))


KEYWORD_FREQUENCY_SQL = f"""
WITH p AS (SELECT unnest({_sql.pieces('keywords', blank_is_empty=False)}) AS phrase FROM films),
c AS (SELECT phrase, count(*) AS n FROM p GROUP BY phrase ORDER BY n DESC, phrase LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY n DESC, phrase) AS INTEGER) AS rank, phrase, n, n / max(n) OVER () AS weight FROM c
"""


def keyword_trend_by_decade(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent lower-cased keyword phrases of each decade, base stop phrases removed."""
    rows = _dated(spark, data_dir).withColumn("decade", decade_of("year"))
    phrases = rows.select("decade", F.explode(list_pieces("keywords")).alias("phrase"))
    phrases = phrases.withColumn("phrase", F.lower("phrase"))
    stop = stop_phrases(spark, data_dir).where(F.col("list_name") == "base").select("phrase").distinct()
    # the stop list is a fixed, small table
    phrases = phrases.join(F.broadcast(stop), "phrase", "left_anti")
    counts = phrases.groupBy("decade", "phrase").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, ["decade"], k, [F.col("n").desc(), F.col("phrase").asc()])
    return ranked.select("decade", "rank", "phrase", "n")


KEYWORD_TREND_BY_DECADE_SQL = f"""
WITH d AS (SELECT {_sql.YEAR} AS year, keywords FROM films),
p AS (SELECT CAST(year - year % 10 AS INTEGER) AS decade, lower(unnest({_sql.pieces('keywords')})) AS phrase
      FROM d WHERE year IS NOT NULL),
c AS (SELECT decade, phrase, count(*) AS n FROM p
      WHERE phrase NOT IN (SELECT phrase FROM stop_phrases WHERE list_name = 'base') GROUP BY ALL),
r AS (SELECT decade, CAST(row_number() OVER (PARTITION BY decade ORDER BY n DESC, phrase) AS INTEGER) AS rank, phrase, n
      FROM c)
SELECT * FROM r WHERE rank <= 5
"""
