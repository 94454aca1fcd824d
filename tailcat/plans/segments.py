"""Head / long-tail analyses: where the cut falls and how the segments differ.

The catalog's vote counts are long-tailed: a few titles hold most votes. These
jobs split titles at the mean vote count (see ``tailcat.operators.segments``)
and compare the segments by size, rating, genre, country, language and era.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.functions import decade_of, exact_pieces, first_country, list_pieces, quantity_label, release_year
from tailcat.functions.numbers import nan_to_null
from tailcat.operators.feeds import latest_by_key
from tailcat.operators.impute import impute_from_donors
from tailcat.operators.ranking import global_row_number, top_k, top_k_per_group
from tailcat.operators.segments import HEAD, TAIL, mean_cut, segment_label, with_segment
from tailcat.operators.stats import box_stats
from tailcat.session import table_path
from tailcat.sources.tables import film_revisions, films



def _voted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rows with a vote count, labelled at the inclusive mean cut."""
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull())
    return with_segment(rows, "vote_count", "inclusive")


def head_tail_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total titles, mean votes, head size (votes >= mean) and head/tail percentages."""
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull())
    cut = mean_cut(rows, "vote_count")
    out = rows.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.col("vote_count")).alias("mean_votes"),
                   F.count_if(F.col("vote_count") >= cut).alias("head_titles"))
    head_pct = F.try_divide(100.0 * F.col("head_titles"), F.col("titles"))
    return out.select("titles", "mean_votes", "head_titles", head_pct.alias("head_pct"),
                      (100.0 - head_pct).alias("tail_pct"))


HEAD_TAIL_SUMMARY_SQL = """
WITH v AS (SELECT vote_count FROM films WHERE vote_count IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM v)
SELECT count(*) AS titles, any_value(m) AS mean_votes,
       count(*) FILTER (WHERE vote_count >= m) AS head_titles,
       100.0 * count(*) FILTER (WHERE vote_count >= m) / count(*) AS head_pct,
       100.0 - 100.0 * count(*) FILTER (WHERE vote_count >= m) / count(*) AS tail_pct
FROM v, m
"""


def long_tail_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voted title ranked by votes (descending, id ascending), labelled head or tail."""
    rows = _voted(spark, data_dir).select("id", "vote_count", "segment")
    ranked = global_row_number(rows, [F.col("vote_count").desc(), F.col("id").asc()], "rank")
    return ranked.select("rank", "id", "vote_count", "segment")


LONG_TAIL_CURVE_SQL = """
WITH v AS (SELECT id, vote_count FROM films WHERE vote_count IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM v)
SELECT row_number() OVER (ORDER BY vote_count DESC, id) AS rank, id, vote_count,
       CASE WHEN vote_count >= m THEN 'head' ELSE 'tail' END AS segment
FROM v, m
"""


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row labelled under the inclusive, strict and rated mean-split rules."""
    rows = films(spark, data_dir)
    m = mean_cut(rows, "vote_count")
    r = mean_cut(rows, "vote_count", F.col("vote_count") > 0)
    return rows.select("id", "vote_count",
                       segment_label(F.col("vote_count"), m, "inclusive").alias("inclusive"),
                       segment_label(F.col("vote_count"), m, "strict").alias("strict"),
                       segment_label(F.col("vote_count"), r, "rated").alias("rated"))


TITLE_SEGMENTS_SQL = """
WITH m AS (SELECT avg(vote_count) AS m, avg(vote_count) FILTER (WHERE vote_count > 0) AS r FROM films)
SELECT id, vote_count,
  CASE WHEN vote_count >= m THEN 'head' WHEN vote_count < m THEN 'tail' END AS inclusive,
  CASE WHEN vote_count > m THEN 'head' WHEN vote_count > 0 AND vote_count <= m THEN 'tail' END AS strict,
  CASE WHEN vote_count > 0 AND vote_count >= r THEN 'head' WHEN vote_count > 0 AND vote_count < r THEN 'tail' END AS rated
FROM films, m
"""


def rated_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head/tail split recomputed over titles with at least one vote."""
    rows = films(spark, data_dir).where(F.col("vote_count") > 0)
    cut = mean_cut(rows, "vote_count")
    out = rows.agg(F.count(F.lit(1)).alias("titles"), F.avg(F.col("vote_count")).alias("mean_votes"),
                   F.count_if(F.col("vote_count") >= cut).alias("head_titles"))
    return out.select("titles", "mean_votes", "head_titles",
                      (F.col("titles") - F.col("head_titles")).alias("tail_titles"),
                      F.try_divide(100.0 * F.col("head_titles"), F.col("titles")).alias("head_pct"))


RATED_HEAD_TAIL_SQL = """
WITH v AS (SELECT vote_count FROM films WHERE vote_count > 0),
m AS (SELECT avg(vote_count) AS m FROM v)
SELECT count(*) AS titles, any_value(m) AS mean_votes,
       count(*) FILTER (WHERE vote_count >= m) AS head_titles,
       count(*) FILTER (WHERE vote_count < m) AS tail_titles,
       100.0 * count(*) FILTER (WHERE vote_count >= m) / count(*) AS head_pct
FROM v, m
"""


def rating_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of voted titles in head and tail, and whether the tail rates lower."""
    rows = _voted(spark, data_dir)
    rated = (F.col("vote_count") > 0) & F.col("vote_average").isNotNull()
    out = rows.agg(
        F.avg(F.when(rated & (F.col("segment") == HEAD), F.col("vote_average"))).alias("head_mean"),
        F.avg(F.when(rated & (F.col("segment") == TAIL), F.col("vote_average"))).alias("tail_mean"))
    verdict = (F.when(F.col("tail_mean") < F.col("head_mean"), "lower")
               .when(F.col("tail_mean") > F.col("head_mean"), "higher").otherwise("equal"))
    return out.withColumn("verdict", verdict)


RATING_BY_SEGMENT_SQL = """
WITH v AS (SELECT * FROM films WHERE vote_count IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM v),
s AS (SELECT CASE WHEN vote_count >= m THEN 'head' ELSE 'tail' END AS segment, vote_count, vote_average FROM v, m),
a AS (SELECT avg(vote_average) FILTER (WHERE segment = 'head' AND vote_count > 0) AS head_mean,
             avg(vote_average) FILTER (WHERE segment = 'tail' AND vote_count > 0) AS tail_mean FROM s)
SELECT head_mean, tail_mean,
  CASE WHEN tail_mean < head_mean THEN 'lower' WHEN tail_mean > head_mean THEN 'higher' ELSE 'equal' END AS verdict
FROM a
"""


def segment_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six rows: per segment the total, zero-vote and rated-over-7 counts, with chart labels."""
    rows = _voted(spark, data_dir)
    seg = F.col("segment")
    counts = []
    for s in (HEAD, TAIL):
        counts += [F.count_if(seg == s).alias(f"{s}_total"),
                   F.count_if((seg == s) & (F.col("vote_count") == 0)).alias(f"{s}_zero_votes"),
                   F.count_if((seg == s) & (F.col("vote_average") > 7)).alias(f"{s}_rated_over_7")]
    wide = rows.agg(*counts)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.lit(c).alias("category"),
                 F.col(f"{s}_{c}").alias("n"), F.col(f"{s}_total").alias("_total"))
        for s in (HEAD, TAIL) for c in ("total", "zero_votes", "rated_over_7")])).alias("r")).select("r.*")
    pct = F.when((F.col("category") != "total") & (F.col("_total") > 0), F.try_divide(100.0 * F.col("n"), F.col("_total")))
    long = long.withColumn("pct", pct)
    label = F.when(F.col("category") == "total", quantity_label("n", total="_total")).otherwise(
        quantity_label("n", pct="pct", total="_total"))
    return long.select("segment", "category", "n", "pct", label.alias("label"))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per original language, with head and tail counts and the head percentage."""
    rows = _voted(spark, data_dir).where(F.col("original_language").isNotNull())
    out = rows.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("segment") == HEAD).alias("head_titles"),
        F.count_if(F.col("segment") == TAIL).alias("tail_titles"))
    return out.withColumn("head_pct", 100.0 * F.col("head_titles") / F.col("titles"))


LANGUAGE_COUNTS_SQL = """
WITH m AS (SELECT avg(vote_count) AS m FROM films)
SELECT original_language, count(*) AS titles,
       count(*) FILTER (WHERE vote_count >= m) AS head_titles,
       count(*) FILTER (WHERE vote_count < m) AS tail_titles,
       100.0 * count(*) FILTER (WHERE vote_count >= m) / count(*) AS head_pct
FROM films, m
WHERE vote_count IS NOT NULL AND original_language IS NOT NULL
GROUP BY original_language
"""


def head_tail_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release decade: titles, head titles (cut from the whole catalog), zero-vote titles, rating."""
    rows = films(spark, data_dir)
    cut = mean_cut(rows, "vote_count")
    rows = rows.withColumn("decade", decade_of(release_year("release_date")))
    rows = rows.where(F.col("decade").isNotNull() & F.col("vote_count").isNotNull())
    out = rows.groupBy("decade").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("vote_count") >= cut).alias("head_titles"),
        F.count_if(F.col("vote_count") == 0).alias("zero_vote_titles"),
        F.avg(F.when(F.col("vote_count") > 0, F.col("vote_average"))).alias("mean_rating"))
    return out.withColumn("head_pct", 100.0 * F.col("head_titles") / F.col("titles"))


def genres_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten genres of the head and of the tail under the strict split.

    Genres are split on the exact separator ``', '`` without trimming, so every
    piece counts as written.
    """
    rows = with_segment(films(spark, data_dir), "vote_count", "strict")
    rows = rows.where(F.col("segment").isNotNull())
    pairs = rows.select("segment", F.explode(exact_pieces("genres", ", ")).alias("genre"))
    counts = pairs.groupBy("segment", "genre").agg(F.count(F.lit(1)).alias("titles"))
    ranked = top_k_per_group(counts, ["segment"], 10, [F.col("titles").desc(), F.col("genre").asc()])
    return ranked.select("segment", "rank", "genre", "titles")


GENRES_BY_SEGMENT_SQL = """
WITH m AS (SELECT avg(vote_count) AS m FROM films),
s AS (SELECT CASE WHEN vote_count > m THEN 'head' WHEN vote_count > 0 AND vote_count <= m THEN 'tail' END AS segment,
             genres FROM films, m WHERE genres IS NOT NULL),
g AS (SELECT segment, unnest(string_split(genres, ', ')) AS genre FROM s WHERE segment IS NOT NULL),
c AS (SELECT segment, genre, count(*) AS titles FROM g GROUP BY segment, genre),
r AS (SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY titles DESC, genre) AS INTEGER) AS rank,
             genre, titles FROM c)
SELECT segment, rank, genre, titles FROM r WHERE rank <= 10
"""


def segment_genre_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of all genre listings within the head and within the tail."""
    rows = _voted(spark, data_dir)
    pairs = rows.select("segment", F.explode(list_pieces("genres")).alias("genre"))
    counts = pairs.groupBy("segment", "genre").agg(F.count(F.lit(1)).alias("listings"))
    share = F.col("listings") / F.sum("listings").over(Window.partitionBy("segment"))
    return counts.withColumn("share", share.cast("double"))


SEGMENT_GENRE_SHARES_SQL = """
WITH v AS (SELECT * FROM films WHERE vote_count IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM v),
s AS (SELECT CASE WHEN vote_count >= m THEN 'head' ELSE 'tail' END AS segment, genres FROM v, m
      WHERE genres IS NOT NULL AND genres NOT IN ('', '[]')),
g AS (SELECT segment, trim(unnest(string_split(genres, ','))) AS genre FROM s),
c AS (SELECT segment, genre, count(*) AS listings FROM g WHERE genre <> '' GROUP BY segment, genre)
SELECT segment, genre, listings, listings / sum(listings) OVER (PARTITION BY segment) AS share FROM c
"""


def popularity_by_segment_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity per release year for head and tail titles, with a five-row trailing mean."""
    rows = _voted(spark, data_dir).withColumn("year", release_year("release_date"))
    rows = rows.where(F.col("year").isNotNull())
    out = rows.groupBy("segment", "year").agg(
        F.count(F.lit(1)).alias("titles"), F.avg(nan_to_null("popularity")).alias("mean_popularity"))
    w = Window.partitionBy("segment").orderBy("year").rowsBetween(-4, 0)
    return out.withColumn("smoothed", F.avg("mean_popularity").over(w))


POPULARITY_BY_SEGMENT_AND_YEAR_SQL = """
WITH v AS (SELECT * FROM films WHERE vote_count IS NOT NULL),
m AS (SELECT avg(vote_count) AS m FROM v),
s AS (SELECT CASE WHEN vote_count >= m THEN 'head' ELSE 'tail' END AS segment,
             CAST(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                       THEN year(try_strptime(release_date, '%Y-%m-%d')) END AS INTEGER) AS year,
             CASE WHEN NOT isnan(popularity) THEN popularity END AS popularity
      FROM v, m),
a AS (SELECT segment, year, count(*) AS titles, avg(popularity) AS mean_popularity
      FROM s WHERE year IS NOT NULL GROUP BY segment, year)
SELECT segment, year, titles, mean_popularity,
       avg(mean_popularity) OVER (PARTITION BY segment ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS smoothed
FROM a
"""


def country_share_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the eight commonest first production countries within head and tail.

    One scan: rows are counted per (segment, country) first; the top eight and
    the shares are then computed on that small table.
    """
    rows = _voted(spark, data_dir).withColumn("country", first_country("production_countries"))
    counts = (rows.where(F.col("country").isNotNull())
              .groupBy("segment", "country").agg(F.count(F.lit(1)).alias("titles")))
    totals = counts.groupBy("country").agg(F.sum("titles").alias("_n"))
    top8 = top_k(totals, 8, [F.col("_n").desc(), F.col("country").asc()]).select("country")
    # eight rows at most: a bounded side, broadcast explicitly
    kept = counts.join(F.broadcast(top8), "country", "left_semi")
    pct = 100.0 * F.col("titles") / F.sum("titles").over(Window.partitionBy("segment"))
    return kept.select("segment", "country", "titles", pct.cast("double").alias("pct"))


def impute_zero_vote_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every voted row with its rating; zero-vote rows get a rating drawn from voted rows."""
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull())
    donors = rows.where((F.col("vote_count") > 0) & F.col("vote_average").isNotNull())
    out = impute_from_donors(rows, donors, "vote_average", F.col("vote_count") == 0, seed, "imputed_rating")
    return out.select("id", "vote_count", "imputed_rating")


def imputed_rating_by_segment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rating spread of head and tail after imputing zero-vote ratings.

    The imputed rating per row is written as a side table first; the box
    statistics are computed from that table.
    """
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull())
    donors = rows.where((F.col("vote_count") > 0) & F.col("vote_average").isNotNull())
    imputed = impute_from_donors(rows, donors, "vote_average", F.col("vote_count") == 0, seed, "imputed_rating")
    imputed = with_segment(imputed, "vote_count", "inclusive")
    path = table_path(spark, "imputed_ratings", run_scoped=True)
    imputed.write.mode("overwrite").parquet(path)
    side = spark.read.parquet(path)
    stats = box_stats(side, ["segment"], "imputed_rating")
    return stats.select("segment", F.col("n").alias("titles"), "q1", "median", "q3",
                        "whisker_low", "whisker_high", "outliers")


CONCENTRATION_CUTS = [("top_1pct", 0.01), ("top_10pct", 0.10)]


def vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of all votes the head and the top 1% and 10% of titles hold.

    The top-k vote total needs no ranking: ties at the boundary share one vote
    count, so it is the sum over a histogram of distinct vote counts (ordered
    from the top) taken up to k titles. The histogram grows with the number of
    distinct vote counts, not with titles.
    """
    rows = films(spark, data_dir).where(F.col("vote_count").isNotNull())
    cut = mean_cut(rows, "vote_count")
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("vote_count").alias("v"),
                      F.count_if(F.col("vote_count") >= cut).alias("head_n"),
                      F.sum(F.when(F.col("vote_count") >= cut, F.col("vote_count"))).alias("head_v"))
    t = totals.select(F.struct("n", "v", "head_n", "head_v").alias("t")).scalar()
    hist = rows.groupBy("vote_count").agg(F.count(F.lit(1)).alias("_c"))
    from_top = Window.orderBy(F.col("vote_count").desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_c").over(from_top))
    before = F.col("_cum") - F.col("_c")
    aggs = []
    for name, share in CONCENTRATION_CUTS:
        k = F.ceil(t.n * share)
        taken = F.greatest(F.least(F.col("_cum"), k) - before, F.lit(0))
        aggs += [F.first(k).alias(f"{name}_n"), F.sum(taken * F.col("vote_count")).alias(f"{name}_v")]
    tops = hist.agg(*aggs)
    groups = [("head", t.head_n, t.head_v)] + [(name, F.col(f"{name}_n"), F.col(f"{name}_v")) for name, _ in CONCENTRATION_CUTS]
    out = tops.select(F.explode(F.array(*[
        F.struct(F.lit(g).alias("group"), n.cast("bigint").alias("titles"), F.coalesce(v, F.lit(0)).cast("bigint").alias("votes"))
        for g, n, v in groups])).alias("r")).select("r.*")
    return out.select("group", "titles", "votes", F.try_divide(100.0 * F.col("titles"), t.n).alias("title_pct"),
                      F.when(t.v > 0, F.try_divide(F.col("votes"), t.v)).alias("vote_share"))


VOTE_CONCENTRATION_SQL = """
WITH v AS (SELECT id, vote_count FROM films WHERE vote_count IS NOT NULL),
t AS (SELECT count(*) AS n, sum(vote_count) AS total, avg(vote_count) AS m FROM v),
r AS (SELECT vote_count, row_number() OVER (ORDER BY vote_count DESC, id) AS rk FROM v),
g AS (
  SELECT 'head' AS "group", count(*) AS titles, sum(vote_count) AS votes FROM v, t WHERE vote_count >= m UNION ALL
  SELECT 'top_1pct', count(*), sum(vote_count) FROM r, t WHERE rk <= ceil(0.01 * n) UNION ALL
  SELECT 'top_10pct', count(*), sum(vote_count) FROM r, t WHERE rk <= ceil(0.10 * n))
SELECT "group", titles, coalesce(votes, 0)::BIGINT AS votes, 100.0 * titles / n AS title_pct,
       CASE WHEN total > 0 THEN coalesce(votes, 0) / total END AS vote_share
FROM g, t
"""


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per (segment before, segment after) merging the latest scraped statistics.

    Each catalog row is labelled at the inclusive cut of the catalog as it is,
    and again at the cut of the refreshed catalog; rows without votes on either
    side are left out. Shows how many titles the feed moved across the cut.
    """
    cat = films(spark, data_dir)
    latest = latest_by_key(film_revisions(spark, data_dir), "film_id", ["scraped_at", "loaded_at", "revision_id"],
                           ["vote_count"], prefix="_r_")
    merged = cat.join(latest, cat["id"] == latest["film_id"], "left").select(
        cat["vote_count"].alias("before"), F.coalesce(F.col("_r_vote_count"), cat["vote_count"]).alias("after"))
    old_cut = mean_cut(merged, "before")
    new_cut = mean_cut(merged, "after")
    both = merged.where(F.col("before").isNotNull() & F.col("after").isNotNull())
    labelled = both.select(segment_label(F.col("before"), old_cut).alias("from_segment"),
                           segment_label(F.col("after"), new_cut).alias("to_segment"))
    return labelled.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("titles"))


SEGMENT_TRANSITIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM film_revisions),
k AS (SELECT arg_max(revision_id, (scraped_at, loaded_at, revision_id)) AS revision_id FROM r GROUP BY film_id),
l AS (SELECT r.film_id, r.vote_count AS vc FROM r JOIN k USING (revision_id)),
m AS (SELECT f.vote_count AS before, coalesce(l.vc, f.vote_count) AS after FROM films f LEFT JOIN l ON f.id = l.film_id),
c AS (SELECT avg(before) AS ob, avg(after) AS oa FROM m)
SELECT CASE WHEN before >= ob THEN 'head' ELSE 'tail' END AS from_segment,
       CASE WHEN after >= oa THEN 'head' ELSE 'tail' END AS to_segment, count(*) AS titles
FROM m, c WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL
"""
