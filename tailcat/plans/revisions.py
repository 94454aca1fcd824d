"""The revision feed: re-scraped title statistics arriving in load order.

Rows may be redelivered (same ``revision_id``, identical content) and about 3%
arrive late, after a newer scrape of the same title. One title can own a large
share of the feed, so every per-title result is built with partial
aggregation (``max(struct(...))``, counts) rather than windows over a title.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.operators.feeds import late_rows, latest_by_key, without_copies
from tailcat.operators.ranking import top_k
from tailcat.operators.segments import mean_cut
from tailcat.session import table_path
from tailcat.sources.tables import FILM_COLUMN_NAMES, film_revisions, films

log = logging.getLogger(__name__)

LATEST_ORDER = ["scraped_at", "loaded_at", "revision_id"]
STATS = ["vote_count", "vote_average", "popularity"]


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return without_copies(film_revisions(spark, data_dir))


def revision_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per revision_id with its delivery count, written as a table."""
    out = without_copies(film_revisions(spark, data_dir), "deliveries")
    path = table_path(spark, "revisions_dedup", run_scoped=True)
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REVISION_DEDUP_SQL = """
SELECT revision_id, film_id, scraped_at, loaded_at, vote_count, vote_average, popularity, source, count(*) AS deliveries
FROM film_revisions GROUP BY ALL
"""


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    revs = film_revisions(spark, data_dir)
    latest = latest_by_key(revs, "film_id", LATEST_ORDER, STATS)
    counts = revs.groupBy("film_id").agg(F.count_distinct("revision_id").alias("revisions"))
    return latest.join(counts, "film_id")


def latest_title_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scraped title's most recent scrape (by scrape time, then load time, then id)."""
    out = _latest(spark, data_dir)
    return out.select("film_id", "revision_id", "scraped_at", "vote_count", "vote_average", "popularity", "revisions")


LATEST_TITLE_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM film_revisions),
l AS (SELECT film_id, arg_max(revision_id, (scraped_at, loaded_at, revision_id)) AS revision_id, count(*) AS revisions
      FROM r GROUP BY film_id)
SELECT l.film_id, l.revision_id, r.scraped_at, r.vote_count, r.vote_average, r.popularity, l.revisions
FROM l JOIN r ON l.revision_id = r.revision_id
"""


def refreshed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films rows with votes, rating and popularity taken from each id's latest revision.

    A revision's null value leaves the catalog value in place; ids without
    revisions keep their row and get a null ``stats_as_of``.
    """
    cat = films(spark, data_dir)
    latest = latest_by_key(film_revisions(spark, data_dir), "film_id", LATEST_ORDER, STATS, prefix="_r_")
    merged = cat.join(latest, cat["id"] == latest["film_id"], "left")
    cols = []
    for name in FILM_COLUMN_NAMES:
        if name in STATS:
            cols.append(F.coalesce(F.col(f"_r_{name}"), cat[name]).alias(name))
        else:
            cols.append(cat[name])
    return merged.select(*cols, F.col("_r_scraped_at").alias("stats_as_of"))


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest scraped statistics into the catalog and write the refreshed table.

    The refreshed table is a pure function of the catalog and the feed, so a
    rerun overwrites it with the same rows.
    """
    path = table_path(spark, "catalog_refreshed", run_scoped=True)
    refreshed_catalog(spark, data_dir).write.mode("overwrite").parquet(path)
    orphans = orphan_revisions(spark, data_dir).agg(F.count(F.lit(1)).alias("titles"),
                                                    F.sum("revisions").alias("revisions")).first()
    log.info("refresh: %s revisions of %s scraped titles match no catalog id", orphans.revisions or 0, orphans.titles)
    return spark.read.parquet(path)


REFRESH_CATALOG_SQL = """
WITH r AS (SELECT DISTINCT * FROM film_revisions),
k AS (SELECT arg_max(revision_id, (scraped_at, loaded_at, revision_id)) AS revision_id FROM r GROUP BY film_id),
l AS (SELECT r.* FROM r JOIN k USING (revision_id))
SELECT id, title, coalesce(l.vote_average, f.vote_average) AS vote_average, coalesce(l.vote_count, f.vote_count) AS vote_count,
       coalesce(l.popularity, f.popularity) AS popularity, runtime, budget, revenue, release_date, adult, original_language,
       genres, production_countries, production_companies, keywords, l.scraped_at AS stats_as_of
FROM films f LEFT JOIN l ON f.id = l.film_id
"""


def current_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The head/tail split after merging the latest scraped statistics into the catalog."""
    cat = films(spark, data_dir)
    latest = latest_by_key(film_revisions(spark, data_dir), "film_id", LATEST_ORDER, ["vote_count"], prefix="_r_")
    merged = cat.join(latest, cat["id"] == latest["film_id"], "left").select(
        F.coalesce(F.col("_r_vote_count"), cat["vote_count"]).alias("vote_count"),
        cat["vote_count"].alias("_old"))
    merged = merged.where(F.col("vote_count").isNotNull())
    cut = mean_cut(merged, "vote_count")
    out = merged.agg(F.count(F.lit(1)).alias("titles"), F.avg("vote_count").alias("mean_votes"),
                     F.count_if(F.col("vote_count") >= cut).alias("head_titles"),
                     F.count_if(~F.col("vote_count").eqNullSafe(F.col("_old"))).alias("changed_titles"))
    return out.select("titles", "mean_votes", "head_titles",
                      F.try_divide(100.0 * F.col("head_titles"), F.col("titles")).alias("head_pct"), "changed_titles")


CURRENT_HEAD_TAIL_SQL = """
WITH r AS (SELECT DISTINCT * FROM film_revisions),
k AS (SELECT arg_max(revision_id, (scraped_at, loaded_at, revision_id)) AS revision_id FROM r GROUP BY film_id),
l AS (SELECT r.film_id, r.vote_count AS vc FROM r JOIN k USING (revision_id)),
m AS (SELECT coalesce(l.vc, f.vote_count) AS vote_count, f.vote_count AS old FROM films f LEFT JOIN l ON f.id = l.film_id),
v AS (SELECT * FROM m WHERE vote_count IS NOT NULL),
c AS (SELECT avg(vote_count) AS cut FROM v)
SELECT count(*) AS titles, avg(vote_count) AS mean_votes, count(*) FILTER (WHERE vote_count >= cut) AS head_titles,
       100.0 * count(*) FILTER (WHERE vote_count >= cut) / count(*) AS head_pct,
       count(*) FILTER (WHERE vote_count IS DISTINCT FROM old) AS changed_titles
FROM v, c
"""


def orphan_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped titles that match no catalog id, with their revision count and scrape span.

    The feed is reduced to one row per title before the anti-join, so a title
    with very many revisions costs one joined row.
    """
    per_title = film_revisions(spark, data_dir).groupBy("film_id").agg(
        F.count_distinct("revision_id").alias("revisions"),
        F.min("scraped_at").alias("first_scraped"), F.max("scraped_at").alias("last_scraped"))
    ids = films(spark, data_dir).select(F.col("id").alias("film_id")).distinct()
    return per_title.join(ids, "film_id", "left_anti")


ORPHAN_REVISIONS_SQL = """
SELECT film_id, count(DISTINCT revision_id) AS revisions, min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped
FROM film_revisions WHERE film_id NOT IN (SELECT id FROM films) GROUP BY film_id
"""


def late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrapes loaded after a newer scrape of the same title had already been loaded."""
    revs = _revisions(spark, data_dir)
    late = late_rows(revs, "film_id", "scraped_at", "loaded_at")
    delay = F.floor((F.unix_micros("loaded_at") - F.unix_micros("scraped_at")) / 1_000_000).cast("bigint")
    return late.select("revision_id", "film_id", "scraped_at", "loaded_at", delay.alias("delay_seconds"))


LATE_REVISIONS_SQL = """
WITH r AS (SELECT DISTINCT revision_id, film_id, scraped_at, loaded_at FROM film_revisions)
SELECT a.revision_id, a.film_id, a.scraped_at, a.loaded_at,
       CAST(floor((epoch_us(a.loaded_at) - epoch_us(a.scraped_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM r a WHERE EXISTS (SELECT 1 FROM r b WHERE b.film_id = a.film_id AND b.scraped_at > a.scraped_at
                                             AND b.loaded_at < a.loaded_at)
"""


def vote_growth_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes gained between each title's first and last scrape (titles with two or more)."""
    revs = _revisions(spark, data_dir).where(F.col("vote_count").isNotNull())
    key = F.struct("scraped_at", "revision_id", "vote_count")
    per = revs.groupBy("film_id").agg(F.min(key).alias("_f"), F.max(key).alias("_l"), F.count(F.lit(1)).alias("scrapes"))
    per = per.where(F.col("scrapes") >= 2)
    days = (F.unix_micros("_l.scraped_at") - F.unix_micros("_f.scraped_at")) / 86_400_000_000.0
    return per.select("film_id", F.col("_f.vote_count").alias("first_votes"), F.col("_l.vote_count").alias("last_votes"),
                      (F.col("_l.vote_count") - F.col("_f.vote_count")).alias("growth"), days.alias("days"), "scrapes")


VOTE_GROWTH_BY_TITLE_SQL = """
WITH r AS (SELECT DISTINCT revision_id, film_id, scraped_at, vote_count FROM film_revisions WHERE vote_count IS NOT NULL),
g AS (SELECT film_id, arg_min(vote_count, (scraped_at, revision_id)) AS first_votes,
             arg_max(vote_count, (scraped_at, revision_id)) AS last_votes,
             min(scraped_at) AS f, max(scraped_at) AS l, count(*) AS scrapes FROM r GROUP BY film_id HAVING count(*) >= 2)
SELECT film_id, first_votes, last_votes, last_votes - first_votes AS growth,
       (epoch_us(l) - epoch_us(f)) / 86400000000.0 AS days, scrapes FROM g
"""


def daily_scrape_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape day: revisions, distinct titles, delayed arrivals and the busiest title's share."""
    revs = _revisions(spark, data_dir)
    delayed = F.col("loaded_at") > F.col("scraped_at") + F.expr("INTERVAL 24 HOURS")
    # the UTC calendar day, whatever the session time zone
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    per_title = revs.groupBy(utc_day.alias("day"), "film_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(delayed).alias("_late"))
    per_day = per_title.groupBy("day").agg(
        F.sum("_n").alias("revisions"), F.count(F.lit(1)).alias("titles"),
        F.sum("_late").alias("delayed"), F.max("_n").alias("_hot"))
    return per_day.select("day", "revisions", "titles", "delayed", (F.col("_hot") / F.col("revisions")).alias("hot_share"))


DAILY_SCRAPE_ACTIVITY_SQL = """
WITH r AS (SELECT DISTINCT revision_id, film_id, scraped_at, loaded_at FROM film_revisions),
t AS (SELECT CAST(scraped_at AS DATE) AS day, film_id, count(*) AS n,
             count(*) FILTER (WHERE loaded_at > scraped_at + INTERVAL 24 HOURS) AS late FROM r GROUP BY ALL)
SELECT day, sum(n)::BIGINT AS revisions, count(*) AS titles, sum(late)::BIGINT AS delayed, max(n) / sum(n) AS hot_share
FROM t GROUP BY day
"""


def most_scraped_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most scraped titles and their share of all distinct revisions."""
    revs = _revisions(spark, data_dir)
    per = revs.groupBy("film_id").agg(F.count(F.lit(1)).alias("revisions"))
    total = per.agg(F.sum("revisions")).scalar()
    top = top_k(per, k, [F.col("revisions").desc(), F.col("film_id").asc()])
    return top.select("rank", "film_id", "revisions", F.try_divide(F.col("revisions"), total).alias("share"))


MOST_SCRAPED_TITLES_SQL = """
WITH r AS (SELECT DISTINCT revision_id, film_id FROM film_revisions),
p AS (SELECT film_id, count(*) AS revisions FROM r GROUP BY film_id)
SELECT CAST(row_number() OVER (ORDER BY revisions DESC, film_id) AS INTEGER) AS rank, film_id, revisions,
       revisions / (SELECT count(*) FROM r) AS share
FROM p ORDER BY revisions DESC, film_id LIMIT 10
"""


def rating_drift_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each title's rating moved between its first and last rated scrape (two or more)."""
    revs = _revisions(spark, data_dir).where(F.col("vote_average") > 0)  # 0 means unrated
    key = F.struct("scraped_at", "revision_id", "vote_average")
    per = revs.groupBy("film_id").agg(F.min(key).alias("_f"), F.max(key).alias("_l"), F.count(F.lit(1)).alias("scrapes"))
    per = per.where(F.col("scrapes") >= 2)
    return per.select("film_id", F.col("_f.vote_average").alias("first_rating"),
                      F.col("_l.vote_average").alias("last_rating"),
                      (F.col("_l.vote_average") - F.col("_f.vote_average")).alias("drift"), "scrapes")


RATING_DRIFT_BY_TITLE_SQL = """
WITH r AS (SELECT DISTINCT revision_id, film_id, scraped_at, vote_average FROM film_revisions WHERE vote_average > 0),
g AS (SELECT film_id, arg_min(vote_average, (scraped_at, revision_id)) AS first_rating,
             arg_max(vote_average, (scraped_at, revision_id)) AS last_rating, count(*) AS scrapes
      FROM r GROUP BY film_id HAVING count(*) >= 2)
SELECT film_id, first_rating, last_rating, last_rating - first_rating AS drift, scrapes FROM g
"""
