"""The past of the catalog: versions of each title's statistics, and the head/tail cut month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.operators.feeds import latest_by_key, without_copies
from tailcat.operators.history import version_history
from tailcat.session import table_path
from tailcat.sources.tables import film_revisions, films

STATS = ["vote_count", "vote_average", "popularity"]


def title_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each title's statistics with the time each was valid, written as a table.

    Ordered by scrape time, so a late scrape takes its place; of several at one time the
    last loaded counts. A state that comes back later is a version of its own.
    """
    feed = without_copies(film_revisions(spark, data_dir)).withColumn("at", F.struct("film_id", "scraped_at"))
    scrapes = latest_by_key(feed, "at", ["loaded_at", "revision_id"], STATS).select("at.*", *STATS)
    path = table_path(spark, "title_stats_history", run_scoped=True)
    version_history(scrapes, "film_id", "scraped_at", STATS).withColumnRenamed("observations", "scrapes").write.parquet(path)
    return spark.read.parquet(path)


TITLE_STATS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM film_revisions),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY film_id, scraped_at ORDER BY loaded_at DESC, revision_id DESC) = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND vote_count IS NOT DISTINCT FROM lag(vote_count) OVER w
                      AND vote_average IS NOT DISTINCT FROM lag(vote_average) OVER w
                      AND popularity IS NOT DISTINCT FROM lag(popularity) OVER w THEN 0 ELSE 1 END AS starts
      FROM l WINDOW w AS (PARTITION BY film_id ORDER BY scraped_at)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY film_id ORDER BY scraped_at) AS version FROM c)
SELECT film_id, version::BIGINT AS version, any_value(vote_count) AS vote_count, any_value(vote_average) AS vote_average,
       any_value(popularity) AS popularity, min(scraped_at) AS valid_from,
       lead(min(scraped_at)) OVER (PARTITION BY film_id ORDER BY version) AS valid_to, count(*) AS scrapes
FROM v GROUP BY film_id, version
"""


def _month(time: str):
    """Months since year 0, in UTC."""
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def head_tail_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean-votes cut at each month's end, and the titles that entered or left the head.

    A title is a handful of spells in which its votes stay the same, each from one month with
    scrapes to the next. Their changes add up to the mean of every month. A title then changes
    sides at the start of a spell, or inside one whose votes the mean passes; only these
    moments become rows, not every title in every month.
    """
    feed = film_revisions(spark, data_dir)
    span = feed.agg(F.min(_month("scraped_at")).alias("first"), F.max(_month("scraped_at")).alias("last")).first()
    schema = "month date, titles bigint, mean_votes double, head_titles bigint, head_pct double, entered bigint, left_head bigint"
    if span["first"] is None:
        return spark.createDataFrame([], schema)
    months = span["last"] - span["first"] + 1

    # Turn 0 stands for the votes before the first month.
    start = films(spark, data_dir).groupBy("id").agg(F.max("vote_count").alias("votes"))
    scraped = (feed.where(F.col("vote_count").isNotNull()).groupBy(F.col("film_id").alias("id"), (_month("scraped_at") - span["first"] + 1).alias("turn"))
               .agg(F.max(F.struct("scraped_at", "loaded_at", "revision_id", "vote_count"))["vote_count"].alias("votes"))
               .join(start.select("id"), "id", "left_semi"))
    states = scraped.union(start.where(F.col("votes").isNotNull()).select("id", F.lit(0).alias("turn"), "votes"))
    of_title = Window.partitionBy("id").orderBy("turn")  # at most one row per month
    path = table_path(spark, "vote_spells", run_scoped=True)
    states.select("turn", "votes", F.lag("votes").over(of_title).alias("before"),
                  F.coalesce(F.lead("turn").over(of_title), F.lit(months + 1)).alias("until")).write.parquet(path)
    spells = spark.read.parquet(path)

    # One row per month comes back here.
    changes = {r["turn"]: r for r in spells.groupBy("turn").agg(
        F.sum(F.col("votes") - F.coalesce("before", F.lit(0))).alias("votes"), F.count_if(F.col("before").isNull()).alias("titles")).collect()}
    votes = titles = 0
    totals, means = [], []
    for turn in range(months + 1):
        if turn in changes:
            votes, titles = votes + changes[turn]["votes"], titles + changes[turn]["titles"]
        means.append(votes / titles if titles else None)
        totals.append((turn, titles, means[-1]))

    cuts = F.array(*[F.lit(m).cast("double") for m in means])
    known = [m for m in means if m is not None]
    at_start = F.struct(F.col("turn"), (F.get(cuts, F.col("turn") - 1) <= F.col("before")).alias("was"), (F.get(cuts, F.col("turn")) <= F.col("votes")).alias("is"))
    passed = F.transform(F.sequence(F.col("turn") + 1, F.col("until") - 1), lambda t: F.struct(
        t.alias("turn"), (F.get(cuts, t - 1) <= F.col("votes")).alias("was"), (F.get(cuts, t) <= F.col("votes")).alias("is")))
    # Votes outside the range of all means never change sides within a spell.
    near = (F.col("until") - F.col("turn") > 1) & F.col("votes").between(min(known, default=0), max(known, default=0))
    sides = spells.select(F.explode(F.when(near, F.concat(F.array(at_start), F.filter(passed, lambda s: s["was"] != s["is"])))
                                    .otherwise(F.array(at_start))).alias("s")).select("s.*")
    moves = sides.groupBy("turn").agg(
        F.count_if(~F.col("was") & F.col("is")).alias("entered"), F.count_if(F.col("was") & ~F.col("is")).alias("left_head"),
        F.count_if(F.col("was").isNull() & F.col("is")).alias("appeared"))
    so_far = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    table = (spark.createDataFrame(totals, "turn int, titles bigint, mean_votes double").join(moves, "turn", "left")
             .fillna(0, ["entered", "left_head", "appeared"])
             .withColumn("head_titles", F.sum(F.col("entered") + F.col("appeared") - F.col("left_head")).over(so_far)))
    first = F.make_date(F.lit(span["first"] // 12), F.lit(span["first"] % 12 + 1), F.lit(1))
    return table.where("turn > 0").select(
        F.add_months(first, F.col("turn") - 1).alias("month"), "titles", "mean_votes", "head_titles",
        F.try_divide(100.0 * F.col("head_titles"), F.col("titles")).alias("head_pct"), "entered", "left_head")


HEAD_TAIL_BY_MONTH_SQL = """
WITH b AS (SELECT min(date_trunc('month', scraped_at::TIMESTAMP)) AS lo, max(date_trunc('month', scraped_at::TIMESTAMP)) AS hi FROM film_revisions),
m AS (SELECT unnest(generate_series(lo - INTERVAL 1 MONTH, hi, INTERVAL 1 MONTH)) AS month FROM b),
t AS (SELECT id, max(vote_count) AS start FROM films GROUP BY id),
r AS (SELECT film_id, date_trunc('month', scraped_at::TIMESTAMP) AS month, arg_max(vote_count, (scraped_at, loaded_at, revision_id)) AS votes
      FROM film_revisions WHERE vote_count IS NOT NULL GROUP BY ALL),
s AS (SELECT id, m.month, coalesce(last_value(r.votes IGNORE NULLS) OVER (PARTITION BY id ORDER BY m.month), start) AS votes
      FROM t CROSS JOIN m LEFT JOIN r ON r.film_id = t.id AND r.month = m.month),
c AS (SELECT month, avg(votes) AS mean_votes FROM s GROUP BY month),
h AS (SELECT id, month, votes, mean_votes, votes >= mean_votes AS head, lag(votes >= mean_votes) OVER (PARTITION BY id ORDER BY month) AS was
      FROM s JOIN c USING (month))
SELECT month::DATE AS month, count(votes) AS titles, any_value(mean_votes) AS mean_votes, count(*) FILTER (WHERE head) AS head_titles,
       100.0 * count(*) FILTER (WHERE head) / nullif(count(votes), 0) AS head_pct,
       count(*) FILTER (WHERE head AND NOT was) AS entered, count(*) FILTER (WHERE was AND NOT head) AS left_head
FROM h, b WHERE month >= lo GROUP BY month
"""
