"""What titles are made of: their listed items as a table, themes, and countries that produce together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import country_names, list_pieces
from tailcat.operators.pairs import frequent_pairs
from tailcat.operators.segments import mean_cut
from tailcat.plans._sql import pieces
from tailcat.session import table_path
from tailcat.sources.published import publish_table
from tailcat.sources.tables import films, stop_phrases

# Each attribute's column and how its text is read.
ITEM_LISTS = {
    "genre": ("genres", list_pieces),
    "country": ("production_countries", country_names),
    "company": ("production_companies", list_pieces),
    "keyword": ("keywords", list_pieces),
}


def listed_items(catalog: DataFrame, *attributes: str) -> DataFrame:
    """One row per id, attribute and item, with the item's first ``position`` in any list of that id."""
    lists = [F.struct(F.lit(name).alias("attribute"), read(column).alias("items"))
             for name, (column, read) in ITEM_LISTS.items() if name in attributes]
    rows = catalog.select("id", F.explode(F.array(*lists)).alias("list")).select(
        "id", "list.attribute", F.posexplode("list.items").alias("place", "item"))
    return rows.groupBy("id", "attribute", "item").agg((F.min("place") + 1).cast("int").alias("position"))


def title_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every title's genres, countries, companies and keywords, one item per row.

    Later analyses join this table instead of reading list text; ``read_published`` opens the newest version.
    """
    items = listed_items(films(spark, data_dir), *ITEM_LISTS)
    return publish_table(items, table_path(spark, "title_items", data_dir))


def theme_pairs(spark: SparkSession, data_dir: str, least_titles: int = 20) -> DataFrame:
    """Keyword phrases that at least ``least_titles`` titles combine, and more of them than chance would.

    ``lift`` is the number of titles with both phrases by the number expected if phrases were
    dealt independently. Phrases are compared in lower case, without the base stop phrases.
    """
    phrases = films(spark, data_dir).select(F.col("id").alias("holder"), F.explode(list_pieces("keywords")).alias("item"))
    # the stop lists are a fixed, small table
    stops = F.broadcast(stop_phrases(spark, data_dir).where("list_name = 'base'").select(F.col("phrase").alias("item")))
    held = phrases.withColumn("item", F.lower("item")).join(stops, "item", "left_anti").distinct()
    titles = held.agg(F.count_distinct("holder")).scalar()
    lift = F.col("holders") * titles / (F.col("holders_a").cast("double") * F.col("holders_b"))
    return frequent_pairs(held, least_titles).withColumn("lift", lift).where("lift > 1").select(
        F.col("item_a").alias("phrase_a"), F.col("item_b").alias("phrase_b"), F.col("holders").alias("titles"),
        F.col("holders_a").alias("titles_a"), F.col("holders_b").alias("titles_b"), "lift")


THEME_PAIRS_SQL = f"""
WITH l AS (SELECT id, lower(unnest({pieces('keywords')})) AS phrase FROM films),
p AS (SELECT DISTINCT id, phrase FROM l WHERE phrase NOT IN (SELECT phrase FROM stop_phrases WHERE list_name = 'base')),
c AS (SELECT phrase, count(*) AS titles FROM p GROUP BY phrase),
b AS (SELECT x.phrase AS phrase_a, y.phrase AS phrase_b, count(*) AS titles FROM p x JOIN p y ON x.id = y.id AND x.phrase < y.phrase
      GROUP BY ALL HAVING count(*) >= 20)
SELECT phrase_a, phrase_b, b.titles, ca.titles AS titles_a, cb.titles AS titles_b,
       b.titles * (SELECT count(DISTINCT id) FROM p) / (ca.titles::DOUBLE * cb.titles) AS lift
FROM b JOIN c ca ON ca.phrase = phrase_a JOIN c cb ON cb.phrase = phrase_b WHERE lift > 1
"""


def coproduction_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each smaller production country: how often its titles reach the head, with and without a leading country.

    Countries with at least the mean number of titles lead. A title counts for each of its smaller countries.
    """
    catalog = films(spark, data_dir)
    voted = catalog.groupBy("id").agg(F.max("vote_count").alias("votes")).where("votes IS NOT NULL")
    titles = voted.select("id", (F.col("votes") >= mean_cut(catalog, "vote_count")).cast("int").alias("in_head"))
    listed = listed_items(catalog, "country").select("id", F.col("item").alias("country")).join(titles, "id")
    sizes = listed.groupBy("country").agg(F.count("*").alias("titles"))
    ranked = sizes.select("country", (F.col("titles") >= sizes.agg(F.avg("titles")).scalar()).alias("leads"))
    by_title = listed.join(ranked, "country").groupBy("id", "in_head").agg(
        F.bool_or("leads").alias("joint"), F.collect_list(F.when(~F.col("leads"), F.col("country"))).alias("smaller"))
    rows = by_title.select(F.explode("smaller").alias("country"), "joint", "in_head")

    def head_pct(which):
        return 100 * F.avg(F.when(which, F.col("in_head")))

    joint = F.col("joint")
    return rows.groupBy("country").agg(
        F.count_if(~joint).alias("alone_titles"), F.count_if(joint).alias("joint_titles"),
        head_pct(~joint).alias("alone_head_pct"), head_pct(joint).alias("joint_head_pct"))
