"""From the head into the long tail: niche titles that resemble a head title in theme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import list_pieces
from tailcat.functions.numbers import nan_to_null
from tailcat.operators.ranking import global_row_number, top_k_per_group
from tailcat.operators.segments import mean_cut, niche_filter
from tailcat.operators.similarity import most_similar_sets
from tailcat.session import table_path
from tailcat.sources.tables import films


def titles_with_phrases(catalog: DataFrame) -> DataFrame:
    """One row per id: greatest known votes, rating and runtime, and the distinct keyword phrases of all its rows in lower case."""
    phrases = F.transform(list_pieces("keywords"), F.lower)
    lists = F.flatten(F.collect_set(phrases))
    return catalog.groupBy("id").agg(
        F.max("vote_count").alias("vote_count"), F.max(nan_to_null("vote_average")).alias("vote_average"),
        F.max("runtime").alias("runtime"), F.array_sort(F.array_distinct(lists)).alias("items"))


def niche_recommendations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every head title the five niche titles closest to it by shared keyword phrases.

    Titles with the same phrases are alike to any other title. Head titles therefore take
    part once for each set of phrases, and of the niche titles with one set only the ``k``
    best rated ones, as no other can be among the first ``k``. Among equally similar sets
    those with the best title come first, so ``k`` sets hold all titles wanted.
    """
    catalog = films(spark, data_dir)
    cut = mean_cut(catalog, "vote_count")
    # Phrases hold no commas, so the joined text tells sets apart.
    titles = titles_with_phrases(catalog).where(F.size("items") > 0).withColumn("set_id", F.md5(F.array_join("items", ",")))
    path = table_path(spark, "titles_with_phrases", run_scoped=True)
    titles.withColumn("cut", cut).where(F.col("vote_count") >= F.least(F.lit(20), F.col("cut"))).write.parquet(path)
    titles = spark.read.parquet(path)
    head = titles.where(F.col("vote_count") >= F.col("cut"))
    by_rating = [F.col("vote_average").desc_nulls_last(), F.col("id").asc()]
    niche = top_k_per_group(niche_filter(titles, cut=F.col("cut")), ["set_id"], k, by_rating)
    leaders = global_row_number(niche.where(F.col("rank") == 1).select("set_id", "items", "vote_average", "id"), by_rating, "place")
    similar = most_similar_sets(head.select("set_id", "items").distinct(), leaders, k, order="place")
    members = niche.select(F.col("set_id").alias("entry_id"), F.col("id").alias("niche_id"), "vote_average")
    order = [F.col("similarity").desc(), F.col("vote_average").desc_nulls_last(), F.col("niche_id").asc()]
    best = top_k_per_group(similar.join(members, "entry_id"), ["query_id"], k, order)
    return head.select(F.col("id").alias("film_id"), F.col("set_id").alias("query_id")).join(best, "query_id").select(
        "film_id", "rank", "niche_id", "shared", "similarity")
