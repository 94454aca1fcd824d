"""Do head and tail really differ? Tests of their make-up, ratings of like titles, and nested popularity classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailcat.functions import decade_of, first_country, list_pieces, release_year
from tailcat.functions.chi_square import chi_square_cdf
from tailcat.functions.numbers import nan_to_null
from tailcat.operators.segments import HEAD, with_segment
from tailcat.session import table_path
from tailcat.sources.tables import films


def head_tail_differences(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Chi-square tests of head against tail by genre, country, language and decade, the strongest difference first.

    Cramer's V (0 to 1) tells how far an attribute separates the segments, whatever the number of titles.
    """
    rows = with_segment(films(spark, data_dir).where(F.col("vote_count").isNotNull()))
    single = {"country": first_country("production_countries"), "language": F.col("original_language"),
              "decade": decade_of(release_year("release_date")).cast("string")}
    values = F.concat(F.transform(list_pieces("genres"), lambda g: F.struct(F.lit("genre").alias("attribute"), g.alias("value"))),
                      F.array(*[F.struct(F.lit(name).alias("attribute"), value.alias("value")) for name, value in single.items()]))
    listed = rows.select("segment", F.explode(values).alias("v")).select("segment", "v.*").where(F.col("value").isNotNull())
    counts = listed.groupBy("attribute", "value").agg(F.count_if(F.col("segment") == HEAD).alias("head"), F.count("*").alias("all"))
    totals = counts.groupBy("attribute").agg(F.sum("head").alias("all_head"), F.sum("all").alias("n"), F.count("*").alias("levels"))
    expected = F.try_divide(F.col("all") * F.col("all_head"), F.col("n"))
    # Both segments of a level lie equally far from what is expected.
    gap = F.pow(F.col("head") - expected, 2)
    sums = counts.join(F.broadcast(totals), "attribute").groupBy("attribute").agg(  # four rows
        F.sum(F.try_divide(gap, expected) + F.try_divide(gap, F.col("all") - expected)).alias("chi2"))
    names = spark.createDataFrame([(name,) for name in ("genre", *single)], "attribute string")
    usable = (F.col("levels") > 1) & (F.col("all_head") > 0) & (F.col("all_head") < F.col("n"))
    tests = names.join(totals, "attribute", "left").join(sums, "attribute", "left").select(
        "attribute", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("levels", F.lit(0)).alias("levels"), F.when(usable, F.col("chi2")).alias("chi2"))
    is_rare = F.udf(lambda chi2, levels: None if chi2 is None else chi_square_cdf(chi2, levels - 1) > confidence, "boolean")
    strength = tests.withColumn("cramers_v", F.sqrt(F.try_divide("chi2", "n"))).withColumn("significant", is_rare("chi2", "levels"))
    order = Window.orderBy(F.col("cramers_v").desc_nulls_last(), "attribute")
    return strength.withColumn("rank", F.row_number().over(order).cast("int"))


def like_for_like_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of head and tail titles, and of head titles next to tail titles of their own kind.

    Kind means first genre, first country, language and decade. Titles are reduced to sums
    per kind first, so a common kind costs no more than a rare one.
    """
    rows = with_segment(films(spark, data_dir).where(F.col("vote_count").isNotNull()))
    kind = {"genre": F.get(list_pieces("genres"), F.lit(0)), "country": first_country("production_countries"),
            "language": F.col("original_language"), "decade": decade_of(release_year("release_date"))}
    rated = rows.withColumn("rating", nan_to_null("vote_average")).where((F.col("vote_count") > 0) & F.col("rating").isNotNull())
    in_head = F.col("segment") == HEAD
    kinds = rated.groupBy(*[value.alias(name) for name, value in kind.items()]).agg(
        F.count_if(in_head).alias("head"), F.count_if(~in_head).alias("tail"),
        F.coalesce(F.sum(F.when(in_head, F.col("rating"))), F.lit(0.0)).alias("head_sum"),
        F.coalesce(F.sum(F.when(~in_head, F.col("rating"))), F.lit(0.0)).alias("tail_sum"))
    both = (F.col("head") > 0) & (F.col("tail") > 0)
    matched = F.coalesce(F.sum(F.when(both, F.col("head"))), F.lit(0))
    return kinds.agg(
        F.coalesce(F.sum("head"), F.lit(0)).alias("head_titles"), F.try_divide(F.sum("head_sum"), F.sum("head")).alias("head_mean"),
        F.try_divide(F.sum("tail_sum"), F.sum("tail")).alias("tail_mean"), matched.alias("matched_titles"),
        F.try_divide(F.sum(F.when(both, F.col("head_sum"))), matched).alias("matched_head_mean"),
        F.try_divide(F.sum(F.when(both, F.col("head") * F.col("tail_sum") / F.col("tail"))), matched).alias("matched_tail_mean"))


def head_tail_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested popularity classes: the head is split again at its own mean while it is a minority.

    Titles are counted by votes once; every level reads these counts only.
    """
    path = table_path(spark, "titles_by_votes", run_scoped=True)
    films(spark, data_dir).where(F.col("vote_count").isNotNull()).groupBy("vote_count").agg(F.count("*").alias("titles")).write.parquet(path)
    votes = spark.read.parquet(path)
    levels, least = [], None
    while True:
        level = votes if least is None else votes.where(F.col("vote_count") >= least)
        size = level.agg(F.sum("titles").alias("titles"), F.sum(F.col("vote_count").cast("decimal(38,0)") * F.col("titles")).alias("votes")).first()
        if not size["titles"]:
            break
        mean = int(size["votes"]) / size["titles"]
        head = level.where(F.col("vote_count") >= mean).agg(F.sum("titles")).first()[0]
        levels.append((len(levels) + 1, size["titles"], mean, head, 100.0 * head / size["titles"]))
        if 2 * head >= size["titles"]:
            break
        least = mean
    return spark.createDataFrame(levels, "level int, titles bigint, mean_votes double, head_titles bigint, head_pct double")


HEAD_TAIL_BREAKS_SQL = """
WITH RECURSIVE l AS (
  SELECT 1 AS level, count(*) AS titles, avg(vote_count) AS mean_votes, (SELECT list(vote_count) FROM films WHERE vote_count IS NOT NULL) AS votes
  FROM films WHERE vote_count IS NOT NULL
  UNION ALL
  SELECT level + 1, len(list_filter(votes, lambda x: x >= mean_votes)), list_avg(list_filter(votes, lambda x: x >= mean_votes)),
         list_filter(votes, lambda x: x >= mean_votes)
  FROM l WHERE 2 * len(list_filter(votes, lambda x: x >= mean_votes)) < titles)
SELECT level::INTEGER AS level, titles, mean_votes, len(list_filter(votes, lambda x: x >= mean_votes))::BIGINT AS head_titles,
       100.0 * len(list_filter(votes, lambda x: x >= mean_votes)) / titles AS head_pct
FROM l WHERE titles > 0
"""
