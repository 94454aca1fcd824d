"""Genres for titles that list none, predicted from what else is known about them."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.functions import country_names, decade_of, list_pieces, release_year
from tailcat.operators.features import seeded_split
from tailcat.session import table_path
from tailcat.sources.tables import films

log = logging.getLogger(__name__)


def listed_genres() -> Column:
    """The genres of a row, each once; text without any gives an empty list."""
    return F.array_distinct(F.filter(list_pieces("genres"), lambda g: g != "[]"))


def with_traits(rows: DataFrame) -> DataFrame:
    """Add ``traits``: keywords, companies, countries, language, quarter hour of runtime and decade, as text.

    Every row has the trait ``title``, so none is without any.
    """
    def named(name: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.concat(F.lit(f"{name}: "), v))

    single = F.array(F.lit("title"), F.concat(F.lit("language: "), F.lower("original_language")),
                     F.concat(F.lit("quarter hours: "), F.floor(F.nullif("runtime", F.lit(0)) / 15).cast("string")),
                     F.concat(F.lit("decade: "), decade_of(release_year("release_date")).cast("string")))
    return rows.withColumn("traits", F.array_distinct(F.concat(
        F.filter(single, lambda t: t.isNotNull()), named("keyword", F.transform(list_pieces("keywords"), F.lower)),
        named("company", list_pieces("production_companies")), named("country", country_names("production_countries")))))


def fit_parts(rows: int, rows_each: int = 1_000_000, least: int = 8) -> int:
    """Number of parts that the rows of a fit are dealt to.

    In every step of the fit each part shuffles a sum for each weight, some megabytes, so
    parts are large: the sums stay few beside the rows they stand for.
    """
    return max(least, -(-rows // rows_each))


def fit_genre_model(rows: DataFrame, path: str, most_traits: int = 20_000, least_rows: int = 30) -> None:
    """Fit a logistic regression of ``genre`` on ``traits`` and store it at ``path``.

    It weighs the ``most_traits`` commonest traits that at least ``least_rows`` rows have. Genres are
    taken for a short list of names, as the model holds a weight for each genre and trait.
    """
    size = rows.count()
    data = rows.select("genre", "traits").repartition(fit_parts(size), "traits", "genre").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        genres = StringIndexer(inputCol="genre", outputCol="label").fit(data)
        counts = CountVectorizer(inputCol="traits", outputCol="features", binary=True, vocabSize=most_traits,
                                 minDF=min(least_rows, size))
        vectorizer = counts.fit(data)
        regression = LogisticRegression(family="multinomial", regParam=0.01, maxIter=100)
        model = regression.fit(vectorizer.transform(genres.transform(data)))
    finally:
        data.unpersist()
    names = IndexToString(inputCol="prediction", outputCol="genre", labels=genres.labels)
    PipelineModel([vectorizer, model, names]).save(path)


def predict_genres(rows: DataFrame, path: str) -> DataFrame:
    """Add the likeliest ``genre`` and its ``probability`` to rows with ``traits``, from a stored model.

    The probabilities of all genres add up to 1: a title's chance of several genres is shared among them.
    """
    scored = PipelineModel.load(path).transform(rows.drop("genre", "probability"))
    return scored.withColumn("probability", F.array_max(vector_to_array("probability"))).drop("features", "rawPrediction", "prediction")


def missing_genre_predictions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The likeliest genre of every row without genres.

    The model learns from 80% of the ids with genres. The log tells how often its choice is among
    the genres of the others, and where it is stored for ``predict_genres``.
    """
    rows = with_traits(films(spark, data_dir)).withColumn("listed", listed_genres())
    known = seeded_split(rows.where(F.size("listed") > 0), ["id"], seed)
    unknown = rows.where(F.size("listed") == 0)
    learned = known.where("part = 'train'").select("traits", F.explode("listed").alias("genre"))
    if learned.isEmpty():
        # a few ids may all fall into the held-out part
        learned = known.select("traits", F.explode("listed").alias("genre"))
        if learned.isEmpty():
            return unknown.select("id", "title", F.lit("").alias("genre"), F.lit(0.0).alias("probability")).where(F.lit(False))
    path = table_path(spark, "genre_model", run_scoped=True)
    fit_genre_model(learned, path)
    checked = predict_genres(known.where("part = 'test'").select("traits", "listed"), path)
    hits = checked.agg(F.count("*").alias("titles"), F.avg(F.array_contains("listed", F.col("genre")).cast("int")).alias("share")).first()
    log.info("genre model %s: right for a share of %s of %d held-out rows", path, hits["share"], hits["titles"])
    return predict_genres(unknown.select("id", "title", "traits"), path).select("id", "title", "genre", "probability")
