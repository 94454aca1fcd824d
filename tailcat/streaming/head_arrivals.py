"""Alerts for long-tail titles whose votes reach the head while revisions stream in.

The titles to watch and the number of votes they must reach are fixed when the watch
starts. Revisions arrive in load order, and rows loaded at the same time in one
micro-batch, so the first batch in which a title reaches the head also holds its first
such revision. Later batches leave out the titles that earlier ones alerted.

Each batch writes its alerts to a folder of its own. A batch that runs again after a
failure looks only at the folders before it and replaces its own: no alert is lost or
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailcat.operators.segments import mean_cut
from tailcat.streaming.versioned_sink import batch_folder, committed_batches, write_batch

ORDER = ["loaded_at", "scraped_at", "revision_id"]
ALERT = "film_id bigint, start_votes bigint, revision_id bigint, scraped_at timestamp, loaded_at timestamp, vote_count bigint"


def titles_to_watch(catalog: DataFrame) -> DataFrame:
    """Titles below the mean vote count: ``film_id``, ``start_votes`` and the votes that ``cut`` demands."""
    votes = catalog.groupBy(F.col("id").alias("film_id")).agg(F.max("vote_count").alias("start_votes"))
    return votes.withColumn("cut", mean_cut(catalog, "vote_count")).where("start_votes < cut")


def first_arrivals(revisions: DataFrame, watched: DataFrame) -> DataFrame:
    """The first loaded revision of each watched title that reaches the cut."""
    reached = revisions.where(F.col("vote_count") >= watched.agg(F.max("cut")).scalar())
    # Merged before the shuffle, so a title with very many revisions fills no task.
    firsts = reached.groupBy("film_id").agg(F.min(F.struct(*ORDER, "vote_count")).alias("first"))
    return firsts.join(watched, "film_id").select(
        "film_id", "start_votes", "first.revision_id", "first.scraped_at", "first.loaded_at", "first.vote_count")


def _alerts_before(spark: SparkSession, table_root: str, batch_id: int | None = None) -> DataFrame:
    folders = [batch_folder(table_root, b) for b in committed_batches(spark, table_root) if batch_id is None or b < batch_id]
    return spark.read.schema(ALERT).parquet(*folders) if folders else spark.createDataFrame([], ALERT)


def run_head_arrivals(spark: SparkSession, feed_dir: str, schema: StructType, watch_dir: str, table_root: str,
                      checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``feed_dir`` and stop (resumable from ``checkpoint``).

    ``watch_dir`` holds the stored result of ``titles_to_watch``; a restarted job reads the same one.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def alert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrived = first_arrivals(batch, session.read.parquet(watch_dir))
        known = _alerts_before(session, table_root, batch_id).select("film_id")
        write_batch(arrived.join(known, "film_id", "left_anti"), table_root, batch_id)

    query = (reader.parquet(feed_dir).writeStream.foreachBatch(alert)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def head_arrivals(spark: SparkSession, table_root: str) -> DataFrame:
    """All alerts so far, one row per title."""
    return _alerts_before(spark, table_root)
