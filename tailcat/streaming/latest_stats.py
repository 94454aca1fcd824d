"""Keep each title's latest scraped statistics current while revisions stream in.

The feed is a folder of Parquet files in load order. The streaming query
drops redelivered copies (``dropDuplicates`` on ``revision_id``) and keeps,
per title, the newest scrape (greatest scraped_at, then loaded_at, then
revision_id) and the number of distinct revisions, as a streaming aggregate in
update mode. That state lives in Spark's state store, spread over the
executors and saved in the checkpoint, so a late row never replaces a newer
scrape and a restart neither loses nor double-counts anything.

Each micro-batch emits only the titles it changed, with their complete
current values, and writes them to a folder named after the batch id
(overwriting it, so a rerun after a failure replaces its own output). The
table keyed by film_id is the newest emitted row of every title; a snapshot
folder can be written now and then so readers scan it plus the later batches
instead of every batch since the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailcat.streaming.versioned_sink import batch_folder, committed_batches, write_batch

ORDER = ["scraped_at", "loaded_at", "revision_id"]
VALUES = ["vote_count", "vote_average", "popularity"]
COLUMNS = ["film_id", "revision_id", "scraped_at", "vote_count", "vote_average", "popularity", "revisions"]


def latest_per_title(feed: DataFrame) -> DataFrame:
    """Per title: newest scrape's values and the count of distinct revisions (batch or streaming)."""
    distinct = feed.dropDuplicates(["revision_id"])
    agg = distinct.groupBy("film_id").agg(F.max(F.struct(*ORDER, *VALUES)).alias("_b"),
                                          F.count(F.lit(1)).alias("revisions"))
    return agg.select("film_id", *[F.col(f"_b.{c}").alias(c) for c in ORDER + VALUES], "revisions")


def run_latest_stats(spark: SparkSession, feed_dir: str, schema: StructType, table_root: str,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything available in ``feed_dir`` and stop (resumable from ``checkpoint``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = latest_per_title(reader.parquet(feed_dir))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda df, batch_id: write_batch(df.withColumn("batch_id", F.lit(batch_id)),
                                                            table_root, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _snapshot_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/snapshot={batch_id:012d}"


def _newest(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("film_id").agg(F.max(F.struct("batch_id", *[c for c in COLUMNS if c != "film_id"])).alias("_r"))
    return best.select("film_id", *[F.col(f"_r.{c}").alias(c) for c in ["batch_id"] + COLUMNS[1:]])


def _emitted_since_snapshot(spark: SparkSession, table_root: str) -> DataFrame | None:
    batches = committed_batches(spark, table_root)
    snaps = committed_batches(spark, table_root, prefix="snapshot=")
    base = snaps[-1] if snaps else -1
    paths = [batch_folder(table_root, b) for b in batches if b > base]
    keep = ["batch_id", *COLUMNS]
    parts = [spark.read.parquet(*paths).select(*keep)] if paths else []
    if snaps:
        parts.append(spark.read.parquet(_snapshot_folder(table_root, base)).select(*keep))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_stats_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The table keyed by film_id: every title's newest emitted row."""
    rows = _emitted_since_snapshot(spark, table_root)
    if rows is None:
        return spark.createDataFrame([], "film_id bigint, revision_id bigint, scraped_at timestamp, vote_count bigint, "
                                         "vote_average double, popularity double, revisions bigint")
    return _newest(rows).select(*COLUMNS)


def snapshot_latest_stats(spark: SparkSession, table_root: str) -> None:
    """Write the current table as a snapshot so later reads skip the batches before it."""
    rows = _emitted_since_snapshot(spark, table_root)
    batches = committed_batches(spark, table_root)
    if rows is None or not batches:
        return
    _newest(rows).write.mode("overwrite").parquet(_snapshot_folder(table_root, batches[-1]))
