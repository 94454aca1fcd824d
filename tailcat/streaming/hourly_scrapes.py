"""Hourly scrape counts per title, emitted as each hour closes.

Event time is ``scraped_at`` with a one-day watermark: an hour's count is
final, and written, once the stream has seen scrapes more than a day past the
end of that hour; rows arriving later than the watermark are dropped.
Redelivered copies of one revision inside the watermark count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def hourly_counts(feed: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Streaming (or batch) hourly counts per title with a watermark on scraped_at."""
    stream = feed.withWatermark("scraped_at", watermark).dropDuplicatesWithinWatermark(["revision_id"])
    counts = stream.groupBy(F.window("scraped_at", "1 hour").alias("w"), "film_id").agg(
        F.count(F.lit(1)).alias("scrapes"))
    return counts.select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "film_id", "scrapes")


def run_hourly_scrapes(spark: SparkSession, feed_dir: str, schema: StructType, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, watermark: str = "1 day") -> None:
    """Append closed hours to Parquet files in ``out_dir``; process what is available and stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_counts(reader.parquet(feed_dir), watermark)
    query = (counts.writeStream.format("parquet").outputMode("append")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
