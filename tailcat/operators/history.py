"""Histories of changing values: versions with validity intervals from a feed of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(observations: DataFrame, entity: str, time: str, values: Sequence[str],
                    chunk_seconds: int = 3600) -> DataFrame:
    """One row per version: a stretch of an entity's observations with equal ``values``.

    ``observations`` holds one row per entity and time. Returns the entity, ``version``
    (from 1), the values, ``valid_from``, ``valid_to`` (start of the next version, null for
    the newest) and ``observations``. Nulls equal nulls, and NaN equals NaN.

    An entity's observations are compared in chunks of ``chunk_seconds``, which spreads one
    that owns much of the feed; a small table with a row per chunk carries the last values
    and the number of versions over from chunk to chunk.
    """
    state = F.struct(*values)
    rows = observations.withColumn("_chunk", F.floor(F.unix_micros(time) / (chunk_seconds * 1_000_000)))
    earlier = Window.partitionBy(entity).orderBy("_chunk")
    ends = rows.groupBy(entity, "_chunk").agg(F.max_by(state, time).alias("_end")).select(
        entity, "_chunk", F.lag("_end").over(earlier).alias("_carried"))
    inside = Window.partitionBy(entity, "_chunk").orderBy(time)
    before = F.coalesce(F.lag(state).over(inside), F.col("_carried"))
    rows = rows.join(ends, [entity, "_chunk"]).withColumn("_before", before)
    same = F.col("_before").isNotNull()
    for value in values:
        same = same & F.col(value).eqNullSafe(F.col("_before")[value])
    rows = rows.withColumn("_starts", (~same).cast("bigint")).drop("_before", "_carried")
    counts = rows.groupBy(entity, "_chunk").agg(F.sum("_starts").alias("_n")).select(
        entity, "_chunk", F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_done"))
    numbered = rows.join(counts, [entity, "_chunk"]).withColumn("version", F.col("_done") + F.sum("_starts").over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = numbered.groupBy(entity, "version").agg(
        *[F.min_by(value, time).alias(value) for value in values], F.min(time).alias("valid_from"), F.count("*").alias("observations"))
    following = versions.select(entity, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [entity, "version"], "left").select(
        entity, "version", *values, "valid_from", "valid_to", "observations")
