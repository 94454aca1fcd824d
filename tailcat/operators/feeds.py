"""Operators for append-only feeds that carry copies and late rows.

``without_copies`` keeps one of each set of identical rows (redelivered copies
are identical), ``latest_by_key`` picks each entity's newest row by an ordering
key (a sort-based partial aggregate, since its struct buffer is not
fixed-width), and ``late_rows`` finds rows that arrived after a newer row of the same
entity. All three aggregate with partial (map-side) aggregation or bucketed
windows, so an entity that owns a large share of the feed is never gathered
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def without_copies(df: DataFrame, count_name: str | None = None) -> DataFrame:
    """One of each set of identical rows, for feeds that redeliver rows unchanged.

    Grouping by every column (rather than taking ``first`` of each) keeps the
    aggregation hash-based with fixed-width buffers, merges copies on every
    partition before the shuffle, and would keep two differing rows of one key
    visible instead of silently picking one. ``count_name`` counts the copies.
    """
    aggs = [F.count(F.lit(1)).alias(count_name)] if count_name else [F.lit(1).alias("_one")]
    out = df.groupBy(*df.columns).agg(*aggs)
    return out if count_name else out.drop("_one")


def latest_by_key(df: DataFrame, entity: str, order: Sequence[str], values: Sequence[str],
                  prefix: str = "") -> DataFrame:
    """Per ``entity`` the values of the row greatest in ``order`` (compared left to right).

    Computed as ``max(struct(order..., values...))``: a plain aggregate that
    merges partial maxima on every partition before the shuffle.
    """
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_best")
    out = df.groupBy(entity).agg(best)
    return out.select(entity, *[F.col(f"_best.{c}").alias(prefix + c) for c in list(order) + list(values)])


def late_rows(df: DataFrame, entity: str, event_time: str, arrival_time: str,
              bucket_seconds: int = 600) -> DataFrame:
    """Rows for which another row of the same entity has a later ``event_time``
    and an earlier ``arrival_time``.

    For each row this needs the greatest event time among the entity's rows
    that arrived strictly before it: a prefix maximum in arrival order. It is
    computed in two levels so that no window holds a whole entity: arrival
    times are cut into buckets; one aggregate gives each (entity, bucket) its
    maximum event time and a window over those small per-bucket rows gives the
    maximum of all earlier buckets; a second window, partitioned by (entity,
    bucket), covers the rows that arrived earlier in the same bucket.

    ``bucket_seconds`` trades the two windows against each other: the
    per-bucket window holds one row per bucket of an entity's arrival span,
    the row window one entity's arrivals within one bucket.
    """
    arrival = F.unix_micros(F.col(arrival_time))
    rows = df.withColumn("_arr", arrival).withColumn("_bucket", F.floor(arrival / (bucket_seconds * 1_000_000)))
    per_bucket = rows.groupBy(entity, "_bucket").agg(F.max(event_time).alias("_bmax"))
    earlier = Window.partitionBy(entity).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_prev", F.max("_bmax").over(earlier)).drop("_bmax")
    rows = rows.join(per_bucket, [entity, "_bucket"])
    inside = Window.partitionBy(entity, "_bucket").orderBy("_arr").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(event_time).over(inside))
    newest_before = F.greatest(F.col("_prev"), F.col("_inside"))
    return rows.where(newest_before > F.col(event_time)).drop("_arr", "_bucket", "_prev", "_inside")
