"""Grouping of equal rows whose largest group may hold a large part of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_first_of_equals(rows: DataFrame, keys: list[str], id_col: str, slices: int = 64) -> DataFrame:
    """Add ``first_id``, the smallest id among the rows with equal ``keys``.

    Groups are worked on in ``slices`` parts dealt by id: at most that many rows
    per group meet in one place, and the rows of a large group stay spread.
    """
    part = rows.withColumn("_slice", F.pmod(F.xxhash64(id_col), F.lit(slices)).cast("int"))
    firsts = part.groupBy(*keys, "_slice").agg(F.min(id_col).alias("first_id"))
    whole = firsts.withColumn("first_id", F.min("first_id").over(Window.partitionBy(*keys)))
    return part.join(whole, [*keys, "_slice"]).drop("_slice")
