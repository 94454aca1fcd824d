"""Ranks, top-k and top-k per group.

``top_k`` uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of at most ``k`` rows per partition
(``TakeOrderedAndProject``), so the full table is never sorted.

``global_row_number`` numbers every row 1..N in a total order without a
single-partition window: the rows are range-partitioned and sorted (a
distributed sort), persisted with ``checkpoint()`` so the numbering pass and the
counting pass see identical partitions, and each row's rank is its partition's
offset (a prefix sum over one count per partition) plus its position inside the
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcat.session import durable_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    Meant for aggregated inputs (one row per group and item), where groups are
    small; Spark's window group-limit optimisation drops rows past ``k`` before
    the window is evaluated.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def rank_top(df: DataFrame, k: int, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = position among the first ``k`` rows in ``order``, null beyond.

    Intended for small aggregated tables (one row per country or genre).
    """
    w = Window.orderBy(*order)
    pos = F.row_number().over(w)
    return df.withColumn(name, F.when(pos <= k, pos).cast("int"))


def split_at_rank(rank: Column, cut: Column, first: str = "head", rest: str = "tail") -> Column:
    """Label the first ``cut`` rows of a ranking ``first`` and the others ``rest``.

    With ``cut`` = the number of rows at or above the mean, this is the
    inclusive head/tail split expressed on ranks.
    """
    return F.when(rank <= cut, F.lit(first)).otherwise(F.lit(rest))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order`` with a distributed sort.

    Ties in ``order`` take consecutive numbers in an arbitrary but fixed order.
    """
    durable_dir(df.sparkSession)
    part, pos, offset, n = "_rownum_part", "_rownum_pos", "_rownum_offset", "_rownum_n"
    sorted_rows = (df.orderBy(*order)
                   .withColumn(part, F.spark_partition_id())
                   .withColumn(pos, F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    counts = sorted_rows.groupBy(part).agg(F.count(F.lit(1)).alias(n))
    offsets = counts.withColumn(
        offset, F.sum(n).over(Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)))
    # one row per partition: a bounded side, so it is broadcast explicitly
    ranked = sorted_rows.join(F.broadcast(offsets.select(part, offset)), part)
    local = F.col(pos) - F.shiftleft(F.col(part).cast("bigint"), 33)
    return (ranked.withColumn(name, F.coalesce(F.col(offset), F.lit(0)) + local + 1)
            .drop(part, pos, offset))
