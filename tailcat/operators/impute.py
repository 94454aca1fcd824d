"""Imputation by drawing from an empirical distribution.

Each recipient row gets the value of one donor row chosen uniformly with
replacement. The donors are reduced to a histogram of their distinct values
with cumulative counts: entry ``i`` owns the interval ``[lo_i, hi_i)`` of
``[0, D)``, where ``D`` is the number of donor rows. A recipient draws
``u = pmod(xxhash64(seed, copy, row), D)`` and takes the value whose interval holds
``u``; ``copy`` numbers the exact repeats of a row, so each draws for itself. The
draw never depends on partitioning, so reruns agree.

The interval lookup is an equi-join plus a filter: ``[0, D)`` is cut into
``buckets`` equal slices and every histogram entry is listed once per slice it
touches (at most ``entries + buckets`` rows). Each recipient joins the rows of
its slice and keeps the one whose interval contains ``u``. The lookup table
grows with the number of distinct donor values, not with rows; adaptive
execution broadcasts it when it is small and shuffles by slice otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def impute_from_donors(rows: DataFrame, donors: DataFrame, value: str, recipient: Column,
                       seed: int = 42, out: str = "imputed", buckets: int = 4096,
                       block: int = 1000) -> DataFrame:
    """Add ``out``: ``value`` for non-recipients, a random donor value for recipients."""
    hist = donors.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn("_hi", F.sum("_c").over(
        Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)))
    total = hist.agg(F.sum("_c")).scalar()
    lo = F.col("_hi") - F.col("_c")
    first = F.floor(lo * buckets / total)
    last = F.floor((F.col("_hi") - 1) * buckets / total)
    lookup = cum.select(F.explode(F.sequence(first, last)).alias("_b"), lo.alias("_lo"), F.col("_hi"),
                        F.col(value).alias("_draw"))

    chosen = F.coalesce(recipient, F.lit(False))
    counted = rows.where(chosen).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    # Copies of a much-repeated row are numbered in blocks that are dealt out before they are expanded.
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / block))))
    blocks = blocks.repartition("_block", *rows.columns)
    copies = blocks.withColumn("_copy", F.explode(F.sequence(
        F.col("_block") * block, F.least(F.col("_n"), (F.col("_block") + 1) * block) - 1)))
    keyed = copies.withColumn("_u", F.pmod(F.xxhash64(F.lit(seed), "_copy", *rows.columns), total))
    keyed = keyed.withColumn("_b", F.floor(F.col("_u") * buckets / total))
    drawn = keyed.join(lookup, (keyed["_b"] == lookup["_b"]) & (keyed["_u"] >= lookup["_lo"])
                       & (keyed["_u"] < lookup["_hi"]), "left")
    return drawn.select(*[keyed[c] for c in rows.columns], F.col("_draw").alias(out)).union(
        rows.where(~chosen).select("*", F.col(value).alias(out)))
