"""Items that occur together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(holdings: DataFrame, least: int) -> DataFrame:
    """Every pair of items that at least ``least`` holders share.

    ``holdings`` has one row per ``holder`` and ``item``, none of them null. Returns ``item_a`` (the
    smaller), ``item_b``, ``holders`` of both, and ``holders_a`` and ``holders_b`` of each.

    An item held too rarely can't be in such a pair. Those go first, so a holder of hundreds
    of items pairs up only its frequent ones. Pairs are counted before they are shuffled.
    """
    frequent = holdings.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    sets = (holdings.join(frequent.select("item"), "item", "left_semi").groupBy("holder")
            .agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
    pairs = sets.select("items", F.posexplode("items").alias("pos", "item_a")).select(
        "item_a", F.explode(F.slice("items", F.col("pos") + 2, F.size("items"))).alias("item_b"))
    shared = pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("holders")).where(F.col("holders") >= least)
    for side in ("a", "b"):
        shared = shared.join(frequent.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"holders_{side}")), f"item_{side}")
    return shared.select("item_a", "item_b", "holders", "holders_a", "holders_b")
