"""Distribution statistics: describe tables, box statistics, histograms, densities.

Exact quantiles interpolate linearly between order statistics, so 1, 2, 3, 10
give a third quartile of 4.75. ``quantiles`` uses Spark's ``percentile``
aggregate, whose memory grows with the number of distinct values per group, not
with rows; this suits ratings and vote counts. ``sorted_quantiles`` gives the same
from a distributed sort, for measures that hardly repeat a value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailcat.session import durable_dir

QUARTILES = [0.25, 0.5, 0.75]


def quantiles(value: Column, probs: Sequence[float]) -> Column:
    """Array of exact quantiles of ``value``, with interpolation."""
    return F.percentile(value, F.array(*[F.lit(float(p)) for p in probs]))


def sorted_quantiles(rows: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """(``group``, ``quantiles``): exact quantiles with interpolation, for any number of distinct values.

    The rows are reduced to one per group and distinct value, and these are sorted over
    all tasks. Running counts then tell which values stand next to each quantile, so no
    task holds a whole group. ``group`` and ``value`` must not be null.
    """
    durable_dir(rows.sparkSession)
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    # Stored, so that both passes below see the same parts.
    parts = counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(group, "_part").agg(F.sum("_c").alias("_all")).select(
        group, "_part", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_all").over(whole).alias("_n"))
    running = F.sum("_c").over(Window.partitionBy(group, "_part").orderBy(value))
    placed = parts.withColumn("_running", running).join(sums, [group, "_part"]).withColumn(
        "_upto", F.col("_earlier") + F.col("_running"))

    def value_at(index: Column) -> Column:
        return F.max(F.when((index < F.col("_upto")) & (index >= F.col("_upto") - F.col("_c")), F.col(value)))

    places = [(F.col("_n") - 1) * float(p) for p in probs]
    found = placed.groupBy(group).agg(
        F.max("_n").alias("_n"), *[value_at(F.floor(x)).alias(f"_low{i}") for i, x in enumerate(places)],
        *[value_at(F.ceil(x)).alias(f"_high{i}") for i, x in enumerate(places)])
    between = [F.when(F.col(f"_low{i}") == F.col(f"_high{i}"), F.col(f"_low{i}")).otherwise(
        (F.ceil(x) - x) * F.col(f"_low{i}") + (x - F.floor(x)) * F.col(f"_high{i}")) for i, x in enumerate(places)]
    return found.select(group, F.array(*between).alias("quantiles"))


def describe_long(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per measure: n, mean, std (sample), min, q25, q50, q75, max.

    Values are cast to double; null and NaN are skipped, and a measure without any
    value has a row with ``n`` = 0.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures
    ])).alias("_m")).select("_m.measure", "_m.value")
    long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    stats = long.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = sorted_quantiles(long.where("value IS NOT NULL"), "measure", "value", QUARTILES)
    return stats.join(quartiles, "measure", "left").select(
        "measure", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        *[F.col("quantiles")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))], "max")


def box_stats(df: DataFrame, group: Sequence[str], value: str, whis: float = 1.5) -> DataFrame:
    """Per group: n, q1, median, q3, whiskers and outlier count of ``value``.

    Whiskers are the most extreme values within ``whis * IQR`` of the box;
    outliers are the values beyond. The rows are first reduced to one per group and
    distinct value with its count; only that table is joined to the groups' fences.
    """
    v = F.col(value)
    counts = df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    quart = counts.groupBy(*group).agg(F.sum("_c").alias("n"), F.percentile(v, probs, F.col("_c")).alias("_q"))
    quart = quart.select(*group, "n",
                         F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(*group, (F.col("q1") - whis * iqr).alias("_lo"), (F.col("q3") + whis * iqr).alias("_hi"))
    beyond = (v < F.col("_lo")) | (v > F.col("_hi"))
    tails = (counts.join(fences, list(group)).groupBy(*group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
        F.sum(F.when(beyond, F.col("_c")).otherwise(0)).alias("outliers"),
    ))
    return quart.join(tails, list(group), "left")


def histogram_bins(values: DataFrame, value: str) -> DataFrame:
    """One-row table of shared histogram bins for ``value``.

    Bin width follows NumPy's ``auto`` rule: ``min(max(fd, sqrt/2), sturges)``
    (sturges alone when the Freedman-Diaconis width is 0), with
    ``fd = 2 IQR n^(-1/3)``, ``sqrt = range / sqrt(n)``, ``sturges = range / (log2 n + 1)``;
    ``bins = ceil(range / width)``, or 1 when the range is 0.
    """
    v = F.col(value)
    s = values.where(v.isNotNull()).agg(
        F.count(v).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"),
        quantiles(v, [0.25, 0.75]).alias("_q"))
    n = F.col("n").cast("double")
    rng = F.col("hi") - F.col("lo")
    fd = 2.0 * (F.col("_q")[1] - F.col("_q")[0]) * F.pow(n, -1.0 / 3.0)
    sq = F.try_divide(rng, F.sqrt(n))
    st = F.try_divide(rng, F.log2(n) + 1.0)
    width = F.when(fd == 0, st).otherwise(F.least(F.greatest(fd, sq / 2.0), st))
    s = s.select("n", "lo", "hi", rng.alias("range"), width.alias("width"))
    bins = F.when(F.col("range") == 0, F.lit(1)).otherwise(F.ceil(F.try_divide(F.col("range"), F.col("width")))).cast("int")
    return s.withColumn("bins", bins).where(F.col("n") > 0)


def bin_index(v: Column, lo: Column, width: Column, bins: Column) -> Column:
    """Bin of ``v``: ``[lo + i w, lo + (i+1) w)``, the last bin also holding the maximum."""
    raw = F.when(width > 0, F.floor(F.try_divide(v - lo, width))).otherwise(F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), bins - 1).cast("int")


def gaussian_kde_grid(df: DataFrame, group: str, value: str, points: int = 100,
                      bw_adjust: float = 0.5, cut: float = 2.0, grid_name: str = "rating") -> DataFrame:
    """Kernel density per group on an even grid: the data behind a violin chart.

    Bandwidth ``h = bw_adjust * stddev_samp * n^(-1/5)``; the grid runs from
    ``min - cut h`` to ``max + cut h`` in ``points`` points. Groups with fewer
    than two values or no spread give no rows. The rows are first reduced to
    (group, value, count) so the grid is evaluated against distinct values only.
    """
    v = F.col(value)
    rows = df.where(v.isNotNull() & ~F.isnan(v))
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    stats = rows.groupBy(group).agg(F.count(v).alias("_n"), F.stddev_samp(v).alias("_s"),
                                    F.min(v).alias("_min"), F.max(v).alias("_max"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    h = bw_adjust * F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)
    stats = stats.withColumn("_h", h)
    lo = F.col("_min") - cut * F.col("_h")
    hi = F.col("_max") + cut * F.col("_h")
    grid = stats.select(group, "_n", "_h", F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_i"),
                        lo.alias("_lo"), hi.alias("_hi"))
    grid = grid.select(group, "_n", "_h", F.col("point").cast("int").alias("point"),
                       (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_i") / float(points - 1)).alias("_x"))
    z = (F.col("_x") - F.col(value)) / F.col("_h")
    kernel = F.exp(-0.5 * z * z) / (F.col("_h") * math.sqrt(2.0 * math.pi))
    dens = (grid.join(counts, group)
            .groupBy(group, "point", "_x", "_n")
            .agg(F.sum(F.col("_c") * kernel).alias("_sum")))
    return dens.select(group, "point", F.col("_x").alias(grid_name), (F.col("_sum") / F.col("_n")).alias("density"))
