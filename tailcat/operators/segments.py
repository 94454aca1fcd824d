"""Head / long-tail splits at the mean of a measure.

The cut is a global mean computed as a scalar subquery: Spark runs the one-row
aggregate (partial sums on every partition, one tiny final merge) and inlines
the value into the labelling projection, so no join or shuffle of the rows is
needed and the labelling stays inside whole-stage code generation.

Three rules are in use:

* ``inclusive``: head ``v >= mean`` of non-null values, tail ``v < mean`` (zeros included);
* ``strict``: head ``v > mean``, tail ``0 < v <= mean``, zeros in neither;
* ``rated``: mean over ``v > 0`` only; head ``v >= mean``, tail ``0 < v < mean``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAD, TAIL = "head", "tail"


def mean_cut(df: DataFrame, measure: str, where: Column | None = None) -> Column:
    """Mean of ``measure`` over ``df`` (optionally filtered), as a scalar-subquery column."""
    source = df if where is None else df.where(where)
    return source.agg(F.avg(F.col(measure))).scalar()


def segment_label(value: Column, cut: Column, rule: str = "inclusive") -> Column:
    """Label ``head`` / ``tail`` / null for one value against a cut."""
    if rule == "inclusive":
        return F.when(value >= cut, HEAD).when(value < cut, TAIL)
    if rule == "strict":
        return F.when(value > cut, HEAD).when((value > 0) & (value <= cut), TAIL)
    if rule == "rated":
        return F.when((value > 0) & (value >= cut), HEAD).when((value > 0) & (value < cut), TAIL)
    raise ValueError(f"unknown head/tail rule: {rule}")


def with_segment(df: DataFrame, measure: str = "vote_count", rule: str = "inclusive",
                 name: str = "segment", cut: Column | None = None) -> DataFrame:
    """Add a head/tail label column using the rule's own mean as the cut."""
    if cut is None:
        where = F.col(measure) > 0 if rule == "rated" else None
        cut = mean_cut(df, measure, where)
    return df.withColumn(name, segment_label(F.col(measure), cut, rule))


def niche_filter(df: DataFrame, min_votes: int = 20, min_rating: float | None = None,
                 measure: str = "vote_count", cut: Column | None = None) -> DataFrame:
    """Niche titles: ``min_votes < votes < mean`` and a known (positive) runtime.

    The mean is over all non-null votes of ``df`` before filtering.
    """
    if cut is None:
        cut = mean_cut(df, measure)
    cond = (F.col(measure) > min_votes) & (F.col(measure) < cut) & (F.col("runtime") > 0)
    if min_rating is not None:
        cond = cond & (F.col("vote_average") > min_rating)
    return df.where(cond)
