"""Chart labels for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quantity_label(n, pct=None, total=None) -> Column:
    """Short label for a count.

    Counts below 1000 are written with thousands commas; larger ones as
    thousands rounded half-even with a ``k`` suffix (1500 and 2500 both give
    ``2k``). With ``pct`` the percent follows in brackets with two decimals,
    e.g. ``250(25.00%)``. With ``total`` the label is ``''`` when the total is 0.
    """
    n = F.col(n) if isinstance(n, str) else n
    q = F.when(n < 1000, F.format_number(n, 0)).otherwise(
        F.concat(F.bround(n / F.lit(1000.0), 0).cast("bigint").cast("string"), F.lit("k")))
    label = q
    if pct is not None:
        pct = F.col(pct) if isinstance(pct, str) else pct
        label = F.concat(q, F.lit("("), F.format_string("%.2f", pct), F.lit("%)"))
    if total is not None:
        total = F.col(total) if isinstance(total, str) else total
        label = F.when(total == 0, F.lit("")).otherwise(label)
    return label
