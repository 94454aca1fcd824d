"""Column names of loosely exported tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name; refuse names that would collide."""
    names = [c.strip().lower() for c in df.columns]
    seen = {n for n in names if names.count(n) > 1}
    if seen:
        raise ValueError(f"column names collide after normalising: {sorted(seen)}")
    return df.toDF(*names)


def resolve_column(df: DataFrame, exact: str, contains: str | None = None) -> str:
    """The column named ``exact``, else the only column whose name contains ``contains``."""
    if exact in df.columns:
        return exact
    if contains is None:
        raise KeyError(exact)
    found = [c for c in df.columns if contains in c]
    if len(found) != 1:
        raise KeyError(f"no single column contains {contains!r}: {found}")
    log.warning("using column %r for %r", found[0], exact)
    return found[0]
