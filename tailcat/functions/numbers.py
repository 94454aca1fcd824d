"""Numeric coercion of dirty values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so comparisons such as ``> 7`` never accept it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def plain_decimal(text) -> Column:
    """The value of text that, once trimmed, is a plain decimal number; else null.

    ``'  123 '`` and ``'123.0'`` give 123.0; ``'$1,234'``, ``'nan'`` and
    ``'unknown'`` give null.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def parse_double(text) -> Column:
    """Decimal text, with or without an exponent, to double; anything else gives null."""
    t = F.trim(_col(text))
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(d) != float("inf"), d)


def parse_long(text) -> Column:
    """Decimal text to bigint without loss of digits, accepting integral decimals such as ``31.0``."""
    t = F.trim(_col(text))
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("decimal(38,18)"))
    return F.when(d == F.floor(d), d.try_cast("bigint"))
