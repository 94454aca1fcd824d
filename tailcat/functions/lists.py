"""Multi-valued text columns (genres, countries, companies, keywords).

The catalog stores lists as delimited text. Three readings occur:

* ``list_pieces``: null, ``''`` and ``'[]'`` mean "no items"; otherwise split on a
  separator, trim spaces from each piece and (by default) drop empty pieces.
* ``exact_pieces``: split on an exact separator such as ``', '`` with no
  trimming, so ``'Drama,Comedy'`` stays one piece; only null gives nothing.
* ``first_country``: the first production country in any of the notations the
  exports use (delimited text, a list literal, or a list of records).
* ``country_names``: all production countries, in the same notations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F



def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_pieces(text, sep: str = ",", trim: bool = True, drop_empty: bool = True,
                blank_is_empty: bool = True) -> Column:
    """Split list text into an ``array<string>``.

    ``blank_is_empty`` makes ``''`` and ``'[]'`` give an empty list (null always
    does); without it those texts are split like any other.
    """
    text = _col(text)
    parts = F.split(text, re.escape(sep))
    if trim:
        parts = F.transform(parts, lambda p: F.trim(p))
    if drop_empty:
        parts = F.filter(parts, lambda p: p != "")
    empty = text.isNull()
    if blank_is_empty:
        empty = empty | text.isin("", "[]")
    return F.when(empty, _empty()).otherwise(parts)


def exact_pieces(text, sep: str = ", ") -> Column:
    """Split on an exact separator, keeping every piece as it is; null gives nothing."""
    text = _col(text)
    return F.when(text.isNull(), _empty()).otherwise(F.split(text, re.escape(sep)))


# Patterns for the first element of a Python-style list literal: a record
# ``{...}``, a single-quoted or a double-quoted string.
_FIRST_ELEMENT = r"""^\[\s*(\{[^}]*\}|'[^']*'|"[^"]*")"""


def _record_value(record: Column, key: str) -> Column:
    single = F.regexp_extract(record, rf"""'{key}'\s*:\s*'([^']*)'""", 1)
    double = F.regexp_extract(record, rf"""'{key}'\s*:\s*"([^"]*)\"""", 1)
    return F.coalesce(F.nullif(single, F.lit("")), F.nullif(double, F.lit("")))


def first_country(text) -> Column:
    """First production country of a title.

    Null, blank or ``'[]'`` text gives null. Bracketed text is a list literal:
    a list of strings gives its first string; a list of records gives the first
    record's ``iso_3166_1`` value, or its ``name`` when the code is missing or
    empty; an unreadable list gives null. Other text gives the part before the
    first comma, trimmed.
    """
    text = _col(text)
    t = F.trim(text)
    is_list = t.startswith("[") & t.endswith("]")
    first = F.regexp_extract(t, _FIRST_ELEMENT, 1)
    from_record = F.coalesce(_record_value(first, "iso_3166_1"), _record_value(first, "name"))
    from_string = F.substring(first, 2, F.length(first) - 2)
    listed = (F.when(first.startswith("{"), from_record)
              .when(first != "", from_string))
    plain = F.trim(F.substring_index(text, ",", 1))
    return (F.when(text.isNull() | (t == "") | (t == "[]"), F.lit(None).cast("string"))
            .when(is_list, listed)
            .otherwise(plain))


# Parts of a list literal: quoted text with escapes, a value, a record of named values, a list of one kind of element.
_TEXT = r"""(?:'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+")"""
_VALUE = rf"(?:{_TEXT}|[\w.+-]++)"
_RECORD = rf"\{{\s*+(?:{_TEXT}\s*+:\s*+{_VALUE}\s*+(?:,\s*+|(?=\}})))*+\}}"


def _list_of(element: str) -> str:
    return rf"\A\[\s*+(?:{element}\s*+(?:,\s*+|(?=\])))*+\]\z"


def _unquoted(text: Column) -> Column:
    return F.regexp_replace(F.substring(text, F.lit(2), F.length(text) - 2), r"\\(.)", "$1")


def _named_text(record: Column, name: str) -> Column:
    """The quoted value of this name in a record; null if it is missing, blank or not quoted."""
    key = rf"""\A['"]{name}['"]\s*:\s*"""
    fields = F.regexp_extract_all(record, F.lit(rf"{_TEXT}\s*:\s*{_VALUE}"), F.lit(0))
    value = F.regexp_replace(F.get(F.filter(fields, lambda f: f.rlike(key)), F.lit(0)), key, "")
    return F.when(value.rlike("""\\A['"]"""), F.nullif(F.trim(_unquoted(value)), F.lit("")))


def country_names(text) -> Column:
    """All production countries of a title as an ``array<string>``, in the order listed.

    Bracketed text is a list of strings or of records, of which each gives its ``name``, or its
    ``iso_3166_1`` code without one; other bracketed text gives nothing. Any other text is
    split at commas. Names are trimmed and empty ones left out.
    """
    text = _col(text)
    trimmed = F.trim(text)
    strings = F.transform(F.regexp_extract_all(trimmed, F.lit(_TEXT), F.lit(0)), lambda t: F.trim(_unquoted(t)))
    records = F.transform(F.regexp_extract_all(trimmed, F.lit(_RECORD), F.lit(0)),
                          lambda r: F.coalesce(_named_text(r, "name"), _named_text(r, "iso_3166_1")))
    listed = (F.when(trimmed.rlike(_list_of(_TEXT)), strings).when(trimmed.rlike(_list_of(_RECORD)), records)
              .otherwise(_empty()))
    return F.when(trimmed.startswith("["), F.filter(listed, lambda n: n != "")).otherwise(list_pieces(text))
