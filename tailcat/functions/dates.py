"""Release dates stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted only as a four-digit year, a one- or two-digit month and a
# one- or two-digit day joined by '-', and only when it is a real calendar day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def release_date(text) -> Column:
    """Date of ``yyyy-M-d`` text when it is a real calendar day, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DATE_TEXT_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def release_year(text) -> Column:
    """Year of a valid ``yyyy-M-d`` date text, else null ('2019-02-30', '1999' give null)."""
    return F.year(release_date(text))


def decade_of(year) -> Column:
    """First year of the decade: ``year - year mod 10``."""
    year = F.col(year) if isinstance(year, str) else year
    return (year - F.pmod(year, F.lit(10))).cast("int")
