"""Column-to-column helpers: list parsing, dates, numbers and labels.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from tailcat.functions.dates import decade_of, release_year
from tailcat.functions.labels import quantity_label
from tailcat.functions.lists import country_names, exact_pieces, first_country, list_pieces
from tailcat.functions.numbers import nan_to_null, plain_decimal

__all__ = [
    "country_names",
    "decade_of",
    "exact_pieces",
    "first_country",
    "list_pieces",
    "nan_to_null",
    "plain_decimal",
    "quantity_label",
    "release_year",
]
