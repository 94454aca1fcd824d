"""Headed CSV files written and read back without changing any value.

Spark writes a null as an empty field and an empty string as ``""``; quotes
inside values are doubled (``escape='"'``) and leading or trailing spaces are
kept. Reading with an explicit schema restores the same rows, line breaks
inside values included (``multiLine``). On reading, an unquoted empty field is
first given a control-character placeholder (``nullValue``) that Spark then
maps to null, while a quoted empty field stays an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


# Placeholder the reader gives to unquoted empty fields before mapping them to null.
NULL_PLACEHOLDER = "\u0001"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV part files."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV written by ``write_csv`` with an explicit schema."""
    opts = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": NULL_PLACEHOLDER}
    return spark.read.schema(schema).options(**opts).csv(path)
