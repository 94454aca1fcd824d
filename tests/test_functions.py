"""Column helpers: list parsing, first country, dates, numbers and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from tailcat.functions import exact_pieces, first_country, list_pieces, quantity_label, release_year
from tailcat.functions.numbers import parse_double, parse_long, plain_decimal


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_list_pieces_blank_forms_and_empty_pieces(spark):
    got = _one_col(spark, [None, "", "[]", "A, B,,A", " Drama ,  Crime", "Comedy,"], list_pieces)
    assert got == [[], [], [], ["A", "B", "A"], ["Drama", "Crime"], ["Comedy"]]


def test_list_pieces_keeping_empty_pieces(spark):
    got = _one_col(spark, ["A, B,,A", ""], lambda c: list_pieces(c, drop_empty=False, blank_is_empty=False))
    assert got == [["A", "B", "", "A"], [""]]


def test_exact_pieces_do_not_trim(spark):
    got = _one_col(spark, [None, "Drama, Crime", "Drama,Comedy", "", " Drama ,  Crime"], exact_pieces)
    assert got == [[], ["Drama", "Crime"], ["Drama,Comedy"], [""], [" Drama ", " Crime"]]


def test_first_country_in_every_notation(spark):
    values = ["France, Italy", "['France','Italy']", "[{'iso_3166_1': 'BR', 'name': 'Brazil'}]",
              "[{'name': 'X'}]", "[{'iso_3166_1': '', 'name': 'Italy'}]", "[]", None, "  ", "Chile",
              '["Cote d\'Ivoire", "Mali"]', "[France]"]
    got = _one_col(spark, values, first_country)
    assert got == ["France", "France", "BR", "X", "Italy", None, None, None, "Chile", "Cote d'Ivoire", None]


def test_release_year_accepts_only_valid_dash_dates(spark):
    values = ["2020-01-05", "2020-1-5", "2020-02-30", "1999", "05/03/2001", "unknown", "", None, " 2020-01-05"]
    got = _one_col(spark, values, release_year)
    assert got == [2020, 2020, None, None, None, None, None, None, None]


def test_plain_decimal_revenue(spark):
    values = ["  123 ", "123.0", "$1,234", "nan", "unknown", "0", "-5", ".5", "1e3"]
    got = _one_col(spark, values, plain_decimal)
    assert got == [123.0, 123.0, None, None, None, 0.0, -5.0, 0.5, None]


def test_numeric_parsing_of_export_fields(spark):
    assert _one_col(spark, ["31.0", "31", " 7 ", "abc", "NaN", "Infinity", "31.5"], parse_long) == \
        [31, 31, 7, None, None, None, None]
    assert _one_col(spark, ["5.5", "nan", "x", "1e3"], parse_double) == [5.5, None, None, 1000.0]


def test_quantity_labels(spark):
    df = spark.createDataFrame([(999, None, 1), (1500, None, 1), (2500, None, 1), (250, 25.0, 1000), (5, 1.0, 0)],
                               "n long, pct double, total long")
    plain = [r.l for r in df.select(quantity_label("n").alias("l")).collect()]
    with_pct = [r.l for r in df.select(quantity_label("n", pct="pct", total="total").alias("l")).collect()]
    assert plain[:3] == ["999", "2k", "2k"]
    assert with_pct[3] == "250(25.00%)"
    assert with_pct[4] == ""
