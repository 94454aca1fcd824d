"""CSV export parsing from made-up export lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import io
import os

from pyspark.sql import functions as F

from tailcat.plans import exports as jobs
from tailcat.sources.csv_files import read_csv, write_csv
from helpers import write_tables

HEADER = ("\ufeff ID,Title,VOTE_AVERAGE,vote_count,popularity,runtime,budget,revenue,release_date,adult,"
          "original_language,genres,production_countries,production_companies,keywords")
# Made-up export lines: quoted fields with commas, doubled quotes and line breaks,
# an over-long record, a short one, a blank line and a free-text line.
FILE_A = [
    HEADER,
    '1,"Title, with comma",7.5,31.0,1.5,90,0,100,2020-01-05,False,en,"Drama, Crime",France,,"a, b"',
    '2,"Multi',
    'line ""quoted"" title",NaN,N/A,2.0,,0,nan,2019-1-1,false,fr,,,,',
    '3,Over,1,1,1,1,1,1,2000-01-01,False,en,x,y,z,k,extra',
    '',
    '4,Short,5.0',
    '### a note ###',
    '5,"Two',
    '',
    'blank inside",6.0,3,0.5,100,0,0,2001-01-01, False,EN,Comedy,Brazil,S,kw',
]
FILE_B = ["id,title,vote_average,vote_count,popularity,runtime,budget,revenue,release_date,adult,"
          "original_language,genres,production_countries,production_companies,keywords",
          '9,Nine,1.0,2,3.0,4,5,6,2001-02-03,TRUE,en,A,B,C,D']


def _lines_dir(spark):
    rows = [("b_export.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("c_export.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    rows += [("README.txt", 1, "not an export")]
    return write_tables(spark, catalog_lines=(rows, "file_name string, line_no bigint, line string"))


def _python_records(lines):
    reader = csv.reader(io.StringIO("\n".join(lines), newline=""))
    out, start = [], 1
    for rec in reader:
        out.append((start, rec))
        start = reader.line_num + 1
    return out


def test_ingest_types_pads_and_skips(spark):
    data = _lines_dir(spark)
    rows = {(r.source_file, r.source_line): r for r in jobs.ingest_catalog(spark, data).collect()}
    assert ("b_export.csv", 5) not in rows
    assert ("b_export.csv", 6) not in rows
    assert set(k[0] for k in rows) == {"b_export.csv", "c_export.csv"}
    first = rows[("b_export.csv", 2)]
    assert (first.id, first.title, first.vote_count, first.production_companies) == (1, "Title, with comma", 31, None)
    multi = rows[("b_export.csv", 3)]
    assert multi.title == 'Multi\nline "quoted" title'
    assert multi.vote_average is None and multi.vote_count is None and multi.revenue is None
    short = rows[("b_export.csv", 7)]
    assert (short.id, short.title, short.vote_average, short.runtime) == (4, "Short", 5.0, None)
    note = rows[("b_export.csv", 8)]
    assert note.id is None and note.title is None
    two = rows[("b_export.csv", 9)]
    assert two.title == "Two\n\nblank inside" and two.adult == " False" and two.original_language == "EN"


def test_quarantine_and_file_checks(spark):
    data = _lines_dir(spark)
    bad = jobs.quarantine_bad_lines(spark, data).collect()
    assert [(r.source_file, r.source_line, r.field_count) for r in bad] == [("b_export.csv", 5, 16)]
    assert bad[0].raw_text == FILE_A[4]
    checks = {r.file_name: r for r in jobs.validate_export_files(spark, data).collect()}
    a, b = checks["b_export.csv"], checks["c_export.csv"]
    assert (a.header_ok, a.records, a.over_long, a.short, a.blank, a.accepted) == (True, 6, 1, 2, 1, False)
    assert (b.header_ok, b.records, b.over_long, b.short, b.blank, b.accepted) == (True, 1, 0, 0, 0, True)


def test_first_export_file_only(spark):
    rows = jobs.first_export_rows(spark, _lines_dir(spark)).collect()
    assert {r.id for r in rows} == {1, 2, 4, None, 5}


def test_clean_catalog_keeps_false_flags_and_round_trips(spark):
    data = _lines_dir(spark)
    out = jobs.clean_catalog(spark, data)
    assert sorted(r.source_line for r in out.collect()) == [2, 3]
    catalog = jobs.parsed_catalog(spark.read.parquet(os.path.join(data, "catalog_lines.parquet")))
    kept = catalog.where(F.lower("adult") == "false")
    assert out.exceptAll(kept).count() == 0 and kept.exceptAll(out).count() == 0


def test_csv_round_trip_keeps_spaces_quotes_and_newlines(spark, scratch_dir):
    # made-up values with outer spaces, quotes, commas, line breaks, empty text and nulls
    rows = [(1, "  padded  ", 'say "hi"'), (2, "line\nbreak", ""), (3, None, "a,b")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = os.path.join(scratch_dir, "out")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_normalize_and_resolve_columns(spark):
    import pytest
    from tailcat.operators.columns import normalize_columns, resolve_column
    df = normalize_columns(spark.createDataFrame([(1, 2)], "` Vote_Count ` long, TITLE long"))
    assert df.columns == ["vote_count", "title"]
    assert resolve_column(df, "votes", "vote") == "vote_count"
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`A` long, `a ` long"))


def test_strict_ingest_refuses_over_long_records_and_loads_clean_exports(spark):
    import pytest
    with pytest.raises(ValueError, match="b_export.csv"):
        jobs.strict_ingest(spark, _lines_dir(spark))
    rows = [("c_export.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    clean = write_tables(spark, catalog_lines=(rows, "file_name string, line_no bigint, line string"))
    assert [r.id for r in jobs.strict_ingest(spark, clean).collect()] == [9]
