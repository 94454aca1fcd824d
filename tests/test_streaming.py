"""Streaming jobs on made-up feeds: restarts, late rows, redeliveries, watermarks."""

from __future__ import annotations

import datetime as dt
import os
from tailcat.streaming.head_arrivals import head_arrivals, run_head_arrivals, titles_to_watch
from tailcat.streaming.hourly_scrapes import run_hourly_scrapes
from tailcat.streaming.latest_stats import latest_stats_table, run_latest_stats, snapshot_latest_stats

REV_SCHEMA = ("revision_id bigint, film_id bigint, scraped_at timestamp, loaded_at timestamp, vote_count bigint, "
              "vote_average double, popularity double, source string")
T0 = dt.datetime(2025, 1, 1)


def _rev(rid, film, scraped_h, loaded_h, votes, rating=5.0):
    return (rid, film, T0 + dt.timedelta(hours=scraped_h), T0 + dt.timedelta(hours=loaded_h), votes,
            None if votes is None else rating, 1.0, "api")


def _publish(spark, rows, folder, name):
    """Write rows as one Parquet file directly inside the feed folder (staged, then renamed in)."""
    staging = os.path.join(os.path.dirname(folder), f"staging-{name}")
    spark.createDataFrame(rows, REV_SCHEMA).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for f in os.listdir(staging):
        if f.endswith(".parquet"):
            os.replace(os.path.join(staging, f), os.path.join(folder, f"{name}-{f}"))


def test_latest_stats_survive_restart_late_rows_and_redelivery(spark, scratch_dir):
    feed, table, ck = (os.path.join(scratch_dir, x) for x in ("feed", "table", "ck"))
    first = [_rev(1, 10, 0, 1, 5), _rev(2, 10, 5, 6, 9), _rev(3, 20, 1, 2, 3)]
    second = [_rev(4, 10, 3, 30, 7),            # late: older scrape arriving after a newer one
              _rev(2, 10, 5, 6, 9),             # redelivered copy
              _rev(5, 20, 8, 31, None)]         # newest scrape without statistics
    third = [_rev(6, 30, 2, 40, 1), _rev(7, 20, 8, 41, 4)]  # same scrape time, later load wins
    _publish(spark, first, feed, "part=1")
    run_latest_stats(spark, feed, spark.createDataFrame([], REV_SCHEMA).schema, table, ck, max_files_per_trigger=1)
    snapshot_latest_stats(spark, table)
    _publish(spark, second, feed, "part=2")
    _publish(spark, third, feed, "part=3")
    run_latest_stats(spark, feed, spark.createDataFrame([], REV_SCHEMA).schema, table, ck, max_files_per_trigger=1)
    got = {r.film_id: (r.revision_id, r.vote_count, r.revisions) for r in latest_stats_table(spark, table).collect()}
    assert got == {10: (2, 9, 3), 20: (7, 4, 3), 30: (6, 1, 1)}


def test_hourly_counts_drop_rows_beyond_the_watermark(spark, scratch_dir):
    feed, out, ck = (os.path.join(scratch_dir, x) for x in ("feed", "out", "ck"))
    schema = spark.createDataFrame([], REV_SCHEMA).schema
    waves = [[_rev(1, 10, 0.1, 0.2, 1), _rev(2, 10, 0.5, 0.6, 1), _rev(3, 20, 1.5, 1.6, 1)],
             [_rev(4, 10, 50, 50, 1), _rev(2, 10, 0.5, 0.6, 1)],
             [_rev(5, 10, 0.3, 51, 1), _rev(6, 30, 120, 120, 1)]]   # rev 5 is older than the watermark
    for name, rows in zip("abc", waves):
        _publish(spark, rows, feed, name)
        run_hourly_scrapes(spark, feed, schema, out, ck, max_files_per_trigger=1)
    got = {(r.hour_start, r.film_id): r.scrapes for r in spark.read.parquet(out).collect()}
    assert got == {(T0, 10): 2, (T0 + dt.timedelta(hours=1), 20): 1, (T0 + dt.timedelta(hours=50), 10): 1}


HEADER = ("id,title,vote_average,vote_count,popularity,runtime,budget,revenue,release_date,adult,"
          "original_language,genres,production_countries,production_companies,keywords")


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines))


def test_a_title_alerts_once_when_it_reaches_the_head(spark, scratch_dir):
    feed, watch, table, ck = (os.path.join(scratch_dir, x) for x in ("feed", "watch", "table", "ck"))
    catalog = spark.createDataFrame([(10, 1), (20, 2), (20, None), (30, 5), (40, None), (50, 192)], "id bigint, vote_count bigint")
    titles_to_watch(catalog).write.parquet(watch)     # the mean is 50
    schema = spark.createDataFrame([], REV_SCHEMA).schema
    waves = [[_rev(1, 10, 0, 1, 49), _rev(3, 10, 1, 2, 60), _rev(2, 10, 1, 2, 50), _rev(4, 10, 0, 3, 70), _rev(5, 50, 1, 3, 900), _rev(6, 40, 1, 3, 900)],
             [_rev(7, 10, 5, 6, 3), _rev(2, 10, 1, 2, 50), _rev(8, 99, 5, 6, 900), _rev(9, 20, 5, 7, None)],   # votes fall, a copy comes again
             [_rev(10, 10, 0, 8, 80), _rev(11, 20, 2, 9, 51), _rev(12, 20, 1, 9, 52)]]
    for name, rows in zip("abc", waves):
        _publish(spark, rows, feed, name)
        run_head_arrivals(spark, feed, schema, watch, table, ck, max_files_per_trigger=1)
    run_head_arrivals(spark, feed, schema, watch, table, ck)
    got = sorted((r.film_id, r.start_votes, r.revision_id, r.vote_count) for r in head_arrivals(spark, table).collect())
    assert got == [(10, 1, 2, 50), (20, 2, 12, 52)]
