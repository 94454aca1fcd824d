"""Analyses without a reference SQL query, checked against brute force in pandas.

The pandas versions re-derive each result row by row from the same Parquet
tables, following the analysis's definition literally.
"""

from __future__ import annotations

import ast
import math
import os

import numpy as np
import pandas as pd
import pytest

from tailcat.plans import approx, niche, segments
from helpers import film_row, films_dir


@pytest.fixture(scope="module")
def films_pd(sf001) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf001, "films.parquet"))


def _pieces(text):
    if text is None or text in ("", "[]"):
        return []
    return [p.strip(" ") for p in text.split(",") if p.strip(" ") != ""]


def _first_country(text):
    if text is None or text.strip() in ("", "[]"):
        return None
    t = text.strip()
    if t.startswith("[") and t.endswith("]"):
        try:
            items = ast.literal_eval(t)
        except (ValueError, SyntaxError):
            return None
        if not items:
            return None
        first = items[0]
        if isinstance(first, dict):
            return first.get("iso_3166_1") or first.get("name")
        return first if isinstance(first, str) else None
    return text.split(",")[0].strip()


def test_country_share_by_segment(spark, sf001, films_pd):
    got = {(r.segment, r.country): (r.titles, r.pct) for r in countries_share(spark, sf001)}
    df = films_pd[films_pd.vote_count.notna()].copy()
    m = df.vote_count.mean()
    df["segment"] = np.where(df.vote_count >= m, "head", "tail")
    df["country"] = [_first_country(t) for t in df.production_countries]
    df = df[df.country.notna()]
    counts = df.groupby("country").size().reset_index(name="n").sort_values(["n", "country"], ascending=[False, True])
    top = set(counts.country.head(8))
    kept = df[df.country.isin(top)]
    per = kept.groupby(["segment", "country"]).size()
    totals = kept.groupby("segment").size()
    want = {k: (v, 100.0 * v / totals[k[0]]) for k, v in per.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1])


def countries_share(spark, sf001):
    return segments.country_share_by_segment(spark, sf001).collect()


def test_segment_composition_always_six_rows_with_labels(spark):
    rows = [film_row(id=i, vote_count=v, vote_average=a) for i, (v, a) in
            enumerate([(0, 0.0), (0, 0.0), (2, 8.0), (4, 6.0), (2000, 7.5), (None, 9.0)])]
    out = {(r.segment, r.category): r for r in segments.segment_composition(spark, films_dir(spark, rows)).collect()}
    assert len(out) == 6
    assert out[("tail", "total")].n == 4 and out[("tail", "total")].label == "4" and out[("tail", "total")].pct is None
    assert out[("tail", "zero_votes")].label == "2(50.00%)"
    assert out[("head", "rated_over_7")].n == 1 and out[("head", "total")].n == 1


def test_niche_by_duration_three_bands_even_when_empty(spark):
    rows = [film_row(id=i, vote_count=v, runtime=r, vote_average=a) for i, (v, r, a) in
            enumerate([(25, 30, 6.0), (25, 40, 7.0), (30, 90, 5.0), (10_000, 100, 8.0), (21, 0, 9.0), (22, 45, None)])]
    out = {r.band: r for r in niche.niche_by_duration(spark, films_dir(spark, rows)).collect()}
    assert set(out) == {"short", "medium", "long"}
    assert out["short"].titles == 2 and out["short"].median == 6.5
    assert out["medium"].titles == 2 and out["medium"].mean_rating == 5.0
    assert out["long"].titles == 0 and out["long"].median is None


def test_niche_rating_histogram_counts_every_selected_title(spark, sf001, films_pd):
    out = niche.niche_rating_histogram(spark, sf001).toPandas()
    m = films_pd.vote_count.mean()
    sel = films_pd[(films_pd.vote_average > 7) & (films_pd.vote_count > 15) & (films_pd.vote_count < m)
                   & (films_pd.runtime > 0)]
    assert out.titles.sum() == len(sel)
    edges = np.histogram_bin_edges(sel.vote_average.to_numpy(), bins="auto")
    assert out.bin.nunique() == len(edges) - 1
    assert set(out.language_group) == {"en", "other"}
    en = (sel.original_language == "en").sum()
    assert out[out.language_group == "en"].titles.sum() == en


def test_approx_quantiles_within_rank_tolerance(spark, sf001, films_pd):
    out = approx.approx_vote_quantiles(spark, sf001).toPandas().set_index("original_language")
    df = films_pd[films_pd.vote_count.notna() & films_pd.original_language.notna()]
    for lang, g in df.groupby("original_language"):
        values = np.sort(g.vote_count.to_numpy())
        n = len(values)
        assert out.loc[lang, "titles"] == n
        for name, q in [("q25", 0.25), ("q50", 0.5), ("q90", 0.9)]:
            v = out.loc[lang, name]
            lo, hi = np.searchsorted(values, v, "left") + 1, np.searchsorted(values, v, "right")
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol, (lang, name, v)


def test_approx_distinct_keywords_within_five_percent(spark, sf001, films_pd):
    out = approx.approx_distinct_keywords_by_year(spark, sf001).toPandas().set_index("year")
    import re
    years = films_pd.release_date.map(
        lambda t: int(t[:4]) if isinstance(t, str) and re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t)
        and pd.notna(pd.to_datetime(t, format="%Y-%m-%d", errors="coerce")) else None)
    df = films_pd.assign(year=years)
    df = df[df.year.notna()]
    for year, g in df.groupby("year"):
        exact = len({p.lower() for t in g.keywords for p in _pieces(t)})
        got = out.loc[int(year), "distinct_phrases"]
        assert abs(got - exact) <= 0.05 * exact + 1e-9
        assert out.loc[int(year), "titles"] == len(g)


def _weighted_quantile(values, weights, q):
    order = np.argsort(values)
    v, w = np.asarray(values, float)[order], np.asarray(weights, float)[order]
    cum = np.cumsum(w) / w.sum()
    return float(v[np.searchsorted(cum, q)])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_imputed_tail_spread_matches_expected_mixture(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    df = pd.read_parquet(os.path.join(folder, "films.parquet"))
    df = df[df.vote_count.notna()]
    m = df.vote_count.mean()
    donors = df[(df.vote_count > 0) & df.vote_average.notna()].vote_average
    tail = df[df.vote_count < m]
    keep = tail[(tail.vote_count != 0) & tail.vote_average.notna()].vote_average
    recipients = (tail.vote_count == 0).sum()
    dist = donors.value_counts(normalize=True)
    values = np.concatenate([keep.to_numpy(), dist.index.to_numpy()])
    weights = np.concatenate([np.ones(len(keep)), recipients * dist.to_numpy()])
    out = {r.segment: r for r in segments.imputed_rating_by_segment(spark, folder).collect()}
    t = out["tail"]
    assert t.titles == len(keep) + recipients
    for got, q in [(t.q1, 0.25), (t.median, 0.5), (t.q3, 0.75)]:
        assert abs(got - _weighted_quantile(values, weights, q)) <= 0.1 + 1e-9
