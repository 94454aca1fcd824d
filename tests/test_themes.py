"""Listed items, themes, co-productions and predicted genres against brute force and planted data."""

from __future__ import annotations

import ast
import os
import random
from collections import defaultdict

import pandas as pd
import pytest

from helpers import film_row, films_dir
from tailcat.functions import country_names
from tailcat.operators.pairs import frequent_pairs
from tailcat.plans import missing_genres, themes


@pytest.fixture(scope="module")
def films_pd(sf001) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf001, "films.parquet"))


def _names(text):
    """Production countries as Python reads the text."""
    text = (text or "").strip()
    if not text.startswith("["):
        return [p.strip() for p in text.split(",") if p.strip()]
    try:
        listed = ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return []
    names = [x if isinstance(x, str) else x.get("name") or x.get("iso_3166_1") or "" for x in listed]
    return [n.strip() for n in names if n.strip()]


@pytest.mark.parametrize("text,expected", [
    (None, []), ("", []), ("  ", []), ("[]", []), (" France ,, Brazil,", ["France", "Brazil"]), ("Côte d'Ivoire", ["Côte d'Ivoire"]),
    ("['France', \"Côte d'Ivoire\", 'Congo, Republic of', '']", ["France", "Côte d'Ivoire", "Congo, Republic of"]),
    (r"""['Both " and \' here']""", ["Both \" and ' here"]),
    ("[{'iso_3166_1': 'BR', 'name': 'Brazil'}, {\"name\": None, 'iso_3166_1': 'FR'}, {'iso_3166_1': 'CL', 'name': ''}, {'iso_3166_1': 'PE'}]",
     ["Brazil", "FR", "CL", "PE"]),
    ("[{'note': \"'name': 'x'\", 'name': 'Chile'}]", ["Chile"]), ("['France'", []), ("[France]", []), ("['France' 7]", []), ("[{'name': }]", []),
    ("[" + ", ".join(["'France'"] * 20_000) + "]", ["France"] * 20_000),
])
def test_country_names_in_every_notation(spark, text, expected):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(country_names("text")).first()[0] == expected


def test_items_match_python_reading(spark, sf001, films_pd):
    expected = {}
    for film in films_pd.itertuples():
        lists = {"country": _names(film.production_countries)}
        for name, text in (("genre", film.genres), ("company", film.production_companies), ("keyword", film.keywords)):
            lists[name] = [] if text in (None, "[]") else [p.strip(" ") for p in text.split(",") if p.strip(" ")]
        for name, items in lists.items():
            for place, item in enumerate(items, 1):
                key = (film.id, name, item)
                expected[key] = min(place, expected.get(key, place))
    assert {(r.id, r.attribute, r.item): r.position for r in themes.title_items(spark, sf001).collect()} == expected


def test_frequent_pairs_match_brute_force(spark):
    rng = random.Random(3)
    sets = {h: {f"i{min(int(rng.paretovariate(0.8)), 60)}" for _ in range(rng.randint(1, 12))} for h in range(300)} | {999: {f"i{i}" for i in range(1, 400)}}
    rows = spark.createDataFrame([(h, i) for h, items in sets.items() for i in items], "holder bigint, item string")
    held = defaultdict(set)
    for h, items in sets.items():
        for i in items:
            held[i].add(h)
    expected = {(a, b, len(held[a] & held[b]), len(held[a]), len(held[b])) for a in held for b in held if a < b and len(held[a] & held[b]) >= 5}
    assert {tuple(r) for r in frequent_pairs(rows, 5).collect()} == expected and expected


def test_coproductions_match_brute_force(spark, sf001, films_pd):
    cut = films_pd.vote_count.mean()
    votes = films_pd.groupby("id").vote_count.max().dropna()
    countries = defaultdict(set)
    for film in films_pd.itertuples():
        countries[film.id] |= set(_names(film.production_countries))
    titles = defaultdict(set)
    for i in votes.index:
        for c in countries[i]:
            titles[c].add(i)
    mean = sum(map(len, titles.values())) / len(titles)
    leading = {c for c in titles if len(titles[c]) >= mean}
    got = {r.country: r for r in themes.coproduction_reach(spark, sf001).collect()}
    assert set(got) == set(titles) - leading and got
    for c, row in got.items():
        joint = [i for i in titles[c] if countries[i] & leading]
        alone = [i for i in titles[c] if not countries[i] & leading]
        for own, n, pct in ((alone, row.alone_titles, row.alone_head_pct), (joint, row.joint_titles, row.joint_head_pct)):
            assert n == len(own)
            assert pct == (pytest.approx(100 * sum(votes[i] >= cut for i in own) / n) if n else None)


def test_a_phrase_that_marks_a_genre_predicts_it(spark):
    rng = random.Random(8)
    genres = {f"Genre {g}": 100 if g else 3000 for g in range(12)}
    def noise():
        return ", ".join(f"word {int(rng.paretovariate(0.5)) % 500}" for _ in range(rng.randint(0, 12)))
    def row(i, genre, listed):
        return film_row(id=i, title=f"t{i}", genres=genre if listed else rng.choice([None, "", "[]", " , "]), keywords=f"{noise()}, About {genre}",
                        production_companies=f"Studio {rng.randint(1, 300)}", production_countries=rng.choice(["France", "['Brazil']"]),
                        runtime=rng.choice([0, 90, 120]), release_date=f"{rng.randint(1950, 2020)}-01-02", original_language=rng.choice(["en", "fr"]))
    names = [g for g, n in genres.items() for _ in range(n)]
    asked = {10_000 + i: rng.choice(list(genres)) for i in range(400)}
    rows = [row(i, g, True) for i, g in enumerate(names)] + [row(i, g, False) for i, g in asked.items()] + [film_row(id=20_000)] * 2
    got = missing_genres.missing_genre_predictions(spark, films_dir(spark, rows)).collect()
    assert len(got) == 402 and all(0 <= r.probability <= 1 and r.genre in genres for r in got)
    assert sum(asked.get(r.id) == r.genre for r in got) >= 0.9 * 400
    bare = [r for r in got if r.id == 20_000]
    assert bare[0] == bare[1] and bare[0].genre == "Genre 0"


def test_a_genre_fit_has_few_parts():
    assert [missing_genres.fit_parts(n) for n in (0, 8_000_000, 40_000_000)] == [8, 8, 40]


def test_genres_need_something_to_learn_from(spark):
    assert missing_genres.missing_genre_predictions(spark, films_dir(spark, [film_row(id=1), film_row(id=2, genres="[]")])).count() == 0
    one = missing_genres.missing_genre_predictions(spark, films_dir(spark, [film_row(id=1), film_row(id=2, genres="War")]))
    assert [(r.id, r.genre) for r in one.collect()] == [(1, "War")]
