"""Made-up documents that the tests of the text operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, score double, line int, hash string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of (id, text) with extra columns whose names operators may use themselves."""
    def make(rows, partitions=3):
        return spark.createDataFrame([(i, t, 0.5, 1, "x") for i, t in rows], SCHEMA).repartition(partitions)
    return make


@pytest.fixture(scope="session")
def corpus():
    """Random word salad with shared passages, copies, near copies and odd texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(300)]

    def text(n):
        return "".join(w + rng.choice([" ", " ", " ", "\n", "  ", ". "]) for w in rng.choices(words, k=n))

    passage, line = text(60), "A line that many documents hold, " + "x" * 20
    rows = [(i, text(rng.choice([3, 30, 120, 400]))) for i in range(60)]
    rows += [(100 + i, text(40) + passage + text(40)) for i in range(10)]
    rows += [(200 + i, rows[5][1]) for i in range(8)]
    base = text(300).split(" ")
    for i in range(12):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "changed"
        rows.append((300 + i, " ".join(copy)))
    rows += [(400 + i, text(20) + "\n  " + (line.upper() if i % 2 else line) + "\t\n" + text(20)) for i in range(5)]
    rows += [(500, None), (501, ""), (502, " \n\t "), (503, "one"), (504, "one"), (505, text(9000))]
    return rows
