"""Stretches of text that repeat themselves: a phrase or a block of words over and over.

A run is a maximal stretch of words with a smallest period: words that far apart are
equal, and no neighbouring word continues it. Every run holds a Lyndon word of the
length of its period, which is the longest Lyndon word that starts at its place, for
the order of the words or for the reverse order. Grouping suffixes by that word, the
first phase of a linear suffix sorter, therefore gives the periods to try; each root
is then extended to both sides as far as the words agree.

Spark deals the documents; a task works on blocks of them. Words of runs lie in
word sequences that occur again in the same document, so only such stretches are grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailcat.llm._text import BASE, NO_ID, documents_in_blocks, hash_words, mix, rolling

BLOCK_BYTES = 6_000_000

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = ("doc_key bigint, n_words bigint, n_dropped bigint, "
           "runs array<struct<start:bigint,length:bigint,period:bigint>>, kept_text string")


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Groups hold the places whose Lyndon word, as far as it is known, is the same, and
    are taken from the greatest to the smallest. The nearest place before a member that
    lies in a smaller group takes the member's word over into its own, once for every
    member it stands before, and moves to a group just above the one it leaves.
    """
    n = len(symbols)
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    members = [places[symbol] for symbol in sorted(places)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group = [0] * n
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    length = [1] * n
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    current, top = len(members) - 1, len(members)
    while current >= 0:
        own = sorted(i for i in members[current] if group[i] == current)
        taken: dict[int, int] = {}
        for i in own:
            left, right = before[i], after[i]
            if right < n:
                before[right] = left
            if left >= 0:
                after[left] = right
                taken[left] = taken.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in taken.items():
            length[i] += times * length[own[0]]
            moved.setdefault((-times, group[i]), []).append(i)
        # Just above the old group, and the more often a word was taken over, the higher.
        for (_, old), places_moved in sorted(moved.items()):
            members.append(places_moved)
            for i in places_moved:
                group[i] = top
            below.append(old)
            above.append(above[old])
            below[above[old]] = top
            above[old] = top
            top += 1
        current = below[current]
    return length


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays have in common."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        differ = np.flatnonzero(a[done:min(done + step, n)] != b[done:min(done + step, n)])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 2
    return n


def find_runs(symbols: np.ndarray, least_repeats: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least that many periods and symbols, in this order."""
    n = len(symbols)
    found: set[tuple[int, int, int]] = set()
    for ordered in (symbols, symbols.max(initial=0) - symbols):
        period = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        root = np.flatnonzero(np.arange(n) + 2 * period <= n)
        p = period[root]
        same = (period[root + p] == p) & (symbols[root] == symbols[root + p]) & (symbols[root + p - 1] == symbols[root + 2 * p - 1])
        ends: dict[int, int] = {}
        for i, p in zip(root[same].tolist(), period[root[same]].tolist()):
            if i + 2 * p <= ends.get(p, 0):
                continue  # inside the run found last for this period
            end = i + p + _agreement(symbols[i:], symbols[i + p:])
            start = i - _agreement(symbols[:i][::-1], symbols[:i + p][::-1])
            if end - start >= 2 * p:
                ends[p] = end
            if end - start >= max(least_length, least_repeats * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(hashes: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the stretches covered by ``width`` words that occur again in their document."""
    doc = np.repeat(np.arange(len(lengths)), lengths)
    inside = np.flatnonzero(doc[:len(doc) - width + 1] == doc[width - 1:]) if len(doc) >= width else np.zeros(0, np.int64)
    value = mix(rolling(hashes, width)[inside] ^ mix(doc[inside].astype(np.uint64) + BASE)) if len(inside) else hashes[:0]
    order = np.argsort(value, kind="stable")
    again = value[order][1:] == value[order][:-1]
    at = inside[np.union1d(order[1:][again], order[:-1][again])]
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + width, -1)
    covered = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    cuts = np.concatenate([[True], doc[1:] != doc[:-1], [True]]) if len(doc) else np.ones(1, bool)
    return np.flatnonzero(covered[1:] & (~covered[:-1] | cuts)), np.flatnonzero(covered[:-1] & (~covered[1:] | cuts))


def _collapse(least_repeats: int, least_length: int):
    # Short enough that every such sequence within a run occurs again one period before or after.
    width = min(max(least_length, least_repeats * p) - 2 * p + 1 for p in range(1, least_length + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in documents_in_blocks(batches, BLOCK_BYTES):
            split = [(t or b"").split() for t in texts]
            lengths = np.array([len(x) for x in split], dtype=np.int64)
            firsts = np.cumsum(lengths) - lengths
            begins, ends = _repeated_stretches(hash_words([w for x in split for w in x]), lengths, width)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
            long = np.flatnonzero(ends - begins >= least_length)
            owners = np.searchsorted(firsts + lengths, begins[long], side="right")
            for owner, begin, end in zip(owners.tolist(), begins[long].tolist(), ends[long].tolist()):
                offset = begin - int(firsts[owner])
                words = np.array(split[owner][offset:offset + end - begin], dtype=object)
                runs[owner] += [(offset + s, n, p) for s, n, p in
                                find_runs(pd.factorize(words)[0], least_repeats, least_length)]
            dropped, kept = [], []
            for words, own in zip(split, runs):
                if own:
                    gone = np.zeros(len(words) + 1, dtype=np.int64)
                    for s, n, p in own:
                        gone[s + p] += 1
                        gone[s + n] -= 1
                    stays = np.cumsum(gone[:-1]) == 0
                    words = [w for w, stay in zip(words, stays.tolist()) if stay]
                    dropped.append(len(stays) - len(words))
                else:
                    dropped.append(0)
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(lengths), pa.array(dropped, pa.int64()),
                pa.array([[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs], pa.list_(_RUN)),
                pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_key", "n_words", "n_dropped", "runs", "kept_text"])
    return run


def collapse_periodic_runs(docs: DataFrame, least_repeats: int = 4, least_length: int = 6, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Find words that repeat periodically in each text, and keep one period of each run.

    A run counts from ``least_repeats`` periods (3 or more) and ``least_length`` words on.
    Returns one row per input row: the id, ``n_words``, ``n_dropped``, ``runs`` (start
    word, length and period, by start and period) and ``kept_text`` (the words that stay,
    joined by a space). A word goes if any run holds it after that run's first period.

    Null and empty texts have no words, no runs and an empty ``kept_text``. Rows are judged one
    by one, so repeated rows, repeated ids and null ids need no rule. Other columns are ignored.
    """
    if least_repeats < 3:
        raise ValueError("a run has at least three periods")
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"), F.col(text_col).alias("text"))
    found = keyed.mapInArrow(_collapse(least_repeats, least_length), _RESULT)
    return found.select(F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias(id_col),
                        "n_words", "n_dropped", "runs", "kept_text")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, its longest run, and digests of all runs and of the kept words."""
    # The longest run; of equals the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"))
