"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own signs, those of the lines around it and
the label of the line before. A document's score is the mean probability of its
lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tailcat.llm._text import binary_texts
from tailcat.sources.tables import read_table

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:'\"()-"
SHOUTS = b"!?"
BARS = b"|\t"
SIGNS = b"#$%&*@^~<>{}[]\\/=+_`"
# A measure m counts as "at least c" for each of these c, so that weights need not be linear in m.
STEPS = np.array([0.005, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9])
BLOCK_BYTES = 4_000_000


def line_measures(line: bytes) -> list[float]:
    """Eleven measures between 0 and 1: shares of kinds of characters, variety and length of words, length."""
    size = len(line)
    if not size:
        return [0.0] * 11
    words = line.split()
    count = max(1, len(words))
    shares = [(size - len(line.translate(None, kind))) / size for kind in (UPPER, DIGITS, MARKS, SHOUTS, BARS, SIGNS)]
    repeated = sum(map(bytes.__eq__, words, words[1:])) / count
    return [*shares, 1 - len(set(words)) / count, repeated, min(1.0, (size / count) / 20), min(1.0, size / 1000),
            float(line.rstrip()[-1:] in (b".", b"!", b"?", b":"))]


def features(lines: list[bytes], first: np.ndarray) -> np.ndarray:
    """A row per line: its stepped measures, and the plain measures of the lines before and after it.

    ``first`` marks the first line of each document; beyond a document's ends the measures are 0.
    """
    own = np.array([line_measures(x) for x in lines], dtype=np.float32).reshape(len(lines), 11)
    steps = (own[:, :, None] >= STEPS).reshape(len(lines), -1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:] = own[:-1]
    before[first] = 0
    after[:-1] = own[1:]
    after[:-1][first[1:]] = 0
    return np.concatenate([steps, before, after, np.ones((len(lines), 1))], axis=1, dtype=np.float32)


def split_lines(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """All lines of all texts, and the number of lines of each; an empty text has one."""
    split = [(t or b"").split(b"\n") for t in texts]
    return [x for s in split for x in s], np.array([len(s) for s in split], dtype=np.int64)


def marginals(score: np.ndarray, counts: np.ndarray, moves: np.ndarray,
              weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    """Forward-backward over many documents at once.

    ``score`` is each line's log-odds of being good, ``moves`` the 2 x 2 scores of
    going from one label to the next. Returns the probability of each line being
    good, the expected number of each move, and the log-partition sum.
    A move counts as much as the ``weight`` of the line that it leads to, or 1.
    """
    order = np.argsort(-counts, kind="stable")
    begin = (np.cumsum(counts) - counts)[order]
    active = [int(np.searchsorted(-counts[order], -t, side="left")) for t in range(int(counts.max(initial=0)))]
    label = np.stack([np.zeros_like(score), score], axis=1)
    ahead, back = np.zeros_like(label), np.zeros_like(label)
    for t, n in enumerate(active):
        at = begin[:n] + t
        if t == 0:
            ahead[at] = label[at]
        else:
            ahead[at] = np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, axis=1) + label[at]
    for t in range(len(active) - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        back[at] = np.logaddexp.reduce(moves + (label[at + 1] + back[at + 1])[:, None, :], axis=2)
    total = np.repeat(np.logaddexp.reduce(ahead[np.cumsum(counts) - 1], axis=1), counts)
    both = ahead + back - total[:, None]
    inner = np.ones(len(score), dtype=bool)
    inner[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(inner)
    pair = np.exp(ahead[at - 1][:, :, None] + moves + (label[at] + back[at])[:, None, :] - total[at][:, None, None])
    expected = pair.sum(axis=0) if weight is None else np.tensordot(weight[at], pair, axes=1)
    return np.exp(both[:, 1]), expected, float(total[np.cumsum(counts) - 1].sum())


@dataclass
class LineField:
    """The fitted weights: one per feature, and one per move between labels."""

    weights: np.ndarray
    moves: np.ndarray

    def document_scores(self, texts: list[bytes | None]) -> np.ndarray:
        lines, counts = split_lines(texts)
        starts = np.cumsum(counts) - counts
        first = np.zeros(len(lines), dtype=bool)
        first[starts] = True
        good, _, _ = marginals(features(lines, first) @ self.weights, counts, self.moves)
        size = np.array([len(x) for x in lines]) + 1.0
        return np.clip(np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts), 0, 1)


def fit_line_field(texts: list[bytes | None], labels: np.ndarray, rounds: int = 250, rate: float = 0.05,
                   penalty: float = 1e-4) -> LineField:
    """Maximize the weighted likelihood of the lines' labels, each line taking that of its document.

    A document's log-likelihood is divided by its number of lines, and both labels weigh the same in total.
    """
    lines, counts = split_lines(texts)
    starts = np.cumsum(counts) - counts
    first = np.zeros(len(lines), dtype=bool)
    first[starts] = True
    x = features(lines, first)
    y = np.repeat(labels, counts).astype(np.float64)
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    weight = np.repeat(share / counts, counts)
    weights, moves = np.zeros(x.shape[1]), np.zeros((2, 2))
    mean, spread = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    inner = ~first
    same = np.diag([weight[inner & (y == 0)].sum(), weight[inner & (y == 1)].sum()])
    for step in range(1, rounds + 1):
        good, pairs, _ = marginals(x @ weights, counts, moves, weight)
        slopes = [x.T @ (weight * (y - good)) - penalty * weights, same - pairs - 0.01 * moves]
        for k, (value, slope) in enumerate(zip((weights, moves), slopes)):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.999 * spread[k] + 0.001 * slope * slope
            value += rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return LineField(weights, moves)


def is_held_out(id_column: str) -> Column:
    """A third of all ids, chosen by checksum, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality") -> LineField:
    """Fit on at most ``sample_docs`` labelled documents of each label that are not held out.

    The sample is chosen by a hash of the id, so it is the same on every run. Without
    any usable label every line counts as good or bad alike (a score of 0.5).
    """
    usable = labels.select(id_col, F.col(label_col).alias("label")).where(
        F.col("label").isin(0, 1) & F.col(id_col).isNotNull() & ~is_held_out(id_col))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64(id_col), id_col).limit(sample_docs) for k in (0, 1)]
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen[0].union(chosen[1])), id_col)
    rows = sample.select(F.col(text_col).cast("binary").alias("text"), "label", id_col).orderBy(id_col).collect()
    if not rows:
        return LineField(np.zeros(11 * len(STEPS) + 23), np.zeros((2, 2)))
    return fit_line_field([None if r["text"] is None else bytes(r["text"]) for r in rows], np.array([r["label"] for r in rows]))


def _score(model: LineField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_texts(batch.column(batch.schema.get_field_index("scored_text")))
            scores, begin, size = [np.zeros(0)], 0, 0
            for i, text in enumerate(texts):
                size += len(text or b"")
                if size >= BLOCK_BYTES or i == len(texts) - 1:
                    scores.append(model.document_scores(texts[begin:i + 1]))
                    begin, size = i + 1, 0
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate(scores))],
                                             names=[*batch.schema.names[:-1], "score"])
    return run


def score_quality(docs: DataFrame, model: LineField, id_col: str = "doc_id", text_col: str = "text",
                  keep_columns: bool = False) -> DataFrame:
    """(id, score) of every document, or all its columns and the score; 0.5 is the border to good text.

    Null and empty texts are one empty line. Rows without an id are scored and keep a
    null id; repeated rows get equal scores. A column named ``score`` in the input is
    replaced. Nothing is shuffled.
    """
    kept = [c for c in docs.columns if c != "score"] if keep_columns else [id_col]
    rows = docs.select(*kept, F.col(text_col).alias("scored_text"))
    schema = StructType([*rows.schema.fields[:-1], StructField("score", DoubleType())])
    return rows.mapInArrow(_score(model), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all ``documents``, learned from the part of ``labels`` that is not held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_on(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
