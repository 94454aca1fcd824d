"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves at places where byte-level BPE always starts a new
pre-token. A segment tree over the leaves holds characters and tokens per subtree.
An edit is located by descending the tree; only the leaves it touches, and those
whose border it changes, are encoded again, and the sums above them are updated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailcat.llm._tokens import TokenEncoder

LEAF_CHARS = 512
# A space between two visible characters; whether it is one depends on these three characters alone.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut_points(text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Ends of leaves of about ``leaf_chars`` characters, the last at the end of the text."""
    ends, at = [], leaf_chars
    while at < len(text) and (found := _CUT.search(text, at)):
        ends.append(found.start())
        at = found.start() + leaf_chars
    return [*ends, len(text)]


class TokenTree:
    """Sums of characters and tokens over the leaves of one document, stored as a heap."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.width = len(sums) // 2

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> "TokenTree":
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), dtype=np.int64)
        sums[width:width + len(leaves)] = leaves
        while width > 1:
            width //= 2
            sums[width:2 * width] = sums[2 * width:4 * width:2] + sums[2 * width + 1:4 * width:2]
        return cls(sums)

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> "TokenTree":
        ends = cut_points(text)
        return cls.over([(b - a, count(text[a:b])) for a, b in zip([0, *ends], ends)])

    @property
    def chars(self) -> int:
        return int(self.sums[1, 0])

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def locate(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and the leaf's first character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[node, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> "TokenTree":
        """Put new leaves in place of ``first`` to ``last``; builds a wider tree only if they do not fit."""
        if len(leaves) > last - first + 1:
            own = self.sums[self.width:].tolist()
            return TokenTree.over([x for x in own[:first] + leaves + own[last + 1:] if x[0]])
        self.sums[self.width + first:self.width + last + 1] = leaves + [(0, 0)] * (last - first + 1 - len(leaves))
        low, high = self.width + first, self.width + last
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2:2] + self.sums[2 * low + 1:2 * high + 2:2]
        return self

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple["TokenTree", str, int]:
        """Replace ``text[start:end]``; returns the tree, the text and the characters encoded again."""
        if not text:
            return TokenTree.of(new, count), new, len(new)
        # One character on either side decides whether a border there still is one.
        first, begin = self.locate(max(0, start - 2))
        last, last_begin = self.locate(min(len(text) - 1, end + 1))
        finish = last_begin + int(self.sums[self.width + last, 0])
        region = text[begin:start] + new + text[end:finish]
        ends = cut_points(region)
        leaves = [(b - a, count(region[a:b])) for a, b in zip([0, *ends], ends)]
        return self.replace(first, last, leaves), text[:start] + new + text[end:], len(region)


def _counter(tokenizer_json: str) -> Callable[[str], int]:
    encoder = TokenEncoder.shared(tokenizer_json)
    return lambda text: len(encoder.encode(text)) // 4


def _build(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_json)
        for batch in batches:
            trees = [TokenTree.of(x.as_py() or "", count) for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.tokens for t in trees], pa.int64()),
                 pa.array([t.sums.tobytes() for t in trees], pa.binary())],
                names=[*batch.schema.names, "n_tokens", "token_tree"])
    return run


def _edit(tokenizer_json: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_json)
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for text, sums, edits in zip(*(batch.column(c) for c in ("text", "token_tree", "edits"))):
                tree = TokenTree(np.frombuffer(sums.as_py(), np.int64).reshape(-1, 2).copy())
                text, redone = text.as_py() or "", 0
                # From the end on, so that earlier positions stay valid.
                for e in sorted((e for e in edits.as_py() or [] if e), key=lambda e: (e["start"] or 0, e["end"] or 0), reverse=True):
                    start = min(max(e["start"] or 0, 0), len(text))
                    end = min(max(e["end"] or 0, start), len(text))
                    tree, text, size = tree.edit(text, start, end, e["text"] or "", count)
                    redone += size
                for column, value in zip(out, (text, tree.tokens, tree.sums.tobytes(), redone)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()),
                 pa.array(out[2], pa.binary()), pa.array(out[3], pa.int64())],
                names=["row_key", "text", "n_tokens", "token_tree", "chars_encoded"])
    return run


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 edits: Column | None = None) -> DataFrame:
    """Token count and segment tree of every document.

    Returns row_key (the id), text, n_tokens and token_tree, and the column ``edits``
    if one is given. Null and empty texts have no tokens and a tree with one empty
    leaf; rows without an id and repeated rows are counted like all others.
    """
    columns = [F.col(id_col).cast("bigint").alias("row_key"), F.col(text_col).alias("text")]
    rows = docs.select(*columns, *([edits.alias("edits")] if edits is not None else []))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(_build(_read(tokenizer_path)), f"{schema}, n_tokens bigint, token_tree binary")


def recount_after_edits(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply each document's ``edits`` and bring its count and tree up to date.

    ``counted`` has the columns of :func:`count_tokens` with ``edits``, an array of
    (start, end, text): replace the characters from start to end of the text as it was
    before all edits. Edits of a document must not overlap. Positions beyond the text
    mean its end; a null position counts as 0, a null text as empty, a null edit or list
    as none. Adds ``chars_encoded``, the characters that had to be encoded again.
    """
    return counted.select("row_key", "text", "token_tree", "edits").mapInArrow(
        _edit(_read(tokenizer_path)),
        "row_key bigint, text string, n_tokens bigint, token_tree binary, chars_encoded bigint")
