"""Packing of tokenized documents into sequences without padding and without mixing documents.

A document's token ids are cut along the binary digits of their number: as many
pieces of the maximal length as fit, then one piece for each remaining power of
two. Each piece is a sequence of its own. Sequences of equal length form a
bucket, from which batches of one shape are drawn without padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._tokens import TokenEncoder, encoding_of
from tailcat.llm._text import NO_ID, int_ids
from tailcat.sources.tables import read_table

_PIECES = "doc_key bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, token_ids binary"


def binary_lengths(total: int, longest: int) -> list[int]:
    """Powers of two that add up to ``total``, longest first, none above ``longest``.

    >>> binary_lengths(21, 8)
    [8, 8, 4, 1]
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    rest = total % longest
    return [longest] * (total // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def _cut(tokenizer_json: str, longest: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder.shared(tokenizer_json)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            size = 0
            for key, text in zip(int_ids(batch.column(0)).tolist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                for length in binary_lengths(total, longest):
                    piece = ids[4 * start:4 * (start + length)]
                    for column, value in zip(columns, (key, start, length, total, zlib.crc32(piece), piece)):
                        column.append(value)
                    start += length
                size += len(ids)
                if size > 32_000_000:
                    yield _batch(columns)
                    columns, size = [[] for _ in range(6)], 0
            yield _batch(columns)
    return run


def _batch(columns: list[list]) -> pa.RecordBatch:
    names = ["doc_key", "start", "length", "doc_tokens", "ids_crc32", "token_ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "token_ids" else pa.int64())
                                       for n, c in zip(names, columns)], names=names)


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and cut them into sequences whose lengths are powers of two.

    Each document's ids end with ``end_id``. Returns one row per sequence: the
    document id, ``start`` (ids of the document before it), ``length``,
    ``doc_tokens``, ``ids_crc32``, ``token_ids`` (little-endian 32-bit),
    ``sequence_id`` (unique) and ``offset`` (0: a sequence holds one piece).

    Null and empty texts consist of ``end_id`` alone. Rows without an id are
    packed too and keep a null id; repeated rows are packed each. The job has no
    shuffle, so neither long nor repeated texts can pile up in one task.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoding_of(tokenizer_json)  # a broken file fails here rather than in every task
    keyed = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc_key"), F.col(text_col))
    pieces = keyed.mapInArrow(_cut(tokenizer_json, longest, end_id), _PIECES)
    return pieces.select(
        F.when(F.col("doc_key") != NO_ID, F.col("doc_key")).alias(id_col), "start", "length", "doc_tokens",
        "ids_crc32", "token_ids", F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2,048 tokens; one row per piece."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
