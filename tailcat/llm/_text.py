"""Words, hashes and Arrow helpers shared by the text operators.

A word is a maximal run of bytes other than ASCII white space (space and
``\\t`` to ``\\r``); ``bytes.split()`` cuts exactly there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# Odd 64-bit multipliers for polynomial hashes and for mixing.
BASE = np.uint64(0x9E3779B97F4A7C15)
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)

_ALL_BITS = (1 << 64) - 1

# Stands for a missing document id: such rows sort after all others.
NO_ID = (1 << 63) - 1


def times(a: int | np.uint64, b: int | np.uint64) -> np.uint64:
    """Product modulo 2**64."""
    return np.uint64(int(a) * int(b) & _ALL_BITS)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * BASE
    values = values ^ (values >> np.uint64(29))
    values = values * SECOND_BASE
    return values ^ (values >> np.uint64(32))


def binary_texts(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def int_ids(column: pa.Array) -> np.ndarray:
    return column.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def rolling(hashes: np.ndarray, width: int, base: np.uint64 = BASE) -> np.ndarray:
    """Rabin-Karp hash (modulo 2**64) of every run of ``width`` values.

    Windows of doubled width are combined, so the cost grows with log(width).
    """
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    done, result = 0, None
    power, block, size = base, hashes, 1
    while True:
        if width & size:
            if result is None:
                result = block
            else:  # what is done so far comes first, then this block
                n = len(hashes) - done - size + 1
                result = result[:n] * power + block[done:done + n]
            done += size
        if size * 2 > width:
            return result[:len(hashes) - width + 1]
        block = block[:-size] * power + block[size:]
        power, size = times(power, power), size * 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every run of ``width`` values."""
    least, size = values, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - size:width - size + count])


def documents_in_blocks(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[tuple[np.ndarray, list]]:
    """Regroup Arrow batches of (id, text) into blocks of about ``block_bytes`` of text.

    Bounds a task's memory whatever its partition holds; a longer single text
    is a block of its own.
    """
    ids, texts, size = [], [], 0
    # A batch may hold thousands of long texts, so only some of its rows are copied at a time.
    for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
        for key, text in zip(int_ids(part.column(0)).tolist(), binary_texts(part.column(1))):
            ids.append(key)
            texts.append(text)
            size += len(text or b"")
            if size >= block_bytes:
                yield np.array(ids, dtype=np.int64), texts
                ids, texts, size = [], [], 0
    if ids:
        yield np.array(ids, dtype=np.int64), texts


def cut_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary Arrow column whose row i holds ``values[ends[i-1]:ends[i]]`` as raw bytes."""
    width = values.dtype.itemsize
    offsets = np.concatenate([[0], ends]).astype(np.int64) * width
    data = pa.py_buffer(np.ascontiguousarray(values))
    if offsets[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), data])
    raise ValueError("a block of more than 2 GB cannot be one Arrow column")
