"""Byte-level BPE encoding of whole texts with a memo of the words seen."""

from __future__ import annotations

import json
import re
from array import array
from typing import ClassVar

import tiktoken

# The split pattern of byte-level BPE: contractions, words, numbers, other signs, white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A single space between two visible characters always starts a new pre-token,
# so a text may be cut there without changing its ids.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _byte_signs() -> dict[str, int]:
    """The visible character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding_of(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary and special tokens of a byte-level BPE ``tokenizer.json``.

    Its merges must be listed in the order of their ids, as is usual for such files.
    """
    parsed = json.loads(tokenizer_json)
    signs = _byte_signs()
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    ranks = {bytes(signs[c] for c in word): i for word, i in parsed["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens=special)


class TokenEncoder:
    """Token ids of texts as 32-bit bytes in native (little-endian) order, strings of special tokens included.

    Words are encoded once and remembered; the memo starts afresh beyond
    ``memo_size`` words, which bounds its memory.
    """

    _shared: ClassVar[dict[int, "TokenEncoder"]] = {}

    def __init__(self, tokenizer_json: str, memo_size: int = 1_000_000):
        self.encoding = encoding_of(tokenizer_json)
        self.memo_size = memo_size
        self.memo: dict[str, bytes] = {}

    @classmethod
    def shared(cls, tokenizer_json: str) -> "TokenEncoder":
        """One encoder per worker process, kept between tasks."""
        key = hash(tokenizer_json)
        if key not in cls._shared:
            cls._shared.clear()
            cls._shared[key] = cls(tokenizer_json)
        return cls._shared[key]

    def encode_piece(self, text: str) -> bytes:
        if any(s in text for s in self.encoding.special_tokens_set):
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        new = set(rest).difference(self.memo)
        if first[-1:].isspace() or any(not w or w[0].isspace() or w[-1].isspace() for w in new):
            first, *rest = _CUT.split(text)
            new = set(rest).difference(self.memo)
        if len(self.memo) + len(new) > self.memo_size:
            self.memo.clear()
            new = set(rest)
        for word in new:
            self.memo[word] = self.encode_piece(" " + word)
        return b"".join([self.encode_piece(first), *map(self.memo.__getitem__, rest)])
