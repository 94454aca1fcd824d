"""Packing and token counts against the tokenizer itself, and archives by round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tailcat.llm._tokens import TokenEncoder
from tailcat.llm.packing import default_tokenizer, pack_documents
from tailcat.llm.token_counts import TokenTree, count_tokens, recount_after_edits
from tailcat.llm.warc import read_warc, write_pages

PIECES = [" ", "  ", "\n", "a", "b c", "'s", "'ll", "\t", "\x1c", "\xa0", "1", "é", ".", "<|endoftext|>", "x", "!!", "long words here "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    with open(default_tokenizer(), encoding="utf-8") as file:
        return TokenEncoder(file.read(), memo_size=50)


def test_ids_equal_the_tokenizers(tokenizer, encoder):
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_rebuild_every_document(make_docs, corpus, tokenizer):
    pieces = defaultdict(list)
    rows = pack_documents(make_docs(corpus), default_tokenizer(), longest=256).collect()
    for r in rows:
        assert r.length & (r.length - 1) == 0 and r.length <= 256 and len(r.token_ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.token_ids)))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for key, text in corpus:
        ids = np.frombuffer(b"".join(x for _, x in sorted(pieces[key])), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_trees_follow_edits(encoder):
    rng = random.Random(3)

    def count(text):
        return len(encoder.encode(text)) // 4

    for _ in range(200):
        text = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 50, 600])))
        tree = TokenTree.of(text, count)
        for _ in range(5):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 40, 900]))
            new = "".join(rng.choices(PIECES, k=rng.choice([0, 1, 200])))
            want = text[:start] + new + text[end:]
            tree, text, _ = tree.edit(text, start, end, new, count)
            assert (text, tree.chars, tree.tokens) == (want, len(want), count(want))


def test_recount_of_odd_edits(spark, tokenizer):
    rows = [(1, "some words to change here", [(5, 10, "signs"), (None, 4, "few"), None]), (2, None, [(3, 9, "new")]),
            (None, "x", None), (None, "x", [])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, edits array<struct<start:bigint,end:bigint,text:string>>")
    counted = count_tokens(table, default_tokenizer(), edits=table.edits)
    got = sorted((r.text, r.n_tokens) for r in recount_after_edits(counted, default_tokenizer()).collect())
    assert got == sorted((t, len(tokenizer.encode(t).ids)) for t in ["few signs to change here", "new", "x", "x"])


def test_archives_round_trip(spark, scratch_dir):
    rng = random.Random(2)
    pages = [(i, f"https://site.example/{i}", "<p>" + "é" * rng.randint(0, 9000)) for i in range(50)]
    pages += [(60, None, "same"), (61, "u", "same"), (62, "u", "same"), (62, "u", "same"), (63, "u", None), (None, "u", "same")]
    path = os.path.join(scratch_dir, "archive")
    write_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3), path)
    got = read_warc(spark, path, verify="true").collect()
    assert len(got) == len(pages)
    by_id = {r.record_id: r for r in got}
    for key, url, html in pages:
        record, payload = by_id[f"urn:x-page:{'' if key is None else key}"], (html or "").encode()
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.payload_length, record.target_uri) == (len(payload), url)
        assert record.record_type == ("revisit" if key in (61, 62) else "response")
        assert record.refers_to == ("urn:x-page:60" if key in (61, 62) else None)
        assert record.payload is None if key in (61, 62) else bytes(record.payload) == payload
    responses = read_warc(spark, path).where("record_type = 'response' AND target_uri LIKE 'https://site.example/4%'")
    assert responses.count() == 11
    assert read_warc(spark, path, payload="false").where("record_type = 'revisit'").count() == 3
