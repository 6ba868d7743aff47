"""Passages that repeat across documents are removed exactly, and suffixes come in order."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from clicklens.llm import repeats, suffixes
from tests.llm.conftest import DOCUMENTS


def plain_removal(docs, length):
    """``(size, removed bytes, runs, kept bytes)`` of each document, by looking up every string of ``length`` bytes."""
    first, out = {}, []
    for key, text in docs:
        own = (text or "").encode()
        for i in range(len(own) - length + 1):
            first[own[i:i + length]] = min(first.get(own[i:i + length], repeats.LAST_ID), repeats.LAST_ID if key is None else key)
    for key, text in docs:
        own = (text or "").encode()
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[own[i:i + length]] < (repeats.LAST_ID if key is None else key):
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(own), sum(gone), runs, bytes(b for b, g in zip(own, gone) if not g)))
    return sorted(out, key=str)


def found(frame, length, **settings):
    rows = repeats.remove_repeats(frame, length, **settings).collect()
    assert all(sum(s.end - s.start for s in r.removed) == r.n_bytes - len(r.kept) for r in rows)
    return sorted(((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), bytes(r.kept)) for r in rows), key=str)


@pytest.mark.parametrize("letters, size, block", [(2, 300, 50), (4, 2000, 100), (26, 3000, 700), (1, 400, 1000)])
def test_suffixes_are_in_order(letters, size, block):
    text = np.concatenate([np.random.default_rng(size).integers(97, 97 + letters, size), np.zeros(suffixes.PADDING)]).astype(np.uint8)
    order = np.concatenate(list(suffixes.sorted_blocks(text, np.arange(size), suffixes.cover_ranks(text), block)))
    assert order.tolist() == sorted(range(size), key=lambda i: text.tobytes()[i:])


def test_text_is_cut_in_small_slices(monkeypatch):
    sizes, cut = [], repeats.passages_of
    monkeypatch.setattr(repeats, "passages_of", lambda part, length: sizes.append(len(part.data)) or cut(part, length))
    texts = [f"text {k} made up for the test " * 40 for k in range(400)]
    docs = pa.table({"block": [0] * len(texts), "text": texts})
    repeats._report_anchors(docs, 50, 1)
    assert sum(sizes) == sum(map(len, texts)) and max(sizes) <= 1 << 17


def test_passages_of_one_hash_are_told_apart_by_anchor():
    code, anchor = np.array([7, 5, 7, 7, 5, 7, 7], np.uint64), np.array([1, 3, 2, 1, 3, 2, 1], np.uint64)
    order, first = repeats._equal_passages(code, anchor)
    texts = list(zip(code[order].tolist(), anchor[order].tolist()))
    assert texts == [(5, 3)] * 2 + [(7, 1)] * 3 + [(7, 2)] * 2
    assert np.flatnonzero(first).tolist() == [0, 2, 5]


@pytest.mark.parametrize("length, block_bytes", [(50, 3000), (50, 1 << 24), (12, 3000)])
def test_removal_matches_a_plain_search(spark, length, block_bytes):
    # Texts made up for the test: shared passages at any offset, near copies, and one that repeats itself.
    pick = random.Random(length)
    passages = ["".join(pick.choices("abcd é", k=pick.randint(30, 160))) for _ in range(12)]
    texts = ["".join(pick.choices([*passages, " x", "yz", "".join(pick.choices("efgh", k=40))], k=pick.randint(0, 8))) for _ in range(60)]
    texts += [texts[3], texts[3][:200] + "!" + texts[3][200:], "ab" * 600, "ab" * 500, passages[0] * 9]
    docs = list(zip(pick.sample(range(-100, 1000), len(texts)), texts))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(frame, length, block_bytes=block_bytes) == plain_removal(docs, length)


def test_odd_documents(spark, odd_documents):
    same = "made up for the test: this sentence is in several rows, some of them without an id"
    more = spark.createDataFrame([(None, same), (None, same), (9, same), (10, same)], "doc_id long, text string")
    frame = odd_documents.unionByName(more, allowMissingColumns=True)
    docs = [(r.doc_id, r.text) for r in frame.collect() if r.doc_id != 8]
    got = [r for r in found(frame, 50) if r[0] != 8]
    assert got == plain_removal(docs, 50)
    # Rows that share an id take nothing from each other.
    assert [r[2] for r in found(frame.where("doc_id = 8"), 50)] == [0, 0]
    assert repeats.remove_repeats(spark.createDataFrame([], DOCUMENTS)).collect() == []
    with pytest.raises(ValueError):
        repeats.remove_repeats(frame, 7)
