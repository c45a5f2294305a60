"""Repeated byte strings compared with looking up every window of every text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from anamnesis.llm import repeated_bytes
from anamnesis.llm.repeated_bytes import COVER, PERIOD, repeated_byte_report


def expected(texts, window=200):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i:i + window] for t in data for i in range(len(t) - window + 1))
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if counts[t[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        yield len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.fixture(scope="module")
def copied(texts):
    """Passages of all lengths around the window's at all offsets, overlapping repeats, and non-ASCII text."""
    rng = random.Random(3)
    fresh = lambda n: "".join(rng.choices("abcdefgh éß", k=n))
    found = list(texts)
    for size in (150, 199, 200, 201, 260, 333, 700):
        passage = fresh(size)
        found += [fresh(rng.randrange(300)) + passage + fresh(rng.randrange(300)) for _ in range(4)]
    copy = fresh(900)
    return found + [copy, copy, copy[:500] + "!" + copy[500:], copy[100:350] + copy[300:600], "ab" * 101, "ab" * 100,
                    "c" * 201, "d" * 200, fresh(199), fresh(200)]


def test_every_distance_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("block_bytes", [repeated_bytes.BLOCK_BYTES, 1_000])
def test_removed_bytes_equal_brute_force(make_docs, copied, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 20 * block_bytes)
    found = repeated_byte_report(make_docs(copied).repartition(3)).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in found] == list(expected(copied))
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found)


def test_empty_tables_and_rows_without_an_id(make_docs):
    docs = make_docs(["x" * 150 + "y" * 150] * 2 + [None, ""], ids=[None, 4, 4, 5])
    assert repeated_byte_report(docs.limit(0)).collect() == []
    found = repeated_byte_report(docs, keep_text=False).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans) for r in found) == [
        (0, 300, 300, 1), (4, 0, 0, 0), (4, 300, 300, 1), (5, 0, 0, 0)]
