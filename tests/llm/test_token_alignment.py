"""Alignment of two vocabularies compared with encoding and aligning every whole text by itself."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from anamnesis.llm import token_alignment
from anamnesis.llm.words import byte_characters

_PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(texts):
    a, b = Tokenizer.from_file(_PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=_PATHS[1])
    a.encode_special_tokens = True
    characters = byte_characters()
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        tokens_a = [(i, bytes(characters[c] for c in a.id_to_token(i))) for i in a.encode(whole.decode()).ids]
        tokens_b = []
        for i in b.encode(text or ""):
            piece = b.id_to_piece(i)
            tokens_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(x for _, x in t) != whole for t in (tokens_a, tokens_b)):
            aligned.append([])
            continue
        ends = [list(accumulate(len(x) for _, x in t)) for t in (tokens_a, tokens_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, at = [([], []) for _ in cuts], 0
        for side, tokens in enumerate((tokens_a, tokens_b)):
            at = 0
            for end, (i, _) in zip(ends[side], tokens):
                while end > cuts[at]:
                    at += 1
                groups[at][side].append(i)
        aligned.append(groups)
    documents = Counter(pair for groups in aligned
                        for pair in {(x, y) for g in groups for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for groups in aligned:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        shown = ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links),
               hashlib.sha256(shown.encode()).hexdigest() if groups else "")


def test_long_words_align_as_short_ones():
    aligner = token_alignment.aligner_for(*_PATHS)
    words = ["zebra", "ununununun", "'tis…", "é日本語x", "aaaaaaaaaaaaaaaaaaaaaaaaaaa"]
    aligner.learn(words)
    for word in words:
        long = aligner._align_long(aligner.a.encode(" " + word).ids, aligner.b.encode(word))
        short = aligner.held[word]
        pairs = [Counter() for _ in range(2)]
        for found, (_, links, _) in zip(pairs, (long, short)):
            for code, n in np.frombuffer(links, np.int64).reshape(-1, 2).tolist():
                found[code] += n
        assert (long[0], long[2], pairs[0]) == (short[0], short[2], pairs[1])


@pytest.mark.parametrize("at_once", [token_alignment.PAIRS_AT_ONCE, 50])
def test_measures_equal_aligning_whole_texts(make_docs, texts, at_once):
    # Made up for the test: spaces in all places, marks that stand for a space, and special strings.
    odd = ["  two  spaces  ", " ", "end ", "a▁ b", "<s> x </s> <unk>", "tab\t space \n\n  next", "a\n \nb \n c\n d \t", "x \n", "\n x", "naïve 'll we're",
           "zero\x00byte", "  no-break 　 wide", "\U0001f600 \U0001f600‍", "the cat", "the cat", "The CAT"]
    found = token_alignment.align_tokens(make_docs(texts + odd), *_PATHS, pairs_at_once=at_once).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(expected(texts + odd))


def test_empty_tables_and_rows_without_an_id(spark, make_docs):
    docs = make_docs(["a b", "a b", None], ids=[None, 4, 4])
    assert token_alignment.align_tokens(docs.limit(0), *_PATHS).collect() == []
    found = token_alignment.align_tokens(docs, *_PATHS).collect()
    assert sorted((r.doc_id or 0, r.n_groups, r.count_sum) for r in found) == [(0, 2, 4), (4, 0, 0), (4, 2, 4)]


def test_real_documents_align_word_by_word_as_whole(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *_PATHS).collect()}
    rows = docs.select("doc_id", "text").collect()
    assert found == {r.doc_id: x for r, x in zip(rows, expected([r.text for r in rows]))}
