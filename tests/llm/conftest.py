"""Small made-up documents for the tests of the text operators."""

from __future__ import annotations

import pytest

#: Made up for the tests: white space of all kinds, repeated rows, non-ASCII and very short or long texts.
TEXTS = [None, "", " ", "a", "The cat sat on the mat", "the CAT sat on the mat", "the cat sat on the mat",
         "\tone\x0btwo\fthree\r\nfour ", "É é ẞ 日本語 \u00a0x", "it's  a   <|endoftext|> test\x1cwith\x85odd\u2003spaces",
         "word " * 3000, "x" * 20000, " ".join(f"w{i}" for i in range(400)), " ".join(f"w{i}" for i in range(40, 440)),
         "100% !!! ???", "it'll be 'rest' and don't"]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a documents table; its extra columns bear names that the operators use themselves."""
    def make(texts, sources=None, ids=None):
        rows = [(ids[i] if ids else i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""), 7, "x", 1.5)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                           "size long, digest string, score double")
    return make


@pytest.fixture(scope="session")
def texts():
    return list(TEXTS)
