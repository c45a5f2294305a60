"""Exact token counts of every prefix of a text, for a byte-level BPE vocabulary.

In byte-pair encoding, the encoding of each prefix of a piece ends in exactly
one token that fits the encoding before it. The count of a prefix is therefore
one more than the count of the shorter prefix that this token leaves: a table
filled from left to right. Pieces recur, so each task keeps their tables, and
a document's counts are the tables of its pieces laid end to end.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from anamnesis.llm.words import text_bytes

#: A word with the white space before it; what precedes it does not change how it is encoded.
_CHUNK = re.compile(r"\s*\S+|\s+")
#: The same, for texts with the four control characters that Python counts as white space and the vocabulary does not.
_CONTROL = re.compile(r"[\x1c-\x1f]")
_CHUNK_WITH_CONTROL = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_LEADING = re.compile(r"[^\S\x1c-\x1f]*")
#: Tables kept in a task before it starts afresh.
_HELD = 1_000_000


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def counter_for(path: str) -> PrefixCounter:
    """The counter of this Python worker, whose tables serve all tasks that it runs."""
    return PrefixCounter(path)


def _chunks(text: str) -> list[str]:
    return (_CHUNK_WITH_CONTROL if _CONTROL.search(text) else _CHUNK).findall(text)


class PrefixCounter:
    """Counts the tokens of prefixes, as steps: how much each further byte changes the count (-128 to 127)."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.vocabulary = self.library.get_vocab(with_added_tokens=False)
        self.longest = max(map(len, self.vocabulary))
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.fits: dict[tuple[str, str], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.tables: dict[str, bytes] = {}

    def _fit(self, left: str, right: str) -> bool:
        """Whether the two tokens stay as they are when encoded side by side."""
        held = self.fits.get((left, right))
        if held is None:
            held = [t.value for t in self.library.model.tokenize(left + right)] == [left, right]
            self.fits[left, right] = held
        return held

    def _piece(self, piece: str) -> bytes:
        """Steps of the counts over a piece that is encoded on its own; each of its characters stands for a byte."""
        held = self.pieces.get(piece)
        if held is not None:
            return held
        vocabulary, fits, longest = self.vocabulary, self.fits, self.longest
        last, counts = [""], [0]
        for end in range(1, len(piece) + 1):
            for start in range(max(0, end - longest), end):
                token = piece[start:end]
                if token in vocabulary and (
                        not start or fits.get((last[start], token)) or self._fit(last[start], token)):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
        held = self.pieces[piece] = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        return held

    def _table(self, chunk: str) -> bytes:
        """Steps of the counts over the bytes of a word with the white space before it."""
        split = self.library.pre_tokenizer.pre_tokenize_str
        steps = b"".join([self._piece(piece) for piece, _ in split(chunk)])
        space = _LEADING.match(chunk)[0]
        if len(space) < 2 and "'" not in chunk:
            return steps
        counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
        if len(space) > 1:  # a prefix that ends in white space takes all of it as one piece
            run = np.frombuffer(self._piece(split(space)[0][0]), np.int8)
            counts[:len(run)] = np.cumsum(run)
        if "'" in chunk:  # a prefix may cut a contraction such as 're, which is one piece only as a whole
            for k, end in enumerate(np.cumsum([len(c.encode()) for c in chunk])):
                counts[end - 1] = len(self.library.encode(chunk[:k + 1], add_special_tokens=False).ids)
        return np.diff(counts, prepend=0).astype(np.int8).tobytes()

    def steps(self, text: str) -> bytes:
        """For every byte of the text, the change of the token count when the prefix grows by it."""
        if any(s in text for s in self.special):
            return self._steps_with_special(text)
        tables, chunks = self.tables, _chunks(text)
        try:
            return b"".join([tables[c] for c in chunks])
        except KeyError:
            if len(tables) > _HELD:
                for held in (tables, self.pieces, self.fits):
                    held.clear()
            for chunk in chunks:
                if chunk not in tables:
                    tables[chunk] = self._table(chunk)
            return b"".join([tables[c] for c in chunks])

    def _steps_with_special(self, text: str) -> bytes:
        """The text between special strings is encoded on its own; a special string counts once it is complete."""
        parts = re.split("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")", text)
        found = []
        for k, part in enumerate(parts):
            if k % 2:
                plain = np.frombuffer(b"".join(map(self._table, _chunks(part))), np.int8).copy()
                plain[-1] += 1 - int(plain.sum())
                found.append(plain.tobytes())
                continue
            chunks = _chunks(part)
            found += map(self._table, chunks)
        return b"".join(found)


def longest_within(steps: np.ndarray, budget: int) -> int:
    """The length in bytes of the longest prefix of at most ``budget`` tokens."""
    fitting = np.flatnonzero(np.cumsum(steps, dtype=np.int64) <= budget)
    return int(fitting[-1]) + 1 if len(fitting) else 0


def prefix_counts(docs: DataFrame, path: str, budget: int, keep_steps: bool = True) -> DataFrame:
    """Token counts of every document and of all its prefixes.

    Returns doc_id, n_bytes (UTF-8), n_tokens, budget_bytes (the longest
    prefix of at most ``budget`` tokens) and ``steps``: one signed byte for
    each byte of the text, whose running sum is the exact token count of every
    prefix. Truncation at any length and any other budget are answered from
    that column; ``keep_steps=False`` leaves it out. A null text is empty.
    """
    kind = "doc_id long, n_bytes long, n_tokens long, budget_bytes long" + ", steps binary" * keep_steps

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(path)
        for batch in batches:
            found = [counter.steps(x.decode()) for x in batch.column("text").to_pylist()]
            steps = [np.frombuffer(x, np.int8) for x in found]
            totals = [int(x.sum(dtype=np.int64)) for x in steps]
            columns = [batch.column("doc_id"), pa.array([len(x) for x in found], pa.int64()),
                       pa.array(totals, pa.int64()),
                       pa.array([len(x) if n <= budget else longest_within(x, budget) for x, n in zip(steps, totals)],
                                pa.int64())] + [pa.array(found, pa.binary())] * keep_steps
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "n_bytes", "n_tokens", "budget_bytes"] + ["steps"] * keep_steps)

    return text_bytes(docs).mapInArrow(count, kind)


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every one of the folder's ``documents``, and whether they exceed the limit."""
    counts = prefix_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary_path(), limit, False)
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} AS over_limit", "budget_bytes")
