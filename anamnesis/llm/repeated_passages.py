"""Remove long passages that occur more than once anywhere in the corpus.

Texts are cut at minimisers: windows of WINDOW_WORDS words in a row that share
their smallest k-mer form one stretch, so that a text of 500 words has about
forty stretches instead of 466 windows. Stretches are grouped by that k-mer:

- It occurs once: none of its windows is repeated.
- It occurs several times, always within the same words: the whole stretch is
  repeated.
- Its surroundings differ (it branches), as at the ends of a copied passage.
  Only there are single windows compared.

Stretches carry the document and position they came from, and repeated ones
that touch or overlap there merge into one span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged
from anamnesis.llm.words import NOT_SPACE, hash_ranges, text_bytes, window_hashes, word_hashes

WINDOW_WORDS = 35
KMER_WORDS = 10

#: A row of the corpus: rows that share a doc_id but not the text stay apart, repeated rows go together.
_ROW = ["doc_key", "text_key"]


def stretches(words: np.ndarray, window: int, kmer: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, k-mer hash and hash of all words of each stretch of a text."""
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    kmers = window_hashes(words, kmer)
    span = window - kmer + 1
    smallest = np.lib.stride_tricks.sliding_window_view(kmers, span).argmin(axis=1) + np.arange(len(kmers) - span + 1)
    first = np.flatnonzero(np.diff(smallest, prepend=-1))
    count = np.diff(first, append=len(smallest))
    at = smallest[first]
    # Where the k-mer stands within the stretch is part of the stretch's identity.
    content = hash_ranges(words, first, first + count + window - 1) ^ (at - first).astype(np.uint64)
    return first, count, kmers[at], content


def repeated_word_report(docs: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS,
                         keep_text: bool = True) -> DataFrame:
    """Each document without the words that lie in a repeated window of ``window`` consecutive words.

    Returns doc_id, n_words, n_removed, kept_sha256 and, if asked, ``kept``:
    the remaining words joined by single spaces. Every occurrence of a repeated
    window goes, the first one too, also if all lie in one document. Words are
    split at ASCII white space and compared as they are. A null text has none.
    """
    rows = text_bytes(docs).withColumns({
        "doc_key": F.coalesce("doc_id", F.lit(-1).cast("long")), "text_key": F.xxhash64("doc_id", "text")})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(word_hashes(x, NOT_SPACE, False), window, kmer)
                     for x in batch.column("text").to_pylist()]
            sizes = [len(x[0]) for x in found]
            first, count, key, content = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0)] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(c).to_numpy(), sizes), pa.int64()) for c in _ROW]
                + [pa.array(first, pa.int32()), pa.array(count, pa.int32()),
                   pa.array(key.view(np.int64), pa.int64()), pa.array(content.view(np.int64), pa.int64())],
                [*_ROW, "first", "count", "kmer", "content"])

    placed = rows.select(*_ROW, "text").mapInArrow(
        find, "doc_key long, text_key long, first int, count int, kmer long, content long")
    shared = placed.groupBy("kmer").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                        F.max("content").alias("high")).where("n > 1").selectExpr("kmer", "low <> high AS branches")
    marks = (placed.select(*_ROW, "first", "count", "kmer").join(shared, "kmer").groupBy(*_ROW)
             .agg(F.collect_list(F.struct("first", "count", "branches")).alias("marks")))

    report = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish the texts without branches; keep the others, compressed, with what is known and what is open."""
        for batch in batches:
            out = []
            for text, marked in zip(batch.column("text").to_pylist(), batch.column("marks").to_pylist()):
                words, sure, open_windows = text.split(), [], []
                for mark in marked or ():
                    (open_windows if mark["branches"] else sure).append((mark["first"], mark["count"]))
                if open_windows:
                    out.append((None, None, None, None, zstandard.compress(text, 3), sure, open_windows))
                else:
                    out.append((*_without(words, sure, window, keep_text), None, None, None))
            columns = list(zip(*out)) if out else [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary(), _SPANS, _SPANS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", *_ROW)] + [
                    pa.array([_named(x) for x in c] if kind == _SPANS else c, kind) for c, kind in zip(columns, kinds)],
                ["doc_id", *_ROW, "n_words", "n_removed", "kept_sha256", "kept", "text", "sure", "open"])

    spans = "array<struct<first: int, count: int>>"
    settled = staged(rows.join(marks, _ROW, "left").select("doc_id", *_ROW, "text", "marks").mapInArrow(
        settle, f"doc_id long, doc_key long, text_key long, n_words long, n_removed long, kept_sha256 string, "
                f"kept string, text binary, sure {spans}, open {spans}"), "passages")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (text, spans) in enumerate(zip(batch.column("text").to_pylist(), batch.column("open").to_pylist())):
                words = word_hashes(zstandard.decompress(text), NOT_SPACE, False)
                at = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["count"]) for s in spans]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(c)[k].as_py()] * len(at), pa.int64()) for c in _ROW]
                    + [pa.array(at, pa.int32())]
                    + [pa.array(window_hashes(words, window)[at].view(np.int64), pa.int64()),
                       pa.array(window_hashes(words, window, True)[at].astype(np.uint32).view(np.int32), pa.int32())],
                    [*_ROW, "first", "hash_a", "hash_b"])

    unsettled = settled.where("text IS NOT NULL")
    windows = unsettled.select(*_ROW, "text", "open").mapInArrow(
        expand, "doc_key long, text_key long, first int, hash_a long, hash_b int")
    repeated = windows.groupBy("hash_a", "hash_b").count().where("count > 1").drop("count")
    proven = (windows.join(repeated, ["hash_a", "hash_b"]).groupBy(*_ROW)
              .agg(F.collect_set("first").alias("proven")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_without(zstandard.decompress(text).split(), [(s["first"], s["count"]) for s in sure] + [(x, 1) for x in proven or ()],
                            window, keep_text)
                   for text, sure, proven in zip(*(batch.column(c).to_pylist() for c in ("text", "sure", "proven")))]
            columns = list(zip(*out)) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")] + [pa.array(c, kind) for c, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    finished = unsettled.join(proven, _ROW, "left").select("doc_id", "text", "sure", "proven").mapInArrow(finish, report)
    done = settled.where("text IS NULL").select("doc_id", "n_words", "n_removed", "kept_sha256", "kept").union(finished)
    return done if keep_text else done.drop("kept")


_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("count", pa.int32())]))


def _named(spans: list[tuple[int, int]] | None) -> list[dict] | None:
    return None if spans is None else [{"first": a, "count": n} for a, n in spans]


def _without(words: list[bytes], spans: list[tuple[int, int]], window: int, keep_text: bool) -> tuple:
    """Number of words, number removed, digest of the rest and the rest, given (first window, number of windows)."""
    kept = np.ones(len(words), dtype=bool)
    for first, count in spans:
        kept[first:first + count + window - 1] = False
    rest = b" ".join([w for w, k in zip(words, kept.tolist()) if k])
    return (len(words), len(words) - int(kept.sum()), hashlib.sha256(rest).hexdigest(),
            rest.decode() if keep_text else None)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every one of the folder's ``documents`` without passages that occur more than once."""
    return repeated_word_report(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_text=False)
