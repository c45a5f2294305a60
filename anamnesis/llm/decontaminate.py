"""Find and remove benchmark passages in training documents.

The word windows of all benchmark items are hashed into sets that every task
holds; each document's windows are looked up there, and every hit is compared
word by word with the item it points to. Documents are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.words import LETTER_OR_DIGIT, text_bytes, window_hashes, word_hashes, word_spans

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text whose windows are broadcast together; a larger benchmark is scanned in more passes.
BLOCK_BYTES = 32_000_000

_MARKS = "doc_id long, text binary, hit binary, items array<string>"


class NgramSet:
    """Hashed windows of some benchmark items, with their words for the comparison of hits."""

    def __init__(self, items: list[tuple[str, bytes]], width: int):
        self.words: list[list[bytes]] = []
        self.names = [name for name, _ in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for k, (_, text) in enumerate(items):
            hashes = word_hashes(text, LETTER_OR_DIGIT)
            self.words.append(_words(text))
            size = min(width, len(hashes))
            if size:
                windows = window_hashes(hashes, size)
                found.setdefault(size, []).append((windows, np.full(len(windows), k), np.arange(len(windows))))
        self.tables = {}
        for size, parts in found.items():
            hashes, owners, offsets = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << max(16, 4 + len(hashes).bit_length()), dtype=bool)
            seen[hashes & np.uint64(len(seen) - 1)] = True
            self.tables[size] = (seen, hashes[order], owners[order], offsets[order])

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int, str]]:
        """(first word, number of words, item) for every window of an item that occurs in the text."""
        hashes, words = word_hashes(text, LETTER_OR_DIGIT), None
        for size, (seen, known, owners, offsets) in self.tables.items():
            windows = window_hashes(hashes, size)
            maybe = np.flatnonzero(seen[windows & np.uint64(len(seen) - 1)])
            first = np.searchsorted(known, windows[maybe], "left")
            last = np.searchsorted(known, windows[maybe], "right")
            for at, a, b in zip(maybe[first < last], first[first < last], last[first < last]):
                words = words or _words(text)
                for k in range(a, b):
                    item, offset = owners[k], offsets[k]
                    if self.words[item][offset:offset + size] == words[at:at + size]:
                        yield int(at), size, self.names[item]


def _words(text: bytes) -> list[bytes]:
    data, starts, ends = word_spans(text, LETTER_OR_DIGIT, True)
    lowered = data.tobytes()
    return [lowered[a:b] for a, b in zip(starts, ends)]


def benchmark_sets(benchmark: DataFrame, width: int = WINDOW_WORDS, min_words: int = 1,
                   block_bytes: int = BLOCK_BYTES) -> Iterator[NgramSet]:
    """The window sets of all benchmark items, each over at most ``block_bytes`` of text (or one longer item).

    Items are streamed to the driver; only one block of them is held there at a time.
    """
    items, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text")).toLocalIterator():
        text = (row[1] or "").encode()
        if len(_words(text)) < min_words:
            continue
        if items and held + len(text) > block_bytes:
            yield NgramSet(items, width)
            items, held = [], 0
        items.append((row[0] if row[0] is not None else "", text))
        held += len(text)
    if items:
        yield NgramSet(items, width)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       min_words: int = 1) -> DataFrame:
    """Each document with a mark for every word (``hit``, one byte 0 or 1 each) and the items that occur in it.

    Words are runs of lower-cased letters, digits and non-ASCII characters. An
    item shorter than ``width`` words is one window of its own length; items of
    fewer than ``min_words`` words are left out. A null text has no words, an
    item without an id has the empty name, items that share an id count as one.
    """
    spark = docs.sparkSession
    marked = text_bytes(docs).select("*", F.lit(None).cast("binary").alias("hit"),
                                     F.array().cast("array<string>").alias("items"))
    for grams in _or_empty(benchmark_sets(benchmark, width, min_words), width):
        marked = marked.mapInArrow(_marker(spark, grams), _MARKS)
    return marked


def _or_empty(sets: Iterator[NgramSet], width: int) -> Iterator[NgramSet]:
    first = next(sets, None)
    yield first or NgramSet([], width)
    yield from sets


def _marker(spark: SparkSession, grams: NgramSet):
    shared = spark.sparkContext.broadcast(grams)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, items = [], []
            for text, before, names in zip(*(batch.column(c).to_pylist() for c in ("text", "hit", "items"))):
                n = len(word_spans(text, LETTER_OR_DIGIT, True)[1])
                hit = np.frombuffer(before, np.uint8).copy() if before is not None else np.zeros(n, np.uint8)
                found = set(names)
                for at, size, name in shared.value.occurrences(text):
                    hit[at:at + size] = 1
                    found.add(name)
                hits.append(hit.tobytes())
                items.append(sorted(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(hits, pa.binary()),
                 pa.array(items, pa.list_(pa.string()))], ["doc_id", "text", "hit", "items"])

    return mark


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and the items found (their count and a digest)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [np.frombuffer(x, np.uint8) for x in batch.column("hit").to_pylist()]
            items = batch.column("items").to_pylist()
            n_hit = [int(x.sum()) for x in hits]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in hits], pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array([len(x) for x in items], pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items], pa.string()),
                 pa.array([x > 0 for x in n_hit], pa.bool_())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return mark_contamination(docs, benchmark, width).mapInArrow(
        count, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                        min_words: int = 8) -> DataFrame:
    """The documents, all their columns unchanged, in which no benchmark window occurs.

    Items of fewer than ``min_words`` words may be everyday phrases. They condemn
    a document only where one is a whole line or more than half of all its words.
    """
    kept = docs
    for grams in benchmark_sets(benchmark, width):
        kept = kept.mapInArrow(_clean_only(docs.sparkSession, grams, min(min_words, width)), docs.schema)
    return kept


def _stands_out(text: bytes, at: int, size: int) -> bool:
    """Whether these words are a whole line, or more than half of the text."""
    _, starts, ends = word_spans(text, LETTER_OR_DIGIT, True)
    before = text[ends[at - 1]:starts[at]] if at else b"\n"
    after = text[ends[at + size - 1]:starts[at + size]] if at + size < len(starts) else b"\n"
    return 2 * size > len(starts) or all(b"\n" in gap or b"\r" in gap for gap in (before, after))


def _clean_only(spark: SparkSession, grams: NgramSet, min_words: int):
    shared = spark.sparkContext.broadcast(grams)

    def clean_text(text: bytes) -> bool:
        return not any(size >= min_words or _stands_out(text, at, size)
                       for at, size, _ in shared.value.occurrences(text))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [clean_text((x or "").encode()) for x in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return keep


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document of the folder's ``documents`` by its ``benchmark``."""
    return contamination_report(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                spark.read.parquet(f"{data_dir}/benchmark.parquet"))
