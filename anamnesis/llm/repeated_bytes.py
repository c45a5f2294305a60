"""Remove long byte strings that occur more than once anywhere in the corpus.

A suffix array would put equal strings side by side, but a corpus has as many
suffixes as bytes. Here the suffixes are sorted one bucket at a time, and only
those that a sample leaves open are sorted at all:

1. The sample holds the suffixes at the positions of a difference cover. Two
   equal strings of WINDOW_BYTES bytes have a sampled position at the same
   distance from their starts, whatever these are. So a string without any
   repeated sample occurs once.
2. Equal samples whose surroundings are equal too settle long ties: the inside
   of a copied passage is repeated without a look at its other suffixes.
3. Where the surroundings of equal samples differ, as at the ends of a copied
   passage, the suffixes around them are sorted themselves. Of several places
   with the same surroundings, one stands for all.

Suffixes are ordered by a hash of their first bytes, not by the alphabet: only
equal ones matter, and buckets come out even. Texts stay together in blocks; a
block sends the sorted keys of its suffixes to the buckets and gets two bits back
for each.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged
from anamnesis.llm.words import hash_ranges, mix, text_bytes

WINDOW_BYTES = 200
#: Text that a task holds at once, but for single texts that are longer.
BLOCK_BYTES = 1_000_000
#: Text whose suffixes share a bucket.
BUCKET_BYTES = 8_000_000

#: Every distance modulo PERIOD lies between two of these positions.
PERIOD = 133
COVER = (0, 1, 3, 17, 29, 61, 80, 86, 91, 95, 113, 126)
_IN_COVER = np.isin(np.arange(PERIOD), COVER)

_BASES = (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)


class Block:
    """Some texts in a row, and where each byte lies in its text."""

    def __init__(self, packed: bytes, lengths: list[int], window: int):
        self.data = np.frombuffer(zstandard.decompress(packed), np.uint8)
        self.values = self.data.astype(np.uint64) + np.uint64(1)
        self.lengths, self.window = np.asarray(lengths, np.int64), window
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.text_start = np.repeat(self.starts, self.lengths)
        self.text_end = np.repeat(self.ends, self.lengths)

    def samples(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled positions that windows can contain, and the first and last byte that such windows reach."""
        at = np.arange(len(self.data))
        fits = (self.text_end - at > self.window - PERIOD) & (self.text_end - self.text_start >= self.window)
        at = np.flatnonzero(fits & _IN_COVER[(at - self.text_start) % PERIOD])
        return (at, np.maximum(self.text_start[at], at - PERIOD + 1), np.minimum(self.text_end[at], at + self.window))

    def sample_keys(self, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """For each sample a key of the bytes that all windows around it share, and one of its surroundings."""
        at, low, high = self.samples()
        names = hash_ranges(self.values, at, at + self.window - PERIOD + 1, _BASES[0]) >> np.uint64(64 - bits)
        return names, hash_ranges(self.values, low, high, _BASES[1]) ^ mix((at - low + 1).astype(np.uint64))

    def windows_around(self, samples: np.ndarray) -> np.ndarray:
        """The start of every window that has one of the samples at one of its first PERIOD bytes."""
        before = np.zeros(len(self.data) + 1, np.int64)
        before[samples + 1] = 1
        before = np.cumsum(before)
        places = np.flatnonzero(self.text_end - np.arange(len(self.data)) >= self.window)
        return places[before[places + PERIOD] > before[places]]

    def window_keys(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent keys of each window."""
        return tuple(hash_ranges(self.values, places, places + self.window, base) for base in _BASES)

    def cover(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which bytes lie in one of the ranges."""
        size = len(self.data) + 1
        return np.cumsum(np.bincount(low, minlength=size) - np.bincount(high, minlength=size))[:-1] > 0


def _in_blocks(docs: DataFrame) -> DataFrame:
    """The texts in compressed blocks: block, doc_ids, lengths and texts."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([[len(x) for x in texts]], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary())],
                ["block", "doc_ids", "lengths", "texts"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_BYTES or len(ids) >= BLOCK_BYTES // 10:
                    yield block()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield block()

    return staged(text_bytes(docs).mapInArrow(
        gather, "block long, doc_ids array<long>, lengths array<long>, texts binary"), "byte-blocks")


def _pack(values: np.ndarray, used: int = 8) -> bytes:
    """The low bytes of whole numbers, first all lowest ones, then all second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8)[:, :used].T.tobytes(), 1)


def _unpack(packed: bytes, used: int = 8) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(used, -1)
    found = np.zeros((planes.shape[1], 8), np.uint8)
    found[:, :used] = planes.T
    return found.view(np.uint64).ravel()


def _distinct(keys: np.ndarray, second: np.ndarray, used: int) -> tuple[np.ndarray, ...]:
    """Sorted distinct pairs of keys (of the second one, ``used`` bytes), the pair of each input, and their numbers."""
    second = second & np.uint64((1 << 8 * used) - 1)
    order = np.lexsort((second, keys))
    keys, second = keys[order], second[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (second[1:] != second[:-1])
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return keys[new], second[new], which, np.bincount(which, minlength=int(new.sum()))


def _sort_buckets(sent: DataFrame, step: str, used: int) -> DataFrame:
    """Two bits for each pair of keys that a block has sent to a bucket.

    The first says whether another block has sent the same pair. The second says
    whether the first key came with other second keys too, and this block is the
    one that stands for its pair.
    """
    def sort_bucket(rows: list[tuple]) -> pa.RecordBatch:
        keys = [np.cumsum(_unpack(row[2]), dtype=np.uint64) for row in rows]
        second = np.concatenate([_unpack(row[3], used) for row in rows])
        ends, keys = np.cumsum([len(k) for k in keys]), np.concatenate(keys)
        order = np.lexsort((second, keys))
        keys, second = keys[order], second[order]
        new_key = np.append(True, keys[1:] != keys[:-1])
        new_pair = new_key | np.append(True, second[1:] != second[:-1])
        pair, key = np.cumsum(new_pair) - 1, np.cumsum(new_key) - 1
        replies = np.empty((len(keys), 2), bool)
        replies[order, 0] = np.bincount(pair)[pair] > 1
        replies[order, 1] = new_pair & (np.bincount(key, new_pair)[key] > 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([row[1] for row in rows], pa.int64()), pa.array([row[0] for row in rows], pa.int32()),
             pa.array([np.packbits(x).tobytes() for x in np.split(replies, ends[:-1])], pa.binary())],
            ["block", "bucket", "replies"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in _rows(batches):
            if held and held[0][0] != row[0]:
                yield sort_bucket(held)
                held = []
            held.append(row)
        if held:
            yield sort_bucket(held)

    return staged(sent.repartition("bucket").sortWithinPartitions("bucket", "block").mapInArrow(
        sort, "block long, bucket int, replies binary").withColumn("step", F.lit(step)), f"repeated-{step}")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows one by one, so that a task unpacks one block at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(column[k].as_py() for column in batch.columns)


def _with_replies(blocks: DataFrame, replies: list[DataFrame]) -> DataFrame:
    """The blocks with all replies that came back for them."""
    if not replies:
        return blocks.withColumn("known", F.lit(None).cast("array<struct<step: string, bucket: int, replies: binary>>"))
    known = functools.reduce(DataFrame.unionByName, replies)
    known = known.groupBy("block").agg(F.collect_list(F.struct("step", "bucket", "replies")).alias("known"))
    return blocks.join(known, "block", "left")


def repeated_byte_report(docs: DataFrame, window: int = WINDOW_BYTES, keep_text: bool = True) -> DataFrame:
    """Each document without the bytes that lie in a string of ``window`` bytes that occurs elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs), kept_sha256 and,
    if asked, ``kept``: the remaining bytes, which may cut a character. All
    occurrences go, the first one too, also if they overlap within one document;
    none reaches over the end of a document. A null text is empty. Every row of
    ``docs`` gives one row, repeated ones and those without a doc_id too.
    """
    if window < PERIOD:
        raise ValueError(f"windows have at least {PERIOD} bytes")
    blocks = _in_blocks(docs)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    total = blocks.agg(F.sum(size)).first()[0] or 0
    buckets, digits = 1 + total // BUCKET_BYTES, int(total).bit_length()
    # Bits of the first key and bytes of the second: more text needs longer ones to tell all strings apart.
    # Different samples with one key only mean that more windows are sorted.
    widths = {"samples": (min(64, digits + 8), min(8, (digits + 11) // 8)),
              "windows": (64, max(1, min(8, (2 * digits - 49) // 8)))}

    def slices(keys: np.ndarray, bits: int) -> np.ndarray:
        """Where the keys of each bucket start, and the end of the last."""
        limits = np.array([(k << bits) // buckets for k in range(buckets)], np.uint64)
        return np.append(np.searchsorted(keys, limits), len(keys))

    def replies_for(step: str, keys: np.ndarray, known: list[dict] | None) -> np.ndarray:
        found, ends = np.zeros((len(keys), 2), bool), slices(keys, widths[step][0])
        for reply in known or ():
            if reply["step"] == step:
                a, b = ends[reply["bucket"]], ends[reply["bucket"] + 1]
                bits = np.unpackbits(np.frombuffer(reply["replies"], np.uint8), count=2 * (b - a))
                found[a:b] = bits.reshape(-1, 2)
        return found

    def follow(block: Block, known: list[dict] | None, wanted: str) -> tuple[np.ndarray, np.ndarray] | np.ndarray:
        """The keys that the block sends in the wanted step, given the replies to earlier ones; at last, what to remove."""
        bits, used = widths["samples"]
        keys, second, which, counts = _distinct(*block.sample_keys(bits), used)
        if wanted == "samples":
            return keys, second
        replies = replies_for("samples", keys, known)
        at, low, high = block.samples()
        settled = (replies[:, 0] | (counts > 1))[which]
        low, high, places = low[settled], high[settled], block.windows_around(at[replies[which, 1]])
        keys, second, which, counts = _distinct(*block.window_keys(places), widths["windows"][1])
        if wanted == "windows":
            return keys, second
        places = places[(replies_for("windows", keys, known)[:, 0] | (counts > 1))[which]]
        return block.cover(np.append(low, places), np.append(high, places + window))

    def send(step: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        bits, used = widths[step]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, _, lengths, texts, known in _rows(batches):
                keys, second = follow(Block(texts, lengths, window), known, step)
                ends = slices(keys, bits)
                filled = np.flatnonzero(np.diff(ends))
                parts = [slice(ends[k], ends[k + 1]) for k in filled]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([number] * len(filled), pa.int64()),
                     pa.array([_pack(np.diff(keys[x], prepend=np.uint64(0))) for x in parts], pa.binary()),
                     pa.array([_pack(second[x], used) for x in parts], pa.binary())],
                    ["bucket", "block", "keys", "second"])
        return run

    replies: list[DataFrame] = []
    for step in widths:
        sent = _with_replies(blocks, replies).mapInArrow(
            send(step), "bucket int, block long, keys binary, second binary")
        replies.append(_sort_buckets(sent, step, widths[step][1]))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, lengths, texts, known in _rows(batches):
            block = Block(texts, lengths, window)
            removed = follow(block, known, "removed")
            first = removed & (np.append(True, ~removed[:-1])[:len(removed)] | (np.arange(len(removed)) == block.text_start))
            counts = [np.append(0, np.cumsum(x)) for x in (removed, first)]
            kept = [block.data[a:b][~removed[a:b]].tobytes() for a, b in zip(block.starts, block.ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(block.lengths)]
                + [pa.array(x[block.ends] - x[block.starts]) for x in counts]
                + [pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())]
                + [pa.array(kept, pa.binary())] * keep_text,
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] + ["kept"] * keep_text)

    return _with_replies(blocks, replies).mapInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                + ", kept binary" * keep_text)


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every one of the folder's ``documents`` without byte strings that occur more than once."""
    return repeated_byte_report(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_text=False)
