"""Token ids on disk as wavelet matrices, one per shard.

A wavelet matrix keeps one bit-plane for each bit of the ids. Every plane is in
the order that the planes above it sorted the tokens into, so counting bits
answers, without decoding the shard: which id stands at a position, how often
an id occurs before it, and where its k-th occurrence is. A shard is one row of
a Parquet table: written by a single task, read back whole from one file.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anamnesis.llm.words import byte_characters, text_bytes
from anamnesis.session import scratch_path

END_ID = 2
#: A shard is closed after the document that brings it to this many ids.
SHARD_TOKENS = 1 << 20
#: Words whose ids a Python worker keeps at hand before it starts afresh.
HELD_WORDS = 2_000_000
#: Bytes of text whose new words go to the library in one call.
CALL_BYTES = 1_000_000

_BIT_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1).astype(np.int64)
_FILE = "part int, seq int, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class WaveletMatrix:
    """A sequence of non-negative ids with access, rank and select on its bit-planes, highest bit first."""

    def __init__(self, planes: list[bytes], length: int):
        self.length = length
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._ones: dict[int, np.ndarray] = {}

    @staticmethod
    def planes_of(ids: np.ndarray) -> list[bytes]:
        """The packed bit-planes of the ids."""
        planes, rest = [], ids
        for shift in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bits = (rest & (1 << shift)).astype(bool)
            planes.append(np.packbits(bits).tobytes())
            if shift:
                rest = np.concatenate((rest.compress(~bits), rest.compress(bits)))
        return planes

    def ids(self) -> np.ndarray:
        """All ids in order."""
        below = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            ones = np.flatnonzero(bits)
            above = np.empty_like(below)
            above[np.flatnonzero(~bits)] = below[:self.length - len(ones)]
            above[ones] = below[self.length - len(ones):]
            below = above | bits.astype(below.dtype) << shift
        return below

    def _ones_before(self, level: int, at: int) -> int:
        if level not in self._ones:
            self._ones[level] = np.concatenate(([0], np.cumsum(_BIT_COUNTS[self.planes[level]])))
        whole, part = divmod(at, 8)
        return int(self._ones[level][whole]) + (
            int(_BIT_COUNTS[self.planes[level][whole] >> (8 - part)]) if part else 0)

    def _step(self, level: int, bit: int, at: int) -> int:
        """Where the tokens with this bit among the first ``at`` of a plane end in the next plane."""
        ones = self._ones_before(level, at)
        return self.length - self._ones_before(level, self.length) + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The id at a position."""
        found = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at >> 3]) >> (7 - at % 8) & 1
            found, at = found << 1 | bit, self._step(level, bit, at)
        return found

    def _bits(self, token: int) -> list[int]:
        return [token >> shift & 1 for shift in reversed(range(len(self.planes)))]

    def rank(self, token: int, at: int) -> int:
        """How often the id occurs before a position."""
        if token >> len(self.planes):
            return 0
        first = 0
        for level, bit in enumerate(self._bits(token)):
            first, at = self._step(level, bit, first), self._step(level, bit, at)
        return at - first

    def select(self, token: int, k: int) -> int:
        """The position of the k-th occurrence of the id, counted from 0; -1 if there is none."""
        if k >= self.rank(token, self.length):
            return -1
        bits, at = self._bits(token), 0
        for level, bit in enumerate(bits):
            at = self._step(level, bit, at)
        at += k
        for level in reversed(range(len(bits))):
            low, high = 0, self.length - 1
            while low < high:  # the position in this plane whose step leads to ``at``
                middle = (low + high) // 2
                if self._step(level, bits[level], middle + 1) > at:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


#: Words of Latin letters, some with accents, digits and common marks.
_PLAIN = re.compile(r'[A-Za-zÀ-ÖØ-öø-ÿ0-9.,;:!?()"-]+')
_PIECES = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordEncoder:
    """Encodes texts with a vocabulary that drops white space, so that every word has its own ids."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.held: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        characters = {byte: c for c, byte in byte_characters().items()}
        self.spelling = {code: "".join(characters[b] for b in chr(code).encode()) for code in range(0xDF, 0x100)}
        # Whether plain words fall into letters, single digits and other marks, each encoded by itself.
        self.by_piece = all(array("I", self.library.encode(w, add_special_tokens=False).ids).tobytes() == self._plain(w)
                            for w in ("Ab", "abc,", "(no-one)", 'x12"', "a.B!?", "7", "Été", "ÀÿßØ-ñ."))

    def _plain(self, word: str) -> bytes:
        """The ids of a plain word, from those of its pieces."""
        found = []
        for piece in _PIECES.findall(word.lower()):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("I", [t.id for t in self.library.model.tokenize(piece.translate(self.spelling))]).tobytes()
                self.pieces[piece] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        held, split, size = self.held, [], 0
        for k, text in enumerate(texts):
            split.append(text.split())
            size += len(text)
            if size >= CALL_BYTES or k == len(texts) - 1:
                self._learn(list(set().union(*split).difference(held)))
                for words in split:
                    yield b"".join(map(held.__getitem__, words))
                split, size = [], 0
                if len(held) > HELD_WORDS:
                    held.clear()
                    self.pieces.clear()

    def _learn(self, words: list[bytes]) -> None:
        others = []
        for word in words:
            text = word.decode()
            if self.by_piece and _PLAIN.fullmatch(text):
                self.held[word] = self._plain(text)
            else:
                others.append(word)
        for word, found in zip(others, self.library.encode_batch_fast(
                [w.decode() for w in others], add_special_tokens=False)):
            self.held[word] = array("I", found.ids).tobytes()


@functools.cache
def encoder_for(path: str) -> WordEncoder:
    """The encoder of this Python worker, whose words serve all tasks that it runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a Python worker of its own
    return WordEncoder(path)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending order of doc_id.

    Rows that share an id are ordered by their texts; a null text is empty.
    Tasks hold consecutive ranges of ids, and a range is cut into shards.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = encoder_for(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            small = ids.astype(np.uint16) if ids.max() < 1 << 16 else ids
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([seq], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())),
                 pa.array([WaveletMatrix.planes_of(small)], pa.list_(pa.binary()))],
                ["part", "seq", "n_tokens", "doc_ids", "lengths", "planes"])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                texts.append(ids + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    doc_ids, texts, size, seq = [], [], 0, seq + 1
        if texts:
            yield shard()

    ordered = text_bytes(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _FILE).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, read from the files alone: doc_id, start (ids before it), n_tokens and ids_crc32."""
    files = spark.read.schema(_FILE).parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, seq, size, doc_ids, lengths, planes = (c[k].as_py() for c in batch.columns)
                ids = memoryview(WaveletMatrix(planes, size).ids().astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(ends), pa.int32()), pa.array([seq] * len(ends), pa.int32()),
                     pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["part", "seq", "doc_id", "offset", "n_tokens", "ids_crc32"])

    decoded = files.mapInArrow(
        decode, "part int, seq int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    # Ids before a shard: those of earlier parts (a row for each written partition) and of earlier shards in its part.
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    shards = files.select("part", "seq", (F.sum("n_tokens").over(Window.partitionBy("part").orderBy("seq"))
                                          - F.col("n_tokens")).alias("earlier")).join(parts, "part")
    return decoded.join(shards, ["part", "seq"]).select(
        "doc_id", (F.col("before") + F.col("earlier") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the documents' token files, in a new shared folder unless one is named, and report what they hold."""
    folder = folder or scratch_path(docs.sparkSession, "llm", "tokens")
    write_token_files(docs, folder, vocabulary_path())
    return read_token_files(docs.sparkSession, folder)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all of the folder's ``documents`` to token files and read them back."""
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
