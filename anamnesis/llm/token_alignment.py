"""Align the tokens that two vocabularies give the same text, and count which ids stand for each other.

Documents are shuffled by their full text, so that each distinct text is encoded
and aligned once and its copies only weigh in the counts. Both vocabularies cut
a text wherever a word ends and a space follows; a task therefore aligns every
distinct word once and puts texts together from words.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from anamnesis.llm.staging import staged
from anamnesis.llm.words import byte_characters

#: Distinct words whose alignment a Python worker keeps at hand; beyond that it starts anew.
HELD_WORDS = 400_000
#: Characters of text whose new words are encoded in one call.
CALL_CHARACTERS = 1_000_000
#: Most possible links of a word that is aligned together with others.
LONG_WORD = 10_000
#: Pairs of ids whose counts are broadcast together; more pairs are looked up in several passes.
PAIRS_AT_ONCE = 4_000_000

#: Spaces that don't simply part two words: a run of white space is encoded as a whole.
_WIDE_SPACE = re.compile(r"  |\s \s| $")
_WORD_END = re.compile(r"(?<=\S) (?= *[^ ])")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def _piece_bytes(piece: str) -> bytes:
    code = _BYTE_PIECE.fullmatch(piece)
    return bytes([int(code[1], 16)]) if code else piece.replace("▁", " ").encode()


class Aligner:
    """Aligns words under a byte-level vocabulary (A) and a sentence-piece vocabulary (B)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        characters = byte_characters()
        self.bytes_a = {i: bytes(characters[c] for c in token) if set(token) <= characters.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.width = len(pieces)
        self.bytes_b = [_piece_bytes(p) for p in pieces]
        self.lengths_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.lengths_a[list(self.bytes_a)] = [len(x) for x in self.bytes_a.values()]
        self.lengths_b = np.array([len(x) for x in self.bytes_b])
        self.shown = [f"{i}{mark}" for i in range(max(len(self.lengths_a), self.width)) for mark in ",|;"]
        # A piece with a space after another character would reach over the end of a word.
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.held: dict[str, tuple[bytes, bytes, str] | None] = {}

    def words(self, text: str) -> list[str]:
        """The text cut where a word ends, without the space that follows; one space also stands before the text."""
        if not self.by_word:
            return [text]
        if _WIDE_SPACE.search(" " + text):
            return _WORD_END.split(text)
        return text.split(" ")

    @staticmethod
    def _spelled(words: list[bytes], tokens: list[list[int]], spelling: dict | list, lengths: np.ndarray) -> np.ndarray:
        """For each word, whether its tokens spell it."""
        flat = list(chain.from_iterable(tokens))
        if b"".join(map(spelling.__getitem__, flat)) == b"".join(words):
            ends = np.append(0, np.cumsum(lengths[flat]))[np.cumsum(list(map(len, tokens)))]
            if np.array_equal(ends, np.cumsum(list(map(len, words)))):
                return np.ones(len(words), bool)
        return np.array([b"".join(map(spelling.__getitem__, t)) == w for w, t in zip(words, tokens)])

    def learn(self, words: list[str]) -> None:
        """Align words that are not held yet.

        A word is held as its numbers (tokens of A and B, groups, links), its links
        as pairs of code and count, and its groups as text, or as None if the tokens
        of either vocabulary don't spell it.
        """
        if not words:
            return
        spaced = [" " + w for w in words]
        of_a = [x.ids for x in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        of_b = self.b.encode(words, num_threads=1)
        spaced = [w.encode() for w in spaced]
        spelled = (self._spelled(spaced, of_a, self.bytes_a, self.lengths_a)
                   & self._spelled(spaced, of_b, self.bytes_b, self.lengths_b))
        long = np.array([len(a) * len(b) > LONG_WORD for a, b in zip(of_a, of_b)])
        for k in np.flatnonzero(~spelled | long):
            self.held[words[k]] = self._align_long(of_a[k], of_b[k]) if spelled[k] else None
        many = np.flatnonzero(spelled & ~long)
        if len(many) == len(words):
            self._align_many(words, of_a, of_b)
        elif len(many):
            self._align_many(*([x[k] for k in many] for x in (words, of_a, of_b)))

    def _align_long(self, a: list[int], b: list[int]) -> tuple[bytes, bytes, str]:
        """One word, whose groups may be so long that equal links are counted before they are written out."""
        ends_a, ends_b = (np.cumsum(lengths[x]) for lengths, x in ((self.lengths_a, a), (self.lengths_b, b)))
        links, shown, i, j, groups = [], [], 0, 0, 0
        for end in np.intersect1d(ends_a, ends_b):
            next_i, next_j = np.searchsorted(ends_a, end) + 1, np.searchsorted(ends_b, end) + 1
            shown.append(f"{','.join(map(str, a[i:next_i]))}|{','.join(map(str, b[j:next_j]))};")
            counts = Counter(a[i:next_i]), Counter(b[j:next_j])
            for x, n in counts[0].items():
                for y, m in counts[1].items():
                    links += (x * self.width + y, n * m)
            i, j, groups = next_i, next_j, groups + 1
        return (array("q", (len(a), len(b), groups, sum(links[1::2]))).tobytes(), array("q", links).tobytes(),
                "".join(shown))

    def _align_many(self, words: list[str], of_a: list[list[int]], of_b: list[list[int]]) -> None:
        """Many short words at once, laid end to end."""
        count_a, count_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (of_a, of_b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64, int(n.sum())) for x, n in ((of_a, count_a), (of_b, count_b)))
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        to_a, to_b = (np.cumsum(np.bincount(x)) for x in (group_a, group_b))  # where the tokens of each group end
        from_b = np.append(0, to_b[:-1])
        # Every token of A is linked with all tokens of B in its group.
        linked = (to_b - from_b)[group_a]
        to_link = np.cumsum(linked)
        partner = np.arange(to_link[-1]) + np.repeat(from_b[group_a] - to_link + linked, linked)
        links = np.ones((len(partner), 2), np.int64)
        links[:, 0] = np.repeat(a, linked) * self.width + b[partner]
        # Each group is shown as its tokens of A, then those of B.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + from_b[group_a]] = 3 * a + (np.arange(len(a)) == to_a[group_a] - 1)
        order[np.arange(len(b)) + to_a[group_b]] = 3 * b + 2 * (np.arange(len(b)) == to_b[group_b] - 1)
        shown = list(map(self.shown.__getitem__, order.tolist()))
        last = np.cumsum(count_a) - 1
        ends = np.stack([np.cumsum(count_a), np.cumsum(count_b), group_a[last] + 1, to_link[last]], axis=1)
        numbers, links = np.diff(ends, axis=0, prepend=0).tobytes(), links.tobytes()
        link = token = 0
        for k, (word, next_link, next_token) in enumerate(zip(words, ends[:, 3].tolist(), (ends[:, 0] + ends[:, 1]).tolist())):
            self.held[word] = (numbers[32 * k:32 * k + 32], links[16 * link:16 * next_link],
                               "".join(shown[token:next_token]))
            link, token = next_link, next_token

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray] | None]:
        """For each text its four numbers, the digest of its groups, the codes of its links and their counts."""
        block, size = [], 0
        for k, text in enumerate(texts):
            block.append(self.words(text) if text else [])
            size += len(text)
            if size >= CALL_CHARACTERS or k == len(texts) - 1:
                yield from self._align_block(block)
                block, size = [], 0

    def _align_block(self, block: list[list[str]]) -> Iterator[tuple | None]:
        held = self.held
        if len(held) > HELD_WORDS:
            held.clear()
        self.learn(list(set().union(*block).difference(held)))
        for words in block:
            found = [held[w] for w in words]
            if not found or None in found:
                yield None
                continue
            numbers, links, shown = zip(*found)
            totals = np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 4).sum(axis=0)
            pairs = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2)
            codes, at = np.unique(pairs[:, 0], return_inverse=True)
            counts = np.bincount(at, pairs[:, 1]).astype(np.int64)
            yield *map(int, totals), hashlib.sha256("".join(shown)[:-1].encode()).hexdigest(), codes, counts


@functools.cache
def aligner_for(path_a: str, path_b: str) -> Aligner:
    """The aligner of this Python worker, whose words serve all tasks that it runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a Python worker of its own
    return Aligner(path_a, path_b)


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each distinct text, by its digest, with its number of copies, its measures and its linked pairs of ids."""
    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    measures = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, codes binary, counts binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(path_a, path_b)
        for batch in batches:
            rows = [(0, 0, 0, 0, "", b"", b"") if x is None else (*x[:5], x[5].tobytes(), x[6].tobytes())
                    for x in aligner.align(batch.column("text").to_pylist())]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), batch.column("copies")]
                + [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)],
                ["text_key", "copies", *[c.split()[0] for c in measures.split(", ")]])

    return texts.select(_text_key("text"), "copies", "text").mapInArrow(
        align, f"text_key binary, copies long, {measures}")


def _text_key(column: str):
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")).cast("binary"), 256)).alias("text_key")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair of ids linked: code and documents."""
    def add(codes: list[np.ndarray], documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate(codes), return_inverse=True)
        return found, np.bincount(at, np.concatenate(documents)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts are added up within the task first; what it holds is sent on once it grows large."""
        none = np.zeros(0, np.int64)
        sums, codes, documents, size = (none, none), [], [], 0
        for batch in batches:
            for found, copies in zip(batch.column("codes").to_pylist(), batch.column("copies").to_pylist()):
                codes.append(np.frombuffer(found, np.int64))
                documents.append(np.full(len(codes[-1]), copies))
                size += len(codes[-1])
                if size > 1_000_000:
                    sums = add([sums[0], *codes], [sums[1], *documents])
                    codes, documents, size = [], [], 0
                    if len(sums[0]) > 2_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["code", "documents"])
                        sums = (none, none)
        sums = add([sums[0], *codes], [sums[1], *documents])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in sums], ["code", "documents"])

    return (aligned.select("codes", "copies").mapInArrow(count, "code long, documents long")
            .groupBy("code").agg(F.sum("documents").alias("documents")))


def _weigh(aligned: DataFrame, codes: np.ndarray, documents: np.ndarray, best: np.ndarray) -> DataFrame:
    """Per text, over its links among ``codes``: how many are the best of their A id, and the sum of their counts."""
    shared = aligned.sparkSession.sparkContext.broadcast((codes, documents, best))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, documents, best = shared.value
        for batch in batches:
            n_best, count_sum = [], []
            for own, counts in zip(batch.column("codes").to_pylist(), batch.column("counts").to_pylist()):
                own, counts = np.frombuffer(own, np.int64), np.frombuffer(counts, np.int64)
                low, high = np.searchsorted(own, [codes[0], codes[-1] + 1])
                at, counts = np.searchsorted(codes, own[low:high]), counts[low:high]
                n_best.append(int(counts[best[at]].sum()))
                count_sum.append(int((counts * documents[at]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key"), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())],
                ["text_key", "n_best", "count_sum"])

    found = staged(aligned.where("n_links > 0").select("text_key", "codes", "counts").mapInArrow(
        weigh, "text_key binary, n_best long, count_sum long"), "alignment-weights")
    shared.destroy()
    return found


def align_tokens(docs: DataFrame, path_a: str, path_b: str, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Measures of how the tokens of two vocabularies align in every document.

    Returns doc_id, n_a and n_b (tokens), n_groups (shortest runs of tokens that
    end together), n_links (pairs of tokens in a group), n_best (links whose pair
    of ids occurs in as many documents as any pair of its A id), count_sum (those
    numbers of documents, over all links) and groups_sha256. Null and empty texts,
    and texts that either vocabulary doesn't spell out, have zeros and an empty
    digest. Every row of ``docs`` gives one row, repeated ones and those without a
    doc_id too; other columns are not read.
    """
    aligned = staged(align_texts(docs, path_a, path_b), "alignment")
    width = aligner_for(path_a, path_b).width
    pairs = staged(count_pairs(aligned).withColumn("a", F.floor(F.col("code") / width)), "alignment-pairs")
    # One row for each id of A: bounded by its vocabulary.
    of_a = pairs.groupBy("a").agg(F.max("documents").alias("most"), F.count(F.lit(1)).alias("n")).toPandas()
    of_a = of_a.sort_values("a", ignore_index=True)
    most = np.zeros(int(of_a["a"].max()) + 1 if len(of_a) else 0, np.int64)
    most[of_a["a"]] = of_a["most"]
    passes = (of_a["n"].cumsum() - 1) // pairs_at_once
    weights = aligned.selectExpr("text_key", "0L AS n_best", "0L AS count_sum")
    for _, ids in of_a.groupby(passes)["a"]:
        part = pairs.where(F.col("a").between(int(ids.min()), int(ids.max()))).select("code", "documents").toPandas()
        part = part.sort_values("code")
        codes, documents = part["code"].to_numpy(), part["documents"].to_numpy()
        weights = weights.unionByName(_weigh(aligned, codes, documents, documents == most[codes // width]))
    weights = weights.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measured = aligned.drop("codes", "counts", "copies").join(weights, "text_key")
    return docs.select("doc_id", _text_key("text")).join(measured, "text_key").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level tokens and sentence pieces align in every one of the folder's ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
