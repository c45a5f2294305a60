"""A word bigram model with Katz back-off, and the score it gives every document.

The probability of a word after another one is its Good-Turing discounted share
of what followed there in training; a word that never followed gets the freed
mass in proportion to its own probability. The back-off weight of each history
is the freed mass over the probability of all words not seen there, so that
every history's probabilities add up to one. Where the discounts free nothing,
one occurrence more than was counted is left to the words not seen there.

Every word and every bigram of the training texts has a count of its own, in
tables that are joined by key and grow with the corpus. The CACHED_WORDS
commonest words and, among these, the CACHED_PAIRS commonest bigrams are looked
up inside the tasks that read the documents. That spares the joins most of their
rows and changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged
from anamnesis.llm.words import text_bytes, word_hashes

CACHED_WORDS = 65_535
CACHED_PAIRS = 1 << 17
#: Counts above this one are taken as they are.
DISCOUNTED = 5

#: The end of a text is a token of its own; no word has this hash.
_END = np.uint64(1)
_SPREAD = np.int64(0x1E3779B97F4A7C15)


@dataclass
class BackoffModel:
    """What every task holds: totals, and the commonest words and bigrams.

    A word's code is its place in the cache, from 1 on, or else its hash made
    negative. Code 0 is no word: it comes before the first word of a text.
    """

    tokens: int
    types: int
    once: int
    words: np.ndarray
    #: By code: occurrences, and the log10 back-off weight after the word.
    counts: np.ndarray
    backoff: np.ndarray = field(default_factory=lambda: np.zeros(1))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    pair_gains: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def mass(self) -> int:
        """All occurrences, with those left to words never seen."""
        return self.tokens + self.once + 1

    def codes(self, words: np.ndarray) -> np.ndarray:
        keys = (words | np.uint64(1 << 63)).view(np.int64)
        if not len(self.words):
            return keys
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, keys)

    def cached_pairs(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the bigrams are in the cache, and the places of those."""
        if not len(self.pairs):
            return np.zeros(len(word), bool), np.zeros(0, np.int64)
        keys = np.where((before >= 0) & (word > 0), before * len(self.counts) + word, -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return found, at[found]


def good_turing(counts_of_counts: dict[int, int], limit: int = DISCOUNTED) -> np.ndarray:
    """Katz discounts of the counts 1 to ``limit``; entry 0 stands for all larger ones.

    Where the counts of counts do not fall as they must, as in small corpora,
    half an occurrence is taken off each count instead.
    """
    n = [0] + [counts_of_counts.get(r, 0) for r in range(1, limit + 2)]
    plain = np.array([1.0] + [(r - 0.5) / r for r in range(1, limit + 1)])
    if not all(n[1:]):
        return plain
    top = (limit + 1) * n[limit + 1] / n[1]
    found = np.array([1.0] + [((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if top != 1 else -1
                              for r in range(1, limit + 1)])
    return found if ((found > 0) & (found <= 1)).all() and found[1] < 1 else plain


def _sequence(text: bytes) -> np.ndarray:
    return np.append(word_hashes(text), _END)


def _after(codes: np.ndarray) -> np.ndarray:
    """What comes before each word of a text."""
    return np.concatenate((np.zeros(1, np.int64), codes[:-1]))


def _word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (``key``, its hash) occurs; tasks add up their own occurrences first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_sequence(x).view(np.int64) for x in batch.column("text").to_pylist()]
            keys, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(counts, pa.int64())], ["key", "n"])

    counted = text_bytes(docs).select("text").mapInArrow(count, "key long, n long")
    return staged(counted.groupBy("key").agg(F.sum("n").alias("n")), "word-counts")


def _pair_counts(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """How often each word follows each other one, by their codes; tasks add up their own occurrences first."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.codes(_sequence(x)) for x in batch.column("text").to_pylist()]
            if not texts:
                continue
            before, word = np.concatenate([_after(x) for x in texts]), np.concatenate(texts)
            order = np.argsort(before * _SPREAD + word)  # brings equal bigrams together
            before, word = before[order], word[order]
            first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(before[first]), pa.array(word[first]), pa.array(np.diff(np.append(first, len(word))))],
                ["before", "word", "n"])

    counted = text_bytes(docs).select("text").mapInArrow(count, "before long, word long, n long")
    return staged(counted.groupBy("before", "word").agg(F.sum("n").alias("n")), "pair-counts")


def _look_up(pairs: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """Join with a table of words. Cached words have many bigrams but few rows there, which all tasks get."""
    cached, other = F.col(column) >= 0, F.col(column) < 0
    return (pairs.where(cached).join(F.broadcast(table.where(cached)), column)
            .unionByName(pairs.where(other).join(table.where(other), column)))


def train(docs: DataFrame, cached_words: int = CACHED_WORDS,
          cached_pairs: int = CACHED_PAIRS) -> tuple[BackoffModel, DataFrame]:
    """Learn from all of ``docs``: the model that tasks hold, and a table of what every other word and bigram adds.

    That table has before and word (codes), gain (log10) and n. For a bigram,
    gain is its likelihood over backing off. A word is in column before, with 0
    after it; gain is its likelihood over that of a word never seen, times the
    back-off weight after it, and n its count (0 for bigrams).
    """
    spark = docs.sparkSession
    words = _word_counts(docs)
    tokens, types, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    top = words.orderBy(F.desc("n"), "key").limit(cached_words).toPandas()  # at most ``cached_words`` rows
    top = top.assign(word=top["key"].to_numpy(np.int64).view(np.uint64)).sort_values("word")
    model = BackoffModel(tokens, types, once, top["word"].to_numpy(np.uint64),
                         np.append(0, top["n"].to_numpy(np.int64)))
    pairs = _pair_counts(docs, model)
    discounts = good_turing(
        {r[0]: r[1] for r in pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()})

    # Every word by its code: cached ones by their place, all by their hash.
    other_words = words.select(F.col("key").bitwiseOR(F.lit(-1 << 63)).alias("word"), F.col("n").alias("word_n"))
    cached = spark.createDataFrame(pa.table({"word": np.arange(len(model.counts)), "word_n": model.counts}))
    counted = _look_up(pairs, "word", cached.union(other_words)).withColumn("kept", _discounted(F.col("n"), discounts))
    histories = _weigh_histories(counted, model.mass)

    # At most one row for each cached word, and one for the start of a text.
    own = histories.where("before >= 0").toPandas()
    model.backoff, freed = np.zeros(len(model.counts)), np.zeros(len(model.counts))
    model.backoff[own["before"].to_numpy(np.int64)] = own["backoff"].to_numpy(float)
    freed[own["before"].to_numpy(np.int64)] = own["freed"].to_numpy(float)
    hot = (pairs.where("before >= 0 AND word > 0").orderBy(F.desc("n"), "before", "word").limit(cached_pairs)
           .toPandas().sort_values(["before", "word"]))  # at most ``cached_pairs`` rows
    before, word, n = (hot[c].to_numpy(np.int64) for c in ("before", "word", "n"))
    model.pairs = before * len(model.counts) + word
    model.pair_gains = (np.log10(discounts[np.where(n > DISCOUNTED, 0, n)] * n) - freed[before]
                        - np.log10(model.counts[word] / model.mass))

    gain = F.log10("kept") - F.col("freed") - F.log10(F.col("word_n") / model.mass)
    followed = _look_up(counted, "before", histories.select("before", "freed")).select(
        "before", "word", gain.alias("gain"), F.lit(0).cast("long").alias("n"))
    alone = other_words.join(histories.where("before < 0"), F.col("word") == F.col("before"), "left").select(
        F.col("word").alias("before"), F.lit(0).cast("long").alias("word"),
        (F.log10("word_n") - F.log10(F.lit(once + 1.0)) + F.coalesce("backoff", F.lit(0.0))).alias("gain"),
        F.col("word_n").alias("n"))
    return model, followed.union(alone)


def _discounted(n: Column, discounts: np.ndarray) -> Column:
    place = F.when(n > DISCOUNTED, 0).otherwise(n).cast("int")
    return n * F.get(F.array(*[F.lit(float(x)) for x in discounts]), place)


def _weigh_histories(counted: DataFrame, mass: int) -> DataFrame:
    """For each word that others followed: ``backoff``, its log10 back-off weight, and ``freed``, that times its total."""
    sums = counted.groupBy("before").agg(
        F.sum("n").alias("total"), F.sum(F.col("n") - F.col("kept")).alias("left"), F.sum("word_n").alias("covered"))
    some = F.col("left") > 0
    freed = F.log10(F.when(some, F.col("left")).otherwise(1.0)) - F.log10((mass - F.col("covered")) / mass)
    total = F.col("total") + F.when(some, 0).otherwise(1)
    return staged(sums.select("before", freed.alias("freed"), (freed - F.log10(total)).alias("backoff")), "histories")


def score_texts(docs: DataFrame, model: BackoffModel, table: DataFrame) -> DataFrame:
    """Score every whole text; returns doc_id, n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the text and its end,
    ``base_score`` that of an add-one unigram model. A null text is an end alone.
    """
    rows = text_bytes(docs).withColumn("row", F.xxhash64("doc_id", "text"))
    held = docs.sparkSession.sparkContext.broadcast(model)

    def inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the tasks know by themselves; other bigrams count as backed off, other words as never seen."""
        own = held.value
        never = np.log10((own.once + 1) / own.mass)
        alone = np.append(0, np.log10(own.counts[1:] / own.mass)) + own.backoff
        base = np.log10(own.counts + 1)
        for batch in batches:
            out = []
            for text in batch.column("text").to_pylist():
                codes = own.codes(_sequence(text))
                known, (_, at) = codes[codes > 0], own.cached_pairs(_after(codes), codes)
                out.append((len(codes), len(known), float(base[known].sum()),
                            float(alone[0] + alone[known].sum() + never * (len(codes) - len(known))
                                  + own.pair_gains[at].sum())))
            columns = list(zip(*out)) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row")] + [pa.array(c, kind) for c, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["doc_id", "row", "n_tokens", "n_known", "base", "score"])

    def outside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words and bigrams of each text that have to be looked up in the table, and 0, 0 for the text itself."""
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for text in batch.column("text").to_pylist():
                codes = held.value.codes(_sequence(text))
                before, other = _after(codes), codes[codes < 0]
                joined = ~held.value.cached_pairs(before, codes)[0]
                found.append(np.stack((np.concatenate(([0], before[joined], other)),
                                       np.concatenate(([0], codes[joined], np.zeros_like(other))))))
            row = np.repeat(batch.column("row").to_numpy(), [x.shape[1] for x in found[1:]])
            before, word = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (row, before, word)],
                                             ["row", "before", "word"])

    wanted = rows.select("row", "text").mapInArrow(outside, "row long, before long, word long")
    itself = docs.sparkSession.range(1).selectExpr("0L AS before", "0L AS word", "0D AS gain", "0L AS n")
    added = (wanted.join(table.union(itself), ["before", "word"]).groupBy("row")
             .agg(F.sum("gain").alias("gain"), F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
                  F.count_if(F.col("n") > 0).alias("more_known"),
                  F.count_if((F.col("before") == 0) & (F.col("word") == 0)).alias("copies")))
    known = rows.mapInArrow(inside, "doc_id long, row long, n_tokens long, n_known long, base double, score double")
    per_token = F.log10(F.lit(float(model.tokens + model.types + 1)))
    return known.join(added, "row").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.expr("more_known div copies")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") / F.col("copies") - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("score") + F.col("gain") / F.col("copies")).alias("score"))


def held_out(doc_id: str = "doc_id") -> str:
    """SQL for the seventh of the documents that the model does not learn from."""
    return f"coalesce(crc32(cast(cast({doc_id} AS string) AS binary)) % 7 = 2, false)"


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every one of the folder's ``documents``, learnt from those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model, table = train(docs.where(f"NOT {held_out()}"))
    return score_texts(docs, model, table).selectExpr(
        "doc_id", f"{held_out()} AS held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
