"""Score text quality by how well dictionaries of good and of bad text compress it.

Two zstandard dictionaries are trained, one on good and one on bad labelled
texts. Each text is compressed with both, in short blocks so that it cannot
learn from itself; the difference of the two sizes over their sum is turned
into a probability by a logistic curve fitted to other labelled texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.words import text_bytes

#: Labelled texts of each kind that the model is fitted on: half for the dictionary, half for the curve.
FIT_ROWS = 4_000
DICTIONARY_BYTES = 131_072
#: Texts are learnt from and compressed in blocks of so many bytes.
BLOCK_BYTES = 512
LEVEL = 3
#: Added to the two sizes' sum, so that a few bytes decide little about a very short text.
DAMPING = 60
THRESHOLD = 0.7


@dataclass
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference; without dictionaries, a constant."""

    bad: bytes = b""
    good: bytes = b""
    slope: float = 0.0
    offset: float = 0.0

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for held in (self.bad, self.good):
            dictionary = zstandard.ZstdCompressionDict(held)
            dictionary.precompute_compress(level=LEVEL)
            made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False,
                                                 write_content_size=False, write_dict_id=False))
        return made

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How much smaller each text gets with the good dictionary than with the bad one, from -1 to 1."""
        if not self.good:
            return np.zeros(len(texts))
        bad, good = self._compressors()
        found = []
        for text in texts:
            blocks = [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
            a, b = sum(len(bad.compress(x)) for x in blocks), sum(len(good.compress(x)) for x in blocks)
            found.append((a - b) / (a + b + DAMPING))
        return np.array(found, dtype=float)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -500, 500)))


def _dictionary(texts: list[bytes]) -> bytes:
    samples = [text[i:i + BLOCK_BYTES] for text in texts for i in range(0, len(text), BLOCK_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take all of it as it is
        return b"".join(samples)[-DICTIONARY_BYTES:]


def fit_logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of the logistic curve of y on x, by Newton steps on the penalised likelihood."""
    design, found = np.column_stack((x / (x.std() or 1.0), np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ found, -30, 30)))
        gradient = design.T @ (weights * (y - p)) - ridge * found
        step = np.linalg.solve((design * (weights * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), gradient)
        found += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(found[0] / (x.std() or 1.0)), float(found[1])


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit the model to at most ``fit_rows`` labelled documents of each quality, 0 and 1, drawn by a hash of doc_id.

    All of ``labels`` may be learnt from. Labels other than 0 and 1, and those
    without a document, are ignored. If one quality has no document, every text
    gets the share of good ones, and 1 if there are none of either.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    counts = {r[0]: r[1] for r in known.groupBy("quality").count().collect()}
    drawn = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
             for q in (0, 1)]
    chosen = drawn[0].union(drawn[1]).withColumnRenamed("doc_id", "labelled")
    texts = text_bytes(docs)
    rows = (texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # 2 * fit_rows rows at most
            .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))))
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in rows.where("part = 0").select("doc_id", "quality", "text").orderBy("doc_id").collect():
        samples[row.quality].append(bytes(row.text))
    if not any(samples[0]) or not any(samples[1]):
        share = (counts.get(1, 0) + 1e-9) / (sum(counts.values()) + 1e-9)
        return QualityModel(offset=math.log(share / max(1e-9, 1 - share)))
    model = QualityModel(_dictionary(samples[0]), _dictionary(samples[1]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), pa.array(model.differences(batch.column("text").to_pylist()))],
                ["quality", "difference"])

    points = rows.where("part = 1").select("quality", "text").mapInArrow(compare, "quality int, difference double")
    found = np.array(sorted(map(tuple, points.collect())), dtype=float).reshape(-1, 2)
    y = found[:, 0]
    if len(set(y)) < 2:
        model.slope = 50.0
        return model
    # The draw holds as many good as bad texts; the weights restore their shares among the labels.
    weights = np.where(y == 1, counts[1] / max(1, (y == 1).sum()), counts[0] / max(1, (y == 0).sum()))
    model.slope, model.offset = fit_logistic(found[:, 1], y, weights * len(y) / weights.sum())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, the probability that the whole text is good; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(shared.value.scores(batch.column("text").to_pylist()), pa.float64())],
                ["doc_id", "score"])

    return text_bytes(docs).mapInArrow(score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, all columns unchanged, whose text scores at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x or "").encode() for x in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(shared.value.scores(texts) >= threshold, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> str:
    """SQL for the quarter of the documents whose labels are kept for testing."""
    return f"crc32(cast(cast({doc_id} AS string) AS binary)) % 4 = 2"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every one of the folder's ``documents``, learnt from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT ({held_out()})")
    return score_quality(docs, fit_quality(docs, labels)).selectExpr(
        "doc_id", f"coalesce({held_out()}, false) AS held_out", "score",
        f"cast(score >= {THRESHOLD} AS int) AS predicted")
