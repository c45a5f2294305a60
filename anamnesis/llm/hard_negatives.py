"""Mine hard negatives: vectors of other labels that score close to, but clearly below, an anchor's positives.

The vectors are packed into an R-tree by sort-tile-recursive: Spark sorts them
by label and first coordinate and cuts ranges, and each range is tiled on one
coordinate after the other down to leaves of LEAF_ROWS vectors. A leaf's
bounding box limits each coordinate's part in an inner product, and so the
score of anything inside. A search takes the most promising leaves first and
skips those that lie outside the wanted scores or below the k-th best found so
far. The queries are searched in blocks of a fixed number, each over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged

#: Vector components are scored as whole multiples of 1 / SCALE.
SCALE = 256
LEAF_ROWS = 128
#: Leaves stored in one row of the tree's table.
PAGE_LEAVES = 32
#: Vectors that are tiled together in a task.
SLICE_ROWS = 65_536
#: Anchors that are sent to all tasks at once.
ANCHORS_AT_ONCE = 4_000

_LARGEST = np.iinfo(np.int64).max


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding (doubles) of the rows that can be scored, one for each vec_id.

    Rows with a null in any of the three or in a component, or with a component
    that is not finite, are left out. Of different rows with the same vec_id the
    one with the smallest label and vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x * SCALE) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(finite)
    return (rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_row"))
            .select("vec_id", "_row.label", "_row.embedding"))


def _matrix(embeddings: list[np.ndarray], width: int) -> np.ndarray:
    """Scaled vectors as rows; shorter ones end in zeros."""
    found = np.zeros((len(embeddings), width))
    for row, values in zip(found, embeddings):
        row[:len(values)] = np.floor(SCALE * np.asarray(values, np.float64))
    return found


def _tiles(matrix: np.ndarray, rows: np.ndarray, coordinate: int = 0) -> Iterator[np.ndarray]:
    """Row numbers of leaves: slabs along one coordinate, each cut again along the next."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    rows = rows[np.argsort(matrix[rows, coordinate], kind="stable")] if matrix.shape[1] else rows
    leaves = -(-len(rows) // LEAF_ROWS)
    slabs = min(leaves, 4)
    step = -(-leaves // slabs) * LEAF_ROWS
    for start in range(0, len(rows), step):
        yield from _tiles(matrix, rows[start:start + step], (coordinate + 1) % max(1, matrix.shape[1]))


def pack_tree(rows: DataFrame, width: int) -> DataFrame:
    """The vectors as pages of leaves: label, ids, vectors, and the lowest and highest corner of each leaf."""
    count = rows.count()
    slots = rows.sparkSession.sparkContext.defaultParallelism

    def pages(label: int, ids: np.ndarray, matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
        leaves = list(_tiles(matrix, np.arange(len(ids)), min(1, max(0, width - 1))))
        for start in range(0, len(leaves), PAGE_LEAVES):
            part = leaves[start:start + PAGE_LEAVES]
            own = matrix[np.concatenate(part)]
            small = own.astype(np.int16) if np.abs(own).max(initial=0) < 1 << 15 else own
            corners = [np.array([f(matrix[leaf], axis=0) for leaf in part]) for f in (np.min, np.max)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([label], pa.int64()), pa.array([[len(leaf) for leaf in part]], pa.list_(pa.int32()))]
                + [pa.array([x.tobytes()], pa.binary()) for x in (ids[np.concatenate(part)], small, *corners)],
                ["label", "sizes", "ids", "vectors", "low", "high"])

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, ids, held = None, [], []
        for batch in batches:
            for vec_id, own, embedding in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (own != label or len(ids) == SLICE_ROWS):
                    yield from pages(label, np.array(ids), _matrix(held, width))
                    ids, held = [], []
                label = own
                ids.append(vec_id)
                held.append(np.array(embedding))
        if ids:
            yield from pages(label, np.array(ids), _matrix(held, width))

    order = [F.col("label"), F.get("embedding", F.lit(0)), F.col("vec_id")]
    return staged(
        rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
        .repartitionByRange(max(slots, count // SLICE_ROWS), *order).sortWithinPartitions(*order)
        .mapInArrow(tile, "label long, sizes array<int>, ids binary, vectors binary, low binary, high binary"),
        "vector-tree")


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products as doubles; ones too large for a double to hold exactly as whole numbers."""
    if not vectors.size or np.abs(queries).max(initial=0) * np.abs(vectors).max() * vectors.shape[1] < 2 ** 53:
        return queries @ vectors.T
    exact = [[int(x) for x in row] for row in vectors]
    return np.array([[max(-_LARGEST, min(_LARGEST, sum(int(a) * b for a, b in zip(query, row)))) for row in exact]
                     for query in queries], dtype=object)


class Best:
    """The first k results of each query: highest score first, ties by id."""

    def __init__(self, k: int, lows: np.ndarray):
        self.k, self.floor = k, lows.astype(np.int64)
        self.found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.fresh: list[tuple] = []
        self.waiting = 0

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.fresh.append((queries, scores.astype(np.int64), ids))
        self.waiting += len(ids)
        if self.waiting > 4 * self.k * len(self.floor):
            self.settle()

    def settle(self) -> None:
        """Keep the first k of each query, whose last score is what others must reach from now on."""
        queries, scores, ids = (np.concatenate(x) for x in zip(self.found, *self.fresh))
        order = np.lexsort((ids, -scores, queries))
        queries, scores, ids = queries[order], scores[order], ids[order]
        rank = np.arange(len(queries)) - np.searchsorted(queries, queries)
        last = rank == self.k - 1
        self.floor[queries[last]] = scores[last]
        self.found = [x[rank < self.k] for x in (queries, scores, ids)]
        self.fresh, self.waiting = [], 0


def search(tree: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int, same_label: bool,
           lows: np.ndarray | None = None, highs: np.ndarray | None = None) -> DataFrame:
    """The k best vectors for each query, by its number: query, rank, found_id and score.

    Looks among other vectors of the query's label, or among those of all other
    labels, with scores from ``lows`` to ``highs``.
    """
    lows = np.full(len(ids), -_LARGEST) if lows is None else lows
    highs = np.full(len(ids), _LARGEST) if highs is None else highs
    shared = tree.sparkSession.sparkContext.broadcast((ids, labels, vectors, lows, highs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, lows, highs = shared.value
        rising, falling, best = np.maximum(vectors, 0), np.minimum(vectors, 0), Best(k, lows)
        width = vectors.shape[1]
        for batch in batches:
            for label, sizes, own_ids, own, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                asked = np.flatnonzero((labels == label) == same_label)
                own_ids = np.frombuffer(own_ids, np.int64)
                own = np.frombuffer(own, np.int16 if len(own) == 2 * len(own_ids) * width else np.float64)
                own = own.reshape(len(own_ids), width).astype(np.float64)
                low, high = (np.frombuffer(x).reshape(len(sizes), width) for x in (low, high))
                # Rounded bounds of very large vectors get room; those of others are exact.
                upper = rising[asked] @ high.T + falling[asked] @ low.T
                lower = rising[asked] @ low.T + falling[asked] @ high.T
                room = 1e-9 * (np.abs(upper) + np.abs(lower)) * (np.abs(upper).max(initial=0) > 2 ** 50)
                upper, lower = upper + room, lower - room
                ends = np.cumsum(sizes)
                for leaf in np.argsort(-upper.max(axis=0, initial=-np.inf)):
                    queries = asked[(upper[:, leaf] >= best.floor[asked]) & (lower[:, leaf] <= highs[asked])]
                    if not len(queries):
                        continue
                    rows = slice(ends[leaf] - sizes[leaf], ends[leaf])
                    scores = _products(vectors[queries], own[rows])
                    fits = (scores >= best.floor[queries][:, None]) & (scores <= highs[queries][:, None])
                    if same_label:
                        fits &= ids[queries][:, None] != own_ids[rows]
                    query, row = np.nonzero(fits)
                    best.add(queries[query], scores[query, row], own_ids[rows][row])
        best.settle()
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found], ["query", "score", "found_id"])

    found = tree.mapInArrow(run, "query long, score long, found_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "found_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "found_id", "score")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives for the rows that meet ``anchors``, a condition on vec_id.

    An anchor's positives are the first other rows of its label. For each one,
    the first rows of other labels follow whose score is between the given
    percentages of the positive's. First means by falling inner product, then by
    vec_id; components are scaled by SCALE and rounded down before. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. ``usable_vectors`` says which rows take part; vectors shorter
    than the longest end in zeros, and scores beyond a long stop at its limits.
    """
    rows = staged(usable_vectors(vectors), "vectors")
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    tree = pack_tree(rows, width)
    chosen = rows.where(anchors)
    blocks = 1 + chosen.count() // ANCHORS_AT_ONCE
    spark = vectors.sparkSession
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")
    for block in range(blocks):
        asked = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
        if asked.empty:
            continue
        ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
        matrix = _matrix(asked["embedding"].tolist(), width)
        near = search(tree, ids, labels, matrix, positives, True).toPandas()  # a few rows for each anchor of the block
        of, scores = near["query"].to_numpy(), near["score"].to_numpy()
        lows, highs = ([int(s) * percent for s in scores] for percent in (low_percent, high_percent))
        far = search(tree, ids[of], labels[of], matrix[of], negatives, False,
                     np.array([-(-x // 100) for x in lows], np.int64), np.array([x // 100 for x in highs], np.int64))
        pairs = spark.createDataFrame(
            [(k, int(ids[q]), int(p), int(s)) for k, (q, p, s) in enumerate(zip(of, near["found_id"], scores))],
            "query long, anchor_id long, positive_id long, positive_score long")
        found = found.unionByName(staged(far.join(F.broadcast(pairs), "query").select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    return found
