"""Pair counts of items held together, as a sum of per-partition co-occurrence matrices.

For a 0/1 matrix X of rows by items, the count of rows holding both items
i and j is entry (i, j) of X'X. Each task adds X'X of its Arrow batches into
one items-by-items counter with numpy and emits that counter's non-zero
upper triangle once; Spark then sums the counters of all tasks. No row ever
emits its own pairs, and what crosses the shuffle is bounded by the number
of item pairs per task, not by the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dense counters are items x items int64 per task; above this many items use a sparse method instead.
MAX_DENSE_ITEMS = 4096

# Rows per numpy block, chosen so that a block of rows x items stays near 32 MB of float64.
_BLOCK_CELLS = 4_000_000


def pair_counts(df: DataFrame, items_col: str, items: list[str]) -> DataFrame:
    """(key_a, key_b, rows) for every pair of ``items`` held together by at least one row.

    ``items_col`` is an array of item names per row (a repeat counts once); names outside
    ``items`` are ignored. ``items`` must be sorted and at most
    ``MAX_DENSE_ITEMS`` long; key_a < key_b in that order.
    """
    k = len(items)
    if k > MAX_DENSE_ITEMS:
        raise ValueError(f"{k} items exceed the dense counter limit of {MAX_DENSE_ITEMS}")
    if k < 2:
        return df.sparkSession.createDataFrame([], "key_a string, key_b string, rows bigint")
    index = {name: i for i, name in enumerate(items)}
    block = max(1, _BLOCK_CELLS // k)

    def per_partition(batches):
        counter = np.zeros((k, k), dtype=np.int64)
        for pdf in batches:
            lists = [a for a in pdf[items_col].to_numpy() if a is not None and len(a) > 0]
            for start in range(0, len(lists), block):
                chunk = lists[start:start + block]
                lengths = np.fromiter((len(a) for a in chunk), dtype=np.int64, count=len(chunk))
                at = pd.Series(np.concatenate(chunk)).map(index).to_numpy(dtype=np.float64)
                known = ~np.isnan(at)
                x = np.zeros((len(chunk), k), dtype=np.float64)
                x[np.repeat(np.arange(len(chunk)), lengths)[known], at[known].astype(np.int64)] = 1.0
                counter += np.rint(x.T @ x).astype(np.int64)
        i, j = np.nonzero(np.triu(counter, 1))
        yield pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "n": counter[i, j]})

    partial = df.select(items_col).mapInPandas(per_partition, "i int, j int, n long")
    summed = partial.groupBy("i", "j").agg(F.sum("n").alias("rows"))
    names = F.array(*[F.lit(name) for name in items])
    return summed.select(F.element_at(names, F.col("i") + 1).alias("key_a"),
                         F.element_at(names, F.col("j") + 1).alias("key_b"), F.col("rows").cast("bigint"))
