"""Keys and table maintenance: gap-free ids, upserts, idempotent inserts, audit stamps.

Plain Parquet cannot be updated in place, so every maintenance operator returns
a new snapshot that the caller writes in place of the old one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anamnesis.session import scratch_path

# Lookup tables at or below this many rows may be broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000

def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the planner falls back to a
    shuffled join instead of shipping an unbounded table to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _ranged(df: DataFrame, order_by: list, partitions: int | None) -> DataFrame:
    """``df`` dealt into ranges of the order key, written to the shared folder and read back.

    ``_part`` numbers the ranges in order and ``_position`` the rows within one.
    Both are fixed by the written files: range boundaries come from a sample, so
    computing them again could place rows differently.
    """
    spark = df.sparkSession
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    ranged = (
        df.repartitionByRange(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_position", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    )
    path = scratch_path(spark, "ranges")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def _with_earlier(ranged: DataFrame, **sums: Column) -> DataFrame:
    """``ranged`` with, for each sum, its value over all earlier ranges; one row per range is broadcast."""
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_part").agg(*[value.alias(name) for name, value in sums.items()])
    offsets = totals.select("_part", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in sums])
    return ranged.join(F.broadcast(offsets), "_part")


def assign_ids(df: DataFrame, order_by: list, name: str = "id", start: int = 0,
               partitions: int | None = None) -> DataFrame:
    """Gap-free row numbers ``start, start + 1, ...`` in ascending ``order_by`` order.

    ``order_by`` must be unique per row. A single global window would pull all
    rows into one task, so instead rows are range-partitioned on the order key
    (hot values of a leading column are split across partitions by the later
    columns), sorted inside each partition, and numbered by their position
    plus the number of rows in all earlier partitions. Ids are deterministic on rerun.
    """
    numbered = _with_earlier(_ranged(df, order_by, partitions), _before=F.count(F.lit(1)))
    return numbered.select((F.col("_before") + F.col("_position") + start).cast("bigint").alias(name),
                           *[c for c in df.columns if c != name])


def number_blocks(df: DataFrame, block: list[str], order_by: str, size: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``size`` over all rows before each one, by ``block`` and then ``order_by``.

    For rows that already lie in bounded blocks, such as ranges of a whole
    number: each block is summed by itself and shifted by the totals of all
    earlier blocks. Rows are shuffled once, not at all if they are partitioned by
    ``block``, and nothing is written.
    """
    totals = running_totals(df.groupBy(*block).agg(F.sum(size).alias("_size")), block, ["_size"], partitions=1)
    earlier = broadcast_bounded(totals.select(*[F.col(c).alias(f"_of_{c}") for c in block],
                                              (F.col("_size_cum") - F.col("_size")).alias("_before")))
    within = Window.partitionBy(*block).orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = df.withColumn("_within", F.sum(size).over(within) - size)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in block]
    return summed.join(earlier, same).select(*df.columns, (F.col("_within") + F.col("_before")).cast("bigint").alias(name))


def upsert(target: DataFrame | None, source: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Insert or update by ``key``; among rows sharing a key, the greatest ``order_by`` wins.

    Target rows without a newer source row are kept. ``max_by`` aggregates
    partially, so a hot key never lands whole in one task.
    """
    combined = source if target is None else target.unionByName(source.select(*target.columns))
    rest = [c for c in combined.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order_by))
    return combined.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``source`` whose ``keys`` are not yet in ``target``, distinct; a rerun adds nothing."""
    fresh = source.dropDuplicates(keys)
    if target is None:
        return fresh
    return fresh.join(target.select(*keys), on=keys, how="left_anti")


def update_from(target: DataFrame, source: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Set ``columns`` on target rows that have a matching ``key`` in ``source``; others keep theirs."""
    src = source.select(F.col(key), *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, on=key, how="left")
    sets = {c: F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)) for c in columns}
    return joined.select(*[sets.get(c, F.col(c)).alias(c) for c in target.columns])


def with_audit(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add ``created_at`` and ``updated_at``, one instant shared by every row of the job."""
    instant = now or dt.datetime.now(dt.timezone.utc)
    stamp: Column = F.lit(instant).cast("timestamp")
    return df.withColumn("created_at", stamp).withColumn("updated_at", stamp)


def running_totals(df: DataFrame, order_by: list, columns: list[str], suffix: str = "_cum",
                   partitions: int | None = None) -> DataFrame:
    """Inclusive running sums of ``columns`` in ascending ``order_by`` order (unique per row).

    Like ``assign_ids``: rows are range-partitioned on the order key, summed
    within each range, and shifted by the totals of all earlier ranges.
    """
    shifted = _with_earlier(_ranged(df, order_by, partitions), **{f"_before_{c}": F.sum(c) for c in columns})
    window = Window.partitionBy("_part").orderBy("_position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return shifted.select(*df.columns, *[
        (F.sum(c).over(window) + F.col(f"_before_{c}")).alias(f"{c}{suffix}") for c in columns])
