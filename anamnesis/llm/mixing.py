"""Mix sources to target weights, in equal blocks of words.

Every source's documents are dealt into shards in a seeded order, so that a
source with a third of the corpus is spread over many tasks. The words of the
mix are handed out in blocks of equal size, first to the sources and then to
each source's shards, always to the highest quotient of weight by blocks
already won (Sainte-Lague). A shard fills its quota with one run of
consecutive blocks that starts at a seeded place and goes round its documents
as often as needed: all but the two documents at the ends are taken whole.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged

#: Weights dealt to the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 32
MAX_REPEATS = 3
#: A source has a shard for every so many words, until the corpus has MAX_SHARDS of them; then shards grow.
SHARD_WORDS = 1 << 15
MAX_SHARDS = 16_384

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Words due to each source: the total by weight, none above ``max_repeats`` times its own size.

    What a full source cannot take is shared among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_sources, left = set(range(len(sizes))), float(sum(sizes))
    while open_sources:
        share = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if share * weights[i] > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else share * weights[i]
        if not full:
            break
        open_sources -= set(full)
        left -= sum(targets[i] for i in full)
    return targets


def apportion(weights: Sequence[float], seats: int) -> list[int]:
    """``seats`` whole blocks shared by the method of Sainte-Lague; ties go to the earlier entry."""
    total = sum(weights)
    if not total or not seats:
        return [0] * len(weights)
    # Every entry surely wins the blocks whose quotient lies above this divisor; the rest are dealt one by one.
    spare = seats - len(weights) / 2
    won = [math.floor(w * spare / total + 0.5) if spare > 0 and w else 0 for w in weights]
    won = [max(0, n - 1) for n in won]
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, won)) if w > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(won)):
        _, i = queue[0]
        won[i] += 1
        heapq.heapreplace(queue, (-weights[i] / (2 * won[i] + 1), i))
    return won


def _seeded(seed: int, *columns: Column) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _row_key() -> Column:
    """A hash of all that the plan depends on: only rows that repeat each other share it, whatever their ids."""
    return F.xxhash64(*[part for c in ("doc_id", "source", "text") for part in (F.col(c).isNull(), F.col(c))])


def plan_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS,
             max_repeats: int = MAX_REPEATS, seed: int = 17) -> DataFrame:
    """What the mix takes of each document.

    Returns doc_id, row_key (its row's), source, size (its words), source_size,
    target (its source's, in words), taken (words taken, repeats counted), and
    how they are taken: ``rounds`` times the whole document, and once more the words
    from ``head_from`` to ``head_to`` and from ``tail_from`` to ``tail_to``
    (0-based, end exclusive). A null text has no words; a null source is a
    source of its own, last in order. The same documents, weights and seed
    always give the same mix, however they are partitioned.
    """
    spark = docs.sparkSession
    sized = staged(docs.select("doc_id", _row_key().alias("row_key"), "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                               .cast("long").alias("size")), "mix-sizes")

    name = F.coalesce("doc_id", "row_key")

    # One row per source comes to the driver, and later one per shard: at most MAX_SHARDS more than there are sources.
    totals = sorted(sized.groupBy("source").agg(F.sum("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in totals]
    dealt = [weights[i % len(weights)] for i in range(len(totals))]
    targets = source_targets(sizes, dealt, max_repeats)
    shard_words = max(SHARD_WORDS, math.ceil(sum(sizes) / MAX_SHARDS))
    blocks = apportion(targets, round(sum(sizes) / block_words))
    by_source = spark.createDataFrame(
        [(r[0], r[1], t, max(1, math.ceil(r[1] / shard_words))) for r, t in zip(totals, targets)],
        "of string, source_size long, target double, shards long")
    placed = (sized.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("shard", F.pmod(_seeded(seed, name), F.col("shards"))))

    found: dict[str | None, list[tuple[int, int]]] = {}
    for source, shard, words in placed.groupBy("source", "shard").agg(F.sum("size")).collect():
        found.setdefault(source, []).append((shard, words))
    quotas = []
    for row, source_blocks in zip(totals, blocks):
        shards = sorted(found.get(row[0], []))
        for (shard, words), n in zip(shards, apportion([w for _, w in shards], source_blocks)):
            quotas.append((row[0], shard, max(1, words), min(n * block_words, max_repeats * words)))
    quota = spark.createDataFrame(quotas, "of string, of_shard long, shard_words long, quota long")

    order = (Window.partitionBy("source", "shard").orderBy(_seeded(seed + 2, name), name, "row_key")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start, words = F.col("start"), F.col("shard_words")
    extra = F.col("quota") % words
    first = F.pmod(_seeded(seed + 1, F.col("source"), F.col("shard")), words)
    laid = (placed.join(F.broadcast(quota), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")))
            .withColumn("start", F.sum("size").over(order) - F.col("size"))
            .withColumn("rounds", F.expr("quota div shard_words"))
            .withColumn("first", first).withColumn("last", F.col("first") + extra))

    def within(low: Column, high: Column) -> tuple[Column, Column]:
        a = F.least(F.greatest(low - start, F.lit(0)), F.col("size"))
        return a, F.greatest(a, F.least(high - start, F.col("size")))

    # The run may go past the last document and on from the first one.
    tail, head = within(F.col("first"), F.col("last")), within(F.lit(0), F.col("last") - words)
    spans = laid.select("doc_id", "row_key", "source", "size", "source_size", "target", "rounds",
                        head[0].alias("head_from"), head[1].alias("head_to"),
                        tail[0].alias("tail_from"), tail[1].alias("tail_to"))
    taken = (F.col("rounds") * F.col("size") + F.col("head_to") - F.col("head_from")
             + F.col("tail_to") - F.col("tail_from"))
    return spans.withColumn("taken", taken)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a row for each whole or partial copy that the mix takes.

    A part of a text keeps its own white space. Documents without words are
    left out. Rows without an id, or with the same one, each take their own part. ``options`` are those of :func:`plan_mix`.
    """
    plan = plan_mix(docs, **options).where("taken > 0").select(
        F.col("row_key").alias("_row"), F.expr("""
            filter(concat(transform(sequence(0, rounds), i -> struct(0L AS a, if(i < rounds, size, 0L) AS b)),
                          array(struct(tail_from AS a, tail_to AS b), struct(head_from AS a, head_to AS b))),
                   x -> x.b > x.a)""").alias("_parts"), F.col("size").alias("_size"))
    # Rows that repeat each other share a key; the first of them takes the first of their plans, and so on.
    plans = plan.groupBy("_row").agg(F.collect_list(F.struct("_parts", "_size")).alias("_plans"))
    numbered = docs.withColumn("_row", _row_key()).withColumn(
        "_copy", F.row_number().over(Window.partitionBy("_row").orderBy("_row")))
    pieces = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{_WORD}"), F.lit(0))
    text = F.when(F.expr("_part.b - _part.a = _size"), F.col("text")).otherwise(
        F.array_join(F.slice(pieces, (F.col("_part.a") + 1).cast("int"),
                             (F.col("_part.b") - F.col("_part.a")).cast("int")), ""))
    taken = (numbered.join(plans, "_row").withColumn("_plan", F.get("_plans", F.col("_copy") - 1))
             .withColumn("_size", F.col("_plan._size")).withColumn("_part", F.explode("_plan._parts")))
    return taken.withColumn("text", text).select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the folder's ``documents`` a mix of the whole corpus's size takes."""
    return plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rounds", "head_from", "head_to",
        "tail_from", "tail_to")
