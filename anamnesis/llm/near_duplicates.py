"""Groups of documents whose word shingles overlap by a Jaccard similarity of 0.8 or more.

Each document is a query against inverted lists (T-occurrence search). To reach
the required overlap a partner must occur in T of the query's lists, so up to
T - 1 lists may be set aside: the longest ones, such as those of a passage that
thousands of documents share. Only the short lists are merged for candidates;
all shingles of a candidate are then looked up by binary search (DivideSkip).

T depends on both sizes. Lists are ordered by length, the same way for every
document, so the shingles that two documents share all come after the first
list they meet in. A pair is a candidate only where enough shingles are left
from there on. That keeps apart the many texts that resemble each other but
fall short of the threshold: they differ in their rare shingles, and what they
share lies in long lists.

Most documents have no partner. To spare their shingles the shuffle, a first
pass looks at the SKETCH smallest shingle hashes of each document, a random
sample. Of a pair at similarity 0.8, each of the union's smallest hashes is
shared with probability 0.8; that fewer than OVERLAP of SKETCH are shared
happens to one such pair in 10**10.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged
from anamnesis.llm.words import mix, text_bytes, window_hashes, word_hashes

SHINGLE_WORDS = 5
SKETCH = 96
OVERLAP = 44
SIMILAR_PERCENT = 80


def shingle_set(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run, one without words is empty."""
    words = word_hashes(text)
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x) for x in batch.column("text").to_pylist()]
        digests = [pa.array(np.array([mix(s ^ np.uint64(salt)).sum(dtype=np.uint64) for s in sets], np.uint64)
                            .view(np.int64), pa.int64()) for salt in (1, 2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *digests,
             pa.array([s[:SKETCH].view(np.int64) for s in sets], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x).tobytes() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            short, long = (a, b) if len(a) < len(b) else (b, a)
            found = np.searchsorted(long, short)
            common = int(np.count_nonzero(long[np.minimum(found, len(long) - 1)] == short))
            linked.append(100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles").to_pylist()):
            tokens = np.frombuffer(shingles, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([node] * len(tokens), pa.int64()), pa.array(tokens, pa.int64())], ["node", "token"])


def _sketch_overlap(size: str) -> Column:
    """How many sketch hashes a document with so many shingles shares with any partner.

    Documents of up to 80 % of SKETCH shingles, and all their partners, have
    every shingle in the sketch; there the bound is exact.
    """
    exact = F.ceil(F.col(size) * SIMILAR_PERCENT / 100)
    return F.when(F.col(size) * 100 <= SKETCH * SIMILAR_PERCENT, exact).otherwise(F.lit(OVERLAP).cast("long"))


def _can_be_similar(a: str, b: str) -> Column:
    """Whether two members (n_shingles, left) of a list have enough shingles left in it and in longer lists."""
    return F.expr(f"least({a}.left, {b}.left) * {100 + SIMILAR_PERCENT}"
                  f" >= ({a}.n_shingles + {b}.n_shingles) * {SIMILAR_PERCENT}")


def connected_components(links: DataFrame) -> DataFrame:
    """For every ``node`` of the links (a, b): ``component``, the smallest node it is connected with.

    Labels spread along links, and each node also takes over the label of its
    label, so that long chains close in few rounds.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        heard = (both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "heard").alias("component"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        spread = staged(nearer.join(further, F.col("component") == F.col("via")).select(
            "node", "before", F.least("component", "further").alias("component")), "labels")
        if spread.where("component < before").isEmpty():
            return spread.select("node", "component")
        labels = spread.select("node", "component")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles (distinct shingles) and component_id.

    Two documents are linked if their shingle sets have a Jaccard similarity
    of at least 0.8; component_id is the smallest doc_id that links lead to,
    its own included. Words are split at ASCII white space with A-Z
    lower-cased. Texts without words, and nulls, are linked with nothing.
    """
    texts = text_bytes(docs)
    sets = staged(texts.mapInArrow(
        _sketches, "doc_id long, n_shingles long, digest_a long, digest_b long, sketch array<long>"), "shingle-sketches")
    key = ["digest_a", "digest_b", "n_shingles"]
    # Documents with equal sets are one node from here on, however many there are.
    nodes = staged(sets.where("n_shingles > 0").groupBy(*key)
                   .agg(F.min("doc_id").alias("node"), F.any_value("sketch").alias("sketch")), "shingle-nodes")

    listed = nodes.select("node", "n_shingles", F.explode("sketch").alias("token"))
    repeated = listed.groupBy("token").count().where("count > 1").select("token")
    involved = (listed.join(repeated, "token").groupBy("node", "n_shingles").count()
                .where(F.col("count") >= _sketch_overlap("n_shingles")).select(F.col("node").alias("doc_id")))
    full = staged(texts.join(involved, "doc_id", "left_semi").mapInArrow(_full_sets, "node long, shingles binary"),
                  "shingle-sets")

    # Lists of one document hold no partner. The rest are ordered by length, and the longest T - 1 are set aside.
    postings = full.mapInArrow(_shingle_rows, "node long, token long")
    lengths = postings.groupBy("token").agg(F.count(F.lit(1)).alias("length")).where("length > 1")
    ordered = (postings.join(lengths, "token").groupBy("node")
               .agg(F.array_sort(F.collect_list(F.struct("length", "token"))).alias("lists"),
                    F.sum("length").alias("shared"))
               .join(nodes.select("node", "n_shingles"), "node"))
    short = staged(ordered.select("node", "n_shingles", "shared", F.size("lists").alias("shareable"),
                                  F.posexplode("lists").alias("place", "list"))
                   .withColumn("left", F.col("shareable") - F.col("place"))
                   .where(f"left * 100 >= n_shingles * {SIMILAR_PERCENT}")
                   .select("list.token", F.struct("node", "n_shingles", "left", "shared").alias("member")), "short-lists")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs (a, b) that are similar, decided on all shingles of both."""
        for end in "ab":
            pairs = pairs.join(full.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
        return pairs.select("a", "b", "set_a", "set_b").mapInArrow(_similar, "a long, b long")

    # First compare each list's members with one of them only, the one that shares most shingles with others: of a
    # group of copies that is the text they were made from, or the nearest to it. That joins most of a large group.
    hubs = short.groupBy("token").agg(F.max_by("member", F.struct("member.shared", "member.node")).alias("hub"))
    star = staged(short.join(hubs, "token").where((F.col("member.node") != F.col("hub.node")) & _can_be_similar("member", "hub"))
                  .select(F.least("member.node", "hub.node").alias("a"), F.greatest("member.node", "hub.node").alias("b"))
                  .distinct(), "first-pairs")
    links = staged(linked(star), "first-links")
    groups = connected_components(links)

    # Then every pair that shares a short list and is not connected yet.
    placed = short.join(groups, F.col("member.node") == F.col("node"), "left").select(
        "token", "member", F.coalesce("component", "member.node").alias("part"))
    mixed = placed.groupBy("token").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = staged(placed.join(mixed, "token").select("token", "member", "part"), "lists-apart")
    other = apart.select("token", F.col("member").alias("partner"), F.col("part").alias("partner_part"))
    rest = (apart.join(other, "token")
            .where(F.expr("member.node < partner.node AND part <> partner_part") & _can_be_similar("member", "partner"))
            .select(F.col("member.node").alias("a"), F.col("partner.node").alias("b")).distinct())
    more = staged(linked(rest.join(star, ["a", "b"], "left_anti")), "further-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    found = nodes.join(groups, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return sets.join(found, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, without those that belong to the group of a smaller doc_id.

    Of rows with the same doc_id and text, one stays.
    """
    surplus = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id")
    kept = docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)
    repeated = staged(docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id"),
                      "repeated-ids")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(single).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every one of the folder's ``documents``."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
