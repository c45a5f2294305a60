"""Exact duplicates of texts, kept track of by a stateful stream.

Each text's digest is a key of the stream's state, which lies in RocksDB on
disk and never expires: per digest the number of rows seen, and the identifier
and location of the row to keep. Documents that arrive later are compared with
all that came before. Where a digest occurred more than once, the full texts
behind it are read again and compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.llm.staging import staged
from anamnesis.session import scratch_path

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would each reserve megabytes for their logs.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_UPPER = "".join(map(chr, range(65, 91)))


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; a null text is empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def sha256(text: Column) -> Column:
    """The digest by which texts are told apart before their bytes are compared."""
    return F.sha2(text, 256)


def _located(spark: SparkSession, path: str) -> DataFrame:
    """Every row's doc_id and normalised text, with the file and row where it is found."""
    return spark.read.parquet(path).select(
        "doc_id", normalised(F.col("text")).alias("text"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def update_state(spark: SparkSession, digests: str, checkpoint: str) -> DataFrame:
    """Feed the digest files that ``checkpoint`` has not seen yet to its stream; returns the state.

    The state has a row per digest: ``digest``, ``group_size`` (rows seen) and
    ``keep``, the doc_id, file and row of the copy with the largest doc_id.
    """
    before = {key: spark.conf.get(key, None) for key in _STATE_SETTINGS}
    for key, value in _STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        rows = spark.readStream.schema("doc_id long, digest string, file string, row long").parquet(digests)
        seen = rows.groupBy("digest").agg(F.count(F.lit(1)), F.max(F.struct("doc_id", "file", "row")))
        (seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        return staged(spark.read.format("statestore").load(checkpoint).select(
            "key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("keep")), "duplicates-seen")
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def find_duplicates(spark: SparkSession, path: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For each row of the Parquet table at ``path``: which row of its group of equal texts stays.

    Returns doc_id, keep_id, group_size, kept and digest. Texts are equal if
    they are identical once A-Z are lower-cased; null and empty texts are equal.
    The largest doc_id of a group stays; if several rows have it, one of them.
    Texts that differ are kept apart even where their digests are equal.
    """
    located = _located(spark, path)
    digests = located.select("doc_id", digest(F.col("text")).alias("digest"), "file", "row")
    folder = scratch_path(spark, "llm", "digests")
    digests.write.parquet(folder)
    digests = spark.read.schema(digests.schema).parquet(folder)
    if digests.isEmpty():
        return digests.selectExpr("doc_id", "doc_id AS keep_id", "0L AS group_size", "true AS kept", "digest")
    state = update_state(spark, folder, scratch_path(spark, "llm", "duplicate-state"))
    grouped = digests.join(state, "digest")

    # Hits: read the full texts of all rows that share a digest, and see whether each digest stands for one text.
    hits = grouped.where("group_size > 1").select("file", "row", "digest")
    texts = located.join(hits, ["file", "row"])
    mixed = staged(texts.groupBy("digest", "text").count().groupBy("digest").count().where("count > 1")
                   .select("digest"), "digest-collisions")
    if not mixed.isEmpty():
        unlike = texts.join(mixed, "digest")
        groups = unlike.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("group_size"),
                                                      F.max(F.struct("doc_id", "file", "row")).alias("keep"))
        grouped = grouped.join(mixed, "digest", "left_anti").unionByName(
            unlike.join(groups, ["digest", "text"]).select(*grouped.columns))
    return grouped.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))).alias("kept"), "digest")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every one of the folder's ``documents``."""
    return find_duplicates(spark, f"{data_dir}/documents.parquet").withColumnRenamed("digest", "text_sha256")
