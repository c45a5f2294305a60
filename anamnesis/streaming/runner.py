"""Shared plumbing: read case files as a stream, run to completion, read the current state."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from anamnesis.session import checkpoint_root
from anamnesis.sources.tables import CASE_ROWS_SCHEMA

BATCH_COLUMN = "batch_id"


def case_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Case-row files under ``path`` (a folder or one file) as a stream, with the declared schema.

    A micro-batch takes all files that have arrived, or ``files_per_trigger`` of them.
    """
    reader = spark.readStream.schema(CASE_ROWS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # A single file is read through a one-name glob: the stream source needs a folder otherwise.
        path = os.path.join(os.path.dirname(os.path.abspath(path)), "{" + os.path.basename(path) + "}")
    return reader.parquet(path)


def stream_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh (checkpoint, sink) pair of folders for one run of ``job`` under the shared checkpoint root."""
    base = os.path.join(checkpoint_root(spark), "anamnesis-streams", job, uuid.uuid4().hex)
    return os.path.join(base, "checkpoint"), os.path.join(base, "sink")


def run_update_stream(aggregated: DataFrame, sink: str, checkpoint: str,
                      transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run a streaming aggregation in update mode until all available input is processed.

    Each micro-batch's changed rows, optionally transformed, are written to
    ``sink/batch_id=<id>``; a replayed batch overwrites its own folder.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(sink, f"{BATCH_COLUMN}={batch_id}"))

    query = (aggregated.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_rows(spark: SparkSession, sink: str, key: list[str], schema: str) -> DataFrame:
    """The row written by the latest batch for every key of the sink."""
    try:
        rows = spark.read.parquet(sink)
    except AnalysisException:
        # No micro-batch has written yet: the stream had no input.
        return spark.createDataFrame([], schema)
    # A key appears once per batch; max_by combines on the map side, so a key
    # changed in many batches is reduced before the shuffle.
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    rest = [c for c in columns if c not in key]
    if not rest:
        return rows.select(*columns).distinct()
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col(BATCH_COLUMN)).alias("_latest"))
    return latest.select(*[F.col(c) if c in key else F.col(f"_latest.{c}").alias(c) for c in columns])
