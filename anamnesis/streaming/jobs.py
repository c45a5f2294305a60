"""Streaming jobs: daily intake counts, the current-case table and the current answers.

Each job reads case files as a stream, keeps its state across micro-batches
in the checkpoint, and returns the current result once every available file
is processed. Passing the same checkpoint and sink again resumes a stopped run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.plans.cases import CASE_COLUMNS
from anamnesis.plans.normalize import resolve_tokens
from anamnesis.plans.store import store_for
from anamnesis.sources.tables import table_path
from anamnesis.streaming.runner import BATCH_COLUMN, case_stream, latest_rows, run_update_stream, stream_folders

PAIR = ["source_file", "line_no"]
TRIPLE = [*PAIR, "delivered_at"]


def _utc_day(ts: str):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- daily intake

def daily_intake(triples: DataFrame) -> DataFrame:
    """Per UTC delivery day: rows received, new lines, corrections and exact repeats.

    ``triples`` holds one row per (source_file, line_no, delivered_at) with the
    number of rows delivered with it. A line is new on the day of its first
    delivery; every later delivery of it is a correction. Both counts are
    map-side combined aggregations, so a line delivered many times is never
    gathered into one task.
    """
    per_day = triples.groupBy(_utc_day("delivered_at").alias("delivery_day")).agg(
        F.sum("rows").alias("rows_received"), F.count(F.lit(1)).alias("_triples"))
    firsts = (triples.groupBy(*PAIR).agg(F.min("delivered_at").alias("_first"))
              .groupBy(_utc_day("_first").alias("delivery_day")).agg(F.count(F.lit(1)).alias("new_lines")))
    joined = per_day.join(firsts, on="delivery_day", how="left")
    new_lines = F.coalesce(F.col("new_lines"), F.lit(0)).cast("bigint")
    return joined.select("delivery_day", F.col("rows_received").cast("bigint"), new_lines.alias("new_lines"),
                         (F.col("_triples") - new_lines).alias("corrections"),
                         (F.col("rows_received") - F.col("_triples")).cast("bigint").alias("repeats"))


def run_daily_intake(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Count delivery triples as files arrive; return the per-day intake of everything seen so far."""
    stream = case_stream(spark, source)
    counts = stream.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("rows"))
    run_update_stream(counts, sink, checkpoint)
    triples = latest_rows(spark, sink, TRIPLE, "source_file string, line_no bigint, delivered_at timestamp, "
                                               "rows bigint")
    return daily_intake(triples)


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming case rows per delivery day, separating new lines, corrections and repeats, as a stream."""
    store_for(spark, data_dir)
    checkpoint, sink = stream_folders(spark, "daily_intake")
    return run_daily_intake(spark, table_path(data_dir, "case_rows"), checkpoint, sink)


# ---------------------------------------------------------------- current cases

def run_case_ingest(spark: SparkSession, source: str, checkpoint: str, sink: str) -> DataFrame:
    """Upsert arriving case rows into the current-case table keyed by (source_file, line_no).

    The state keeps, per line, the version with the greatest delivered_at,
    the first delivery and the distinct delivery instants, so late older
    versions never replace newer ones and repeats change nothing.
    """
    stream = case_stream(spark, source)
    latest = F.max_by(F.struct(*[F.col(c) for c in CASE_COLUMNS]), F.col("delivered_at"))
    state = stream.groupBy(*PAIR).agg(latest.alias("v"), F.min("delivered_at").alias("first_delivered_at"),
                                      F.collect_set("delivered_at").alias("stamps"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select(*PAIR, *[F.col(f"v.{c}").alias(c) for c in CASE_COLUMNS], "first_delivered_at",
                            F.size("stamps").cast("int").alias("versions"))
    run_update_stream(state, sink, checkpoint, shape)
    schema = ("source_file string, line_no bigint, age int, sex string, pathology string, evidences string, "
              "initial_evidence string, delivered_at timestamp, first_delivered_at timestamp, versions int")
    return latest_rows(spark, sink, PAIR, schema)


def ingest_case_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintained current-case table after every delivered row has been merged in."""
    store_for(spark, data_dir)
    checkpoint, sink = stream_folders(spark, "case_ingest")
    return run_case_ingest(spark, table_path(data_dir, "case_rows"), checkpoint, sink)


# ---------------------------------------------------------------- current answers

def run_answer_load(spark: SparkSession, source: str, catalogue_dir: str, checkpoint: str, sink: str) -> DataFrame:
    """Keep the answers of every line's current version as case files arrive.

    Each micro-batch resolves the evidence lists of the lines it changed
    (catalogue lookups are broadcast) and writes them tagged with their
    version; the result keeps, per line, only the answers of the greatest
    delivered_at, written once.
    """
    store = store_for(spark, catalogue_dir)
    stream = case_stream(spark, source)
    latest = F.max_by(F.struct("evidences", "delivered_at"), F.col("delivered_at"))
    state = stream.groupBy(*PAIR).agg(latest.alias("v"))
    answers_sink, versions_sink = os.path.join(sink, "answers"), os.path.join(sink, "versions")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cases = batch.select(*PAIR, F.col("v.evidences").alias("evidences"),
                             F.col("v.delivered_at").alias("delivered_at")).cache()
        resolved = resolve_tokens(store, cases, TRIPLE).where(F.col("reason").isNull())
        resolved.select(*TRIPLE, "position", "question_id", "option_id").write.mode("overwrite").parquet(
            os.path.join(answers_sink, f"{BATCH_COLUMN}={batch_id}"))
        cases.select(*TRIPLE).write.mode("overwrite").parquet(
            os.path.join(versions_sink, f"{BATCH_COLUMN}={batch_id}"))
        cases.unpersist()

    query = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
             .foreachBatch(write_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    versions = spark.read.parquet(versions_sink)
    current = versions.groupBy(*PAIR).agg(F.max("delivered_at").alias("delivered_at"))
    # The latest batch that wrote each current version holds its answers exactly once.
    writer = versions.join(current, on=TRIPLE, how="left_semi").groupBy(*TRIPLE).agg(
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    answers = spark.read.parquet(answers_sink).join(writer, on=[*TRIPLE, BATCH_COLUMN], how="left_semi")
    return answers.select(*PAIR, "position", "question_id", "option_id")


def stream_answer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answers of every line's current version after the whole case stream has arrived."""
    checkpoint, sink = stream_folders(spark, "answer_load")
    return run_answer_load(spark, table_path(data_dir, "case_rows"), data_dir, checkpoint, sink)
