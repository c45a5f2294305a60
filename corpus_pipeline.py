"""From raw documents to token files: filter by quality, drop near copies and benchmark leaks, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anamnesis.llm import decontaminate, mixing, near_duplicates, quality, token_files
from anamnesis.llm.staging import staged


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text the classifier accepts; it learns from the folder's labels and all its documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT ({quality.held_out()})")
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target proportions; scarce ones are repeated, plentiful ones cut."""
    return mixing.mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the mix, and where each document's ids lie in them."""
    return token_files.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each reads the table that the one before has written."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
