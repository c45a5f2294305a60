"""Readers for the study's Parquet tables, each with an explicit schema.

An explicit schema keeps types stable whatever the files infer, and lets the
scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CASE_ROWS_SCHEMA = (
    "source_file string, line_no bigint, age int, sex string, pathology string, "
    "evidences string, initial_evidence string, delivered_at timestamp"
)
PATHOLOGY_CATALOG_SCHEMA = (
    "cond_key string, icd10_id string, name_en string, name_fr string, severity int, "
    "symptoms array<string>, antecedents array<string>"
)
EVIDENCE_CATALOG_SCHEMA = (
    "evidence_key string, question_en string, code_question string, data_type string, "
    "default_value string, value_meaning array<struct<code: string, en: string>>"
)
COMMUTE_TRIPS_SCHEMA = (
    "trip_id bigint, student string, late int, late_kind string, dist_km double, lights int"
)

SCHEMAS = {
    "case_rows": CASE_ROWS_SCHEMA,
    "pathology_catalog": PATHOLOGY_CATALOG_SCHEMA,
    "evidence_catalog": EVIDENCE_CATALOG_SCHEMA,
    "commute_trips": COMMUTE_TRIPS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
