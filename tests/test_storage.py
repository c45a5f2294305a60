"""Results hold whatever else the session does, and wherever and whenever the tables were delivered."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from anamnesis.plans import cases, commute, exploration


def rows(df):
    return sorted(map(str, df.collect()))


def test_results_stay_right_after_another_stage_is_built(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(small_dir, folder)
    curve, balanced = commute.roc_curve(spark, folder), commute.smote_balance(spark, folder)
    before = rows(curve), rows(balanced)
    exploration.pathology_frequency(spark, folder).count()  # builds several stages
    assert (rows(curve), rows(balanced)) == before
    assert balanced.groupBy("late_kind").count().select("count").distinct().count() == 1


def test_new_delivery_is_seen_and_schemes_are_kept(spark, small_dir, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    source = spark.read.parquet(f"{small_dir}/case_rows.parquet").orderBy("source_file", "line_no", "delivered_at")
    source.limit(20).write.parquet(f"{folder}/case_rows.parquet")
    first = cases.merge_case_files(spark, f"file://{folder}").count()
    source.where(F.col("source_file") == source.agg(F.max("source_file")).first()[0]).write.mode("append").parquet(
        f"{folder}/case_rows.parquet")
    assert cases.merge_case_files(spark, f"file://{folder}").count() > first
