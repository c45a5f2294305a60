"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "anamnesis",
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for this library: UTC, AQE on, UI off, Arrow on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster this setting must be given; jobs write their intermediate
    tables there so that lineage is cut on storage every executor can read.
    Only a local-mode session without the setting gets a fresh scratch folder
    of its own, which is then recorded in the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    conf = spark.conf.get(_CHECKPOINT_CONF, None) or sc.getConf().get(_CHECKPOINT_CONF, None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage shared by all executors")
        conf = tempfile.mkdtemp(prefix="anamnesis-checkpoint-")
        spark.conf.set(_CHECKPOINT_CONF, conf)
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, "anamnesis", *parts, uuid.uuid4().hex)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later steps don't compute it again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lasting_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` itself, which all applications with that setting share."""
    own = checkpoint_root(spark)
    return spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(_CHECKPOINT_CONF) or own


def spread_for_iterations(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the application has task slots.

    Iterative fits make one pass over their cached input per step. A small
    input that was written as a single file reads back as one partition and
    would run every step in one task; such input is dealt round-robin over
    the task slots once, before caching. Input with enough partitions, as
    any large table has, is returned unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
