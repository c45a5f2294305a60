"""Materialised stages shared by the jobs of one data folder.

The clinical jobs form a chain: current cases, the nine normalised tables, the
long table, patient profiles, features. Each stage is computed once per Spark
application and written as Parquet; later jobs read it back. Writing cuts the
lineage (a lost executor re-reads files instead of recomputing the chain), gives
the planner real statistics, and lets later scans prune columns and push filters
down.

The tables have a lasting place for each data folder: a rerun replaces them, and
other applications find them there (``tables_of``).
"""

from __future__ import annotations

import hashlib
import os
import re
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from anamnesis.session import lasting_root
from anamnesis.sources.tables import read_table
from anamnesis.sources.versions import TableFolder

_LOCK = threading.RLock()
_STORES: dict[tuple, "StageStore"] = {}


def location(path: str) -> str:
    """An absolute path; one with a scheme, such as hdfs://, stays as it is."""
    return path if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of change of every table file of a folder, on whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for table in files.listStatus(path):
        for file in files.listStatus(table.getPath()) if table.isDirectory() else [table]:
            found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def tables_of(spark: SparkSession, data_dir: str) -> TableFolder:
    """The lasting tables that jobs have built from a data folder, whichever application ran them."""
    key = hashlib.sha256(location(data_dir).encode()).hexdigest()[:16]
    return TableFolder(spark, os.path.join(lasting_root(spark), "anamnesis-tables", key))


class StageStore:
    """Stages of one data folder within one Spark application."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = location(data_dir)
        self.tables = tables_of(spark, data_dir)
        self._paths: dict[str, str] = {}
        self._small: dict[str, object] = {}

    def table(self, name: str) -> DataFrame:
        """A source table of the data folder."""
        return read_table(self.spark, self.data_dir, name)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Stage ``name``: built on first use, when it replaces the table of an earlier run, and read afterwards."""
        with _LOCK:
            path = self._paths.get(name)
            if path is None:
                sc = self.spark.sparkContext
                previous = sc.getLocalProperty("spark.job.description")
                sc.setJobDescription(f"stage {name}")
                try:
                    path = self.tables.write({name: build()})[name]
                finally:
                    sc.setJobDescription(previous)
                self._paths[name] = path
        return self.spark.read.parquet(path)

    def value(self, name: str, build: Callable[[], object]) -> object:
        """A small driver-side value (such as a vocabulary), computed once."""
        with _LOCK:
            if name not in self._small:
                self._small[name] = build()
            return self._small[name]


def store_for(spark: SparkSession, data_dir: str) -> StageStore:
    """The stage store of ``data_dir`` in the current Spark application, a new one once its tables have changed."""
    data_dir = location(data_dir)
    key = (spark.sparkContext.applicationId, data_dir, input_version(spark, data_dir))
    with _LOCK:
        store = _STORES.get(key)
        if store is None:
            store = StageStore(spark, data_dir)
            _STORES[key] = store
        return store
