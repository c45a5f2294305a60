"""Tables that outlive the application that writes them.

A folder holds named tables. Each write adds a new version beside the old one and
then a small manifest that names the current version of every table, so that
readers see all tables of a change at once, and a stopped write leaves the old
ones in place. Versions that are no longer current stay until somebody deletes
them: a reader may still be at them.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_MANIFESTS = "_manifests"


class TableFolder:
    """The named tables of one folder, on any storage that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _latest(self) -> tuple[int, dict[str, str]]:
        """Number and contents of the newest manifest."""
        folder = self._path(os.path.join(self.folder, _MANIFESTS))
        if not self._files.exists(folder):
            return 0, {}
        names = [f.getPath().getName() for f in self._files.listStatus(folder)]
        newest = max((n for n in names if n.endswith(".json")), default=None)
        if newest is None:
            return 0, {}
        stream = self._files.open(self._path(folder, newest))
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(newest.removesuffix(".json")), json.loads(text)

    def names(self) -> list[str]:
        """The tables that can be read."""
        return sorted(self._latest()[1])

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None if there is none. Later writes don't change what it reads."""
        version = self._latest()[1].get(name)
        return None if version is None else self.version(name, version)

    def version(self, name: str, version: str) -> DataFrame:
        """A version of a table, whether or not it is the current one."""
        return self.spark.read.parquet(os.path.join(self.folder, name, version))

    def add(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Write new versions and name them; readers see them once ``switch`` has made them the current ones."""
        versions = {name: uuid.uuid4().hex for name in tables}
        for name, table in tables.items():
            table.write.parquet(os.path.join(self.folder, name, versions[name]))
        return versions

    def write(self, tables: dict[str, DataFrame]) -> dict[str, str]:
        """Replace the tables, all in one step, and say where the new versions lie; other tables stay as they are.

        A table may be built from its own current version. If another writer has
        changed the folder in the meantime, its change to other tables is kept.
        """
        added = self.add(tables)
        self.switch(added)
        return {name: os.path.join(self.folder, name, version) for name, version in added.items()}

    def switch(self, added: dict[str, str]) -> None:
        """Make these versions the current ones, all in one step."""
        folder = self._path(os.path.join(self.folder, _MANIFESTS))
        self._files.mkdirs(folder)
        draft = self._path(folder, f"{uuid.uuid4().hex}.draft")
        while True:
            number, current = self._latest()
            stream = self._files.create(draft, True)
            stream.write(bytearray(json.dumps(current | added, sort_keys=True).encode()))
            stream.close()
            target = self._path(folder, f"{number + 1:012d}.json")
            # A manifest of that number means that somebody else was faster: start from theirs.
            if not self._files.exists(target) and self._files.rename(draft, target):
                return
