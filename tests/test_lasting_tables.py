"""Tables that outlive an application, catalogue releases loaded into them, and merged CSV files."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from anamnesis.plans.releases import load_release
from anamnesis.sources.versions import TableFolder

_JOB = """
import sys
from anamnesis.plans import normalize
from anamnesis.plans.store import tables_of
from anamnesis.session import build_session

spark = build_session("local[2]", 2, extra={"spark.checkpoint.dir": sys.argv[1], "spark.driver.memory": "2g"})
held = tables_of(spark, sys.argv[2]).read("pathologies")
print("before", None if held is None else held.count())
print("after", normalize.load_pathologies(spark, sys.argv[2]).count())
"""


def test_a_second_application_finds_and_replaces_the_tables(small_dir, tmp_path):
    run = lambda: subprocess.run([sys.executable, "-c", _JOB, str(tmp_path), small_dir], capture_output=True, text=True,
                                 env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, check=True).stdout.split()
    first, second = run(), run()
    assert first[:2] == ["before", "None"] and second == ["before", first[3], "after", first[3]]


def test_a_stopped_write_leaves_the_old_tables(spark, tmp_path):
    tables = TableFolder(spark, str(tmp_path / "home"))
    assert tables.read("a") is None
    tables.write({"a": spark.range(3), "b": spark.range(1)})
    failing = spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.write({"a": spark.range(9), "b": failing})
    assert (tables.read("a").count(), tables.read("b").count()) == (3, 1)
    old = tables.read("a")
    tables.write({"a": old.union(spark.range(2))})  # built from its own current version
    assert (old.count(), tables.read("a").count(), tables.names()) == (3, 5, ["a", "b"])


def test_releases_update_and_add_but_keep_ids(spark, tmp_path):
    schema = ("cond_key string, icd10_id string, name_en string, name_fr string, severity int, symptoms array<string>, "
              "antecedents array<string>")
    old = spark.createDataFrame([("Cold", "j00", "Cold", "Rhume", 4, ["cough", "Sore throat"], []),
                                 ("Flu", "j10", "Flu", "Grippe", 3, ["cough"], ["travel"])], schema)
    new = spark.createDataFrame([("Flu", "J10", "Influenza", "Grippe", 3, ["cough", "fever"], ["cough"]),
                                 ("Mumps", "B26", None, "Oreillons", 3, [], ["travel"])], schema)
    tables = TableFolder(spark, str(tmp_path))
    load_release(tables, old)
    report = {r.row_key: (r.condition_id, r.name, r.severity, r.change) for r in load_release(tables, new).collect()}
    assert report == {
        "J00": (None, "cold", 4, "kept"), "J10": (None, "influenza", 3, "updated"), "B26": (None, None, 3, "inserted"),
        "symptom:cough": (1, None, None, "unchanged"), "symptom:sore_throat": (2, None, None, "kept"),
        "antecedent:travel": (3, None, None, "unchanged"), "symptom:fever": (4, None, None, "inserted"),
        "antecedent:cough": (5, None, None, "inserted")}
    stored = {name: sorted(map(tuple, tables.read(name).collect()), key=str) for name in tables.names()}
    again = load_release(tables, new)
    assert again.where("change IN ('inserted', 'updated')").isEmpty()
    assert {name: sorted(map(tuple, tables.read(name).collect()), key=str) for name in tables.names()} == stored
