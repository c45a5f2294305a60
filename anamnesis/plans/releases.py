"""Load releases of the pathology catalogue one after another into tables that are kept.

A release updates the pathologies it names and adds new ones; it adds conditions
that are not there yet, and leaves the ids of known ones alone. What it no longer
names stays, since earlier cases refer to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anamnesis.operators.keys import insert_if_absent, upsert
from anamnesis.plans import catalogue as cat
from anamnesis.sources.versions import TableFolder


def _upserted(known: DataFrame | None, release: DataFrame) -> DataFrame:
    fresh = release.withColumn("_release", F.lit(1))
    held = None if known is None else known.withColumn("_release", F.lit(0))
    return upsert(held, fresh, ["icd10_code"], "_release").select("icd10_code", "name", "severity")


def _extended(known: DataFrame | None, release: DataFrame) -> DataFrame:
    """Known conditions and new ones, numbered on from the largest id: symptoms first, then antecedents, by slug."""
    fresh = insert_if_absent(known, release.select("slug", "kind"), ["slug", "kind"])
    last = 0 if known is None else known.agg(F.max("condition_id")).first()[0] or 0
    numbered = cat.number_small(fresh, [F.col("kind") != cat.KIND_SYMPTOM, "slug"], "condition_id", start=last + 1)
    return numbered if known is None else known.unionByName(numbered)


def load_release(tables: TableFolder, catalogue: DataFrame) -> DataFrame:
    """Load one release into ``pathologies`` and ``conditions`` and report every row that they hold then.

    Both tables change in one step. The report names each row by ``row_key``
    (its code, or kind and slug) and says whether the release ``inserted`` or
    ``updated`` it, found it ``unchanged``, or does not name it (``kept``).
    Loading a release again changes nothing.
    """
    before = {name: tables.read(name) for name in ("pathologies", "conditions")}
    release = {"pathologies": cat.build_pathologies(catalogue), "conditions": cat.build_conditions(catalogue)}
    paths = tables.write({"pathologies": _upserted(before["pathologies"], release["pathologies"]),
                          "conditions": _extended(before["conditions"], release["conditions"])})
    parts = []
    for name, key in (("pathologies", F.col("icd10_code")), ("conditions", F.concat_ws(":", "kind", "slug"))):
        def shaped(table: DataFrame) -> DataFrame:
            columns = [F.col(c) if c in table.columns else F.lit(None).cast(kind).alias(c)
                       for c, kind in (("condition_id", "bigint"), ("name", "string"), ("severity", "int"))]
            return table.select(F.lit(name).alias("table_name"), key.alias("row_key"), *columns)

        after = shaped(tables.spark.read.parquet(paths[name]))
        held = after.limit(0) if before[name] is None else shaped(before[name])
        held = held.select("row_key", F.struct("name", "severity").alias("_held"))
        named = shaped(release[name]).select("row_key", F.lit(True).alias("_named"))
        change = (F.when(F.col("_held").isNull(), "inserted").when(F.col("_named").isNull(), "kept")
                  .when(~F.struct("name", "severity").eqNullSafe(F.col("_held")), "updated").otherwise("unchanged"))
        parts.append(after.join(held, "row_key", "left").join(named, "row_key", "left")
                     .select(*after.columns, change.alias("change")))
    return parts[0].unionByName(parts[1])
