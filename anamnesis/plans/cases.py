"""Current case rows: merge deliveries, upsert corrections, validate, sample.

A delivered line is identified by (source_file, line_no). Files can be
delivered again with corrections, and can land late; the version with the
greatest ``delivered_at`` is the current one and exact repeats collapse into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anamnesis.functions import keyed_uniform, parse_list, slug
from anamnesis.operators.keys import broadcast_bounded, number_blocks
from anamnesis.plans.store import StageStore, store_for

CASE_COLUMNS = ["age", "sex", "pathology", "evidences", "initial_evidence", "delivered_at"]
CURRENT_CASE_COLUMNS = ["case_id", "source_file", "line_no", *CASE_COLUMNS]


#: Lines of one file that are numbered together.
LINES_TOGETHER = 100_000


def _latest(case_rows: DataFrame, line: list[str]) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(c) for c in CASE_COLUMNS]), F.col("delivered_at"))
    return case_rows.groupBy(*line).agg(latest.alias("v")).select(*line, *[F.col(f"v.{c}").alias(c) for c in CASE_COLUMNS])


def current_versions(case_rows: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): the version with the greatest delivered_at.

    ``max_by`` aggregates partially on the map side, so repeats of a line are
    reduced before the shuffle and a line delivered many times costs little.
    """
    return _latest(case_rows, ["source_file", "line_no"])


def in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_block``, the number of the block of neighbouring lines that each lies in."""
    return rows.withColumn("_block", F.floor(F.col("line_no") / F.lit(LINES_TOGETHER)))


def _numbered(blocks: DataFrame) -> DataFrame:
    return number_blocks(blocks, ["source_file", "_block"], "line_no", F.lit(1), "case_id").select(*CURRENT_CASE_COLUMNS)


def merge_versions(case_rows: DataFrame) -> DataFrame:
    """The current version of every line with its case_id.

    Neighbouring lines of a file are brought together once, which serves both to
    find the latest versions and to number them.
    """
    together = in_blocks(case_rows).repartition("source_file", "_block")
    return _numbered(_latest(together, ["source_file", "_block", "line_no"]))


def current_cases(store: StageStore) -> DataFrame:
    """The merged current-case table of a data folder (materialised once)."""
    return store.stage("current_cases", lambda: merge_versions(store.table("case_rows")))


def merge_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All delivered case rows merged into one current table with gap-free case ids."""
    return current_cases(store_for(spark, data_dir))


def version_history(case_rows: DataFrame) -> DataFrame:
    """Every delivered version of each line, from when until when it was valid, and the columns it changed.

    Versions are numbered from 1 by delivery; repeats of a delivery count once.
    The current version has no end. ``changed`` compares with the version
    before, exactly; two nulls are equal.
    """
    fields = sorted(c for c in CASE_COLUMNS if c != "delivered_at")
    line = Window.partitionBy("source_file", "line_no").orderBy("delivered_at")
    versions = case_rows.dropDuplicates(["source_file", "line_no", "delivered_at"]).select(
        "*", F.row_number().over(line).alias("version"), F.lead("delivered_at").over(line).alias("valid_to"),
        F.lag(F.struct(*fields)).over(line).alias("_before"))
    changed = F.array_compact(F.array(*[
        F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in fields]))
    return versions.select("source_file", "line_no", "version", F.col("delivered_at").alias("valid_from"), "valid_to",
                           "age", "sex", "pathology", "evidences", "initial_evidence", changed.alias("changed"))


def case_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all delivered lines, so that the cases of any earlier day can be rebuilt."""
    return version_history(store_for(spark, data_dir).table("case_rows"))


def case_validation(cases: DataFrame, pathology_catalog: DataFrame, conditions: DataFrame,
                    token_rejects: DataFrame) -> DataFrame:
    """(case_id, reason) for every load rule a current case breaks.

    Reasons: 'age' null or outside 0..120; 'sex' not exactly M or F;
    'pathology' no catalogue French name matches case-insensitively;
    'initial_evidence' null or not a condition slug; 'evidence' some token
    cannot be loaded; 'empty' the evidence list has no tokens.
    """
    names = broadcast_bounded(pathology_catalog.select(F.lower("name_fr").alias("_name")).distinct())
    slugs = broadcast_bounded(conditions.select(F.col("slug").alias("_slug")).distinct())
    bad_tokens = token_rejects.select("case_id").distinct().withColumn("_bad_token", F.lit(True))
    checked = (cases
               .join(names, F.lower(cases["pathology"]) == names["_name"], "left")
               .join(slugs, slug(cases["initial_evidence"]) == slugs["_slug"], "left")
               .join(bad_tokens, on="case_id", how="left"))
    reasons = F.array(
        F.when(F.col("age").isNull() | ~F.col("age").between(0, 120), F.lit("age")),
        F.when(F.col("sex").isNull() | ~F.col("sex").isin("M", "F"), F.lit("sex")),
        F.when(F.col("_name").isNull(), F.lit("pathology")),
        F.when(F.col("_slug").isNull(), F.lit("initial_evidence")),
        F.when(F.col("_bad_token").isNotNull(), F.lit("evidence")),
        F.when(F.size(parse_list(F.col("evidences"))) == 0, F.lit("empty")),
    )
    return (checked.select("case_id", F.explode(F.array_compact(reasons)).alias("reason")))


def unmatched_pathology_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pathology texts of current cases that match no catalogue French name.

    One row per distinct unmatched text (null included) with its case count,
    and whether trimming white space would have matched.
    """
    store = store_for(spark, data_dir)
    cases = current_cases(store)
    names = broadcast_bounded(store.table("pathology_catalog").select(F.lower("name_fr").alias("_name")).distinct())
    unmatched = cases.join(names, F.lower(cases["pathology"]) == names["_name"], "left_anti")
    per_text = unmatched.groupBy("pathology").agg(F.count(F.lit(1)).alias("cases"))
    trimmed = per_text.join(names, F.lower(F.trim(per_text["pathology"])) == names["_name"], "left")
    return trimmed.select("pathology", "cases", F.col("_name").isNotNull().alias("trimmed_match"))


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 42, salt: str = "sample") -> DataFrame:
    """Bernoulli sample without replacement decided by (seed, key) alone.

    Independent of partitioning and reruns; a larger fraction with the same
    seed keeps a superset of the rows.
    """
    return df.where(keyed_uniform(F.col(key), seed, salt) < F.lit(fraction))


def keyed_case_sample(spark: SparkSession, data_dir: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """A reproducible 15 percent sample of current cases, as case ids."""
    return keyed_sample(current_cases(store_for(spark, data_dir)).select("case_id"), "case_id", fraction, seed)


def profile_columns(df: DataFrame) -> DataFrame:
    """Type, non-null count, distinct non-null count and role of every column, in one pass."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    aggs = []
    for field in df.schema.fields:
        aggs.append(F.count(F.col(field.name)).alias(f"nn_{field.name}"))
        aggs.append(F.count_distinct(F.col(field.name)).alias(f"nd_{field.name}"))
    stats = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"nn_{f.name}").cast("bigint").alias("non_null"),
                     F.col(f"nd_{f.name}").cast("bigint").alias("distinct_values"),
                     F.lit("numeric" if f.dataType.simpleString() in numeric or
                           f.dataType.simpleString().startswith("decimal") else "nominal").alias("role"))
            for f in df.schema.fields]
    return stats.select(F.inline(F.array(*rows)))


def profile_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw case table as stored, repeats included."""
    return profile_columns(store_for(spark, data_dir).table("case_rows"))
