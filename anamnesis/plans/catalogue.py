"""Catalogue tables: pathologies, health conditions, their bridge, questions and options.

Both catalogues have a fixed number of entries (one JSON object each), so the
tables built here are small dimension tables: they are numbered with a plain
window and broadcast, after a size check, into the joins of the growing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anamnesis.functions import column_slug, parent_slug, slug

KIND_SYMPTOM = "symptom"
KIND_ANTECEDENT = "antecedent"


def number_small(df: DataFrame, order_by: list, name: str, start: int = 1) -> DataFrame:
    """Gap-free numbering of a catalogue-sized table in ``order_by`` order."""
    window = Window.orderBy(*order_by)
    return df.select((F.row_number().over(window) + F.lit(start - 1)).cast("bigint").alias(name), *df.columns)


def build_pathologies(catalog: DataFrame) -> DataFrame:
    """One row per upper-case ICD-10 code; among entries sharing a code the greatest key wins."""
    entry = F.struct(F.lower("name_en").alias("name"), F.col("severity"))
    return (catalog.groupBy(F.upper("icd10_id").alias("icd10_code"))
            .agg(F.max_by(entry, F.col("cond_key")).alias("e"))
            .select("icd10_code", "e.name", "e.severity"))


def _listed_keys(catalog: DataFrame) -> DataFrame:
    """Every list element of every entry: (cond_key, icd10_code, kind, position, key)."""
    parts = []
    for column, kind in (("symptoms", KIND_SYMPTOM), ("antecedents", KIND_ANTECEDENT)):
        parts.append(catalog.select(
            "cond_key", F.upper("icd10_id").alias("icd10_code"), F.lit(kind).alias("kind"),
            F.posexplode(column).alias("position", "key")))
    return parts[0].unionByName(parts[1])


def build_conditions(catalog: DataFrame) -> DataFrame:
    """Distinct (slug, kind) pairs: symptoms first by slug, then antecedents by slug."""
    pairs = _listed_keys(catalog).select(slug("key").alias("slug"), "kind").distinct()
    kind_order = F.when(F.col("kind") == KIND_SYMPTOM, 0).otherwise(1)
    return number_small(pairs, [kind_order, F.col("slug")], "condition_id").select("condition_id", "slug", "kind")


def build_pathology_conditions(catalog: DataFrame, conditions: DataFrame) -> DataFrame:
    """One bridge row per listed key of every entry, repeats kept."""
    listed = _listed_keys(catalog).withColumn("slug", slug("key"))
    linked = listed.join(F.broadcast(conditions), on=["slug", "kind"], how="inner")
    kind_order = F.when(F.col("kind") == KIND_SYMPTOM, 0).otherwise(1)
    numbered = number_small(linked, [F.col("icd10_code"), kind_order, F.col("slug"), F.col("position"),
                                     F.col("cond_key")], "link_id")
    return numbered.select("link_id", "icd10_code", "condition_id", "kind")


def build_questions(evidences: DataFrame, conditions: DataFrame) -> DataFrame:
    """One question per evidence whose lower-case key is a condition slug.

    The condition is the symptom one when the slug exists as both kinds.
    """
    by_slug = (conditions.groupBy("slug")
               .agg(F.min_by("condition_id", F.when(F.col("kind") == KIND_SYMPTOM, 0).otherwise(1))
                    .alias("condition_id")))
    answer_type = (F.when(F.upper("data_type") == "B", "binary")
                   .when(F.upper("data_type") == "C", "categorical")
                   .otherwise("multi_choice"))
    matched = evidences.join(F.broadcast(by_slug), F.lower(evidences["evidence_key"]) == by_slug["slug"], "inner")
    shaped = matched.select(
        "evidence_key", "condition_id", F.upper("question_en").alias("text"),
        answer_type.alias("answer_type"), F.col("default_value").alias("default_answer"))
    return number_small(shaped, [F.col("evidence_key")], "question_id")


def link_parents(questions: DataFrame, evidences: DataFrame) -> DataFrame:
    """(question_id, parent_question_id) from each evidence's ``code_question``.

    The parent is the question whose lower-case key equals the parent slug,
    unless the slug names the question itself.
    """
    q = questions.select("question_id", "evidence_key")
    own = q.join(evidences.select("evidence_key", parent_slug("code_question").alias("parent_slug")),
                 on="evidence_key", how="left")
    parents = q.select(F.lower("evidence_key").alias("parent_slug"),
                       F.col("question_id").alias("candidate_id"))
    parents = parents.groupBy("parent_slug").agg(F.min("candidate_id").alias("candidate_id"))
    joined = own.join(F.broadcast(parents), on="parent_slug", how="left")
    names_itself = F.col("parent_slug") == F.lower("evidence_key")
    parent = F.when(names_itself, F.lit(None).cast("bigint")).otherwise(F.col("candidate_id"))
    return joined.select("question_id", parent.alias("parent_question_id"))


def build_options(questions: DataFrame, evidences: DataFrame) -> DataFrame:
    """Answer options by question type, numbered by question then position (1-based)."""
    meanings = F.transform("value_meaning", lambda e: F.coalesce(e["en"], e["code"]))
    scale = F.transform(F.sequence(F.lit(0), F.lit(10)), lambda i: i.cast("string"))
    texts = (F.when(F.col("answer_type") == "binary", F.array(F.lit("0"), F.lit("1")))
             .when((F.col("answer_type") == "categorical") & (F.size("value_meaning") == 0), scale)
             .otherwise(meanings))
    per_question = questions.select("question_id", "evidence_key").join(
        evidences.select("evidence_key", "value_meaning"), on="evidence_key", how="left"
    ).join(questions.select("question_id", "answer_type"), on="question_id")
    exploded = per_question.select("question_id", F.posexplode(texts).alias("pos", "text"))
    shaped = exploded.select("question_id", (F.col("pos") + 1).cast("int").alias("position"), "text")
    return number_small(shaped, [F.col("question_id"), F.col("position")], "option_id")


def question_root_ancestor(parents: DataFrame) -> DataFrame:
    """Each question's root along parent links and the number of links followed.

    Pointer doubling: a root points at itself with distance 0, every other
    question at its parent with distance 1; each pass replaces a pointer by
    its target's pointer and adds the distances, so after ceil(log2(n)) + 1
    passes every pointer has reached its root. A question whose final pointer
    still has a parent sits on or above a cycle: root and depth are null.
    """
    n = parents.count()
    has_parent = F.col("parent_question_id").isNotNull()
    state = parents.select(
        "question_id",
        F.when(has_parent, F.col("parent_question_id")).otherwise(F.col("question_id")).alias("ptr"),
        F.when(has_parent, 1).otherwise(0).alias("dist"))
    for _ in range(max(1, n.bit_length() + 1)):
        hop = state.select(F.col("question_id").alias("ptr"), F.col("ptr").alias("next_ptr"),
                           F.col("dist").alias("next_dist"))
        state = (state.join(F.broadcast(hop), on="ptr", how="left")
                 .select("question_id",
                         F.coalesce("next_ptr", "ptr").alias("ptr"),
                         (F.col("dist") + F.coalesce("next_dist", F.lit(0))).alias("dist"))
                 .checkpoint(eager=True))
    roots = parents.select(F.col("question_id").alias("ptr"), F.col("parent_question_id").alias("ptr_parent"))
    resolved = state.join(F.broadcast(roots), on="ptr", how="left")
    is_root = F.col("ptr_parent").isNull()
    return resolved.select(
        "question_id",
        F.when(is_root, F.col("ptr")).alias("root_question_id"),
        F.when(is_root, F.col("dist")).cast("int").alias("depth"))
