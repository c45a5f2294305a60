"""The nine relational tables built from current cases and the two catalogues.

Growing tables (patients, records, diagnoses, answers) are derived from the
case rows with narrow operations only: evidence lists are exploded in place
and every lookup is a broadcast join against a catalogue-sized table whose
size is checked first. The only shuffles are the ones that number rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.functions import parse_list, slug, split_token
from anamnesis.operators.answer_lists import KnownAnswers, distinct_items
from anamnesis.operators.keys import broadcast_bounded, number_blocks, update_from, with_audit
from anamnesis.plans import catalogue as cat
from anamnesis.plans.cases import case_validation, current_cases
from anamnesis.plans.store import StageStore, store_for


# ---------------------------------------------------------------- catalogue stages

def pathologies(store: StageStore) -> DataFrame:
    return store.stage("pathologies", lambda: cat.build_pathologies(store.table("pathology_catalog")))


def conditions(store: StageStore) -> DataFrame:
    return store.stage("conditions", lambda: cat.build_conditions(store.table("pathology_catalog")))


def pathology_conditions(store: StageStore) -> DataFrame:
    return store.stage("pathology_conditions", lambda: cat.build_pathology_conditions(
        store.table("pathology_catalog"), conditions(store)))


def questions(store: StageStore) -> DataFrame:
    """Questions with their parent question set."""
    def build():
        base = cat.build_questions(store.table("evidence_catalog"), conditions(store))
        parents = cat.link_parents(base, store.table("evidence_catalog"))
        unlinked = base.withColumn("parent_question_id", F.lit(None).cast("bigint"))
        return update_from(unlinked, parents, "question_id", ["parent_question_id"]).select(
            "question_id", "parent_question_id", "evidence_key", "condition_id", "text", "answer_type",
            "default_answer")
    return store.stage("questions", build)


def options(store: StageStore) -> DataFrame:
    return store.stage("options", lambda: cat.build_options(questions(store), store.table("evidence_catalog")))


# ---------------------------------------------------------------- token resolution

def _token_lookups(store: StageStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Catalogue-sized lookups: question by slug, meaning by (evidence, code), option by (question, text)."""
    q = questions(store)
    by_slug = (q.groupBy(slug("evidence_key").alias("_name_slug"))
               .agg(F.min_by(F.struct("question_id", "evidence_key"), "question_id").alias("_q"))
               .select("_name_slug", F.col("_q.question_id").alias("question_id"),
                       F.col("_q.evidence_key").alias("_evidence_key")))
    meanings = (store.table("evidence_catalog")
                .select(F.col("evidence_key").alias("_evidence_key"), F.posexplode("value_meaning").alias("_pos", "_m"))
                .groupBy("_evidence_key", F.col("_m.code").alias("_code"))
                .agg(F.min_by(F.col("_m.en"), F.col("_pos")).alias("_meaning")))
    opts = (options(store).groupBy(F.col("question_id").alias("_oq"), F.col("text").alias("_text"))
            .agg(F.min("option_id").alias("option_id")))
    return broadcast_bounded(by_slug), broadcast_bounded(meanings), broadcast_bounded(opts)


def resolve_tokens(store: StageStore, cases: DataFrame, keep: list[str]) -> DataFrame:
    """One row per evidence token of ``cases``, resolved to (question_id, option_id) or a reject reason.

    Carries the ``keep`` columns of the case; ``position`` is 1-based in the list.
    Reasons: 'unknown_evidence' (no question has the token's slug) and
    'unknown_option' (the question has no option with the answer text).
    """
    by_slug, meanings, opts = _token_lookups(store)
    tokens = cases.select(*keep, F.posexplode(parse_list(F.col("evidences"))).alias("_pos", "token"))
    parts = tokens.select(*keep, (F.col("_pos") + 1).cast("int").alias("position"), "token",
                          split_token(F.col("token")).alias("_nv"))
    parts = parts.select(*keep, "position", "token", slug(F.col("_nv.name")).alias("_name_slug"),
                         F.col("_nv.value").alias("_value"))
    with_q = parts.join(by_slug, on="_name_slug", how="left")
    with_m = with_q.join(meanings, (with_q["_evidence_key"] == meanings["_evidence_key"])
                         & (with_q["_value"] == meanings["_code"]), "left").drop(meanings["_evidence_key"])
    with_m = with_m.withColumn("answer_text", F.coalesce(F.col("_meaning"), F.col("_value")))
    with_o = with_m.join(opts, (with_m["question_id"] == opts["_oq"]) & (with_m["answer_text"] == opts["_text"]),
                         "left")
    reason = (F.when(F.col("question_id").isNull(), F.lit("unknown_evidence"))
              .when(F.col("option_id").isNull(), F.lit("unknown_option")))
    return with_o.select(*keep, "position", "token", "question_id", "answer_text", "option_id",
                         reason.alias("reason"))


def resolve_distinct_tokens(store: StageStore, cases: DataFrame) -> DataFrame:
    """Every distinct evidence token of ``cases``, resolved as in ``resolve_tokens``."""
    tokens = distinct_items(cases, "evidences", "token")
    # A list of the token and an empty one, so that an empty token counts as well.
    lists = tokens.select(F.concat("token", F.lit(", ")).alias("evidences"))
    return resolve_tokens(store, lists, []).where("position = 1").drop("position")


def token_meanings(store: StageStore) -> DataFrame:
    """Every distinct evidence token of the current cases, resolved once for all tables that are made from them."""
    def build():
        texts = broadcast_bounded(questions(store).select("question_id", F.col("text").alias("question")))
        return resolve_distinct_tokens(store, current_cases(store)).join(texts, "question_id", "left")
    return store.stage("token_meanings", build)


def _loadable(store: StageStore) -> list:
    """The tokens that can be loaded, by question text, answer and token; the catalogue bounds them."""
    return store.value("loadable_tokens", lambda: token_meanings(store).where("reason IS NULL").select(
        "question", "answer_text", "token", "question_id", "option_id").sort("question", "answer_text", "token").collect())


def known_answers(store: StageStore) -> KnownAnswers:
    """The numbers of tokens and answers in ``case_tokens``."""
    return store.value("known_answers", lambda: KnownAnswers.of([tuple(r[:3]) for r in _loadable(store)]))


def loadable_tokens(store: StageStore) -> DataFrame:
    """The tokens that can be loaded with their numbers (``number``), for broadcast joins."""
    rows = [(i, *r) for i, r in enumerate(_loadable(store))]
    return F.broadcast(store.spark.createDataFrame(
        rows, "number int, question string, answer string, token string, question_id long, option_id long"))


def case_tokens(store: StageStore) -> DataFrame:
    """One row per current case with its evidence tokens and answers as numbers (see ``KnownAnswers.number``).

    Each carries its delivery, age, sex, initial evidence, ``entries``, the catalogue
    entries (name and severity) that the case is diagnosed with, and the smallest
    ``icd10_code`` of these.
    """
    def build():
        named = diagnosis_lookup(store).groupBy("_name_key").agg(
            F.collect_list(F.struct("pathology_name", "pathology_severity")).alias("_entries"),
            F.min("icd10_code").alias("_code"))
        initial = initial_condition_lookup(store)
        cases = known_answers(store).number(current_cases(store).select(
            "case_id", "delivered_at", "age", "sex", "pathology", "initial_evidence", "evidences"), "evidences")
        cases = cases.join(broadcast_bounded(named), F.lower("pathology") == F.col("_name_key"), "left")
        return cases.join(initial, slug("initial_evidence") == F.col("_initial_slug"), "left").select(
            "case_id", "delivered_at", "age", "sex", slug("initial_evidence").alias("initial_evidence"), "_initial_slug",
            F.when(F.col("_initial_slug").isNotNull(), F.col("_entries")).alias("entries"),
            F.when(F.col("_initial_slug").isNotNull(), F.col("_code")).alias("icd10_code"), "tokens", "answered", "rejected")
    return store.stage("case_tokens", build)


def token_rejects(store: StageStore) -> DataFrame:
    """Every evidence token of the current cases that cannot be loaded, with its failing step."""
    def build():
        reasons = broadcast_bounded(token_meanings(store).where("reason IS NOT NULL").select("token", "reason"))
        return case_tokens(store).select("case_id", F.inline("rejected")).join(reasons, "token").select(
            "case_id", "position", "token", "reason")
    return store.stage("token_rejects", build)


#: Cases that are numbered together.
_CASES_TOGETHER = 100_000


def _number_in_cases(cases: DataFrame, size: Column, name: str) -> DataFrame:
    """``cases`` with the number of items, ``size`` in each, that all cases before it have."""
    blocks = cases.withColumn("_block", F.floor(F.col("case_id") / F.lit(_CASES_TOGETHER)))
    return number_blocks(blocks, ["_block"], "case_id", size, name)


def answers(store: StageStore) -> DataFrame:
    """The answers fact table: one row per loadable token, numbered by record then position."""
    def build():
        loaded = F.filter(F.transform("tokens", lambda t, i: F.struct((i + 1).alias("position"), t.alias("number"))),
                          lambda x: x["number"].isNotNull())
        cases = case_tokens(store).select("case_id", loaded.alias("loaded")).where(F.size("loaded") > 0)
        numbered = _number_in_cases(cases, F.size("loaded"), "_before").select(
            (F.col("case_id") + 1).alias("record_id"), "_before", F.posexplode("loaded").alias("_place", "_token"))
        tokens = loadable_tokens(store).select("number", "question_id", "option_id")
        return numbered.join(tokens, F.col("_token.number") == F.col("number")).select(
            (F.col("_before") + F.col("_place") + 1).alias("answer_id"), "record_id", "question_id", "option_id",
            F.col("_token.position").alias("position"))
    return store.stage("answers", build)


# ---------------------------------------------------------------- case tables

def job_instant(store: StageStore) -> dt.datetime:
    """The start instant of the normalisation, shared by all audit columns."""
    return store.value("job_instant", lambda: dt.datetime.now(dt.timezone.utc).replace(microsecond=0))


def patients(store: StageStore) -> DataFrame:
    def build():
        base = current_cases(store).select((F.col("case_id") + 1).alias("patient_id"), "age", "sex")
        return with_audit(base, job_instant(store))
    return store.stage("patients", build)


def records(store: StageStore) -> DataFrame:
    def build():
        base = current_cases(store).select((F.col("case_id") + 1).alias("record_id"),
                                           (F.col("case_id") + 1).alias("patient_id"))
        return with_audit(base, job_instant(store))
    return store.stage("records", build)


def diagnosis_lookup(store: StageStore) -> DataFrame:
    """Catalogue entries keyed by lower-case French name, with pathology name and severity."""
    entries = store.table("pathology_catalog").select(
        F.lower("name_fr").alias("_name_key"), F.upper("icd10_id").alias("icd10_code"), "cond_key")
    named = entries.join(pathologies(store).select("icd10_code", F.col("name").alias("pathology_name"),
                                                  F.col("severity").alias("pathology_severity")),
                         on="icd10_code", how="left")
    return broadcast_bounded(named)


def initial_condition_lookup(store: StageStore) -> DataFrame:
    """Condition id and slug by slug, the symptom condition when a slug is both kinds."""
    conds = conditions(store)
    pick = F.min_by(F.col("condition_id"), F.when(F.col("kind") == cat.KIND_SYMPTOM, 0).otherwise(1))
    return broadcast_bounded(conds.groupBy(F.col("slug").alias("_initial_slug"))
                             .agg(pick.alias("initial_condition_id")))


def diagnoses(store: StageStore) -> DataFrame:
    def build():
        named = diagnosis_lookup(store).groupBy("_name_key").agg(
            F.sort_array(F.collect_list(F.struct("icd10_code", "cond_key"))).alias("entries"))
        found = (current_cases(store).select("case_id", "pathology", "initial_evidence")
                 .join(broadcast_bounded(named), F.lower("pathology") == F.col("_name_key"))
                 .join(initial_condition_lookup(store), slug("initial_evidence") == F.col("_initial_slug"))
                 .select("case_id", "initial_condition_id", "entries"))
        return _number_in_cases(found, F.size("entries"), "_before").select(
            (F.col("case_id") + 1).alias("record_id"), "initial_condition_id", "_before",
            F.posexplode("entries").alias("_place", "_entry")).select(
            (F.col("_before") + F.col("_place") + 1).alias("diagnosis_id"), "record_id", "_entry.icd10_code",
            "initial_condition_id")
    return store.stage("diagnoses", build)


def validation(store: StageStore) -> DataFrame:
    """The quarantine: (case_id, reason) for every failing current case."""
    return store.stage("validation", lambda: case_validation(
        current_cases(store), store.table("pathology_catalog"), conditions(store), token_rejects(store)))


# ---------------------------------------------------------------- jobs

NORMALIZED_TABLES = ["patients", "pathologies", "conditions", "pathology_conditions", "questions", "options",
                     "records", "diagnoses", "answers"]


def normalized(store: StageStore) -> dict[str, DataFrame]:
    """All nine tables in dependency order: catalogue tables before the tables that refer to them."""
    builders = {
        "pathologies": pathologies, "conditions": conditions, "pathology_conditions": pathology_conditions,
        "questions": questions, "options": options, "patients": patients, "records": records,
        "diagnoses": diagnoses, "answers": answers,
    }
    order = ["pathologies", "conditions", "pathology_conditions", "questions", "options",
             "patients", "records", "diagnoses", "answers"]
    return {name: builders[name](store) for name in order}


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients: one per current case row, id = case_id + 1, age and sex as delivered."""
    return patients(store_for(spark, data_dir))


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical records: one per current case, linked to its patient."""
    return records(store_for(spark, data_dir))


def load_pathologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pathologies keyed by upper-case ICD-10 code."""
    return pathologies(store_for(spark, data_dir))


def load_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health conditions: distinct symptom and antecedent slugs, tagged by kind."""
    return conditions(store_for(spark, data_dir))


def load_pathology_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge rows between pathologies and the conditions they list."""
    return pathology_conditions(store_for(spark, data_dir))


def load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions: one per catalogue evidence that is a known condition."""
    return questions(store_for(spark, data_dir)).drop("parent_question_id")


def link_parent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's parent question from the catalogue's code_question field."""
    return questions(store_for(spark, data_dir)).select("question_id", "parent_question_id")


def load_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer options of every question."""
    return options(store_for(spark, data_dir))


def load_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses: each record's pathology found by French name, with its initial condition."""
    return diagnoses(store_for(spark, data_dir))


def load_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers: one (record, question, option) row per loadable evidence token."""
    return answers(store_for(spark, data_dir)).drop("position")


def rejected_evidence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence tokens the answer load cannot resolve, with the failing step."""
    return token_rejects(store_for(spark, data_dir))


def validate_case_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing current cases with every reason that applies."""
    return validation(store_for(spark, data_dir))


def binary_question_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary questions with their texts and derived column names."""
    from anamnesis.functions import column_slug
    q = questions(store_for(spark, data_dir))
    return q.where(F.col("answer_type") == "binary").select("question_id", "text",
                                                           column_slug("text").alias("column_name"))


def question_root_ancestor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's root question along parent links, with depth."""
    q = questions(store_for(spark, data_dir)).select("question_id", "parent_question_id")
    return cat.question_root_ancestor(q)


def normalize_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write all nine tables, the token rejects and the quarantine; report row counts."""
    store = store_for(spark, data_dir)
    tables = normalized(store)
    token_rejects(store)
    validation(store)
    counts = [F.struct(F.lit(name).alias("table_name"), F.lit(df.count()).cast("bigint").alias("rows"))
              for name, df in tables.items()]
    return spark.range(1).select(F.inline(F.array(*counts)))
