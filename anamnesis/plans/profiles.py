"""Long table, wide table, distinct patient profiles, one-hot vocabulary and feature rows.

A profile is a patient's (age, sex, pathology, severity, initial_evidence)
plus, for every question text, the smallest answer given or '0'. Profiles are
kept sparse: an array of (question, answer) pairs sorted by question that
leaves out '0' answers, which is exactly the zero-filled wide row without its
zeros. Equal profiles therefore have equal arrays, and deduplication is one
aggregation whose map-side combine absorbs hot profiles before the shuffle.
The wide, zero-filled table is only produced on request, by a pivot whose
column list comes from the (catalogue-bounded) question texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.functions import column_slug, keyed_uniform
from anamnesis.operators.answer_lists import UNANSWERED, name_features, spread_answers
from anamnesis.operators.keys import broadcast_bounded
from anamnesis.plans.normalize import case_tokens, known_answers, loadable_tokens, questions
from anamnesis.plans.store import StageStore, store_for

DEMOGRAPHICS = ["age", "sex", "pathology", "severity", "initial_evidence"]
PROFILE_COLUMNS = ["patient_id", "patients", *DEMOGRAPHICS, "answers"]


# ---------------------------------------------------------------- long table

def build_long_table(store: StageStore) -> DataFrame:
    """One row per loaded answer of every diagnosed case (one per diagnosis if several).

    The cases carry their tokens and what their diagnoses say, so nothing is shuffled.
    """
    told = case_tokens(store).withColumn("entry", F.explode("entries")).withColumn("number", F.explode("tokens"))
    return told.join(loadable_tokens(store), "number").select(
        (F.col("case_id") + 1).alias("patient_id"), "age", "sex",
        F.col("entry.pathology_name").alias("pathology"), F.col("entry.pathology_severity").alias("severity"),
        F.col("_initial_slug").alias("initial_evidence"), "question", "answer")


def long_table(store: StageStore) -> DataFrame:
    return store.stage("long_table", lambda: build_long_table(store))


def export_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long clinical table, one row per patient answer, written as Parquet."""
    return long_table(store_for(spark, data_dir))


# ---------------------------------------------------------------- profiles

def first_answers(pairs: str) -> Column:
    """Sorted (question, answer) pairs reduced to the smallest answer of each question text.

    ``pairs`` names a column already sorted, so each element is compared with
    its predecessor only.
    """
    return F.filter(F.col(pairs),
                    lambda x, i: (i == 0) | (F.get(F.col(pairs), i - 1)["question"] != x["question"]))


def without_unanswered(answered: DataFrame) -> DataFrame:
    """Per-patient rows with the sparse profile array: '0' answers left out."""
    return answered.select("patient_id", *DEMOGRAPHICS, F.filter(
        F.col("answered"), lambda x: x["answer"] != F.lit(UNANSWERED)).alias("answers"))


def group_answers(long: DataFrame) -> DataFrame:
    """(patient, diagnosis) rows with the smallest answer per question text, from the long table.

    The long table comes from exploding case rows, so a patient's answers
    start out in one partition, but the planner cannot know it: this is one
    shuffle of every answer. Resolving tokens inside the case row instead
    would avoid it, but array lambdas run outside generated code and cost
    several times more per token than the shuffle.
    """
    grouped = long.groupBy("patient_id", *DEMOGRAPHICS).agg(
        F.array_sort(F.collect_list(F.struct("question", "answer"))).alias("_qa"))
    return grouped.select("patient_id", *DEMOGRAPHICS, first_answers("_qa").alias("answered"))


def patient_answers(long: DataFrame) -> DataFrame:
    """One row per (patient, diagnosis): demographics and the sparse answer array.

    The array holds the smallest answer per question text, sorted by text,
    without '0' answers (which equal no answer in the zero-filled table).
    """
    return without_unanswered(group_answers(long))


def numbered_answers(store: StageStore) -> DataFrame:
    """Per (patient, diagnosis): demographics and the smallest answer of each question text as numbers, '0' included.

    The same rows as the long table grouped by patient, but read from the cases'
    own lists, so that no answer is shuffled.
    """
    told = case_tokens(store).where(F.size("answered") > 0).withColumn("entry", F.explode(F.array_distinct("entries")))
    return told.select(
        (F.col("case_id") + 1).alias("patient_id"), "age", "sex", F.col("entry.pathology_name").alias("pathology"),
        F.col("entry.pathology_severity").alias("severity"), F.col("_initial_slug").alias("initial_evidence"), "answered")


def answered_questions(store: StageStore) -> DataFrame:
    """Per (patient, diagnosis): demographics and the smallest answer of each question text, '0' included."""
    return numbered_answers(store).withColumn("answered", known_answers(store).texts("answered"))


def dedupe_profiles(per_patient: DataFrame) -> DataFrame:
    """Distinct profiles with the smallest patient id and the number of patients sharing each."""
    return per_patient.groupBy(*DEMOGRAPHICS, "answers").agg(
        F.min("patient_id").alias("patient_id"), F.count(F.lit(1)).alias("patients")
    ).select(*PROFILE_COLUMNS)


def _profiles_of(store: StageStore, patients: DataFrame) -> DataFrame:
    """Distinct profiles of rows of ``numbered_answers``; answers are compared by number and written as text."""
    known = known_answers(store)
    found = dedupe_profiles(patients.withColumn("answers", known.without_unanswered("answered")))
    return found.withColumn("answers", known.texts("answers"))


def profiles(store: StageStore) -> DataFrame:
    """Distinct profiles of all patients of the long table (materialised once)."""
    return store.stage("profiles", lambda: _profiles_of(store, numbered_answers(store)))


def sampled_profiles(store: StageStore, fraction: float, seed: int = 42) -> DataFrame:
    """Distinct profiles of a keyed Bernoulli sample of patients."""
    return store.stage(f"profiles_sample_{fraction}_{seed}", lambda: _profiles_of(store, numbered_answers(store).where(
        keyed_uniform(F.col("patient_id") - 1, seed, "sample") < F.lit(fraction))))


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients merged by identical profile: smallest patient id and patient count."""
    return profiles(store_for(spark, data_dir)).select("patient_id", "patients")


# ---------------------------------------------------------------- question columns

def question_columns(store: StageStore) -> DataFrame:
    """Question texts present in the long table with their column name and binary flag.

    A text is binary when every question carrying it is binary. Different
    texts mapping to one column name would silently merge columns, so that
    raises instead.
    """
    def build():
        numbers = [r[0] for r in numbered_answers(store).select(F.explode("answered")).distinct().collect()]
        texts = sorted({known_answers(store).answers[n][0] for n in numbers})
        present = store.spark.createDataFrame([(t,) for t in texts], "question string")
        types = (questions(store).groupBy(F.col("text").alias("question"))
                 .agg(F.bool_and(F.col("answer_type") == "binary").alias("is_binary")))
        cols = present.join(types, on="question", how="left").select(
            "question", column_slug("question").alias("column_name"),
            F.coalesce("is_binary", F.lit(False)).alias("is_binary"))
        return cols
    df = store.stage("question_columns", build)
    clashes = df.groupBy("column_name").count().where("count > 1").limit(5).collect()
    if clashes:
        raise ValueError(f"question texts collide on column names: {[r['column_name'] for r in clashes]}")
    return df


def question_column_list(store: StageStore) -> list[tuple[str, str, bool]]:
    """(text, column name, is_binary) of every question column, sorted by text; catalogue-bounded."""
    return store.value("question_column_list", lambda: [
        (r["question"], r["column_name"], r["is_binary"])
        for r in question_columns(store).orderBy("question").collect()])


# ---------------------------------------------------------------- wide table

def wide_table(store: StageStore) -> DataFrame:
    """One row per (patient, diagnosis) with a zero-filled answer column per question.

    Each row's own answers (the smallest of each question) are spread over the
    columns, so the pivot needs no shuffle; the column list is the
    catalogue-bounded set of question texts.
    """
    return store.stage("wide_table", lambda: spread_answers(
        numbered_answers(store), known_answers(store), [(text, name) for text, name, _ in question_column_list(store)]))


def pivot_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table: one row per patient, one zero-filled answer column per question, written as Parquet."""
    return wide_table(store_for(spark, data_dir))


# ---------------------------------------------------------------- encoding

def _levels_of_answers(profs: DataFrame, cols: DataFrame) -> DataFrame:
    """(column_name, level) for every non-binary question column over ``profs``, '0' included."""
    total = profs.count()
    non_binary = broadcast_bounded(cols.where(~F.col("is_binary")).select("question", "column_name"))
    exploded = profs.select(F.explode("answers").alias("qa")).select("qa.question", "qa.answer")
    answered = exploded.join(non_binary, on="question", how="inner")
    levels = answered.select("column_name", F.col("answer").alias("level")).distinct()
    answering = answered.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    zero = (non_binary.join(answering, on="column_name", how="left")
            .where(F.coalesce(F.col("n"), F.lit(0)) < F.lit(total))
            .select("column_name", F.lit(UNANSWERED).alias("level")))
    return levels.unionByName(zero).distinct()


def vocabulary(profs: DataFrame, cols: DataFrame) -> DataFrame:
    """Levels of every encoded column: sex, initial_evidence and non-binary questions."""
    demo = []
    for name in ("sex", "initial_evidence"):
        demo.append(profs.select(F.lit(name).alias("column_name"),
                                 F.coalesce(F.col(name), F.lit("null")).alias("level")).distinct())
    levels = demo[0].unionByName(demo[1]).unionByName(_levels_of_answers(profs, cols))
    return levels.select("column_name", "level", F.concat_ws("_", "column_name", "level").alias("feature"))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of every encoded column of the feature table over all distinct profiles."""
    store = store_for(spark, data_dir)
    return vocabulary(profiles(store), question_columns(store))


def answer_features(profs: DataFrame, cols: DataFrame) -> DataFrame:
    """(patient_id, feature) for every non-'0' answer of a profile.

    Binary questions give their column name, others column name + '_' + level.
    """
    lookup = broadcast_bounded(cols)
    exploded = profs.select("patient_id", F.explode("answers").alias("qa")).select(
        "patient_id", "qa.question", "qa.answer")
    joined = exploded.join(lookup, on="question", how="inner")
    feature = F.when(F.col("is_binary"), F.col("column_name")).otherwise(
        F.concat_ws("_", "column_name", "answer"))
    return joined.select("patient_id", feature.alias("feature"))


def answer_indicator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profiles carrying each answer indicator, with their share of all profiles."""
    store = store_for(spark, data_dir)
    profs = profiles(store)
    total = profs.count()
    counts = answer_features(profs, question_columns(store)).groupBy("feature").agg(
        F.count(F.lit(1)).alias("profiles"))
    return counts.select("feature", "profiles", (F.col("profiles") / F.lit(total)).alias("share"))


def top_answers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten answers most common among distinct profiles, ranked."""
    from anamnesis.operators.ranking import top_k
    counts = answer_indicator_counts(spark, data_dir).select("feature", "profiles")
    return top_k(counts, [F.desc("profiles"), F.asc("feature")], k).select("rank", "feature", "profiles")


def active_features(profs: DataFrame, column_list: list[tuple[str, str, bool]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Profiles with non-null pathology as labelled rows with their sorted active feature names."""
    return name_features(profs.where(F.col("pathology").isNotNull()).select(
        "patient_id", F.col("pathology").alias("label"), "age", *keep, "sex", "initial_evidence", "answers"), column_list)


def feature_rows(store: StageStore) -> DataFrame:
    return store.stage("feature_rows", lambda: active_features(profiles(store), question_column_list(store)))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct profile as a labelled row of active feature names, saved with its vocabulary."""
    store = store_for(spark, data_dir)
    store.stage("vocabulary", lambda: vocabulary(profiles(store), question_columns(store)))
    return feature_rows(store)


def sampled_features(spark: SparkSession, data_dir: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """Feature table of a keyed 15 percent sample of patients: deduplicated, zero-filled, one-hot encoded.

    One row per distinct sampled profile with a pathology: label, severity,
    age and the sorted names of its active indicator columns. The table and
    its vocabulary are written for the modelling jobs.
    """
    store = store_for(spark, data_dir)
    profs = sampled_profiles(store, fraction, seed)
    store.stage(f"vocabulary_sample_{fraction}_{seed}", lambda: vocabulary(profs, question_columns(store)))
    feats = active_features(profs, question_column_list(store)).join(
        profs.select("patient_id", "severity"), on="patient_id")
    return store.stage(f"features_sample_{fraction}_{seed}", lambda: feats.select(
        "patient_id", "label", "severity", "age", "active"))
