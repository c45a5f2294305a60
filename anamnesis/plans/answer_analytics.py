"""Analytics on the loaded answers: co-occurrence, symptom prevalence, repeated answers, approximations.

The answers table is the largest one. Every job here aggregates it with
map-side combining first (per record, per question) and only then shuffles,
and every lookup it needs is a catalogue-sized broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anamnesis.operators.cooccurrence import MAX_DENSE_ITEMS, pair_counts
from anamnesis.operators.keys import broadcast_bounded
from anamnesis.plans.cases import current_cases
from anamnesis.plans.normalize import answers, conditions, diagnoses, pathology_conditions, questions
from anamnesis.plans.profiles import DEMOGRAPHICS, answered_questions, profiles, question_columns, without_unanswered
from anamnesis.plans.store import StageStore, store_for


def case_evidence_sets(store: StageStore) -> DataFrame:
    """(record_id, evidence_keys): the distinct evidences each record answered, sorted (materialised once).

    One shuffle of the answers by record; a record holds at most one entry
    per catalogue evidence.
    """
    def build():
        keys = broadcast_bounded(questions(store).select("question_id", "evidence_key"))
        return (answers(store).select("record_id", "question_id").join(keys, on="question_id")
                .groupBy("record_id").agg(F.array_sort(F.collect_set("evidence_key")).alias("evidence_keys")))
    return store.stage("case_evidence_sets", build)


def evidence_cooccurrence(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Evidence pairs held together by at least ``min_support`` of current cases, with support and lift.

    A pair can only be frequent if both of its evidences are (the Apriori
    bound), so only frequent evidences are counted. Their pair counts are a
    sum of per-task co-occurrence matrices (``operators.cooccurrence``);
    with more frequent evidences than a dense counter allows, pairs are
    formed per case among its frequent evidences and counted with a
    map-side combined aggregation instead.
    """
    store = store_for(spark, data_dir)
    n = current_cases(store).count()
    threshold = min_support * n
    sets = case_evidence_sets(store)
    singles = sets.select(F.explode("evidence_keys").alias("evidence_key")).groupBy("evidence_key").agg(
        F.count(F.lit(1)).alias("cases"))
    frequent = singles.where(F.col("cases") >= F.lit(threshold)).select("evidence_key")
    if frequent.limit(MAX_DENSE_ITEMS + 1).count() <= MAX_DENSE_ITEMS:
        items = sorted(r["evidence_key"] for r in frequent.collect())
        counted = pair_counts(sets, "evidence_keys", items).withColumnRenamed("rows", "cases")
    else:
        keep = broadcast_bounded(frequent)
        per_case = (sets.select("record_id", F.explode("evidence_keys").alias("evidence_key"))
                    .join(keep, on="evidence_key", how="left_semi").groupBy("record_id")
                    .agg(F.array_sort(F.collect_list("evidence_key")).alias("keys")))
        pairs = per_case.select(F.explode(F.flatten(F.transform(
            F.col("keys"), lambda a, i: F.transform(F.slice(F.col("keys"), i + 2, F.size("keys")),
                                                    lambda b: F.struct(a.alias("key_a"), b.alias("key_b")))))).alias("p"))
        counted = pairs.groupBy("p.key_a", "p.key_b").agg(F.count(F.lit(1)).alias("cases"))
    counted = counted.where(F.col("cases") >= F.lit(threshold))
    share = broadcast_bounded(singles.select("evidence_key", (F.col("cases") / F.lit(n)).alias("s")))
    out = (counted.join(share.withColumnRenamed("evidence_key", "key_a").withColumnRenamed("s", "sa"), "key_a")
           .join(share.withColumnRenamed("evidence_key", "key_b").withColumnRenamed("s", "sb"), "key_b"))
    support = F.col("cases") / F.lit(n)
    return out.select("key_a", "key_b", "cases", support.alias("support"),
                      (support / (F.col("sa") * F.col("sb"))).alias("lift"))


def symptom_prevalence_by_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathology and listed symptom, the share of its diagnosed cases that report the symptom."""
    store = store_for(spark, data_dir)
    links = (pathology_conditions(store).where(F.col("kind") == "symptom").select("icd10_code", "condition_id")
             .distinct().join(conditions(store).select("condition_id", F.col("slug").alias("symptom")),
                              on="condition_id"))
    diag = diagnoses(store).select("record_id", "icd10_code").distinct()
    cases = diag.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("cases"))
    q_cond = broadcast_bounded(questions(store).select("question_id", "condition_id"))
    answered = answers(store).select("record_id", "question_id").join(q_cond, on="question_id").select(
        "record_id", "condition_id").distinct()
    reported = (answered.join(diag, on="record_id")
                .join(broadcast_bounded(links.select("icd10_code", "condition_id")), on=["icd10_code", "condition_id"],
                      how="left_semi")
                .groupBy("icd10_code", "condition_id").agg(F.count(F.lit(1)).alias("reporting")))
    out = (links.join(cases, on="icd10_code", how="left")
           .join(reported, on=["icd10_code", "condition_id"], how="left"))
    cases_col = F.coalesce(F.col("cases"), F.lit(0)).cast("bigint")
    reporting = F.coalesce(F.col("reporting"), F.lit(0)).cast("bigint")
    return out.select("icd10_code", "symptom", cases_col.alias("cases"), reporting.alias("reporting"),
                      F.when(cases_col > 0, reporting / cases_col).alias("share"))


def multi_answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question: records answering it, records giving several options, records repeating an option."""
    store = store_for(spark, data_dir)
    per_option = answers(store).groupBy("record_id", "question_id", "option_id").agg(F.count(F.lit(1)).alias("n"))
    per_record = per_option.groupBy("record_id", "question_id").agg(
        F.count(F.lit(1)).alias("options"), F.max("n").alias("max_repeat"))
    return per_record.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("options") >= 2, 1)).alias("multi_option_records"),
        F.count(F.when(F.col("max_repeat") >= 2, 1)).alias("repeated_records"))


def approx_age_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per diagnosed pathology code, in one bounded-memory pass.

    ``percentile_approx`` keeps a fixed-size sketch per group (relative rank
    error 1 / accuracy), so a hot pathology costs no more memory than any other.
    """
    store = store_for(spark, data_dir)
    ages = current_cases(store).select((F.col("case_id") + 1).alias("record_id"), "age")
    diag = diagnoses(store).select("record_id", "icd10_code").distinct()
    rows = diag.join(ages, on="record_id").where(F.col("age").between(0, 120))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("icd10_code").agg(F.count(F.lit(1)).alias("cases"), q.alias("q"))
    return out.select("icd10_code", "cases", F.col("q")[0].cast("int").alias("q25"),
                      F.col("q")[1].cast("int").alias("q50"), F.col("q")[2].cast("int").alias("q75"))


def approx_distinct_profiles(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct profiles, per pathology and overall, without deduplicating."""
    store = store_for(spark, data_dir)
    per_patient = without_unanswered(answered_questions(store))
    fingerprint = F.xxhash64(*[F.col(c) for c in DEMOGRAPHICS], F.col("answers"))
    keyed = per_patient.select("pathology", fingerprint.alias("fp"))
    by_pathology = keyed.where(F.col("pathology").isNotNull()).groupBy("pathology").agg(
        F.approx_count_distinct("fp", rsd).alias("approx_profiles"))
    overall = keyed.agg(F.approx_count_distinct("fp", rsd).alias("approx_profiles")).select(
        F.lit(None).cast("string").alias("pathology"), "approx_profiles")
    return by_pathology.unionByName(overall)


def approx_top_evidences(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Evidences carrying at least ``min_share`` of all loaded answers, with their answer counts.

    Answers map onto catalogue evidences, whose number is fixed, so one
    map-side combined aggregation gives exact counts with no more shuffle
    than a sketch would need; exact counts are within any error bound.
    """
    store = store_for(spark, data_dir)
    keys = broadcast_bounded(questions(store).select("question_id", "evidence_key"))
    counts = answers(store).groupBy("question_id").agg(F.count(F.lit(1)).alias("n")).join(keys, on="question_id")
    per_key = counts.groupBy("evidence_key").agg(F.sum("n").alias("approx_answers"))
    total = answers(store).count()
    return per_key.where(F.col("approx_answers") >= F.lit(min_share * total)).select(
        "evidence_key", F.col("approx_answers").cast("bigint"))


def option_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question and option: loaded answers choosing it and its share of the question's answers.

    Options never chosen appear with 0, so dead catalogue entries show up.
    """
    store = store_for(spark, data_dir)
    from anamnesis.plans.normalize import options
    used = answers(store).groupBy("option_id").agg(F.count(F.lit(1)).alias("answers"))
    opts = options(store).select("option_id", "question_id", "position", "text")
    out = opts.join(used, on="option_id", how="left").withColumn(
        "answers", F.coalesce(F.col("answers"), F.lit(0)).cast("bigint"))
    total = F.sum("answers").over(Window.partitionBy("question_id"))
    return out.select("question_id", "option_id", "position", "text", "answers",
                      F.when(total > 0, F.col("answers") / total).alias("share"))


def initial_evidence_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pathology text of current cases: cases, and those whose initial evidence is among their own tokens.

    A token matches when its name (before any value separator) has the
    initial evidence's slug; a null initial evidence never matches.
    """
    from anamnesis.functions import parse_list, slug, split_token
    store = store_for(spark, data_dir)
    cases = current_cases(store)
    names = F.transform(parse_list(F.col("evidences")), lambda t: slug(split_token(t)["name"]))
    listed = F.coalesce(F.array_contains(names, slug(F.col("initial_evidence"))), F.lit(False))
    return cases.groupBy("pathology").agg(
        F.count(F.lit(1)).alias("cases"), F.count(F.when(listed, 1)).alias("listed")).select(
        "pathology", "cases", "listed", (F.col("listed") / F.col("cases")).alias("share"))


# ---------------------------------------------------------------- information gain

def information_gain(profs: DataFrame, question_texts: DataFrame) -> DataFrame:
    """Per question: distinct answers, answering profiles, and what the answer tells about the pathology in bits.

    Profiles hold no '0' answers, so those are counted as what is left of each
    pathology. A pathology none of whose profiles answered the question adds
    n_p / n * log2(n / n_0), which needs only the sum of their n_p.
    """
    labelled = profs.where(F.col("pathology").isNotNull())
    n = F.lit(labelled.count())
    classes = labelled.groupBy("pathology").agg(F.count(F.lit(1)).alias("n_p"))
    entropy = F.lit(classes.agg(-F.sum(F.col("n_p") / n * F.log2(F.col("n_p") / n))).first()[0])
    pairs = (labelled.select("pathology", F.explode("answers").alias("qa"))
             .groupBy("pathology", "qa.question", "qa.answer").agg(F.count(F.lit(1)).alias("n_ap"))
             .join(broadcast_bounded(classes), on="pathology"))

    def term(both, answer):
        return F.when(both > 0, both / n * F.log2(n * both / (answer * F.col("n_p")))).otherwise(0.0)

    n_a = F.sum("n_ap").over(Window.partitionBy("question", "answer"))
    given = pairs.withColumn("part", term(F.col("n_ap"), n_a))
    answered = F.sum("n_given").over(Window.partitionBy("question"))
    by_class = given.groupBy("question", "pathology", "n_p").agg(
        F.sum("n_ap").alias("n_given"), F.sum("part").alias("part"))
    left = by_class.withColumn("n_0", n - answered).withColumn(
        "part", F.col("part") + term(F.col("n_p") - F.col("n_given"), F.col("n_0")))
    sums = left.groupBy("question", "n_0").agg(F.sum("part").alias("part"), F.sum("n_p").alias("seen"))
    silent = F.when(F.col("n_0") > 0, (n - F.col("seen")) / n * F.log2(n / F.col("n_0"))).otherwise(0.0)
    levels = given.groupBy("question").agg(F.count_distinct("answer").alias("given_levels"))
    rows = question_texts.select("question").join(
        sums.select("question", "n_0", F.greatest(F.col("part") + silent, F.lit(0.0)).alias("gain")).join(levels, "question"),
        on="question", how="left")
    unanswered = F.coalesce(F.col("n_0"), n)
    gain = F.coalesce(F.col("gain"), F.lit(0.0))
    return rows.select(
        "question", (F.coalesce("given_levels", F.lit(0)) + (unanswered > 0).cast("int")).cast("bigint").alias("levels"),
        (n - unanswered).cast("bigint").alias("answered"), gain.alias("gain"),
        F.when(entropy > 0, gain / entropy).alias("gain_share"))


def question_information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each question tells about the pathology, to shorten the questionnaire and choose features."""
    store = store_for(spark, data_dir)
    return information_gain(profiles(store), question_columns(store))
