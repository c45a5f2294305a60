"""Rule-based pathology prediction and the metrics that score any pathology predictions.

The rule predicts the catalogue pathology that shares the most evidences with
a case. Its predictions feed the same metric operators as the fitted models.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.functions import slug
from anamnesis.operators import metrics
from anamnesis.operators.answer_lists import most_shared
from anamnesis.plans.normalize import case_tokens, loadable_tokens, questions
from anamnesis.plans.store import StageStore, store_for


def catalogue_evidence_slugs(store: StageStore) -> DataFrame:
    """(icd10_code, slug): the distinct symptom and antecedent slugs of every catalogue code."""
    cat = store.table("pathology_catalog")
    keys = cat.select(F.upper("icd10_id").alias("icd10_code"),
                      F.explode(F.concat("symptoms", "antecedents")).alias("key"))
    return keys.select("icd10_code", slug("key").alias("slug")).distinct()


def symptom_match(store: StageStore) -> DataFrame:
    """(case_id, actual_code, predicted_code, overlap) for every diagnosed case.

    Every case is compared with the whole catalogue, which is small, where it lies.
    """
    def build():
        pairs = catalogue_evidence_slugs(store).collect()
        codes = sorted({r["icd10_code"] for r in pairs})
        named = {r["question_id"]: r["slug"] for r in questions(store).select(
            "question_id", slug("evidence_key").alias("slug")).collect()}
        tokens = loadable_tokens(store).sort("number").collect()
        places = {s: i for i, s in enumerate(sorted({*named.values(), *[r["slug"] for r in pairs]}))}
        listed = np.zeros((len(places), len(codes)), dtype=bool)
        for r in pairs:
            listed[places[r["slug"]], codes.index(r["icd10_code"])] = True
        diagnosed = case_tokens(store).where("icd10_code IS NOT NULL").select(
            "case_id", F.col("icd10_code").alias("actual_code"), "tokens")
        return most_shared(diagnosed, [places[named[r["question_id"]]] for r in tokens], listed, codes)
    return store.stage("symptom_match", build)


def symptom_match_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosed case's pathology predicted as the catalogue entry sharing the most evidences."""
    return symptom_match(store_for(spark, data_dir))


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return symptom_match(store_for(spark, data_dir)).where(F.col("predicted_code").isNotNull())


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct rows and accuracy of the pathology predictions."""
    return metrics.accuracy(_predictions(spark, data_dir), "actual_code", "predicted_code")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled confusion matrix, rows actual and columns predicted."""
    return metrics.confusion_matrix(_predictions(spark, data_dir), "actual_code", "predicted_code",
                                    "actual_code", "predicted_code", "cases")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    return metrics.classification_report(_predictions(spark, data_dir), "actual_code", "predicted_code")


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-averaged F1 over every class seen in either column."""
    return metrics.macro_f1(_predictions(spark, data_dir), "actual_code", "predicted_code")


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall per actual pathology and the mean of the defined recalls."""
    return metrics.class_recall(_predictions(spark, data_dir), "actual_code", "predicted_code")


def class_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision per predicted pathology."""
    return metrics.class_precision(_predictions(spark, data_dir), "actual_code", "predicted_code")
