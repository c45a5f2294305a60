"""The late-arrival study: class balance, summaries, logistic models, cutoffs, ROC and SMOTE.

Trips record a student's distance, the traffic lights passed and whether (and
how) the student was late. The binary model explains lateness, the
multinomial model the kind of lateness against arriving on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anamnesis.operators import glm, metrics
from anamnesis.operators.smote import smote
from anamnesis.operators.stats import describe
from anamnesis.plans.store import store_for

LATE_KINDS = ["on_time", "late_first_class", "late_second_class"]
PREDICTORS = ["dist_km", "lights"]
CUTOFFS = [0.3, 0.5, 0.7]


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_for(spark, data_dir).table("commute_trips")


def _complete(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("dist_km").isNotNull() & F.col("lights").isNotNull())


def commute_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, late trips and share of all trips per lateness class."""
    trips = _trips(spark, data_dir)
    total = trips.count()
    return trips.groupBy("late_kind").agg(F.count(F.lit(1)).alias("trips"),
                                          F.count(F.when(F.col("late") == 1, 1)).alias("late_trips")).select(
        "late_kind", "trips", "late_trips", (F.col("trips") / F.lit(total)).alias("share"))


def describe_commute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of late, dist_km and lights."""
    return describe(_trips(spark, data_dir), ["late", "dist_km", "lights"])


# ---------------------------------------------------------------- binary model

def _binary_fit(spark: SparkSession, data_dir: str) -> dict:
    store = store_for(spark, data_dir)
    return store.value("binomial_fit", lambda: glm.fit_binomial(_complete(_trips(spark, data_dir)), "late",
                                                                 PREDICTORS))


def fit_binomial_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient table of the unpenalised binary logit late ~ dist_km + lights."""
    table = glm.coefficient_table(_binary_fit(spark, data_dir))
    return spark.createDataFrame(table, "term string, estimate double, std_error double, z_value double, "
                                        "p_value double, ci_low double, ci_high double, stars string, "
                                        "n_obs bigint, log_likelihood double")


def binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete trip with its label and fitted probability of being late."""
    fit = _binary_fit(spark, data_dir)
    est = dict(zip(fit["terms"], fit["estimates"]))
    eta = F.lit(est["const"]) + sum((F.lit(est[f]) * F.col(f) for f in PREDICTORS), F.lit(0.0))
    return _complete(_trips(spark, data_dir)).select("trip_id", "late", (1 / (1 + F.exp(-eta))).alias("score"))


def cutoff_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two counts, sensitivity, specificity and accuracy at cutoffs 0.3, 0.5 and 0.7."""
    return metrics.cutoff_metrics(binary_scores(spark, data_dir), "late", "score", CUTOFFS)


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity and specificity at 101 evenly spaced cutoffs."""
    return metrics.cutoff_sweep(binary_scores(spark, data_dir), "late", "score", 100)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the lateness model at every distinct score."""
    return metrics.roc_curve(binary_scores(spark, data_dir), "late", "score")


def auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve and the Gini coefficient."""
    return metrics.auc_gini(binary_scores(spark, data_dir), "late", "score")


# ---------------------------------------------------------------- multinomial model

def _multinomial_fit(spark: SparkSession, data_dir: str) -> dict:
    store = store_for(spark, data_dir)
    return store.value("multinomial_fit", lambda: glm.fit_multinomial(
        _complete(_trips(spark, data_dir)), "late_kind", LATE_KINDS, PREDICTORS))


def fit_multinomial_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates, standard errors, z and p of late_kind ~ dist_km + lights against on_time."""
    fit = _multinomial_fit(spark, data_dir)
    rows = []
    for a, kind in enumerate(fit["classes"][1:]):
        for i, term in enumerate(fit["terms"]):
            est, se = float(fit["beta"][a, i]), float(fit["std_errors"][a, i])
            z = est / se
            rows.append((kind, term, est, se, z, glm.normal_two_sided_p(z)))
    return spark.createDataFrame(rows, "late_kind string, term string, estimate double, std_error double, "
                                       "z_value double, p_value double")


def score_multinomial_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and predicted lateness kind of every complete trip."""
    fit = _multinomial_fit(spark, data_dir)
    scored = glm.score_multinomial(_complete(_trips(spark, data_dir)), fit)
    return scored.select("trip_id", "p_on_time", "p_late_first_class", "p_late_second_class",
                         "predicted_kind", "predicted_code")


def likelihood_ratio_test(spark: SparkSession, data_dir: str, dof: int | None = None) -> DataFrame:
    """Likelihood-ratio chi-square of the multinomial model against the intercept-only model."""
    fit = _multinomial_fit(spark, data_dir)
    trips = _complete(_trips(spark, data_dir)).where(F.col("late_kind").isin(*LATE_KINDS))
    n = trips.count()
    per_class = trips.groupBy("late_kind").agg(F.count(F.lit(1)).alias("n_c"))
    null_ll = per_class.agg(F.sum(F.col("n_c") * F.log(F.col("n_c") / F.lit(n))).alias("ll")).collect()[0]["ll"]
    ll = fit["log_likelihood"]
    chi2 = -2.0 * (null_ll - ll)
    k = len(LATE_KINDS)
    dof = dof if dof is not None else (k - 1) * len(PREDICTORS)
    row = [(float(ll), float(null_ll), float(chi2), int(dof), float(glm.chi2_upper_tail(chi2, dof)))]
    return spark.createDataFrame(row, "log_likelihood double, null_log_likelihood double, chi2 double, "
                                      "dof int, p_value double")


def agreement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against actual lateness kind, zero-filled over the three classes."""
    scored = score_multinomial_logit(spark, data_dir).join(
        _trips(spark, data_dir).select("trip_id", F.col("late_kind").alias("actual_kind")), on="trip_id")
    return metrics.agreement_table(scored, "predicted_kind", "actual_kind", LATE_KINDS)


def late_probability_trend(spark: SparkSession, data_dir: str, degree: int = 4) -> DataFrame:
    """Degree-4 least-squares curve of each class probability against standardised distance."""
    scored = score_multinomial_logit(spark, data_dir).join(
        _trips(spark, data_dir).select("trip_id", "dist_km"), on="trip_id")
    columns = [f"p_{k}" for k in LATE_KINDS]
    coefs = glm.polynomial_trend(scored, "dist_km", columns, degree)
    rows = [(kind, power, float(c)) for kind in LATE_KINDS for power, c in enumerate(coefs[f"p_{kind}"])]
    return spark.createDataFrame(rows, "late_kind string, power int, coefficient double")


def smote_balance(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every lateness class grown to the majority count with SMOTE points."""
    store_for(spark, data_dir)
    trips = _complete(_trips(spark, data_dir))
    return smote(trips, ["dist_km", "lights"], "late_kind", "trip_id", k=k, seed=seed).select(
        "trip_id", "is_synthetic", "late_kind", "dist_km", "lights")
