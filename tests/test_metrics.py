"""Metric, inference and SMOTE operators on small hand-checked cases."""

import math

import pytest

from anamnesis.operators import glm

LABELS = ["a", "a", "a", "b", "b", "c"]
PREDS = ["a", "a", "b", "b", "a", "a"]


@pytest.fixture(scope="module")
def preds(spark):
    return spark.createDataFrame(list(zip(LABELS, PREDS)), "actual string, predicted string")


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(0, 0.1), (0, 0.3), (1, 0.5), (0, 0.5), (1, 0.7), (1, 0.9)]
    return spark.createDataFrame(rows, "y int, p double")


def test_binomial_logit_closed_form(spark):
    rows = [(0.0, 1), (0.0, 0), (0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    df = spark.createDataFrame(rows, "x double, y int")
    fit = glm.fit_binomial(df, "y", ["x"])
    table = {r[0]: r for r in glm.coefficient_table(fit)}
    assert table["const"][1] == pytest.approx(-1.098612, abs=1e-5)
    assert table["x"][1] == pytest.approx(2.197225, abs=1e-5)
    assert table["const"][2] == pytest.approx(1.154701, abs=1e-5)
    assert table["x"][2] == pytest.approx(1.632993, abs=1e-5)
    assert fit["log_likelihood"] == pytest.approx(-4.498681, abs=1e-5)


def test_multinomial_with_two_classes_equals_binary(spark):
    rows = [(0.0, "no"), (0.0, "no"), (0.0, "no"), (0.0, "yes"), (1.0, "yes"), (1.0, "yes"), (1.0, "yes"),
            (1.0, "no")]
    df = spark.createDataFrame(rows, "x double, kind string")
    fit = glm.fit_multinomial(df, "kind", ["no", "yes"], ["x"])
    assert fit["beta"][0][0] == pytest.approx(-1.098612, abs=1e-6)
    assert fit["beta"][0][1] == pytest.approx(2.197225, abs=1e-6)
    assert fit["std_errors"][0][1] == pytest.approx(1.632993, abs=1e-6)
    assert fit["log_likelihood"] == pytest.approx(-4.498681, abs=1e-6)


def test_chi2_tail():
    assert glm.chi2_upper_tail(2.092993, 1) == pytest.approx(math.erfc(math.sqrt(2.092993 / 2)))
    assert glm.chi2_upper_tail(4.0, 2) == pytest.approx(math.exp(-2.0))
    assert glm.chi2_upper_tail(7.814728, 3) == pytest.approx(0.05, abs=1e-6)
    assert glm.chi2_upper_tail(9.487729, 4) == pytest.approx(0.05, abs=1e-6)


def _brute_knn(points, x_key, k):
    x = points[x_key]
    others = sorted((math.dist(x, p), key) for key, p in points.items() if key != x_key)
    return [points[key] for _, key in others[:k]]
