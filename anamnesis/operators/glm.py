"""Logistic-regression inference: coefficient tables, multinomial fits, likelihood-ratio tests, trends.

The binary model uses MLlib's GeneralizedLinearRegression (IRLS, with
standard errors). MLlib gives no standard errors for multinomial models, so
that fit runs Newton-Raphson where every iteration is one Spark aggregation of
the gradient and the information matrix; only those few numbers reach the
driver, which solves the small linear system.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anamnesis.session import spread_for_iterations

Z_95 = 1.959964


def normal_two_sided_p(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper_tail(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution with an integer number of degrees of freedom."""
    if x <= 0:
        return 1.0
    half = x / 2.0
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= half / i
            total += term
        return math.exp(-half) * total
    total = math.erfc(math.sqrt(half))
    term = math.sqrt(half) * 2.0 / math.sqrt(math.pi)
    for i in range(1, (dof + 1) // 2):
        total += math.exp(-half) * term
        term *= half / (i + 0.5)
    return total


def stars(p: float) -> str:
    """Significance marks at 0.01, 0.05 and 0.1."""
    return "***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.1 else ""


def fit_binomial(df: DataFrame, label: str, features: list[str]) -> dict:
    """Unpenalised binary logit of ``label`` on ``features`` with intercept, by MLlib IRLS.

    Returns estimates, standard errors (features first, intercept as 'const'),
    the row count, the log-likelihood and the fitted model.
    """
    rows = df.where(F.col(label).isNotNull())
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    assembled = VectorAssembler(inputCols=features, outputCol="_x").transform(
        rows.withColumn("_y", F.col(label).cast("double")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="_x", labelCol="_y",
                                      regParam=0.0, maxIter=100, tol=1e-12, fitIntercept=True)
    model = glr.fit(assembled)
    summary = model.summary
    estimates = list(model.coefficients.toArray()) + [model.intercept]
    errors = list(summary.coefficientStandardErrors)
    n = summary.numInstances
    log_lik = -summary.deviance / 2.0
    return {"terms": features + ["const"], "estimates": estimates, "std_errors": errors, "n": n,
            "log_likelihood": log_lik, "model": model, "features_col": "_x"}


def coefficient_table(fit: dict) -> list[tuple]:
    """(term, estimate, std_error, z, p, ci_low, ci_high, stars, n_obs, log_likelihood) rows."""
    out = []
    for term, est, se in zip(fit["terms"], fit["estimates"], fit["std_errors"]):
        z = est / se if se > 0 else float("nan")
        p = normal_two_sided_p(z) if se > 0 else float("nan")
        out.append((term, float(est), float(se), float(z), float(p), float(est - Z_95 * se),
                    float(est + Z_95 * se), stars(p), int(fit["n"]), float(fit["log_likelihood"])))
    return out


def _design(features: list[str]) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f).cast("double") for f in features]


def _probabilities(x: list[Column], beta: np.ndarray) -> list[Column]:
    """Class probabilities (base class first) for coefficient rows of the non-base classes."""
    etas = [sum((F.lit(float(b)) * xi for b, xi in zip(row, x)), F.lit(0.0)) for row in beta]
    shift = F.greatest(F.lit(0.0), *etas) if etas else F.lit(0.0)
    exps = [F.exp(-shift)] + [F.exp(e - shift) for e in etas]
    denom = sum(exps[1:], exps[0])
    return [e / denom for e in exps]


def fit_multinomial(df: DataFrame, label: str, classes: list[str], features: list[str],
                    max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Unpenalised multinomial logit against ``classes[0]`` as base, by Newton-Raphson.

    Every iteration aggregates the gradient and the full information matrix
    in one pass over the rows. Standard errors come from the inverse
    information at the optimum. Raises if there is none within ``max_iter`` steps.
    """
    rows = df.where(F.col(label).isin(*classes))
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    rows = spread_for_iterations(rows.select(label, *features)).cache()
    d = len(features) + 1
    k = len(classes) - 1
    beta = np.zeros((k, d))
    x = _design(features)
    ys = [(F.col(label) == c).cast("double") for c in classes]
    info = np.zeros((k * d, k * d))
    log_lik = float("nan")
    n = 0
    for _ in range(max_iter):
        p = _probabilities(x, beta)
        aggs = [F.count(F.lit(1)).alias("n"),
                F.sum(F.log(sum((ys[c] * p[c] for c in range(k + 1)), F.lit(0.0)))).alias("ll")]
        for a in range(k):
            for i in range(d):
                aggs.append(F.sum((ys[a + 1] - p[a + 1]) * x[i]).alias(f"g_{a}_{i}"))
        for a in range(k):
            for b in range(a, k):
                for i in range(d):
                    for j in range(d):
                        if a == b and j < i:
                            continue
                        w = p[a + 1] * ((F.lit(1.0) if a == b else F.lit(0.0)) - p[b + 1])
                        aggs.append(F.sum(w * x[i] * x[j]).alias(f"h_{a}_{b}_{i}_{j}"))
        r = rows.agg(*aggs).collect()[0]
        n = r["n"]
        log_lik = r["ll"]
        grad = np.array([r[f"g_{a}_{i}"] for a in range(k) for i in range(d)])
        info = np.zeros((k * d, k * d))
        for a in range(k):
            for b in range(a, k):
                for i in range(d):
                    for j in range(d):
                        if a == b and j < i:
                            continue
                        v = r[f"h_{a}_{b}_{i}_{j}"]
                        info[a * d + i, b * d + j] = v
                        info[b * d + j, a * d + i] = v
                        if a == b:
                            info[a * d + j, b * d + i] = v
        step = np.linalg.solve(info, grad)
        beta = beta + step.reshape(k, d)
        if np.max(np.abs(step)) < tol:
            break
    else:
        rows.unpersist()
        raise ArithmeticError(f"the fit has not settled within {max_iter} steps")
    p = _probabilities(x, beta)
    final = rows.agg(F.sum(F.log(sum((ys[c] * p[c] for c in range(k + 1)), F.lit(0.0)))).alias("ll")).collect()[0]
    log_lik = final["ll"]
    cov = np.linalg.inv(info)
    rows.unpersist()
    return {"classes": classes, "terms": ["const"] + features, "beta": beta,
            "std_errors": np.sqrt(np.diag(cov)).reshape(k, d), "n": n, "log_likelihood": log_lik}


def score_multinomial(df: DataFrame, fit: dict, prefix: str = "p_") -> DataFrame:
    """Add a probability column per class and the most probable class (ties to the first listed)."""
    features = fit["terms"][1:]
    x = _design(features)
    probs = _probabilities(x, fit["beta"])
    out = df
    names = [f"{prefix}{c}" for c in fit["classes"]]
    for name, p in zip(names, probs):
        out = out.withColumn(name, p)
    arr = F.array(*[F.col(nm) for nm in names])
    code = (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
    labels = F.array(*[F.lit(c) for c in fit["classes"]])
    return out.withColumn("predicted_code", code).withColumn("predicted_kind", F.element_at(labels, code + 1))


def polynomial_trend(df: DataFrame, x: str, targets: list[str], degree: int = 4) -> dict:
    """Least-squares polynomial of each target column against standardised ``x``.

    One aggregation collects the power sums of z = (x - mean) / sd and the
    cross sums with every target; each (degree + 1)-square system is solved
    on the driver.
    """
    rows = df.where(F.col(x).isNotNull())
    moments = rows.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).collect()[0]
    z = (F.col(x) - F.lit(moments["m"])) / F.lit(moments["s"])
    aggs = [F.sum(F.pow(z, F.lit(float(i)))).alias(f"z{i}") for i in range(2 * degree + 1)]
    for t_i, t in enumerate(targets):
        aggs += [F.sum(F.pow(z, F.lit(float(i))) * F.col(t)).alias(f"t{t_i}_{i}") for i in range(degree + 1)]
    r = rows.agg(*aggs).collect()[0]
    a = np.array([[r[f"z{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)])
    out = {}
    for t_i, t in enumerate(targets):
        b = np.array([r[f"t{t_i}_{i}"] for i in range(degree + 1)])
        out[t] = np.linalg.lstsq(a, b, rcond=None)[0].tolist()
    return out
