"""Integrity, answer analytics, rule-based prediction and commute summaries match their reference SQL."""

import pytest

from anamnesis.plans import answer_analytics as aa
from anamnesis.plans import commute


def test_approx_top_evidences_bounds(spark, sf_dir, duck):
    from anamnesis.plans.normalize_sql import NORMALIZED_CTES
    exact = duck.execute(NORMALIZED_CTES + """
        SELECT q.evidence_key, count(*) AS n FROM answers a JOIN questions q USING (question_id) GROUP BY 1
    """).fetchall()
    total = sum(n for _, n in exact)
    got = {r["evidence_key"]: r["approx_answers"] for r in aa.approx_top_evidences(spark, sf_dir).collect()}
    for key, n in exact:
        if n >= 0.011 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - n) <= 0.001 * total


def test_approx_age_quantiles_bounds(spark, sf_dir, duck):
    from anamnesis.plans.normalize_sql import NORMALIZED_CTES
    ages = duck.execute(NORMALIZED_CTES + """
        SELECT DISTINCT d.icd10_code, c.case_id, c.age FROM diagnoses d JOIN cur c ON c.case_id + 1 = d.record_id
        WHERE c.age BETWEEN 0 AND 120
    """).fetchall()
    by_code = {}
    for code, _, age in ages:
        by_code.setdefault(code, []).append(age)
    got = {r["icd10_code"]: r for r in aa.approx_age_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(by_code)
    for code, vals in by_code.items():
        n = len(vals)
        assert got[code]["cases"] == n
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[code][name]
            assert sum(a < v for a in vals) <= p * n + 0.01 * n
            assert sum(a <= v for a in vals) >= p * n - 0.01 * n


def test_approx_distinct_profiles_within_five_percent(spark, sf_dir):
    from anamnesis.plans.profiles import profiles
    from anamnesis.plans.store import store_for
    exact = {r["pathology"]: r["n"] for r in profiles(store_for(spark, sf_dir))
             .groupBy("pathology").count().withColumnRenamed("count", "n").collect() if r["pathology"]}
    total = profiles(store_for(spark, sf_dir)).count()
    got = {r["pathology"]: r["approx_profiles"] for r in aa.approx_distinct_profiles(spark, sf_dir).collect()}
    assert abs(got[None] - total) <= 0.05 * total
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n
