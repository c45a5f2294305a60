"""Values of models and statistics, worked out again from their inputs with numpy and pandas."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from anamnesis.plans import cases, commute, exploration, normalize, profiles
from anamnesis.plans.store import store_for

KINDS = ["on_time", "late_first_class", "late_second_class"]


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    """Complete trips with the probabilities that the stated coefficients give them."""
    trips = spark.read.parquet(f"{small_dir}/commute_trips.parquet").toPandas().dropna(subset=["dist_km", "lights"])
    weights = {(r.late_kind, r.term): r.estimate for r in commute.fit_multinomial_logit(spark, small_dir).collect()}
    odds = [np.ones(len(trips))] + [np.exp(weights[k, "const"] + weights[k, "dist_km"] * trips["dist_km"]
                                           + weights[k, "lights"] * trips["lights"]) for k in KINDS[1:]]
    trips[KINDS] = np.column_stack(odds) / np.sum(odds, axis=0)[:, None]
    return trips


def test_trip_probabilities_and_agreement(spark, small_dir, scored):
    found = commute.score_multinomial_logit(spark, small_dir).toPandas().set_index("trip_id").loc[scored["trip_id"]]
    assert np.allclose(found[[f"p_{k}" for k in KINDS]], scored[KINDS])
    best = scored[KINDS].to_numpy().argmax(axis=1)
    assert found["predicted_code"].tolist() == best.tolist()
    table = {(r.predicted_kind, r.actual_kind): r.trips for r in commute.agreement_table(spark, small_dir).collect()}
    assert table == {(p, a): int(((np.array(KINDS)[best] == p) & (scored["late_kind"] == a)).sum())
                     for p in KINDS for a in KINDS}


def test_likelihood_ratio(spark, small_dir, scored):
    found = commute.likelihood_ratio_test(spark, small_dir).first()
    fitted = np.log([row[row["late_kind"]] for _, row in scored.iterrows()]).sum()
    shares = scored["late_kind"].value_counts()
    alone = (shares * np.log(shares / len(scored))).sum()
    assert (found.log_likelihood, found.null_log_likelihood) == pytest.approx((fitted, alone))
    chi2 = 2 * (fitted - alone)
    assert found.chi2 == pytest.approx(chi2) and found.dof == 4
    assert found.p_value == pytest.approx(math.exp(-chi2 / 2) * (1 + chi2 / 2), abs=1e-12)  # exact for four degrees


def test_probability_trend(spark, small_dir, scored):
    z = (scored["dist_km"] - scored["dist_km"].mean()) / scored["dist_km"].std()
    found = {(r.late_kind, r.power): r.coefficient for r in commute.late_probability_trend(spark, small_dir).collect()}
    for kind in KINDS:
        expected = np.polynomial.polynomial.polyfit(z, scored[kind], 4)
        assert [found[kind, power] for power in range(5)] == pytest.approx(expected.tolist(), abs=1e-6)


def test_associations(spark, small_dir):
    rows = profiles.profiles(store_for(spark, small_dir)).drop("answers").toPandas()
    found = {(r.column_a, r.column_b): r.value for r in exploration.association_matrix(spark, small_dir).collect()}
    assert len(found) == 25 and all(found[c, c] == 1 for c in {a for a, _ in found})
    assert found["age", "severity"] == pytest.approx(rows["age"].astype(float).corr(rows["severity"].astype(float)))
    own = rows.dropna(subset=["pathology", "age"]).assign(age=lambda x: x["age"].astype(float))
    means = own.groupby("pathology")["age"].transform("mean")
    ratio = math.sqrt(((means - own["age"].mean()) ** 2).sum() / ((own["age"] - own["age"].mean()) ** 2).sum())
    assert found["pathology", "age"] == found["age", "pathology"] == pytest.approx(ratio)
    own = rows.dropna(subset=["pathology", "initial_evidence"])
    cells = own.groupby(["pathology", "initial_evidence"]).size().unstack(fill_value=0).to_numpy()
    n, (r, k) = cells.sum(), cells.shape
    alone = np.outer(cells.sum(axis=1), cells.sum(axis=0)) / n
    phi = max(0.0, ((cells - alone) ** 2 / alone).sum() / n - (r - 1) * (k - 1) / (n - 1))
    least = min(r - (r - 1) ** 2 / (n - 1), k - (k - 1) ** 2 / (n - 1)) - 1
    assert found["pathology", "initial_evidence"] == pytest.approx(math.sqrt(phi / least))


def test_column_profiles(spark, odd_dir, odd_duck):
    for row in cases.profile_case_columns(spark, odd_dir).collect():
        counts = odd_duck.execute(f"SELECT count({row.column_name}), count(DISTINCT {row.column_name}) FROM case_rows")
        assert (row.non_null, row.distinct_values) == counts.fetchone()
        assert row.role == ("numeric" if row.column_name in ("line_no", "age") else "nominal")


def test_records_follow_their_cases(spark, small_dir):
    known = {r.case_id + 1 for r in cases.merge_case_files(spark, small_dir).select("case_id").collect()}
    found = normalize.load_records(spark, small_dir).collect()
    assert {r.record_id for r in found} == known and all(r.patient_id == r.record_id for r in found)


def test_features_are_those_of_the_wide_table(spark, small_dir):
    columns = {c: b for _, c, b in profiles.question_column_list(store_for(spark, small_dir))}
    wide = {r.patient_id: r for r in profiles.pivot_wide_table(spark, small_dir).collect()}
    for table in (profiles.assemble_feature_vectors(spark, small_dir), profiles.sampled_features(spark, small_dir)):
        for row in table.limit(200).collect():
            patient = wide[row.patient_id]
            expected = {f"{c}_{patient[c] if patient[c] is not None else 'null'}" for c in ("sex", "initial_evidence")}
            for column, binary in columns.items():
                if not binary:
                    expected.add(f"{column}_{patient[column]}")
                elif patient[column] == "1":
                    expected.add(column)
            assert row.active == sorted(expected, key=str.encode) and row.age == patient.age
