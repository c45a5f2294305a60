"""The normalised tables match their reference SQL on the sf0.01 tables."""

import pytest

from anamnesis.plans import normalize
from anamnesis.plans import normalize_sql as sql
from tests.oracle import assert_same


def test_patients_share_one_instant(spark, sf_dir, duck):
    df = normalize.load_patients(spark, sf_dir)
    assert_same(df, duck, sql.LOAD_PATIENTS_COUNT_SQL, ["patient_id", "age", "sex"])
    assert df.select("created_at", "updated_at").distinct().count() == 1
