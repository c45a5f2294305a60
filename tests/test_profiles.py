"""Long table, profiles and exploration tables match their reference SQL on the sf0.01 tables."""

import pytest

from anamnesis.plans import answer_analytics
from anamnesis.plans import exploration as ex
from anamnesis.plans import profiles as pr
from anamnesis.plans import profiles_sql as sql
from tests.oracle import assert_same

CASES = [
    (pr.export_long_table, sql.EXPORT_LONG_TABLE_SQL),
    (pr.distinct_profiles, sql.DISTINCT_PROFILES_SQL),
    (pr.one_hot_vocabulary, sql.ONE_HOT_VOCABULARY_SQL),
    (pr.answer_indicator_counts, sql.ANSWER_INDICATOR_COUNTS_SQL),
    (pr.top_answers, sql.TOP_ANSWERS_SQL),
    (ex.pathology_frequency, sql.PATHOLOGY_FREQUENCY_SQL),
    (ex.top_initial_evidence, sql.TOP_INITIAL_EVIDENCE_SQL),
    (ex.severity1_initial_evidence_table, sql.SEVERITY1_INITIAL_EVIDENCE_TABLE_SQL),
    (ex.initial_evidence_cohort_share, sql.INITIAL_EVIDENCE_COHORT_SHARE_SQL),
    (ex.initial_evidence_term_weights, sql.INITIAL_EVIDENCE_TERM_WEIGHTS_SQL),
    (ex.age_band_severity_counts, sql.AGE_BAND_SEVERITY_COUNTS_SQL),
    (ex.age_band_severity_shares, sql.AGE_BAND_SEVERITY_SHARES_SQL),
    (ex.crosstab_pathology_sex, sql.CROSSTAB_PATHOLOGY_SEX_SQL),
    (ex.median_age_by_pathology_band, sql.MEDIAN_AGE_BY_PATHOLOGY_BAND_SQL),
    (ex.median_age_by_severity_decade, sql.MEDIAN_AGE_BY_SEVERITY_DECADE_SQL),
    (ex.top5_pathologies_by_median_age, sql.TOP5_PATHOLOGIES_BY_MEDIAN_AGE_SQL),
    (ex.age_box_stats_by_severity, sql.AGE_BOX_STATS_BY_SEVERITY_SQL),
    (ex.age_box_stats_by_pathology, sql.AGE_BOX_STATS_BY_PATHOLOGY_SQL),
    (answer_analytics.question_information_gain, sql.QUESTION_INFORMATION_GAIN_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, job, query):
    assert_same(job(spark, sf_dir), duck, query)
