"""Reference SQL (DuckDB dialect) for the long table, distinct profiles and the exploration tables.

Standalone queries over case_rows, pathology_catalog and evidence_catalog;
tests compare them with the Spark jobs row for row.
"""

from anamnesis.plans.normalize_sql import NORMALIZED_CTES


def _pct(n: str, total: str) -> str:
    """100 * n / total rounded half-to-even at 2 places, in integer arithmetic."""
    q = f"(10000 * ({n}))"
    t = f"({total})"
    return (f"(CASE WHEN 2 * ({q} % {t}) > {t} OR (2 * ({q} % {t}) = {t} AND ({q} // {t}) % 2 = 1) "
            f"THEN {q} // {t} + 1 ELSE {q} // {t} END) / 100.0")


# Long table, answers per patient and distinct profiles.
PROFILE_CTES = NORMALIZED_CTES + r""",
long_table AS (
  SELECT d.case_id + 1 AS patient_id, c.age, c.sex, pa.name AS pathology, pa.severity,
         d.initial_slug AS initial_evidence, q.text AS question, r.answer_text AS answer
  FROM diag0 d
  JOIN cur c ON c.case_id = d.case_id
  LEFT JOIN pathologies pa ON pa.icd10_code = d.icd10_code
  JOIN resolved r ON r.case_id = d.case_id AND r.reason IS NULL
  JOIN questions q ON q.question_id = r.question_id
),
patient_question AS (
  SELECT patient_id, age, sex, pathology, severity, initial_evidence, question, min(answer) AS answer
  FROM long_table GROUP BY ALL
),
per_patient AS (
  SELECT patient_id, age, sex, pathology, severity, initial_evidence,
         coalesce(list(struct_pack(question := question, answer := answer) ORDER BY question)
                  FILTER (WHERE answer <> '0'), []) AS answers
  FROM patient_question GROUP BY patient_id, age, sex, pathology, severity, initial_evidence
),
profiles AS (
  SELECT min(patient_id) AS patient_id, count(*) AS patients, age, sex, pathology, severity, initial_evidence,
         answers
  FROM per_patient GROUP BY age, sex, pathology, severity, initial_evidence, answers
),
question_cols AS (
  SELECT p.question, lower(replace(replace(replace(p.question, ' ', '_'), '.', ''), '?', '')) AS column_name,
         coalesce(bool_and(q.answer_type = 'binary'), false) AS is_binary
  FROM (SELECT DISTINCT question FROM long_table) p LEFT JOIN questions q ON q.text = p.question
  GROUP BY p.question
),
profile_answers AS (
  SELECT p.patient_id, a.qa.question AS question, a.qa.answer AS answer
  FROM profiles p, (SELECT unnest(p.answers) AS qa) a
),
answer_features AS (
  SELECT pa.patient_id,
         CASE WHEN qc.is_binary THEN qc.column_name ELSE qc.column_name || '_' || pa.answer END AS feature
  FROM profile_answers pa JOIN question_cols qc ON qc.question = pa.question
)
"""

EXPORT_LONG_TABLE_SQL = PROFILE_CTES + """
SELECT patient_id, age, sex, pathology, severity, initial_evidence, question, answer FROM long_table
"""

DISTINCT_PROFILES_SQL = PROFILE_CTES + "SELECT patient_id, patients FROM profiles"

ONE_HOT_VOCABULARY_SQL = PROFILE_CTES + """
, levels AS (
  SELECT DISTINCT 'sex' AS column_name, coalesce(sex, 'null') AS level FROM profiles
  UNION
  SELECT DISTINCT 'initial_evidence', coalesce(initial_evidence, 'null') FROM profiles
  UNION
  SELECT DISTINCT qc.column_name, pa.answer FROM profile_answers pa
  JOIN question_cols qc ON qc.question = pa.question AND NOT qc.is_binary
  UNION
  SELECT qc.column_name, '0' FROM question_cols qc
  WHERE NOT qc.is_binary AND (SELECT count(*) FROM profile_answers pa WHERE pa.question = qc.question)
                             < (SELECT count(*) FROM profiles)
)
SELECT column_name, level, column_name || '_' || level AS feature FROM levels
"""

ANSWER_INDICATOR_COUNTS_SQL = PROFILE_CTES + """
SELECT feature, count(*) AS profiles, count(*) / (SELECT count(*) FROM profiles) AS share
FROM answer_features GROUP BY feature
"""

TOP_ANSWERS_SQL = PROFILE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY profiles DESC, feature) AS INTEGER) AS rank, feature, profiles
FROM (SELECT feature, count(*) AS profiles FROM answer_features GROUP BY feature)
ORDER BY profiles DESC, feature LIMIT 10
"""

PATHOLOGY_FREQUENCY_SQL = PROFILE_CTES + f"""
, t AS (SELECT count(*) AS total FROM profiles WHERE pathology IS NOT NULL)
SELECT pathology, false AS is_total, count(*) AS profiles, {_pct('count(*)', '(SELECT total FROM t)')} AS percent
FROM profiles WHERE pathology IS NOT NULL GROUP BY pathology
UNION ALL
SELECT NULL, true, total, 100.0 FROM t
"""

TOP_INITIAL_EVIDENCE_SQL = PROFILE_CTES + f"""
, c AS (SELECT initial_evidence, count(*) AS profiles FROM profiles WHERE initial_evidence IS NOT NULL
        GROUP BY initial_evidence)
SELECT CAST(row_number() OVER (ORDER BY profiles DESC, initial_evidence) AS INTEGER) AS rank, initial_evidence,
       profiles, {_pct('profiles', '(SELECT count(*) FROM profiles)')} AS percent
FROM c ORDER BY profiles DESC, initial_evidence LIMIT 20
"""

SEVERITY1_INITIAL_EVIDENCE_TABLE_SQL = PROFILE_CTES + f"""
, cohort AS (SELECT * FROM profiles WHERE severity = 1),
c AS (SELECT initial_evidence, count(*) AS profiles FROM cohort WHERE initial_evidence IS NOT NULL
      GROUP BY initial_evidence),
top AS (SELECT CAST(row_number() OVER (ORDER BY profiles DESC, initial_evidence) AS INTEGER) AS rank,
               initial_evidence, false AS is_total, profiles,
               {_pct('profiles', '(SELECT count(*) FROM cohort)')} AS percent
        FROM c ORDER BY profiles DESC, initial_evidence LIMIT 18)
SELECT * FROM top
UNION ALL
SELECT NULL, NULL, true, (SELECT count(*) FROM cohort), 100.0
"""

INITIAL_EVIDENCE_COHORT_SHARE_SQL = PROFILE_CTES + f"""
, c AS (SELECT initial_evidence, count(*) AS profiles FROM profiles
        WHERE severity = 1 AND initial_evidence IS NOT NULL GROUP BY initial_evidence),
p AS (SELECT initial_evidence, profiles, {_pct('profiles', '(SELECT count(*) FROM profiles)')} AS percent FROM c)
SELECT initial_evidence, profiles, percent, printf('%.2f%%', percent) AS percent_text FROM p
"""

INITIAL_EVIDENCE_TERM_WEIGHTS_SQL = PROFILE_CTES + """
, c AS (SELECT initial_evidence, count(*) AS profiles FROM profiles
        WHERE severity = 1 AND initial_evidence IS NOT NULL GROUP BY initial_evidence),
top AS (SELECT * FROM c ORDER BY profiles DESC, initial_evidence LIMIT 18)
SELECT initial_evidence, profiles, profiles / (SELECT max(profiles) FROM top) AS weight FROM top
"""

AGE_BAND_SEVERITY_COUNTS_SQL = PROFILE_CTES + """
, base AS (SELECT CAST(floor(age / 5) * 5 AS INTEGER) AS band_start, severity FROM profiles
           WHERE age BETWEEN 0 AND 120 AND severity IS NOT NULL),
grid AS (SELECT CAST(b AS INTEGER) AS band_start, s.severity
         FROM range(0, (SELECT max(band_start) FROM base) + 1, 5) r(b), (SELECT DISTINCT severity FROM base) s)
SELECT g.band_start, printf('[%d, %d)', g.band_start, g.band_start + 5) AS band_label, g.severity,
       count(b.band_start) AS profiles
FROM grid g LEFT JOIN base b ON b.band_start = g.band_start AND b.severity = g.severity
GROUP BY g.band_start, g.severity
"""

AGE_BAND_SEVERITY_SHARES_SQL = PROFILE_CTES + """
, base AS (SELECT CAST(floor(age / 5) * 5 AS INTEGER) AS band_start, severity FROM profiles
           WHERE age BETWEEN 0 AND 120 AND severity IS NOT NULL),
grid AS (SELECT CAST(b AS INTEGER) AS band_start, s.severity
         FROM range(0, (SELECT max(band_start) FROM base) + 1, 5) r(b), (SELECT DISTINCT severity FROM base) s),
c AS (SELECT g.band_start, g.severity, count(b.band_start) AS n
      FROM grid g LEFT JOIN base b ON b.band_start = g.band_start AND b.severity = g.severity
      GROUP BY g.band_start, g.severity)
SELECT band_start, severity,
       CASE WHEN sum(n) OVER (PARTITION BY band_start) > 0 THEN n / sum(n) OVER (PARTITION BY band_start) END
       AS share
FROM c
"""

CROSSTAB_PATHOLOGY_SEX_SQL = PROFILE_CTES + """
, grid AS (SELECT p.pathology, s.sex FROM (SELECT DISTINCT pathology FROM profiles WHERE pathology IS NOT NULL) p,
                                          (SELECT DISTINCT sex FROM profiles WHERE sex IS NOT NULL) s)
SELECT g.pathology, g.sex, count(p.patient_id) AS profiles
FROM grid g LEFT JOIN profiles p ON p.pathology = g.pathology AND p.sex = g.sex
GROUP BY g.pathology, g.sex
"""

MEDIAN_AGE_BY_PATHOLOGY_BAND_SQL = PROFILE_CTES + """
SELECT pathology, CAST(floor(age / 5) * 5 AS INTEGER) AS band_start, count(*) AS profiles,
       quantile_cont(age, 0.5) AS median_age
FROM profiles WHERE age BETWEEN 0 AND 120 AND pathology IS NOT NULL GROUP BY 1, 2
"""

MEDIAN_AGE_BY_SEVERITY_DECADE_SQL = PROFILE_CTES + """
SELECT severity, CAST(floor(age / 10) * 10 AS INTEGER) AS band_start,
       printf('%d-%d', CAST(floor(age / 10) * 10 AS INTEGER), CAST(floor(age / 10) * 10 AS INTEGER) + 9)
         AS band_label,
       count(*) AS profiles, quantile_cont(age, 0.5) AS median_age
FROM profiles WHERE age BETWEEN 0 AND 120 AND severity IS NOT NULL GROUP BY 1, 2, 3
"""

TOP5_PATHOLOGIES_BY_MEDIAN_AGE_SQL = PROFILE_CTES + """
, m AS (SELECT pathology, CAST(floor(age / 5) * 5 AS INTEGER) AS band_start, quantile_cont(age, 0.5) AS median_age
        FROM profiles WHERE age BETWEEN 0 AND 120 AND pathology IS NOT NULL GROUP BY 1, 2)
SELECT band_start, rank, pathology, median_age FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY band_start ORDER BY median_age DESC, pathology) AS INTEGER)
         AS rank FROM m)
WHERE rank <= 5
"""

AGE_BOX_STATS_BY_SEVERITY_SQL = PROFILE_CTES + """
, base AS (SELECT severity, age FROM profiles WHERE age BETWEEN 0 AND 120 AND severity IS NOT NULL),
q AS (SELECT severity, count(*) AS profiles, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM base GROUP BY severity)
SELECT q.severity, q.profiles, q.q1, q.median, q.q3,
       min(b.age) FILTER (WHERE b.age >= q.q1 - 1.5 * (q.q3 - q.q1) AND b.age <= q.q3 + 1.5 * (q.q3 - q.q1))
         AS whisker_low,
       max(b.age) FILTER (WHERE b.age >= q.q1 - 1.5 * (q.q3 - q.q1) AND b.age <= q.q3 + 1.5 * (q.q3 - q.q1))
         AS whisker_high,
       count(*) FILTER (WHERE b.age < q.q1 - 1.5 * (q.q3 - q.q1) OR b.age > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN base b ON b.severity = q.severity
GROUP BY q.severity, q.profiles, q.q1, q.median, q.q3
"""

AGE_BOX_STATS_BY_PATHOLOGY_SQL = PROFILE_CTES + """
, base AS (SELECT pathology, age FROM profiles WHERE age BETWEEN 0 AND 120 AND pathology IS NOT NULL),
m AS (SELECT pathology, floor(age / 5) AS band, quantile_cont(age, 0.5) AS median_age FROM base GROUP BY 1, 2),
top AS (SELECT pathology FROM m QUALIFY row_number() OVER (PARTITION BY band ORDER BY median_age DESC, pathology) <= 5),
q AS (SELECT pathology, count(*) AS profiles, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
             quantile_cont(age, 0.75) AS q3 FROM base WHERE pathology IN (SELECT pathology FROM top) GROUP BY pathology),
b AS (SELECT q.*, base.age, base.age BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM q JOIN base USING (pathology))
SELECT pathology, profiles, q1, median, q3, min(age) FILTER (WHERE inside) AS whisker_low,
       max(age) FILTER (WHERE inside) AS whisker_high, count(*) FILTER (WHERE NOT inside) AS outliers
FROM b GROUP BY pathology, profiles, q1, median, q3
"""

QUESTION_INFORMATION_GAIN_SQL = PROFILE_CTES + """
, lab AS (SELECT row_number() OVER () AS id, pathology, answers FROM profiles WHERE pathology IS NOT NULL),
given AS (SELECT id, a.question AS question, a.answer AS answer FROM (SELECT id, unnest(answers) AS a FROM lab)),
filled AS (SELECT c.question, l.pathology, coalesce(g.answer, '0') AS answer
           FROM question_cols c CROSS JOIN lab l LEFT JOIN given g ON g.id = l.id AND g.question = c.question),
n AS (SELECT count(*) AS n FROM lab),
np AS (SELECT pathology, count(*) AS np FROM lab GROUP BY pathology),
nap AS (SELECT question, answer, pathology, count(*) AS nap FROM filled GROUP BY ALL),
na AS (SELECT question, answer, sum(nap) AS na FROM nap GROUP BY ALL),
h AS (SELECT -sum(np / n * log2(np / n)) AS h FROM np, n),
g AS (SELECT question, count(DISTINCT answer) AS levels,
             CAST(coalesce(sum(nap) FILTER (WHERE answer <> '0'), 0) AS BIGINT) AS answered,
             sum(nap / n * log2(n * nap / (na * np))) AS gain
      FROM nap JOIN na USING (question, answer) JOIN np USING (pathology), n GROUP BY question)
SELECT question, levels, answered, abs(gain) AS gain, CASE WHEN h > 0 THEN abs(gain) / h END AS gain_share FROM g, h
"""
