"""Reference SQL (DuckDB dialect) for integrity checks, answer analytics, the rule-based
classifier and the commute summaries. Standalone queries over the source tables."""

from anamnesis.plans.normalize_sql import NORMALIZED_CTES

CHECK_CONSTRAINTS_SQL = NORMALIZED_CTES + """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (VALUES
  ('pathologies.severity_domain',
   (SELECT count(*) FROM pathologies WHERE NOT coalesce(severity BETWEEN 1 AND 4, false))),
  ('pathologies.name_not_null', (SELECT count(*) FROM pathologies WHERE name IS NULL)),
  ('patients.sex_domain', (SELECT count(*) FROM cur WHERE NOT coalesce(sex IN ('M', 'F'), false))),
  ('patients.age_not_null', (SELECT count(*) FROM cur WHERE age IS NULL)),
  ('patients.age_range', (SELECT count(*) FROM cur WHERE age IS NOT NULL AND age NOT BETWEEN 0 AND 120)),
  ('conditions.slug_two_kinds',
   (SELECT count(*) FROM (SELECT slug FROM conditions GROUP BY slug HAVING count(DISTINCT kind) > 1))),
  ('questions.text_unique',
   (SELECT count(*) FROM questions WHERE text IN (SELECT text FROM questions GROUP BY text HAVING count(*) > 1))),
  ('pathology_conditions.condition_missing',
   (SELECT count(*) FROM listed l WHERE NOT EXISTS (
      SELECT 1 FROM conditions c WHERE c.slug = lower(replace(l.key, ' ', '_')) AND c.kind = l.kind))),
  ('cases.no_diagnosis',
   (SELECT count(*) FROM cur WHERE case_id + 1 NOT IN (SELECT record_id FROM diagnoses)))
) t(rule, violations)
"""

CASCADE_DELETE_CASES_SQL = NORMALIZED_CTES + """
, gone AS (SELECT case_id + 1 AS record_id FROM cur WHERE age IS NULL OR age NOT BETWEEN 0 AND 120)
SELECT table_name, CAST(removed AS BIGINT) AS rows_removed, CAST(total - removed AS BIGINT) AS rows_left FROM (VALUES
  ('patients', (SELECT count(*) FROM gone), (SELECT count(*) FROM cur)),
  ('records', (SELECT count(*) FROM gone), (SELECT count(*) FROM cur)),
  ('diagnoses', (SELECT count(*) FROM diagnoses WHERE record_id IN (SELECT record_id FROM gone)),
   (SELECT count(*) FROM diagnoses)),
  ('answers', (SELECT count(*) FROM answers WHERE record_id IN (SELECT record_id FROM gone)),
   (SELECT count(*) FROM answers))
) t(table_name, removed, total)
"""

EVIDENCE_COOCCURRENCE_SQL = NORMALIZED_CTES + """
, held AS (SELECT DISTINCT a.record_id, q.evidence_key FROM answers a JOIN questions q USING (question_id)),
n AS (SELECT count(*) AS n FROM cur),
singles AS (SELECT evidence_key, count(*) AS c FROM held GROUP BY 1),
pairs AS (
  SELECT a.evidence_key AS key_a, b.evidence_key AS key_b, count(*) AS cases
  FROM held a JOIN held b ON a.record_id = b.record_id AND a.evidence_key < b.evidence_key
  GROUP BY 1, 2)
SELECT p.key_a, p.key_b, p.cases, p.cases / n.n AS support,
       (p.cases / n.n) / ((sa.c / n.n) * (sb.c / n.n)) AS lift
FROM pairs p CROSS JOIN n JOIN singles sa ON sa.evidence_key = p.key_a JOIN singles sb ON sb.evidence_key = p.key_b
WHERE p.cases >= 0.01 * n.n
"""

SYMPTOM_PREVALENCE_BY_PATHOLOGY_SQL = NORMALIZED_CTES + """
, links AS (
  SELECT DISTINCT l.icd10_code, c.condition_id, c.slug AS symptom
  FROM listed l JOIN conditions c ON c.slug = lower(replace(l.key, ' ', '_')) AND c.kind = l.kind
  WHERE l.kind = 'symptom'),
diag AS (SELECT DISTINCT record_id, icd10_code FROM diagnoses),
cases_per AS (SELECT icd10_code, count(*) AS cases FROM diag GROUP BY 1),
answered AS (SELECT DISTINCT a.record_id, q.condition_id FROM answers a JOIN questions q USING (question_id)),
rep AS (SELECT d.icd10_code, an.condition_id, count(*) AS reporting
        FROM answered an JOIN diag d USING (record_id) GROUP BY 1, 2)
SELECT l.icd10_code, l.symptom, coalesce(cp.cases, 0) AS cases, coalesce(r.reporting, 0) AS reporting,
       CASE WHEN coalesce(cp.cases, 0) > 0 THEN coalesce(r.reporting, 0) / cp.cases END AS share
FROM links l LEFT JOIN cases_per cp USING (icd10_code)
LEFT JOIN rep r ON r.icd10_code = l.icd10_code AND r.condition_id = l.condition_id
"""

MULTI_ANSWER_QUESTIONS_SQL = NORMALIZED_CTES + """
, po AS (SELECT record_id, question_id, option_id, count(*) AS n FROM answers GROUP BY ALL),
pr AS (SELECT record_id, question_id, count(*) AS options, max(n) AS mr FROM po GROUP BY ALL)
SELECT question_id, count(*) AS records, count(*) FILTER (WHERE options >= 2) AS multi_option_records,
       count(*) FILTER (WHERE mr >= 2) AS repeated_records
FROM pr GROUP BY 1
"""

_SYMPTOM_MATCH_CTES = NORMALIZED_CTES + """
, evid AS (SELECT DISTINCT a.record_id - 1 AS case_id, lower(replace(q.evidence_key, ' ', '_')) AS slug
           FROM answers a JOIN questions q USING (question_id)),
code_slugs AS (SELECT DISTINCT icd10_code, lower(replace(key, ' ', '_')) AS slug FROM listed),
ov AS (SELECT e.case_id, c.icd10_code, count(*) AS overlap FROM evid e JOIN code_slugs c USING (slug) GROUP BY 1, 2),
best AS (SELECT case_id, icd10_code, overlap FROM ov
         QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY overlap DESC, icd10_code) = 1),
actual AS (SELECT record_id - 1 AS case_id, min(icd10_code) AS actual_code FROM diagnoses GROUP BY 1),
symptom_match AS (
  SELECT a.case_id, a.actual_code,
         CASE WHEN a.case_id NOT IN (SELECT case_id FROM evid) THEN NULL
              WHEN b.icd10_code IS NULL THEN (SELECT min(icd10_code) FROM code_slugs)
              ELSE b.icd10_code END AS predicted_code,
         CAST(coalesce(b.overlap, 0) AS INTEGER) AS overlap
  FROM actual a LEFT JOIN best b USING (case_id))
"""

SYMPTOM_MATCH_DIAGNOSIS_SQL = _SYMPTOM_MATCH_CTES + """
SELECT case_id, actual_code, predicted_code, overlap FROM symptom_match
"""

HOLDOUT_ACCURACY_SQL = _SYMPTOM_MATCH_CTES + """
SELECT count(*) AS rows, count(*) FILTER (WHERE predicted_code = actual_code) AS correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE predicted_code = actual_code) / count(*) END AS accuracy
FROM symptom_match WHERE predicted_code IS NOT NULL
"""

COMMUTE_LABEL_COUNTS_SQL = """
SELECT late_kind, count(*) AS trips, count(*) FILTER (WHERE late = 1) AS late_trips,
       count(*) / (SELECT count(*) FROM commute_trips) AS share
FROM commute_trips GROUP BY late_kind
"""

DESCRIBE_COMMUTE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM commute_trips"""
    for c in ("late", "dist_km", "lights"))

OPTION_USAGE_SQL = NORMALIZED_CTES + """
, used AS (SELECT option_id, count(*) AS n FROM answers GROUP BY 1)
SELECT o.question_id, o.option_id, o.position, o.text, coalesce(u.n, 0) AS answers,
       CASE WHEN sum(coalesce(u.n, 0)) OVER (PARTITION BY o.question_id) > 0
            THEN coalesce(u.n, 0) / sum(coalesce(u.n, 0)) OVER (PARTITION BY o.question_id) END AS share
FROM options o LEFT JOIN used u USING (option_id)
"""

INITIAL_EVIDENCE_IN_LIST_SQL = NORMALIZED_CTES + """
, hits AS (
  SELECT c.case_id, c.pathology,
         EXISTS (SELECT 1 FROM toks t WHERE t.case_id = c.case_id
                 AND lower(replace(t.name, ' ', '_')) = lower(replace(c.initial_evidence, ' ', '_'))) AS hit
  FROM cur c)
SELECT pathology, count(*) AS cases, count(*) FILTER (WHERE hit) AS listed,
       count(*) FILTER (WHERE hit) / count(*) AS share
FROM hits GROUP BY pathology
"""
