"""Reference SQL (DuckDB dialect) for the current cases and the normalised tables.

Each constant is one standalone query over the tables case_rows,
pathology_catalog and evidence_catalog registered as views. Tests run them in
DuckDB and compare with the Spark jobs row for row.
"""

# Common table expressions: current cases, catalogue tables and resolved tokens.
NORMALIZED_CTES = r"""
WITH cur0 AS (
  SELECT * FROM case_rows
  QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY delivered_at DESC) = 1
),
cur AS (
  SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) - 1 AS BIGINT) AS case_id, * FROM cur0
),
listed AS (
  SELECT cond_key, upper(icd10_id) AS icd10_code, 'symptom' AS kind, key, pos FROM (
    SELECT cond_key, icd10_id, unnest(symptoms) AS key, generate_subscripts(symptoms, 1) AS pos
    FROM pathology_catalog)
  UNION ALL
  SELECT cond_key, upper(icd10_id), 'antecedent', key, pos FROM (
    SELECT cond_key, icd10_id, unnest(antecedents) AS key, generate_subscripts(antecedents, 1) AS pos
    FROM pathology_catalog)
),
cond_pairs AS (SELECT DISTINCT lower(replace(key, ' ', '_')) AS slug, kind FROM listed),
conditions AS (
  SELECT CAST(row_number() OVER (ORDER BY CASE WHEN kind = 'symptom' THEN 0 ELSE 1 END, slug) AS BIGINT)
         AS condition_id, slug, kind
  FROM cond_pairs
),
cond_by_slug AS (
  SELECT slug, arg_min(condition_id, CASE WHEN kind = 'symptom' THEN 0 ELSE 1 END) AS condition_id
  FROM conditions GROUP BY slug
),
pathologies AS (
  SELECT upper(icd10_id) AS icd10_code, arg_max(lower(name_en), cond_key) AS name,
         arg_max(severity, cond_key) AS severity
  FROM pathology_catalog GROUP BY upper(icd10_id)
),
questions0 AS (
  SELECT e.evidence_key, c.condition_id, upper(e.question_en) AS text,
         CASE WHEN upper(e.data_type) = 'B' THEN 'binary' WHEN upper(e.data_type) = 'C' THEN 'categorical'
              ELSE 'multi_choice' END AS answer_type,
         e.default_value AS default_answer, e.code_question, e.value_meaning
  FROM evidence_catalog e JOIN cond_by_slug c ON lower(e.evidence_key) = c.slug
),
questions AS (
  SELECT CAST(row_number() OVER (ORDER BY evidence_key) AS BIGINT) AS question_id, * FROM questions0
),
parent_links AS (
  SELECT q.question_id,
         CASE WHEN ps.parent_slug = lower(q.evidence_key) THEN NULL ELSE p.question_id END AS parent_question_id
  FROM questions q
  CROSS JOIN LATERAL (SELECT lower(regexp_replace(replace(replace(q.code_question, ', ', '_'), ' ', '_'),
                                                  '^\s+|\s+$', '', 'g')) AS parent_slug) ps
  LEFT JOIN (SELECT lower(evidence_key) AS k, min(question_id) AS question_id FROM questions GROUP BY 1) p
    ON p.k = ps.parent_slug
),
option_texts AS (
  SELECT question_id, CASE
           WHEN answer_type = 'binary' THEN ['0', '1']
           WHEN answer_type = 'categorical' AND len(value_meaning) = 0 THEN
             [CAST(i AS VARCHAR) FOR i IN range(0, 11)]
           ELSE [coalesce(m.en, m.code) FOR m IN value_meaning] END AS texts
  FROM questions
),
options AS (
  SELECT CAST(row_number() OVER (ORDER BY question_id, position) AS BIGINT) AS option_id,
         question_id, CAST(position AS INTEGER) AS position, text
  FROM (SELECT question_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS position FROM option_texts)
),
meanings AS (
  SELECT evidence_key, m.code AS code, arg_min(m.en, pos) AS meaning FROM (
    SELECT evidence_key, unnest(value_meaning) AS m, generate_subscripts(value_meaning, 1) AS pos
    FROM evidence_catalog)
  GROUP BY evidence_key, m.code
),
q_by_slug AS (
  SELECT lower(replace(evidence_key, ' ', '_')) AS name_slug, min(question_id) AS question_id,
         arg_min(evidence_key, question_id) AS evidence_key
  FROM questions GROUP BY 1
),
opt_by_text AS (SELECT question_id, text, min(option_id) AS option_id FROM options GROUP BY 1, 2),
lists AS (
  SELECT case_id, CASE WHEN c = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(c, ', ') END AS lst
  FROM (SELECT case_id, replace(replace(replace(evidences, '[', ''), ']', ''), '''', '') AS c FROM cur)
),
toks AS (
  SELECT case_id, CAST(position AS INTEGER) AS position, token,
         CASE WHEN contains(token, '_@_') THEN substr(token, 1, strpos(token, '_@_') - 1) ELSE token END AS name,
         CASE WHEN contains(token, '_@_') THEN substr(token, strpos(token, '_@_') + 3) ELSE '1' END AS value
  FROM (SELECT case_id, unnest(lst) AS token, generate_subscripts(lst, 1) AS position FROM lists)
),
resolved AS (
  SELECT t.case_id, t.position, t.token, q.question_id, coalesce(m.meaning, t.value) AS answer_text,
         o.option_id,
         CASE WHEN q.question_id IS NULL THEN 'unknown_evidence'
              WHEN o.option_id IS NULL THEN 'unknown_option' END AS reason
  FROM toks t
  LEFT JOIN q_by_slug q ON lower(replace(t.name, ' ', '_')) = q.name_slug
  LEFT JOIN meanings m ON m.evidence_key = q.evidence_key AND m.code = t.value
  LEFT JOIN opt_by_text o ON o.question_id = q.question_id AND o.text = coalesce(m.meaning, t.value)
),
answers AS (
  SELECT CAST(row_number() OVER (ORDER BY case_id, position) AS BIGINT) AS answer_id,
         case_id + 1 AS record_id, question_id, option_id, position
  FROM resolved WHERE reason IS NULL
),
diag0 AS (
  SELECT c.case_id + 1 AS record_id, upper(p.icd10_id) AS icd10_code, cb.condition_id AS initial_condition_id,
         p.cond_key, c.case_id, cb.slug AS initial_slug
  FROM cur c
  JOIN pathology_catalog p ON lower(c.pathology) = lower(p.name_fr)
  JOIN cond_by_slug cb ON lower(replace(c.initial_evidence, ' ', '_')) = cb.slug
),
diagnoses AS (
  SELECT CAST(row_number() OVER (ORDER BY record_id, icd10_code, cond_key) AS BIGINT) AS diagnosis_id, *
  FROM diag0
)
"""

MERGE_CASE_FILES_SQL = NORMALIZED_CTES + """
SELECT case_id, source_file, line_no, age, sex, pathology, evidences, initial_evidence, delivered_at FROM cur
"""

LOAD_PATHOLOGIES_SQL = NORMALIZED_CTES + "SELECT icd10_code, name, severity FROM pathologies"

LOAD_CONDITIONS_SQL = NORMALIZED_CTES + "SELECT condition_id, slug, kind FROM conditions"

LOAD_PATHOLOGY_CONDITIONS_SQL = NORMALIZED_CTES + """
SELECT CAST(row_number() OVER (ORDER BY l.icd10_code, CASE WHEN l.kind = 'symptom' THEN 0 ELSE 1 END,
                                        lower(replace(l.key, ' ', '_')), l.pos, l.cond_key) AS BIGINT) AS link_id,
       l.icd10_code, c.condition_id, l.kind
FROM listed l JOIN conditions c ON c.slug = lower(replace(l.key, ' ', '_')) AND c.kind = l.kind
"""

LOAD_QUESTIONS_SQL = NORMALIZED_CTES + """
SELECT question_id, evidence_key, condition_id, text, answer_type, default_answer FROM questions
"""

LINK_PARENT_QUESTIONS_SQL = NORMALIZED_CTES + "SELECT question_id, parent_question_id FROM parent_links"

LOAD_OPTIONS_SQL = NORMALIZED_CTES + "SELECT option_id, question_id, position, text FROM options"

BINARY_QUESTION_TEXTS_SQL = NORMALIZED_CTES + """
SELECT question_id, text, lower(replace(replace(replace(text, ' ', '_'), '.', ''), '?', '')) AS column_name
FROM questions WHERE answer_type = 'binary'
"""

LOAD_PATIENTS_COUNT_SQL = NORMALIZED_CTES + "SELECT case_id + 1 AS patient_id, age, sex FROM cur"

LOAD_DIAGNOSES_SQL = NORMALIZED_CTES + """
SELECT diagnosis_id, record_id, icd10_code, initial_condition_id FROM diagnoses
"""

LOAD_ANSWERS_SQL = NORMALIZED_CTES + "SELECT answer_id, record_id, question_id, option_id FROM answers"

REJECTED_EVIDENCE_TOKENS_SQL = NORMALIZED_CTES + """
SELECT case_id, position, token, reason FROM resolved WHERE reason IS NOT NULL
"""

VALIDATE_CASE_ROWS_SQL = NORMALIZED_CTES + """
SELECT case_id, reason FROM (
  SELECT c.case_id, unnest([
    CASE WHEN c.age IS NULL OR c.age NOT BETWEEN 0 AND 120 THEN 'age' END,
    CASE WHEN c.sex IS NULL OR c.sex NOT IN ('M', 'F') THEN 'sex' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM pathology_catalog p WHERE lower(p.name_fr) = lower(c.pathology))
         THEN 'pathology' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM conditions k WHERE k.slug = lower(replace(c.initial_evidence, ' ', '_')))
         THEN 'initial_evidence' END,
    CASE WHEN EXISTS (SELECT 1 FROM resolved r WHERE r.case_id = c.case_id AND r.reason IS NOT NULL)
         THEN 'evidence' END,
    CASE WHEN len(l.lst) = 0 THEN 'empty' END]) AS reason
  FROM cur c JOIN lists l USING (case_id))
WHERE reason IS NOT NULL
"""

UNMATCHED_PATHOLOGY_NAMES_SQL = NORMALIZED_CTES + """
SELECT c.pathology, count(*) AS cases,
       coalesce(bool_or(EXISTS (SELECT 1 FROM pathology_catalog p
                                WHERE lower(p.name_fr) = lower(trim(c.pathology)))), false) AS trimmed_match
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM pathology_catalog p WHERE lower(p.name_fr) = lower(c.pathology))
GROUP BY c.pathology
"""

KEYED_CASE_SAMPLE_SQL = NORMALIZED_CTES + """
SELECT case_id FROM cur
WHERE CAST(('0x' || substr(md5('sample:42:' || CAST(case_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.15
"""

NORMALIZE_ALL_SQL = NORMALIZED_CTES + """
SELECT * FROM (VALUES
  ('pathologies', (SELECT count(*) FROM pathologies)),
  ('conditions', (SELECT count(*) FROM conditions)),
  ('pathology_conditions', (SELECT count(*) FROM listed)),
  ('questions', (SELECT count(*) FROM questions)),
  ('options', (SELECT count(*) FROM options)),
  ('patients', (SELECT count(*) FROM cur)),
  ('records', (SELECT count(*) FROM cur)),
  ('diagnoses', (SELECT count(*) FROM diagnoses)),
  ('answers', (SELECT count(*) FROM answers))) t(table_name, rows)
"""

CASE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM case_rows),
p AS (SELECT *, row_number() OVER w AS version, lead(delivered_at) OVER w AS valid_to, lag(age) OVER w AS age0,
             lag(sex) OVER w AS sex0, lag(pathology) OVER w AS pathology0, lag(evidences) OVER w AS evidences0,
             lag(initial_evidence) OVER w AS initial0
      FROM v WINDOW w AS (PARTITION BY source_file, line_no ORDER BY delivered_at))
SELECT source_file, line_no, version, delivered_at AS valid_from, valid_to, age, sex, pathology, evidences,
       initial_evidence,
       list_filter([CASE WHEN version > 1 AND age IS DISTINCT FROM age0 THEN 'age' END,
                    CASE WHEN version > 1 AND evidences IS DISTINCT FROM evidences0 THEN 'evidences' END,
                    CASE WHEN version > 1 AND initial_evidence IS DISTINCT FROM initial0 THEN 'initial_evidence' END,
                    CASE WHEN version > 1 AND pathology IS DISTINCT FROM pathology0 THEN 'pathology' END,
                    CASE WHEN version > 1 AND sex IS DISTINCT FROM sex0 THEN 'sex' END],
                   lambda x: x IS NOT NULL) AS changed
FROM p
"""

STRICT_LOOKUP_REPORT_SQL = NORMALIZED_CTES + r"""
, wanted AS (
  SELECT 'listed_condition' AS lookup, lower(replace(key, ' ', '_')) AS value FROM listed
  UNION ALL SELECT 'question_condition', lower(evidence_key) FROM evidence_catalog
  UNION ALL SELECT 'parent_condition', lower(regexp_replace(replace(replace(code_question, ', ', '_'), ' ', '_'),
                                                            '^\s+|\s+$', '', 'g')) FROM evidence_catalog
  UNION ALL SELECT 'option_question', upper(question_en) FROM evidence_catalog
  UNION ALL SELECT 'initial_condition', lower(replace(initial_evidence, ' ', '_')) FROM cur)
SELECT * FROM (
  SELECT lookup, value, count(*) AS uses,
         CASE WHEN lookup = 'option_question' THEN (SELECT count(*) FROM questions q WHERE q.text = w.value)
              ELSE (SELECT count(*) FROM conditions c WHERE c.slug = w.value) END AS matches
  FROM wanted w GROUP BY lookup, value)
WHERE matches <> 1
"""
