"""DuckDB reference queries for the jobs in ``survival`` that do not fit a model."""

from modelyard.plans.inputs_sql import valid_lifetimes_sql

_SUBJECTS_CTE = f"subjects AS ({valid_lifetimes_sql('lifetimes')})"
_CHARACTERISTIC_LIFE = "exp(1.5 - 0.5 * features[1] + 0.25 * features[2])"

ROW_VALIDATION = """
WITH checked AS (
    SELECT *, CASE WHEN label IS NULL OR censor IS NULL OR features IS NULL THEN 'null_field'
                   WHEN NOT isfinite(label) OR label <= 0 THEN 'bad_time'
                   WHEN censor <> 0 AND censor <> 1 THEN 'bad_flag'
                   WHEN len(features) <> 2 THEN 'bad_dimension'
                   WHEN isfinite(features[1]) AND isfinite(features[2]) THEN 'ok'
                   ELSE 'bad_feature' END AS status
    FROM lifetimes)
SELECT subject_id, checked.status, ok.label, ok.censor = 1 AS observed,
       ok.features[1] AS feature_0, ok.features[2] AS feature_1
FROM checked LEFT JOIN (SELECT * FROM checked WHERE status = 'ok') ok USING (subject_id)
"""

# Select the latest valid report for each subject.
LATEST_REPORTS_CTE = f"""
reports AS (
    SELECT * FROM ({valid_lifetimes_sql("lifetime_updates")})
    QUALIFY row_number() OVER (PARTITION BY subject_id
                               ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1)"""

MERGED_LIFETIMES = f"""
WITH {_SUBJECTS_CTE}, {LATEST_REPORTS_CTE}
SELECT subject_id, cohort_id, label, censor, features[1] AS feature_0, features[2] AS feature_1,
       update_id,
       if(subject_id IN (SELECT subject_id FROM subjects), 'updated', 'inserted') AS outcome
FROM reports
UNION ALL
SELECT subject_id, cohort_id, label, censor, features[1], features[2], NULL, 'kept'
FROM subjects ANTI JOIN reports USING (subject_id)
"""

PREDICTED_QUANTILES = f"""
SELECT subject_id,
       if(len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2]), {_CHARACTERISTIC_LIFE}, NULL)
           AS prediction,
       prediction * pow(-ln(1 - 0.3), 0.7) AS quantile_30,
       prediction * pow(-ln(1 - 0.6), 0.7) AS quantile_60
FROM lifetimes
"""

EXPECTED_EVENTS = f"""
WITH {_SUBJECTS_CTE},
running AS (
    SELECT *, {_CHARACTERISTIC_LIFE} AS life, pow(label / life, 1 / 0.7) AS hazard,
           pow((label + 1) / life, 1 / 0.7) AS next_hazard
    FROM subjects WHERE censor = 0)
SELECT cohort_id, count(*) AS at_risk, sum(1 - exp(hazard - next_hazard)) AS expected_events,
       avg(life * pow(hazard + ln(2), 0.7) - label) AS mean_remaining
FROM running GROUP BY cohort_id
"""

CONCORDANT_PAIRS = f"""
WITH {_SUBJECTS_CTE},
scores AS (SELECT label, censor, 0.25 * features[2] - 0.5 * features[1] AS score FROM subjects)
SELECT count(*) AS pairs, count(*) FILTER (a.score < b.score) AS concordant,
       count(*) FILTER (a.score = b.score) AS tied,
       count(*) FILTER (a.score > b.score) AS discordant,
       (concordant + tied / 2) / nullif(pairs, 0) AS concordance
FROM scores a JOIN scores b ON a.label < b.label WHERE a.censor = 1
"""

KAPLAN_MEIER_CURVES = f"""
WITH {_SUBJECTS_CTE},
steps AS (
    SELECT times.cohort_id, event_time, count(*) AS at_risk,
           count(*) FILTER (label = event_time AND censor = 1) AS events
    FROM (SELECT DISTINCT cohort_id, label AS event_time FROM subjects WHERE censor = 1) times
    JOIN subjects ON subjects.cohort_id IS NOT DISTINCT FROM times.cohort_id AND label >= event_time
    GROUP BY ALL)
SELECT *,
       product(1 - events / at_risk) OVER (PARTITION BY cohort_id ORDER BY event_time) AS survival
FROM steps
"""
