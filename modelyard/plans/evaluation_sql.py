"""DuckDB reference queries for the jobs in ``evaluation``."""

from modelyard.plans.inputs_sql import SCORED_CTE

# Explode each valid probability array, matching entries to the label dictionary by position.
_ENTRIES_CTE = """
dictionary AS (
    SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY label_index) AS place,
           count(*) OVER (PARTITION BY model_id) AS classes
    FROM model_labels),
entries AS (
    SELECT score_id, model_id, probability, label_index, place, probability[place] AS entry,
           label::VARCHAR = label_text AS is_label
    FROM scored JOIN dictionary USING (model_id)
    WHERE known_label AND len(probability) = classes
      AND len(list_filter(probability, lambda p: isfinite(p) AND p BETWEEN 0 AND 1)) = classes)"""

_HAS_CONFIDENCE = "isfinite(confidence) AND confidence BETWEEN 0 AND 1"
_CONFUSION_COLUMNS = ", ".join(
    f"count(*) FILTER (predicted_label = '{n}') AS c{n}" for n in range(10)
)

DECODED_SCORES = f"""
WITH {SCORED_CTE} SELECT score_id, model_id, label, predicted_label, correct FROM scored
"""

CORRECT_SCORES = f"""
WITH {SCORED_CTE} SELECT score_id, model_id, image_id, label FROM scored WHERE correct
"""

FIRST_SCORES_BY_LABEL = f"""
WITH {SCORED_CTE}
SELECT (row_number() OVER (ORDER BY label NULLS LAST, score_id))::INT AS place,
       score_id, model_id, label, predicted_label
FROM scored QUALIFY place <= 20
"""

ACCURACY_BY_MODEL = f"""
WITH {SCORED_CTE},
counts AS (
    SELECT model_id, count(*) AS test_rows, count(*) FILTER (known_label) AS scored_rows,
           count(*) FILTER (correct) AS correct
    FROM scored GROUP BY model_id)
SELECT *, 100.0::DOUBLE * correct / nullif(scored_rows, 0) AS accuracy_scored,
       100.0::DOUBLE * correct / test_rows AS accuracy_input
FROM counts
"""

CONFUSION_COUNTS = f"""
WITH {SCORED_CTE}
SELECT model_id, label, count(*) AS row_count, {_CONFUSION_COLUMNS}
FROM scored WHERE known_label GROUP BY model_id, label ORDER BY model_id, label
"""

PRECISION_AND_RECALL = f"""
WITH {SCORED_CTE},
kept AS (SELECT model_id, label::VARCHAR AS label, predicted_label FROM scored WHERE known_label),
counts AS (
    SELECT model_id, label_text, count(*) FILTER (label = label_text) AS actual,
           count(*) FILTER (predicted_label = label_text) AS predicted,
           count(*) FILTER (label = label_text AND predicted_label = label_text) AS hits
    FROM (SELECT DISTINCT model_id, label_text FROM model_labels) LEFT JOIN kept USING (model_id)
    GROUP BY model_id, label_text),
mistakes AS (
    SELECT model_id, label AS label_text, predicted_label AS mistaken_for
    FROM kept WHERE label <> predicted_label GROUP BY model_id, label, predicted_label
    QUALIFY row_number() OVER (PARTITION BY model_id, label
                               ORDER BY count(*) DESC, predicted_label) = 1)
SELECT counts.*, 100.0::DOUBLE * hits / nullif(predicted, 0) AS precision_pct,
       100.0::DOUBLE * hits / nullif(actual, 0) AS recall_pct,
       200.0::DOUBLE * hits / nullif(actual + predicted, 0) AS f1_pct, mistaken_for
FROM counts LEFT JOIN mistakes USING (model_id, label_text)
"""

MOST_CONFIDENT_MISTAKES = f"""
WITH {SCORED_CTE}
SELECT model_id, label,
       (row_number() OVER (PARTITION BY model_id, label
                           ORDER BY confidence DESC, score_id))::INT AS place,
       score_id, image_id, predicted_label, confidence
FROM scored WHERE label::VARCHAR <> predicted_label AND {_HAS_CONFIDENCE}
QUALIFY place <= 10
"""

ACCURACY_BY_CONFIDENCE = f"""
WITH {SCORED_CTE},
bins AS (
    SELECT model_id, least(floor(10 * confidence), 9)::INT AS bin_no, count(*) AS row_count,
           avg(confidence) AS mean_confidence, count(*) FILTER (correct) AS hits
    FROM scored WHERE label IS NOT NULL AND {_HAS_CONFIDENCE} GROUP BY ALL)
SELECT model_id, bin_no, row_count, mean_confidence, 100.0::DOUBLE * hits / row_count AS accuracy,
       (sum(row_count) OVER higher)::BIGINT AS accepted_rows,
       100.0::DOUBLE * sum(hits) OVER higher / accepted_rows AS accepted_accuracy
FROM bins WINDOW higher AS (PARTITION BY model_id ORDER BY bin_no DESC)
"""

PROBABILITY_LOSSES = f"""
WITH {SCORED_CTE}, {_ENTRIES_CTE},
truth AS (
    SELECT score_id, min(place) AS true_place, arg_min(entry, place) AS true_entry
    FROM entries WHERE is_label GROUP BY score_id),
per_row AS (
    SELECT model_id, score_id, true_entry,
           sum(pow(entry - (place = true_place)::INT, 2)) AS squared,
           count(*) FILTER (entry > true_entry
                            OR (entry = true_entry AND place < true_place)) AS ahead
    FROM entries JOIN truth USING (score_id) GROUP BY ALL)
SELECT model_id, count(*) AS row_count, avg(-ln(greatest(true_entry, 1e-15))) AS log_loss,
       avg(squared) AS brier, 100 * avg((ahead < 3)::INT) AS top3_pct
FROM per_row GROUP BY model_id
"""

ROC_AUC = f"""
WITH {SCORED_CTE}, {_ENTRIES_CTE},
ranked AS (
    SELECT model_id, label_index, is_label,
           rank() OVER (PARTITION BY model_id, label_index ORDER BY score)
           + (count(*) OVER (PARTITION BY model_id, label_index, score) - 1) / 2 AS mid_rank
    FROM (SELECT *, probability[label_index + 1] AS score FROM entries) WHERE score IS NOT NULL)
SELECT model_id, label_index, label_text, count(*) FILTER (is_label) AS positives,
       count(*) FILTER (NOT is_label) AS negatives,
       (sum(mid_rank) FILTER (is_label) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS auc
FROM model_labels LEFT JOIN ranked USING (model_id, label_index)
GROUP BY model_id, label_index, label_text
"""

PAIRED_OUTCOMES = f"""
WITH {SCORED_CTE},
labelled AS (SELECT * FROM newest_scored WHERE label IS NOT NULL)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS images,
       count(*) FILTER (a.correct AND b.correct) AS both_right,
       count(*) FILTER (a.correct AND NOT b.correct) AS only_a,
       count(*) FILTER (NOT a.correct AND b.correct) AS only_b,
       count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
       pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS mcnemar
FROM labelled a JOIN labelled b ON a.image_id = b.image_id AND a.model_id < b.model_id
GROUP BY a.model_id, b.model_id
"""

MAJORITY_VOTES = f"""
WITH {SCORED_CTE},
ballots AS (
    SELECT image_id, predicted_label, count(predicted_label) AS ayes
    FROM newest_scored GROUP BY ALL)
SELECT image_id, sum(ayes)::INT AS voters, min(predicted_label) FILTER (ayes = most) AS voted_label,
       max(ayes)::INT AS votes, count(predicted_label) FILTER (ayes = most) > 1 AS tied
FROM (SELECT *, max(ayes) OVER (PARTITION BY image_id) AS most FROM ballots)
GROUP BY image_id
"""
