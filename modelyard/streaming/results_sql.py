"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from modelyard.plans.inputs_sql import (
    ASSIGNED_CTE,
    CENTERS_CTE,
    DIGIT_FIELDS_CTE,
    FOREST_TRAVERSAL_CTE,
    LATEST_FOREST_FILTER,
    POINT_VALUES_CTE,
    POINTS_CTE,
    SCORED_CTE,
)
from modelyard.plans.survival_sql import LATEST_REPORTS_CTE

LINE_PREDICTIONS = f"""
WITH RECURSIVE {DIGIT_FIELDS_CTE},
complete AS MATERIALIZED (
    SELECT line_id AS image_id, try_cast(fields[2:] AS INT[]) AS pixels
    FROM digit_fields WHERE len(fields) = 785 AND pixels_ok),
{FOREST_TRAVERSAL_CTE}
SELECT image_id AS line_id, predicted_label, confidence
FROM forest_predictions WHERE {LATEST_FOREST_FILTER}
"""

ACCURACY_BY_DAY = f"""
WITH {SCORED_CTE},
days AS (
    SELECT model_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day, count(*) AS test_rows,
           count(*) FILTER (known_label) AS scored_rows, count(*) FILTER (correct) AS correct
    FROM scored WHERE scored_at IS NOT NULL GROUP BY ALL)
SELECT *, 100.0::DOUBLE * correct / nullif(scored_rows, 0) AS accuracy FROM days
"""

LATEST_CONFUSION_COUNTS = f"""
WITH {SCORED_CTE}
SELECT model_id, label, predicted_label, count(*) AS images
FROM newest_scored WHERE known_label AND predicted_label IS NOT NULL GROUP BY ALL
"""

COST_BY_SOURCE = f"""
WITH {POINT_VALUES_CTE},
points AS (
    SELECT line_id AS point_id, source_id, numbers[1] AS x, numbers[2] AS y
    FROM point_values WHERE len(numbers) = 2),
{CENTERS_CTE}, {ASSIGNED_CTE}
SELECT source_id, center_no, count(*) AS points, sum(squared) AS cost FROM assigned GROUP BY ALL
"""

DRIFT_BY_WINDOW = f"""
WITH {POINTS_CTE}, {CENTERS_CTE}, {ASSIGNED_CTE}
SELECT time_bucket(INTERVAL 6 HOUR, make_timestamp(epoch_us(seen_at))) - back * INTERVAL 6 HOUR
           AS window_start,
       center_no, count(*) AS points, avg(x) AS mean_x, avg(y) AS mean_y,
       sqrt(pow(avg(x) - center_x, 2) + pow(avg(y) - center_y, 2)) AS drift,
       avg(squared) AS mean_cost
FROM assigned, range(4) slides(back) WHERE seen_at IS NOT NULL
GROUP BY window_start, center_no, center_x, center_y
"""

EVENT_RATE_BY_COHORT = f"""
WITH {LATEST_REPORTS_CTE}
SELECT cohort_id, count(*) AS subjects, count(*) FILTER (censor = 1) AS events,
       sum(label) AS exposure, events / exposure AS event_rate
FROM reports GROUP BY cohort_id
"""
