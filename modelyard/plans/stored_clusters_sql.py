"""DuckDB reference queries for the jobs in ``stored_clusters``."""

from modelyard.plans.inputs_sql import ASSIGNED_CTE, CENTERS_CTE, POINTS_CTE

_WITH_ASSIGNED = f"WITH {POINTS_CTE}, {CENTERS_CTE}, {ASSIGNED_CTE}"

NEAREST_CENTERS = f"""
{_WITH_ASSIGNED}
SELECT point_id, center_no, sqrt(squared) AS distance
FROM (SELECT DISTINCT point_id FROM point_readings) LEFT JOIN assigned USING (point_id)
"""

COST_BY_CENTER = f"""
WITH {POINTS_CTE}, centers AS (SELECT * FROM model_centers), {ASSIGNED_CTE},
costs AS (
    SELECT model_id, center_no, centers.x, centers.y, count(point_id) AS points,
           coalesce(sum(squared), 0) AS cost
    FROM centers LEFT JOIN assigned USING (model_id, center_no) GROUP BY ALL)
SELECT *, sum(cost) OVER (PARTITION BY model_id) AS model_cost FROM costs
"""

MEAN_SILHOUETTES = f"""
{_WITH_ASSIGNED},
to_clusters AS (
    SELECT p.point_id, p.center_no, q.center_no AS other_no,
           avg((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) AS mean
    FROM assigned p LEFT JOIN assigned q ON p.point_id <> q.point_id GROUP BY ALL),
per_point AS (
    SELECT center_no, min(mean) FILTER (other_no = center_no) AS a,
           min(mean) FILTER (other_no <> center_no) AS b,
           coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS value
    FROM to_clusters GROUP BY point_id, center_no)
SELECT center_no, count(*) AS points, avg(value) AS silhouette,
       (SELECT avg(value) FROM per_point) AS overall_silhouette
FROM per_point GROUP BY center_no
"""

FARTHEST_POINTS = f"""
{_WITH_ASSIGNED}
SELECT center_no,
       (row_number() OVER (PARTITION BY center_no
                           ORDER BY sqrt(squared) DESC, point_id))::INT AS place,
       point_id, source_id, sqrt(squared) AS distance
FROM assigned QUALIFY place <= 100
"""
