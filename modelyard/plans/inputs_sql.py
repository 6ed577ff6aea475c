"""DuckDB SQL fragments shared by the reference queries.

The queries define each job's expected output as simply as possible, even if that takes a cross
join. They run on small tables registered as views of the same name, and never on Spark.
"""

PIXELS_EXPR = "list_value(*COLUMNS('^p[0-9]+$'))"
DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def sampling_hash_sql(key: str) -> str:
    """Return a SQL expression that hashes ``key`` to [0, 1) for deterministic sampling."""
    return f"(('0x' || md5('12345:' || {key})[1:8])::BIGINT / 4294967296.0::DOUBLE)"


def images(table: str) -> str:
    """Return CTEs for a digit table: ``images`` (pixel lists) and ``complete`` (no null pixels)."""
    return f"""
images AS MATERIALIZED (SELECT image_id, writer_id, label, {PIXELS_EXPR} AS pixels FROM {table}),
complete AS (SELECT * FROM images WHERE list_count(pixels) = len(pixels))"""


def valid_lifetimes_sql(table: str) -> str:
    """Return a query for the survival records that are valid for model fitting."""
    return f"""
SELECT * FROM {table}
WHERE isfinite(label) AND label > 0 AND (censor = 0 OR censor = 1)
  AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])"""


DIGIT_FIELDS_CTE = """
digit_fields AS (
    SELECT *, list_bool_and(list_transform(fields[2:], lambda field:
               regexp_full_match(field, '[0-9]{1,3}') AND try_cast(field AS INT) <= 255
           )) AS pixels_ok
    FROM (SELECT *, list_transform(string_split(line, ','), lambda text: trim(text, ' ')) AS fields
          FROM digit_lines))"""

POINT_VALUES_CTE = rf"""
point_values AS (
    SELECT line_id, source_id,
           CASE WHEN list_bool_and(list_transform(tokens, lambda token:
                    regexp_full_match(token, '{DECIMAL_NUMBER}')
                    AND coalesce(isfinite(try_cast(token AS DOUBLE)), false)))
                THEN list_transform(tokens, lambda token: try_cast(token AS DOUBLE)) END AS numbers
    FROM (SELECT *, list_transform(string_split(rtrim(line, ','), ','),
                                   lambda token: trim(token, ' ' || chr(9))) AS tokens
          FROM point_lines))"""

SCORED_CTE = """
scored AS (
    SELECT log.*, decoded.label_text AS predicted_label,
           EXISTS (SELECT 1 FROM model_labels known
                   WHERE known.model_id = log.model_id
                     AND known.label_text = log.label::VARCHAR) AS known_label,
           coalesce(log.label::VARCHAR = decoded.label_text, false) AS correct,
           log.probability[decoded.label_index + 1] AS confidence
    FROM (SELECT DISTINCT ON (score_id) * FROM score_log) log
    LEFT JOIN model_labels decoded
      ON decoded.model_id = log.model_id AND decoded.label_index = log.prediction),
newest_scored AS (
    SELECT * FROM scored QUALIFY score_id = max(score_id) OVER (PARTITION BY model_id, image_id))"""

POINTS_CTE = """
points AS (SELECT DISTINCT ON (point_id) * FROM point_readings WHERE isfinite(x) AND isfinite(y))"""

CENTERS_CTE = """
centers AS (
    SELECT * FROM model_centers WHERE model_id = (SELECT max(model_id) FROM model_centers))"""

# Requires the `points` and `centers` CTEs.
ASSIGNED_CTE = """
assigned AS (
    SELECT p.*, c.model_id, c.center_no, c.x AS center_x, c.y AS center_y,
           (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS squared
    FROM points p, centers c
    QUALIFY row_number() OVER (PARTITION BY point_id, model_id ORDER BY squared, center_no) = 1)"""

# Requires the `complete` CTE and WITH RECURSIVE. Computes each image's decision paths, per-tree
# class probabilities and prediction from each saved forest.
FOREST_TRAVERSAL_CTE = """
visits AS (
    SELECT model_id, tree_no, node_no, image_id FROM model_trees, complete WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, if(pixels[pixel + 1] <= threshold, left_no, right_no), image_id
    FROM visits JOIN model_trees USING (model_id, tree_no, node_no) JOIN complete USING (image_id)
    WHERE left_no <> -1),
shares AS (
    SELECT model_id, tree_no, image_id, generate_subscripts(class_counts, 1) - 1 AS label_index,
           unnest(class_counts) / list_sum(class_counts) AS share
    FROM visits JOIN model_trees USING (model_id, tree_no, node_no)
    WHERE left_no = -1),
forest_predictions AS (
    SELECT model_id, image_id, arg_min(label_text, label_index) AS predicted_label,
           max(best) AS confidence
    FROM (SELECT model_id, image_id, label_index, avg(share) AS mean,
                 max(avg(share)) OVER (PARTITION BY model_id, image_id) AS best
          FROM shares GROUP BY model_id, image_id, label_index)
    JOIN model_labels USING (model_id, label_index)
    WHERE mean >= best - 1e-9
    GROUP BY model_id, image_id)"""

LATEST_FOREST_FILTER = "model_id = (SELECT max(model_id) FROM model_trees)"
