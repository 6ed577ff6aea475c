"""DuckDB reference queries for the jobs in ``stored_classifiers``."""

from modelyard.plans.inputs_sql import (
    FOREST_TRAVERSAL_CTE,
    LATEST_FOREST_FILTER,
    images,
)

_WITH_FOREST_TRAVERSAL = (
    f"WITH RECURSIVE {images('digit_test')}, {FOREST_TRAVERSAL_CTE}"
)

FOREST_PREDICTIONS = f"{_WITH_FOREST_TRAVERSAL} SELECT * FROM forest_predictions"

NETWORK_PREDICTIONS = f"""
WITH RECURSIVE {images("digit_test")},
units AS (
    SELECT *, dense_rank() OVER (ORDER BY layer_no) AS depth
    FROM model_units WHERE model_id = (SELECT max(model_id) FROM model_units)),
layers AS (
    SELECT image_id, 0::BIGINT AS depth, []::DOUBLE[] AS sums,
           list_transform(pixels, lambda value: (value > 127.5)::DOUBLE) AS outputs
    FROM complete
    UNION ALL
    SELECT image_id, depth, sums, list_transform(sums, lambda total: 1 / (1 + exp(-total)))
    FROM (SELECT image_id, units.depth,
                 list(bias + list_dot_product(weights, outputs) ORDER BY unit_no) AS sums
          FROM layers JOIN units ON units.depth = layers.depth + 1
          GROUP BY image_id, units.depth)),
softmax AS (
    SELECT image_id, generate_subscripts(odds, 1) - 1 AS label_index,
           unnest(odds) / list_sum(odds) AS output, 1 / list_sum(odds) AS best
    FROM (SELECT image_id, list_transform(sums, lambda total: exp(total - list_max(sums))) AS odds
          FROM layers WHERE depth = (SELECT max(depth) FROM units)))
SELECT image_id, arg_min(label_text, label_index) AS predicted_label, max(best) AS confidence
FROM softmax JOIN model_labels USING (label_index)
WHERE model_id = (SELECT max(model_id) FROM model_units) AND output >= best - 1e-9
GROUP BY image_id
"""

NODE_RULES = f"""
{_WITH_FOREST_TRAVERSAL},
rules AS (
    SELECT model_id, tree_no, node_no, []::VARCHAR[] AS conditions
    FROM model_trees WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, if(sign = '<=', left_no, right_no),
           list_append(conditions, concat_ws(' ', 'p' || pixel, sign, threshold::DECIMAL(18, 1)))
    FROM rules JOIN model_trees USING (model_id, tree_no, node_no),
         (VALUES ('<='), ('>')) signs(sign)
    WHERE left_no <> -1)
SELECT nodes.model_id, tree_no, node_no, len(conditions)::INT AS depth, left_no = -1 AS is_leaf,
       coalesce(array_to_string(conditions, ' and '), '') AS rule_text,
       label_text AS predicted_label,
       count(image_id) AS images, count(*) FILTER (label::VARCHAR = label_text) AS correct
FROM model_trees nodes
JOIN rules USING (model_id, tree_no, node_no)
LEFT JOIN visits USING (model_id, tree_no, node_no)
LEFT JOIN complete USING (image_id)
JOIN model_labels labels ON labels.model_id = nodes.model_id
 AND label_index = list_position(class_counts, list_max(class_counts)) - 1
GROUP BY ALL
"""

ACCURACY_BY_FOREST_SIZE = f"""
{_WITH_FOREST_TRAVERSAL},
sizes AS (
    SELECT model_id, tree_no, (row_number() OVER (ORDER BY tree_no))::INT AS trees
    FROM model_trees WHERE node_no = 0 AND {LATEST_FOREST_FILTER}),
means AS (
    SELECT *, avg(share) OVER (PARTITION BY image_id, label_index ORDER BY tree_no) AS mean
    FROM shares WHERE {LATEST_FOREST_FILTER}),
predicted AS (
    SELECT tree_no, image_id, arg_min(label_text, label_index) AS predicted_label
    FROM (SELECT * FROM means
          QUALIFY mean >= max(mean) OVER (PARTITION BY tree_no, image_id) - 1e-9)
    JOIN model_labels USING (model_id, label_index)
    GROUP BY tree_no, image_id)
SELECT trees, count(image_id) AS test_rows,
       count(*) FILTER (label::VARCHAR = predicted_label) AS correct,
       100.0::DOUBLE * correct / nullif(test_rows, 0) AS accuracy
FROM sizes LEFT JOIN predicted USING (tree_no) LEFT JOIN complete USING (image_id)
GROUP BY trees
"""

ACCURACY_BY_WRITER = f"""
{_WITH_FOREST_TRAVERSAL},
writers AS (
    SELECT writer_id, count(*) AS images,
           count(*) FILTER (label::VARCHAR = predicted_label) AS correct
    FROM forest_predictions JOIN complete USING (image_id)
    WHERE {LATEST_FOREST_FILTER} AND label IS NOT NULL
    GROUP BY writer_id)
SELECT *, 100.0::DOUBLE * correct / images AS accuracy,
       100.0::DOUBLE * sum(correct) OVER () / sum(images) OVER () AS overall_accuracy
FROM writers
"""
