"""DuckDB reference queries for the jobs in ``digit_preparation``."""

from modelyard.plans.inputs_sql import (
    DECIMAL_NUMBER,
    DIGIT_FIELDS_CTE,
    PIXELS_EXPR,
    sampling_hash_sql,
    images,
)

_TRAIN_AND_TEST = """(
    SELECT 'train' AS dataset, * FROM digit_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM digit_test)"""

_PIXEL_VALUES = (
    "(generate_subscripts(pixels, 1) - 1)::INT AS pixel, unnest(pixels) AS value"
)

LINE_STATUSES = f"""
WITH {DIGIT_FIELDS_CTE},
checked AS (
    SELECT *, CASE WHEN line IS NULL OR trim(line, ' ') = '' THEN 'blank'
                   WHEN fields[1] = 'label' THEN 'header'
                   WHEN len(fields) <> 785 THEN 'field_count'
                   WHEN NOT regexp_full_match(fields[1], '[0-9]?') THEN 'bad_label'
                   WHEN NOT pixels_ok THEN 'bad_pixel'
                   ELSE 'ok' END AS status
    FROM digit_fields)
SELECT line_id, file_name, status,
       if(status = 'ok', try_cast(fields[1] AS INT), NULL) AS label,
       if(status = 'ok', list_sum(try_cast(fields[2:] AS INT[])), NULL)::BIGINT AS ink
FROM checked
"""

INFERRED_COLUMNS = f"""
WITH {DIGIT_FIELDS_CTE},
headers AS (
    SELECT * FROM digit_fields WHERE line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) = 1),
names AS (
    SELECT file_name, generate_subscripts(fields, 1) - 1 AS field_no, unnest(fields) AS column_name
    FROM headers),
cells AS (
    SELECT file_name, generate_subscripts(data.fields, 1) - 1 AS field_no,
           unnest(data.fields) AS value
    FROM digit_fields data JOIN headers USING (file_name)
    WHERE data.line <> headers.line AND len(data.fields) = len(headers.fields)),
checked AS (
    SELECT *, nullif(value, '') AS given, regexp_full_match(given, '[+-]?[0-9]+') AS whole
    FROM cells)
SELECT file_name, field_no::INT AS field_no, column_name,
       CASE WHEN count(given) = 0 THEN 'string'
            WHEN bool_and(whole) AND count(try_cast(given AS INT)) = count(given) THEN 'int'
            WHEN bool_and(whole) AND count(try_cast(given AS BIGINT)) = count(given) THEN 'bigint'
            WHEN bool_and(regexp_full_match(given, '{DECIMAL_NUMBER}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(given) AS present, count(value) - count(given) AS missing
FROM names LEFT JOIN checked USING (file_name, field_no)
GROUP BY file_name, field_no, column_name
"""

SAMPLED_IMAGES = f"""
SELECT dataset, image_id, label, {sampling_hash_sql("image_id")} AS draw FROM {_TRAIN_AND_TEST} WHERE draw < 0.2
"""

IMAGES_PER_LABEL = f"""
SELECT dataset, label, count(*) AS images, count(*) FILTER (list_count(pixels) = 784) AS complete,
       (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_rows,
       100.0::DOUBLE * images / dataset_rows AS share
FROM (SELECT dataset, label, {PIXELS_EXPR} AS pixels FROM {_TRAIN_AND_TEST})
GROUP BY dataset, label
"""

NONZERO_ENTRIES = f"""
WITH {images("digit_train")},
listed AS (
    SELECT *, list_filter(range(len(pixels)), lambda place: pixels[place + 1] <> 0) AS places
    FROM complete)
SELECT image_id, label, len(pixels)::INT AS dimension, len(places)::INT AS nonzeros,
       coalesce(array_to_string(
           list_transform(places, lambda place: place || ':' || pixels[place + 1]), ' '
       ), '') AS entries
FROM listed
"""

THRESHOLDED_BITS = f"""
WITH {images("digit_train")}
SELECT image_id, label, array_to_string(lit, '') AS bits, list_sum(lit)::INT AS ones
FROM (SELECT *, list_transform(pixels, lambda value: (value > 127.5)::INT) AS lit FROM complete)
"""

LABELS_BY_FREQUENCY = """
SELECT label::VARCHAR AS label_text,
       (row_number() OVER (ORDER BY count(*) DESC, label::VARCHAR) - 1)::INT AS label_index,
       count(*) AS images
FROM digit_train WHERE label IS NOT NULL GROUP BY label
"""

ENCODED_LABELS = f"""
SELECT dataset, image_id, label, label_index
FROM {_TRAIN_AND_TEST} JOIN ({LABELS_BY_FREQUENCY}) ON label::VARCHAR = label_text
"""

PIXEL_STATISTICS = f"""
WITH {images("digit_train")}
SELECT label, pixel, count(value) AS present, count(*) - count(value) AS missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_pop(value) AS std_value, avg((value > 127.5)::INT) AS lit_share
FROM (SELECT label, {_PIXEL_VALUES} FROM images)
GROUP BY label, pixel
"""

PIXEL_QUANTILES = f"""
WITH {images("digit_train")},
counted AS (
    SELECT pixel, value, sum(count(*)) OVER (PARTITION BY pixel ORDER BY value) AS up_to,
           sum(count(*)) OVER (PARTITION BY pixel) AS present
    FROM (SELECT {_PIXEL_VALUES} FROM images) WHERE value IS NOT NULL GROUP BY pixel, value)
SELECT pixel, edge_no::INT AS edge_no, min(value) AS edge, max(present)::BIGINT AS present
FROM counted, range(1, 32) edges(edge_no)
WHERE up_to * 32 >= edge_no * present
GROUP BY pixel, edge_no
"""

BEST_GINI_SPLITS = f"""
WITH {images("digit_train")},
cells AS (
    SELECT pixel, value, label, count(*) AS images
    FROM (SELECT label, {_PIXEL_VALUES} FROM complete WHERE label IS NOT NULL) GROUP BY ALL),
sides AS (
    SELECT pixel, value,
           coalesce(sum(images) OVER (PARTITION BY pixel, label ORDER BY value), 0) AS low,
           sum(images) OVER (PARTITION BY pixel, label) - low AS high
    FROM (SELECT DISTINCT pixel, value FROM cells) CROSS JOIN (SELECT DISTINCT label FROM cells)
    LEFT JOIN cells USING (pixel, value, label)),
candidates AS (
    SELECT pixel, value AS threshold,
           1 - (sum(low * low) / sum(low) + sum(high * high) / sum(high)) / sum(low + high)
               AS impurity,
           sum(low)::BIGINT AS left_images, sum(high)::BIGINT AS right_images
    FROM sides GROUP BY pixel, value HAVING sum(high) > 0),
best AS (
    SELECT * FROM candidates QUALIFY impurity <= min(impurity) OVER (PARTITION BY pixel) + 1e-12)
SELECT * FROM best QUALIFY threshold = min(threshold) OVER (PARTITION BY pixel)
"""
