"""DuckDB reference queries for the jobs in ``point_preparation``."""

from modelyard.plans.inputs_sql import POINT_VALUES_CTE

PARSED_VALUES = f"""
WITH {POINT_VALUES_CTE}
SELECT line_id, (generate_subscripts(numbers, 1) - 1)::INT AS value_no, unnest(numbers) AS value,
       len(numbers)::INT AS dimension
FROM point_values WHERE numbers IS NOT NULL
"""

LINE_COUNTS_BY_SOURCE = f"""
WITH {POINT_VALUES_CTE}
SELECT source_id, count(*) AS line_count, count(*) FILTER (len(numbers) = 2) AS points,
       count(*) FILTER (len(numbers) <> 2) AS wrong_dimension,
       count(*) FILTER (numbers IS NULL) AS unparsable, max(len(numbers))::INT AS max_dimension,
       min(line_id) FILTER (len(numbers) IS DISTINCT FROM 2) AS first_bad_line_id
FROM point_values GROUP BY source_id
"""
