"""DuckDB reference queries for the training jobs that do not fit a model."""

from stationcast.plans.shared_sql import (
    IS_COMPLETE,
    FEATURE_LIST,
    FOREST_TRAVERSAL_CTE,
    IS_HELD_OUT,
    LATEST_MODEL_ID,
)

CAP_SAMPLE = f"""
SELECT obs_id, station_id, temperature, {FEATURE_LIST}
FROM observations WHERE {IS_COMPLETE}
ORDER BY md5('sample:42:' || obs_id), obs_id LIMIT 10000
"""

SPLIT_TRAINING_EXAMPLES = f"""
SELECT obs_id, if({IS_HELD_OUT}, 'test', 'train') AS subset, [{FEATURE_LIST}] AS features, temperature
FROM observations WHERE {IS_COMPLETE}
"""

REFRESH_SAVED_FOREST = f"""
WITH RECURSIVE inputs AS (
    SELECT obs_id AS id, {LATEST_MODEL_ID} AS model_id, * FROM observations WHERE {IS_COMPLETE}
), {FOREST_TRAVERSAL_CTE}, reached AS (
    SELECT tree_no, node_no, count(*) AS n, avg(temperature) AS mean, var_pop(temperature) AS spread
    FROM walk JOIN inputs USING (id) GROUP BY ALL
)
SELECT tree_no, node_no, feature, threshold, node_mean AS saved_mean, coalesce(n, 0) AS node_rows,
       coalesce(mean, node_mean) AS node_mean, coalesce(spread, node_variance) AS node_variance
FROM nodes LEFT JOIN reached USING (tree_no, node_no) WHERE model_id = {LATEST_MODEL_ID}
"""
