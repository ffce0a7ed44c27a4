"""DuckDB SQL reference queries for the archive scoring jobs."""

from stationcast.plans.shared_sql import (
    IS_COMPLETE,
    FOREST_TRAVERSAL_CTE,
    LINEAR_FORMULA,
    LATEST_MODEL_ID,
    RAIN_FORMULA,
    format_each,
    all_finite_sql,
    all_measured_sql,
)
from stationcast.schema import FEATURES, MEASUREMENTS

SCORE_ARCHIVE = f"""
WITH RECURSIVE inputs AS (
    SELECT obs_id AS id, {LATEST_MODEL_ID} AS model_id, * FROM observations WHERE {all_finite_sql(FEATURES)}
), {FOREST_TRAVERSAL_CTE}
SELECT obs_id, station_id, model_id, prediction,
       if(isfinite(temperature), temperature - prediction, NULL) AS residual
FROM scored
"""

BEST_FOREST_PER_STATION = f"""
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (
        SELECT *, unnest((SELECT list(model_id) FROM saved_forests)) AS model_id
        FROM observations WHERE {IS_COMPLETE}
    )
), {FOREST_TRAVERSAL_CTE}, errors AS (
    SELECT station_id, model_id, count(*) AS n,
           sqrt(sum((temperature - prediction) ** 2 ORDER BY obs_id) / count(*)) AS rmse
    FROM scored GROUP BY ALL
)
SELECT station_id, n, first(model_id ORDER BY rmse, model_id) AS best_model_id,
       min(rmse) AS best_rmse, min(rmse) FILTER (model_id = {LATEST_MODEL_ID}) AS newest_rmse
FROM errors GROUP BY station_id, n
"""

FILL_MISSING_TEMPERATURES = f"""
WITH RECURSIVE inputs AS (
    SELECT obs_id AS id, {LATEST_MODEL_ID} AS model_id, *, {all_measured_sql(["temperature"])} AS labelled
    FROM observations WHERE {all_measured_sql(FEATURES)}
), {FOREST_TRAVERSAL_CTE}
SELECT obs_id, station_id, prediction AS forest_estimate,
       count(*) FILTER (labelled) OVER station AS labelled_rows,
       prediction + coalesce(avg(temperature - prediction) FILTER (labelled) OVER station, 0)
           AS filled_temperature
FROM scored WINDOW station AS (PARTITION BY station_id) QUALIFY NOT labelled
"""

DEFAULT_FILL_COST = f"""
WITH RECURSIVE defaults(filled_feature, value) AS (
    VALUES ('none', NULL), ('precipitation', 0), ('pressure', 1013), ('humidity', 50),
           ('hour_utc', 12), ('month_utc', 6)
), inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS id, {LATEST_MODEL_ID} AS model_id, filled_feature, temperature,
           {format_each("if(filled_feature = '{0}', value, {0}) AS {0}", FEATURES)}
    FROM (
        SELECT *, unnest((SELECT list(defaults) FROM defaults), recursive := true)
        FROM observations WHERE {IS_COMPLETE}
    )
), {FOREST_TRAVERSAL_CTE}
SELECT filled_feature, count(id) AS n, avg(temperature - prediction) AS bias,
       sqrt(avg((temperature - prediction) ** 2)) AS rmse
FROM defaults LEFT JOIN scored USING (filled_feature) GROUP BY ALL
"""

# Each leaf defines a bounding box in feature space. It contributes its mean for every row within
# its bounds on all features except the one being varied, provided the grid value is in bounds too.
_NODE_BOUNDS_TEMPLATE = """
    coalesce(max(up.threshold) FILTER (up.feature = '{0}' AND is_right), '-inf') AS {0}_above,
    coalesce(min(up.threshold) FILTER (up.feature = '{0}' AND NOT is_right), 'inf') AS {0}_upto"""
_IN_BOUNDS_TEMPLATE = "({0} > {0}_above AND {0} <= {0}_upto)"
_REACHABLE_LEAVES_TEMPLATE = """
    SELECT '{0}' AS feature, node_mean, {0}_above AS above, {0}_upto AS upto, count(*) AS n
    FROM near WHERE sides - {1}::INT = 4 GROUP BY ALL"""

FEATURE_RESPONSE_CURVES = f"""
WITH nodes AS (
    SELECT unnest(nodes, recursive := true) FROM saved_forests WHERE model_id = {LATEST_MODEL_ID}
), paths AS (
    SELECT *, unnest([
        {{'parent': node_no >> (k + 1), 'is_right': (node_no >> k) & 1 = 1}} FOR k IN range(31)
    ], recursive := true)
    FROM nodes WHERE feature IS NULL
), boxes AS (
    SELECT paths.tree_no, paths.node_no, paths.node_mean, {format_each(_NODE_BOUNDS_TEMPLATE, FEATURES)}
    FROM paths LEFT JOIN nodes up ON up.tree_no = paths.tree_no AND up.node_no = parent
    GROUP BY ALL
), usable AS (
    SELECT * FROM observations WHERE {all_finite_sql(FEATURES)}
), near AS MATERIALIZED (
    SELECT *, {format_each(_IN_BOUNDS_TEMPLATE + "::INT", FEATURES, " + ")} AS sides
    FROM usable JOIN boxes ON {format_each(_IN_BOUNDS_TEMPLATE + "::INT", FEATURES, " + ")} >= 4
), reachable AS (
    {" UNION ALL ".join(_REACHABLE_LEAVES_TEMPLATE.format(name, _IN_BOUNDS_TEMPLATE.format(name)) for name in FEATURES)}
), grid AS (
    SELECT feature, unnest(generate_series(lo, hi, step))::DOUBLE AS grid_value
    FROM (
        VALUES ('precipitation', 0, 50, 5), ('pressure', 900, 1050, 15), ('humidity', 0, 100, 10),
               ('hour_utc', 0, 23, 1), ('month_utc', 1, 12, 1)
    ) ranges(feature, lo, hi, step)
)
SELECT grid.feature, grid_value, (SELECT count(*) FROM usable) AS n,
       sum(node_mean * reachable.n) / (SELECT count(*) FROM usable)
           / (SELECT count(DISTINCT tree_no) FROM nodes) AS mean_estimate
FROM grid LEFT JOIN reachable
  ON reachable.feature = grid.feature AND grid_value > above AND grid_value <= upto
GROUP BY grid.feature, grid_value
"""

FALLBACK_ACCURACY = f"""
SELECT station_id, method, count(*) AS n, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM (
    SELECT station_id, temperature - {LINEAR_FORMULA} AS linear, temperature - {RAIN_FORMULA} AS rain
    FROM observations WHERE {all_measured_sql(MEASUREMENTS)}
) UNPIVOT (error FOR method IN (linear, rain))
GROUP BY ALL
"""
