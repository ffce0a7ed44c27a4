"""DuckDB SQL reference queries for the request jobs."""

from stationcast.plans.shared_sql import (
    DISTINCT_REQUESTS_CTE,
    FEATURE_LIST,
    FOREST_TRAVERSAL_CTE,
    LINEAR_FORMULA,
    RAIN_FORMULA,
    SCORED_REQUESTS_CTE,
    VIOLATIONS,
    format_each,
    all_finite_sql,
    all_measured_sql,
    round_two_decimals_sql,
)
from stationcast.schema import FEATURES, MODEL_COLUMNS, SENSOR_FEATURES

_FEATURES_AS_DOUBLES = format_each("{0}::DOUBLE AS {0}", FEATURES)
_ESTIMATE_BY_METHOD = f"CASE method WHEN 'linear' THEN {LINEAR_FORMULA} WHEN 'rain' THEN {RAIN_FORMULA} END"

CHECK_REQUEST_DOMAINS = f"""
SELECT DISTINCT request_id, {VIOLATIONS} = '' AS is_valid, {VIOLATIONS} AS violations FROM requests
"""

ANSWER_REQUESTS_WITHOUT_MODEL = f"""
SELECT DISTINCT request_id,
       CASE WHEN {all_finite_sql(SENSOR_FEATURES)} THEN 'linear'
            WHEN isfinite(precipitation) THEN 'rain' ELSE 'none' END AS method,
       {round_two_decimals_sql(_ESTIMATE_BY_METHOD)} AS estimate
FROM requests
"""

REPLAY_REQUESTS = f"""
WITH RECURSIVE {DISTINCT_REQUESTS_CTE}, served AS (
    SELECT *, (
        SELECT model_id FROM saved_forests WHERE deployed_at <= requested_at
        ORDER BY deployed_at DESC, model_id DESC LIMIT 1
    ) AS model_id
    FROM asked
), inputs AS (
    SELECT request_id AS id, * FROM served WHERE {all_finite_sql(FEATURES)}
), {FOREST_TRAVERSAL_CTE}
SELECT request_id, model_id,
       CASE WHEN prediction IS NOT NULL THEN 'forest'
            WHEN model_id IS NULL AND {all_finite_sql(SENSOR_FEATURES)} THEN 'linear'
            WHEN isfinite(precipitation) THEN 'rain' ELSE 'none' END AS method,
       {round_two_decimals_sql(f"coalesce(prediction, {_ESTIMATE_BY_METHOD})")} AS estimate
FROM served LEFT JOIN (SELECT request_id, prediction FROM scored) USING (request_id)
"""

_FEATURE_CONTRIBUTIONS = ", ".join(
    f"sum(if(tested = '{name}', step, 0)) / count(DISTINCT tree_no)"
    f" AS from_{name.removesuffix('_utc')}"
    for name in FEATURES
)

EXPLAIN_REQUESTS = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT id AS request_id, avg(node_mean) FILTER (node_no = 1) AS base, {_FEATURE_CONTRIBUTIONS},
       avg(node_mean) FILTER (feature IS NULL) AS estimate
FROM walk GROUP BY id
"""

REQUEST_UNCERTAINTY = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT id AS request_id, avg(node_mean) AS estimate,
       min(node_mean) AS lowest_tree, max(node_mean) AS highest_tree,
       sqrt(avg(node_variance) + var_pop(node_mean)) AS spread, min(node_rows) AS least_support
FROM walk WHERE feature IS NULL GROUP BY id
"""

REQUEST_DRIFT = f"""
WITH ranges(feature, lo, hi) AS (
    VALUES ('precipitation', 0, 50), ('pressure', 900, 1050), ('humidity', 0, 100),
           ('hour_utc', 0, 23), ('month_utc', 1, 12)
), sides AS (
    SELECT date_trunc('month', requested_at)::DATE AS month_start, {FEATURE_LIST}
    FROM (SELECT DISTINCT * FROM requests)
    UNION ALL
    SELECT NULL, {FEATURE_LIST} FROM observations
), counts AS (
    SELECT month_start, feature,
           least(greatest(floor(10 * (x - lo) / (hi - lo)), 0), 9) AS bin, count(*) AS n
    FROM sides UNPIVOT (x FOR feature IN ({FEATURE_LIST})) JOIN ranges USING (feature)
    WHERE {all_measured_sql(["x"])} GROUP BY ALL
), frame AS (
    SELECT DISTINCT month_start, feature, unnest(range(10)) AS bin
    FROM counts WHERE month_start IS NOT NULL
), shares AS (
    SELECT month_start, feature, n,
           (coalesce(n, 0) + 0.5) / (sum(n) OVER bins + 5) AS q,
           (coalesce(seen, 0) + 0.5) / (coalesce(sum(seen) OVER bins, 0) + 5) AS p
    FROM frame LEFT JOIN counts USING (month_start, feature, bin)
    LEFT JOIN (SELECT feature, bin, n AS seen FROM counts WHERE month_start IS NULL)
        USING (feature, bin)
    WINDOW bins AS (PARTITION BY month_start, feature)
)
SELECT month_start, feature, sum(n)::BIGINT AS n, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY ALL
"""

REQUESTS_OUTSIDE_TRAINING_RANGE = f"""
WITH seen AS (
    SELECT *
    FROM (SELECT station_id, {_FEATURES_AS_DOUBLES} FROM observations WHERE {all_measured_sql(MODEL_COLUMNS)})
    UNPIVOT (x FOR feature IN ({FEATURE_LIST}))
), station AS (
    SELECT station_id, feature, min(x) AS lo, max(x) AS hi FROM seen GROUP BY ALL
), network AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM seen GROUP BY ALL
)
SELECT DISTINCT request_id, feature, sent_value,
       coalesce(station.lo, network.lo) AS seen_min, coalesce(station.hi, network.hi) AS seen_max,
       if(station.lo IS NULL, 'network', 'station') AS scope
FROM requests UNPIVOT (sent_value FOR feature IN ({FEATURE_LIST}))
JOIN network USING (feature) LEFT JOIN station USING (station_id, feature)
WHERE isfinite(sent_value) AND (sent_value < seen_min OR sent_value > seen_max)
"""
