"""DuckDB SQL equivalents of the individual pipeline steps."""

from stationcast.plans.diagnostics_sql import RESIDUAL_HISTOGRAM_CTE
from stationcast.plans.shared_sql import (
    DISTINCT_REQUESTS_CTE,
    IS_COMPLETE,
    EXPORTS_CTE,
    FEATURE_LIST,
    FEED_CTE,
    FOREST_TRAVERSAL_CTE,
    IS_HELD_OUT,
    LINEAR_FORMULA,
    MEASUREMENT_LIST,
    LATEST_MODEL_ID,
    IS_PARSED,
    RAIN_FORMULA,
    SCORED_REQUESTS_CTE,
    SCORES_CTE,
    VIOLATIONS,
    cell,
    format_each,
    all_finite_sql,
    parse_timestamp_sql,
    all_measured_sql,
    number,
    round_two_decimals_sql,
)
from stationcast.schema import (
    CALENDAR_FEATURES,
    EXPORT_HEADERS,
    FEATURES,
    FILL_DEFAULTS,
    MEASUREMENTS,
    MODEL_COLUMNS,
    SENSOR_FEATURES,
)

RAW_EXPORT_CELLS = f"""
WITH {EXPORTS_CTE}
SELECT export_id, line_no, {", ".join(f"{cell(name)} AS {name}_text" for name in EXPORT_HEADERS)}
FROM lines
"""

LOADED_LINES = f"""
WITH {EXPORTS_CTE}
SELECT export_id, line_no, obs_ts, {MEASUREMENT_LIST}, hour(obs_ts)::INT AS hour_utc,
       month(obs_ts)::INT AS month_utc, 'export' AS origin
FROM readings WHERE {IS_PARSED}
"""

FEED_NUMBERS = f"""
SELECT cell_text, count(*) AS n, {number("cell_text")} AS number
FROM (SELECT unnest([{format_each("{0}_text", MEASUREMENTS)}]) AS cell_text FROM feed_readings)
GROUP BY cell_text
"""

FEED_TIMES = f"""
SELECT date_text, time_text, count(*) AS n, {parse_timestamp_sql("date_text", "time_text")} AS obs_ts
FROM feed_readings GROUP BY date_text, time_text
"""

STORED_AGAINST_DERIVED_HOURS = """
SELECT hour_utc, hour(obs_ts)::INT AS derived, count(*) AS n FROM observations GROUP BY ALL
"""

STORED_AGAINST_DERIVED_MONTHS = """
SELECT month_utc, month(obs_ts)::INT AS derived, count(*) AS n FROM observations GROUP BY ALL
"""

OBSERVATIONS_PER_STATION = (
    "SELECT station_id, count(*) AS n FROM observations GROUP BY ALL"
)

OBSERVATIONS_WITHOUT_GAPS = f"""
SELECT * FROM observations WHERE {format_each("NOT isnan({0})", MODEL_COLUMNS, " AND ")}
"""

OBSERVATIONS_WITH_DEFAULTS = f"""
SELECT * REPLACE (
    {", ".join(f"if(NOT isnan({name}), {name}, {default}) AS {name}" for name, default in FILL_DEFAULTS.items())}
) FROM observations
"""

OBSERVATIONS_AGAINST_DOMAINS = f"""
SELECT {VIOLATIONS} = '' AS is_valid, {VIOLATIONS} AS violations, count(*) AS n
FROM observations GROUP BY ALL
"""

SPLIT_SIZES = f"""
SELECT station_id, count(*) AS n, if({IS_HELD_OUT}, 'test', 'train') AS subset
FROM observations WHERE {IS_COMPLETE} GROUP BY ALL
"""

TYPED_REQUESTS = f"""
SELECT DISTINCT * REPLACE (
    {format_each("if(isnan({0}), NULL, {0}) AS {0}", SENSOR_FEATURES)},
    {format_each("try_cast(trunc({0}) AS INT) AS {0}", CALENDAR_FEATURES)}
) FROM requests
"""

_UNCASTABLE_TEMPLATE = f"if({number('{0}')} IS NULL AND lower(trim({{0}}, ' ')) NOT IN ('', 'nan'), '{{0}}', NULL)"

UNCASTABLE_READINGS = f"""
SELECT DISTINCT reading_id, {format_each("replace({0}_text, ',', '.') AS {0}", MEASUREMENTS)},
       concat_ws(',', {format_each(_UNCASTABLE_TEMPLATE, MEASUREMENTS)}) AS unconvertible
FROM feed_readings WHERE unconvertible <> ''
"""

REQUEST_VECTORS = f"""
WITH {DISTINCT_REQUESTS_CTE}
SELECT request_id, [
    {", ".join(SENSOR_FEATURES)},
    {format_each("least(greatest({0}, -2147483647), 2147483647)", CALENDAR_FEATURES)}
] AS features
FROM asked WHERE {all_finite_sql(FEATURES)}
"""

SCORED_FEED = f"""
WITH RECURSIVE {FEED_CTE}, inputs AS (
    SELECT reading_id AS id, {LATEST_MODEL_ID} AS model_id, temperature, {FEATURE_LIST}
    FROM feed WHERE {all_measured_sql(MODEL_COLUMNS)}
), {FOREST_TRAVERSAL_CTE}
SELECT id AS reading_id, temperature, prediction FROM scored
"""

FOREST_ANSWERS = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id, {round_two_decimals_sql("prediction")} AS estimate
FROM asked LEFT JOIN scored USING (request_id)
"""

ANSWERS_WITH_FALLBACK = f"""
WITH RECURSIVE {SCORED_REQUESTS_CTE}
SELECT request_id,
       CASE WHEN prediction IS NOT NULL THEN 'forest'
            WHEN isfinite(precipitation) THEN 'rain' ELSE 'none' END AS method,
       {round_two_decimals_sql(f"if(method = 'rain', {RAIN_FORMULA}, prediction)")} AS estimate
FROM asked LEFT JOIN (SELECT request_id, prediction FROM scored) USING (request_id)
"""

LINEAR_SCORES = f"""
SELECT obs_id, temperature, {LINEAR_FORMULA} AS prediction FROM observations WHERE {all_measured_sql(MEASUREMENTS)}
"""

RAIN_SCORES = f"""
SELECT obs_id, temperature, {RAIN_FORMULA} AS prediction FROM observations WHERE {all_measured_sql(MEASUREMENTS)}
"""

LINEAR_RESIDUAL_HISTOGRAM = f"""
WITH scores AS (
    SELECT 0 AS run_id, temperature, temperature - prediction AS residual FROM ({LINEAR_SCORES})
), {RESIDUAL_HISTOGRAM_CTE}
SELECT * EXCLUDE (run_id) FROM histogram
"""

HOLDOUT_RESIDUALS = f"WITH {SCORES_CTE} SELECT run_id, example_id, residual FROM scores"

ROUNDED_PREDICTIONS = f"""
SELECT run_id, example_id, prediction, {round_two_decimals_sql("prediction")} AS estimate
FROM holdout_scores WHERE isfinite(prediction)
"""

SCATTER_POINTS = f"""
WITH {SCORES_CTE} SELECT run_id, example_id, temperature AS actual, prediction AS predicted FROM scores
"""

TESTED_RANGES = f"""
WITH {SCORES_CTE}
SELECT run_id, station_id, min(temperature) AS actual_min, max(temperature) AS actual_max
FROM scores GROUP BY ALL
"""
