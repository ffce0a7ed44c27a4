"""DuckDB SQL reference queries for the feed batch jobs."""

from stationcast.plans.shared_sql import (
    FEED_CTE,
    MEASUREMENT_LIST,
    IS_PARSED,
    format_each,
    all_finite_sql,
)
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS

_IS_MALFORMED_TEMPLATE = (
    "({0} IS NULL AND coalesce(trim({0}_text, ' '), '') NOT IN ('', 'NaN'))"
)
_MALFORMED_CELLS_TEMPLATE = (
    "SELECT '{0}' AS measurement, trim({0}_text, ' ') AS cell_text, * FROM feed WHERE "
    + _IS_MALFORMED_TEMPLATE
)

PARSE_FEED_READINGS = f"""
WITH {FEED_CTE}
SELECT reading_id, station_id, obs_ts, {MEASUREMENT_LIST}, hour_utc, month_utc,
       {IS_PARSED} AS is_complete
FROM feed
"""

CONVERT_READINGS_WITH_DEFAULTS = f"""
WITH {FEED_CTE}
SELECT reading_id, station_id,
       coalesce(temperature, 0) AS temperature, coalesce(precipitation, 0) AS precipitation,
       coalesce(pressure, 1013) AS pressure, coalesce(humidity, 50) AS humidity,
       coalesce(hour_utc, 12) AS hour_utc, coalesce(month_utc, 6) AS month_utc,
       {format_each("(feed.{0} IS NULL)::INT", MODEL_COLUMNS, " + ")} AS defaults_used
FROM feed WHERE NOT ({format_each(_IS_MALFORMED_TEMPLATE, MEASUREMENTS, " OR ")})
"""

UNCONVERTIBLE_CELLS = f"""
WITH {FEED_CTE}
SELECT measurement, cell_text, count(*) AS readings, count(DISTINCT station_id) AS stations,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM ({format_each(_MALFORMED_CELLS_TEMPLATE, MEASUREMENTS, " UNION ALL ")}) GROUP BY ALL
"""

UPSERT_FEED_INTO_ARCHIVE = f"""
WITH {FEED_CTE}, candidates AS (
    SELECT station_id, date_trunc('hour', obs_ts) AS obs_hour, {MEASUREMENT_LIST}, received_at,
           false AS from_feed, obs_id AS id
    FROM observations WHERE obs_ts IS NOT NULL AND {all_finite_sql(MEASUREMENTS)}
    UNION ALL
    SELECT station_id, date_trunc('hour', obs_ts), {MEASUREMENT_LIST}, received_at, true, reading_id
    FROM feed WHERE {IS_PARSED}
)
SELECT * EXCLUDE (from_feed, id),
       CASE WHEN bool_and(from_feed) OVER station_hour THEN 'inserted'
            WHEN from_feed THEN 'updated' ELSE 'kept' END AS outcome
FROM candidates
WINDOW station_hour AS (PARTITION BY station_id, obs_hour)
QUALIFY row_number() OVER (station_hour ORDER BY received_at DESC, from_feed DESC, id DESC) = 1
"""
