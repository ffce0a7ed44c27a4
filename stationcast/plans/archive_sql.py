"""DuckDB SQL reference queries for the archive jobs."""

from itertools import combinations

from stationcast.plans.shared_sql import (
    IS_COMPLETE,
    HOURS_CTE,
    MEASUREMENT_LIST,
    SITES_CTE,
    format_each,
    all_measured_sql,
)
from stationcast.schema import MEASUREMENTS, MODEL_COLUMNS

PUBLISH_HOURLY_ARCHIVE = f"""
WITH {HOURS_CTE}
SELECT station_id, obs_hour, obs_id, {format_each("if(isfinite({0}), {0}, NULL) AS {0}", MEASUREMENTS)},
       versions, year(obs_hour)::INT AS obs_year, month(obs_hour)::INT AS obs_month
FROM hours
"""

STATION_COMPLETENESS = f"""
SELECT station_id, month_start, count(*) AS n,
       {format_each("count(*) FILTER (isfinite({0}) IS NOT TRUE) AS no_{0}", MEASUREMENTS)},
       count(*) FILTER (-9999 IN ({MEASUREMENT_LIST})) AS fault_rows,
       count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
       count(DISTINCT date_trunc('hour', obs_ts)) FILTER ({IS_COMPLETE})
           / (24 * day(last_day(month_start))) AS coverage
FROM (SELECT *, date_trunc('month', obs_ts)::DATE AS month_start FROM observations)
WHERE obs_ts IS NOT NULL GROUP BY station_id, month_start
"""

STATION_OUTAGES = f"""
WITH reported AS (
    SELECT station_id, date_trunc('hour', obs_ts) AS obs_hour,
           bool_or({all_measured_sql(MEASUREMENTS)}) AS covered
    FROM observations WHERE obs_ts IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY obs_hour) AS nth FROM reported
)
SELECT station_id, lag(obs_hour) OVER series + INTERVAL 1 HOUR AS first_hour,
       obs_hour - INTERVAL 1 HOUR AS last_hour,
       date_diff('hour', lag(obs_hour) OVER series, obs_hour) - 1 AS missing_hours,
       nth - lag(nth) OVER series - 1 AS reported_hours
FROM numbered WHERE covered
WINDOW series AS (PARTITION BY station_id ORDER BY obs_hour)
QUALIFY missing_hours > 0
"""

SUSPECT_TEMPERATURES = f"""
WITH {HOURS_CTE}, known AS (
    SELECT station_id, obs_hour, obs_id, temperature, epoch(obs_hour)::BIGINT // 3600 AS hour_no
    FROM hours WHERE isfinite(temperature)
), runs AS (
    SELECT *, hour_no - row_number() OVER (
        PARTITION BY station_id, temperature ORDER BY hour_no) AS run
    FROM known
)
SELECT station_id, obs_hour, obs_id, temperature, 'stuck' AS reason
FROM runs QUALIFY count(*) OVER (PARTITION BY station_id, temperature, run) >= 6
UNION ALL
SELECT now.station_id, now.obs_hour, now.obs_id, now.temperature, 'spike'
FROM known now
JOIN known a ON a.station_id = now.station_id AND a.hour_no = now.hour_no - 1
JOIN known b ON b.station_id = now.station_id AND b.hour_no = now.hour_no + 1
WHERE least(now.temperature - a.temperature, now.temperature - b.temperature) > 5
   OR greatest(now.temperature - a.temperature, now.temperature - b.temperature) < -5
"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
WITH {SITES_CTE}, {HOURS_CTE}, latest AS MATERIALIZED (
    SELECT * FROM sites QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id ORDER BY received_at DESC, export_id DESC)
), neighbours AS (
    SELECT own.station_id, other.station_id AS neighbour_id, other.altitude - own.altitude AS rise,
           sin(radians(other.latitude - own.latitude) / 2) ** 2
           + cos(radians(own.latitude)) * cos(radians(other.latitude))
           * sin(radians(other.longitude - own.longitude) / 2) ** 2 AS haversine
    FROM latest own JOIN latest other ON own.station_id <> other.station_id
    QUALIFY row_number() OVER (PARTITION BY own.station_id ORDER BY haversine, neighbour_id) <= 5
), known AS MATERIALIZED (
    SELECT station_id, obs_hour, temperature
    FROM hours SEMI JOIN latest USING (station_id) WHERE {all_measured_sql(["temperature"])}
)
SELECT own.station_id, own.obs_hour, own.temperature, count(other.temperature)::INT AS reporting,
       median(other.temperature + 0.0065e0 * rise) AS neighbour_estimate
FROM known own LEFT JOIN neighbours USING (station_id)
LEFT JOIN known other ON other.station_id = neighbour_id AND other.obs_hour = own.obs_hour
GROUP BY ALL
"""

INTERPOLATE_SHORT_GAPS = f"""
WITH {HOURS_CTE}, gaps AS (
    SELECT station_id, obs_hour, measurement, value, lead(value) OVER series AS next_value,
           (date_diff('hour', obs_hour, lead(obs_hour) OVER series) - 1)::INT AS gap_hours
    FROM hours UNPIVOT (value FOR measurement IN (temperature, pressure, humidity))
    WHERE {all_measured_sql(["value"])}
    WINDOW series AS (PARTITION BY station_id, measurement ORDER BY obs_hour)
    QUALIFY gap_hours BETWEEN 1 AND 6
)
SELECT station_id, obs_hour + to_hours(k) AS obs_hour, measurement,
       value + (next_value - value) * k / (gap_hours + 1) AS filled_value, gap_hours
FROM (SELECT *, unnest(generate_series(1, gap_hours)) AS k FROM gaps)
"""

HOUR_MONTH_NORMALS = f"""
WITH {HOURS_CTE}
SELECT station_id, month(obs_hour)::INT AS month_utc, hour(obs_hour)::INT AS hour_utc,
       count(*) AS n, avg(temperature) AS mean_temperature,
       median(temperature) AS median_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM hours WHERE {all_measured_sql(["temperature"])} GROUP BY 1, 2, 3
"""

_MEAN_RANK_TEMPLATE = "rank() OVER (ORDER BY {0}) + (count(*) OVER (PARTITION BY {0}) - 1) / 2 AS {0}_rank"
_CORRELATION_TEMPLATE = """
SELECT '{0}' AS column_a, '{1}' AS column_b, count(*) AS n,
       if(min({0}) < max({0}) AND min({1}) < max({1}), corr({0}, {1}), NULL) AS pearson,
       if(pearson IS NULL, NULL, corr({0}_rank, {1}_rank)) AS spearman
FROM ranked
"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS MATERIALIZED (
    SELECT *, {format_each(_MEAN_RANK_TEMPLATE, MODEL_COLUMNS)} FROM observations WHERE {all_measured_sql(MODEL_COLUMNS)}
)
{"UNION ALL".join(_CORRELATION_TEMPLATE.format(*pair) for pair in combinations(MODEL_COLUMNS, 2))}
"""
