"""DuckDB SQL equivalents of the streaming jobs' output after all input has been processed."""

from stationcast.plans.shared_sql import (
    DISTINCT_REQUESTS_CTE,
    IS_COMPLETE,
    EXPORTS_CTE,
    FEED_CTE,
    FOREST_TRAVERSAL_CTE,
    HOURS_CTE,
    MEASUREMENT_LIST,
    LATEST_MODEL_ID,
    IS_PARSED,
    VIOLATIONS,
    all_finite_sql,
    all_measured_sql,
    round_two_decimals_sql,
)
from stationcast.schema import FEATURES, MEASUREMENTS

INCREMENTAL_EXPORT_INGEST = f"""
WITH {EXPORTS_CTE}, latest AS (
    SELECT export_id FROM files WHERE missing_columns = ''
    QUALIFY row_number() OVER (
        PARTITION BY station_id, file_name ORDER BY received_at DESC, export_id DESC) = 1
)
SELECT export_id, station_id, obs_ts, {MEASUREMENT_LIST}
FROM readings JOIN latest USING (export_id) WHERE {IS_PARSED}
"""

STREAM_CLEAN_FEED = f"""
WITH {FEED_CTE}
SELECT reading_id, station_id, obs_ts, {MEASUREMENT_LIST}, hour_utc, month_utc,
       received_at > obs_ts + INTERVAL 24 HOUR AS is_late
FROM feed WHERE {IS_PARSED}
"""

STREAM_LATEST_CONDITIONS = f"""
WITH RECURSIVE {FEED_CTE}, inputs AS (
    SELECT station_id AS id, {LATEST_MODEL_ID} AS model_id, *
    FROM feed WHERE obs_ts IS NOT NULL AND {all_measured_sql(MEASUREMENTS)}
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY obs_ts DESC, received_at DESC, reading_id DESC) = 1
), {FOREST_TRAVERSAL_CTE}
SELECT station_id, reading_id, obs_ts, {MEASUREMENT_LIST}, prediction AS estimate FROM scored
"""

STREAM_FAULT_EPISODES = f"""
WITH {FEED_CTE}, faults AS (
    SELECT station_id, received_at, received_at > lag(received_at) OVER (
        PARTITION BY station_id ORDER BY received_at) + INTERVAL 3 HOUR AS opens
    FROM feed WHERE NOT ({IS_PARSED})
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY station_id ORDER BY received_at) AS episode
    FROM faults
)
SELECT station_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS readings
FROM numbered GROUP BY station_id, episode
"""

STREAM_DAILY_WEATHER = f"""
WITH {HOURS_CTE}
SELECT station_id, obs_hour::DATE AS obs_date, count(*)::INT AS hours, min(t) AS min_temperature,
       max(t) AS max_temperature, avg(t) AS mean_temperature,
       sum(precipitation) FILTER ({all_measured_sql(["precipitation"])}) AS rain_total
FROM (SELECT *, if({all_measured_sql(["temperature"])}, temperature, NULL) AS t FROM hours) GROUP BY ALL
"""

STREAM_ERROR_ALERTS = f"""
WITH RECURSIVE inputs AS (
    SELECT obs_id AS id, {LATEST_MODEL_ID} AS model_id, *
    FROM observations WHERE obs_ts IS NOT NULL AND {IS_COMPLETE}
), {FOREST_TRAVERSAL_CTE}
SELECT station_id, to_timestamp((floor(epoch(obs_ts) / 21600) - back) * 21600) AS window_start,
       count(*) AS n, avg(temperature - prediction) AS bias
FROM (SELECT *, unnest(range(4)) AS back FROM scored)
GROUP BY ALL HAVING n >= 12 AND abs(bias) > 3
"""

STREAM_ANSWER_REQUESTS = f"""
WITH RECURSIVE inputs AS (
    SELECT DISTINCT request_id AS id, {LATEST_MODEL_ID} AS model_id, *
    FROM requests WHERE {VIOLATIONS} = ''
), {FOREST_TRAVERSAL_CTE}
SELECT request_id, if(id IS NULL, 'rejected', 'answered') AS status, model_id,
       {round_two_decimals_sql("prediction")} AS estimate
FROM (SELECT DISTINCT request_id FROM requests) LEFT JOIN scored USING (request_id)
"""

STREAM_LIVE_ACCURACY = f"""
WITH RECURSIVE {HOURS_CTE}, {DISTINCT_REQUESTS_CTE}, inputs AS (
    SELECT request_id AS id, {LATEST_MODEL_ID} AS model_id, *,
           date_trunc('hour', requested_at) AS obs_hour
    FROM asked WHERE station_id IS NOT NULL AND {all_finite_sql(FEATURES)}
), {FOREST_TRAVERSAL_CTE}
SELECT requested_at::DATE AS request_date, count(*) AS asked, count(temperature) AS matched,
       avg(temperature - prediction) AS bias, sqrt(avg((temperature - prediction) ** 2)) AS rmse
FROM scored LEFT JOIN (SELECT * FROM hours WHERE {all_measured_sql(["temperature"])})
    USING (station_id, obs_hour)
GROUP BY ALL
"""
