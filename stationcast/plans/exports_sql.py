"""DuckDB SQL reference queries for the export jobs."""

from stationcast.plans.shared_sql import (
    EXPORTS_CTE,
    MEASUREMENT_LIST,
    IS_PARSED,
    SITES_CTE,
    cell,
    format_each,
    all_finite_sql,
    parse_timestamp_sql,
    number,
)
from stationcast.schema import EXPORT_HEADERS, MEASUREMENTS

LOAD_STATION_EXPORTS = f"""
WITH {EXPORTS_CTE}
SELECT export_id, station_id, obs_ts, {MEASUREMENT_LIST},
       hour(obs_ts)::INT AS hour_utc, month(obs_ts)::INT AS month_utc
FROM readings WHERE {IS_PARSED}
"""

EXPORT_LOAD_REPORT = f"""
WITH {EXPORTS_CTE}, kept AS (
    SELECT export_id, count(*) AS n, min(obs_ts) AS first_ts, max(obs_ts) AS last_ts
    FROM readings WHERE {IS_PARSED} GROUP BY export_id
)
SELECT export_id, station_id, missing_columns = '' AS loadable, missing_columns,
       len([line FOR line IN all_lines[10:] IF line <> '']) AS data_lines,
       coalesce(n, 0) AS kept_rows, first_ts, last_ts
FROM files LEFT JOIN kept USING (export_id)
"""

EXPORT_REJECTED_LINES = f"""
WITH {EXPORTS_CTE}
SELECT export_id, line_no,
       concat_ws(',', if(obs_ts IS NULL, 'time', NULL),
                 {format_each("if({0} IS NULL, '{0}', NULL)", MEASUREMENTS)}) AS failed,
       line_text
FROM readings WHERE NOT ({IS_PARSED})
"""

EXPORT_COLUMN_PROFILE = f"""
WITH {EXPORTS_CTE}, named AS (
    SELECT export_id, header_name, list_position(header, header_name) AS place
    FROM (SELECT *, unnest(list_distinct(header)) AS header_name FROM files)
    WHERE missing_columns = '' AND header_name <> ''
), found AS (
    SELECT named.*, line_no, cells[place] AS cell, {number("cells[place]")} AS value
    FROM named LEFT JOIN lines USING (export_id)
)
SELECT header_name, count(DISTINCT export_id) AS files, count(DISTINCT place) AS positions,
       count(line_no) AS cells,
       count(line_no) FILTER (coalesce(trim(cell, ' '), '') = '') AS blank_cells,
       count(*) FILTER (value = -9999) AS fault_cells,
       count(*) FILTER (value <> -9999) AS number_cells,
       min(value) FILTER (value <> -9999) AS min_value,
       max(value) FILTER (value <> -9999) AS max_value
FROM found GROUP BY header_name
"""

EXPORT_REVISIONS = f"""
WITH {EXPORTS_CTE}, pairs AS (
    SELECT export_id, station_id, lag(export_id) OVER (
        PARTITION BY station_id, file_name ORDER BY received_at, export_id) AS previous_export_id
    FROM files WHERE missing_columns = '' QUALIFY previous_export_id IS NOT NULL
), content AS (
    SELECT export_id AS file, obs_ts, list_sort(list(DISTINCT [{MEASUREMENT_LIST}])) AS held
    FROM readings WHERE {IS_PARSED} GROUP BY ALL
), times AS (
    SELECT *
    FROM (SELECT export_id, obs_ts, held AS later FROM pairs JOIN content ON file = export_id)
    FULL JOIN (
        SELECT export_id, obs_ts, held AS earlier
        FROM pairs JOIN content ON file = previous_export_id
    ) USING (export_id, obs_ts)
)
SELECT export_id, previous_export_id, station_id,
       count(later) FILTER (earlier IS NULL) AS added,
       count(earlier) FILTER (later IS NULL) AS removed,
       count(*) FILTER (later <> earlier) AS changed,
       count(*) FILTER (later = earlier) AS unchanged
FROM pairs LEFT JOIN times USING (export_id) GROUP BY ALL
"""

STATION_SITE_HISTORY = f"""
WITH {SITES_CTE}, moves AS (
    SELECT *, [latitude, longitude, altitude] IS DISTINCT FROM lag([latitude, longitude, altitude])
        OVER (PARTITION BY station_id ORDER BY received_at, export_id) AS moved
    FROM sites
), versions AS (
    SELECT station_id, version_no::INT AS version_no, latitude, longitude, altitude,
           min(received_at) AS valid_from, count(*) AS exports
    FROM (
        SELECT *, sum(moved::INT) OVER (
            PARTITION BY station_id ORDER BY received_at, export_id) AS version_no
        FROM moves
    ) GROUP BY ALL
)
SELECT * EXCLUDE (exports),
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to, exports
FROM versions
"""

_STRPTIME_FORMATS = {
    "yyyy/MM/dd HHmm UTC": "%Y/%m/%d %H%M UTC",
    "yyyy-MM-dd HH:mm": "%Y-%m-%d %H:%M",
    "dd/MM/yyyy HHmm UTC": "%d/%m/%Y %H%M UTC",
    "dd/MM/yyyy HH:mm": "%d/%m/%Y %H:%M",
}
_PARSED_TIMESTAMPS = ", ".join(
    parse_timestamp_sql(cell("date"), cell("time"), [fmt])
    for fmt in _STRPTIME_FORMATS.values()
)

DETECT_EXPORT_FORMATS = rf"""
WITH {EXPORTS_CTE}, texts AS (
    SELECT export_id, try(decode(file_bytes)) AS utf8,
           if(length(utf8) < strlen(utf8), 'UTF-8', 'ISO-8859-1') AS encoding,
           regexp_replace(coalesce(utf8, url_decode(escapes)), '^(\x{{FEFF}}|ï»¿)', '') AS text
    FROM export_files JOIN escaped USING (export_id)
), numbered AS MATERIALIZED (
    SELECT export_id, split(unnest(own), ';') AS cells, generate_subscripts(own, 1)::INT AS line_no
    FROM (SELECT export_id, regexp_split_to_array(text, '\r?\n') AS own FROM texts)
), headers AS (
    SELECT export_id, line_no AS header_line, [
        CASE name WHEN 'DATA' THEN 'Data' WHEN 'HORA (UTC)' THEN 'Hora UTC' ELSE name END
        FOR name IN [trim(padded, ' ' || chr(9) || chr(160)) FOR padded IN cells]
    ] AS header
    FROM numbered WHERE list_has_all(header, {list(EXPORT_HEADERS.values())})
    QUALIFY line_no = min(line_no) OVER (PARTITION BY export_id)
), attempts AS (
    SELECT export_id, unnest({list(_STRPTIME_FORMATS)}) AS time_format, unnest([{_PARSED_TIMESTAMPS}]) AS obs_ts,
           {", ".join(f"{number(cell(name))} AS {name}" for name in MEASUREMENTS)}
    FROM numbered JOIN headers USING (export_id) WHERE line_no > header_line
), chosen AS (
    SELECT export_id, time_format, count(*) FILTER ({IS_PARSED}) AS n,
           min(obs_ts) FILTER ({IS_PARSED}) AS first_ts, max(obs_ts) FILTER ({IS_PARSED}) AS last_ts,
           avg(temperature) FILTER ({IS_PARSED}) AS mean_temperature
    FROM attempts WHERE obs_ts IS NOT NULL GROUP BY export_id, time_format
    QUALIFY 1 = row_number() OVER (
        PARTITION BY export_id
        ORDER BY count(*) DESC, list_position({list(_STRPTIME_FORMATS)}, time_format))
)
SELECT export_id, encoding, header_line, time_format, coalesce(n, 0) AS kept_rows, first_ts,
       last_ts, mean_temperature
FROM texts LEFT JOIN headers USING (export_id) LEFT JOIN chosen USING (export_id)
"""

RECONCILE_EXPORTS_WITH_ARCHIVE = f"""
WITH {EXPORTS_CTE}, sent AS (
    SELECT station_id, date_trunc('hour', obs_ts) AS obs_hour,
           max_by([{MEASUREMENT_LIST}], (received_at, export_id, line_no)) AS exported
    FROM readings JOIN export_files USING (export_id, station_id) WHERE {IS_PARSED} GROUP BY ALL
), kept AS (
    SELECT station_id, date_trunc('hour', obs_ts) AS obs_hour,
           max_by([{MEASUREMENT_LIST}], (received_at, obs_id)) AS archived
    FROM observations WHERE obs_ts IS NOT NULL AND {all_finite_sql(MEASUREMENTS)} GROUP BY ALL
)
SELECT station_id, date_trunc('month', obs_hour)::DATE AS month_start,
       count(*) FILTER (archived IS NULL) AS export_only,
       count(*) FILTER (exported IS NULL) AS archive_only,
       count(*) FILTER (exported = archived) AS equal_hours,
       count(*) FILTER (exported <> archived) AS differing_hours,
       avg(abs(exported[1] - archived[1])) AS temperature_mae,
       max(abs(exported[1] - archived[1])) AS temperature_max_gap
FROM sent FULL JOIN kept USING (station_id, obs_hour) GROUP BY ALL
"""
