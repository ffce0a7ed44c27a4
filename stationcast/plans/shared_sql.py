"""Shared DuckDB SQL fragments. Tables are referenced by name and a UTC session is assumed."""

from __future__ import annotations

from collections.abc import Iterable

from stationcast.schema import EXPORT_HEADERS, FEATURES, MEASUREMENTS, MODEL_COLUMNS


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{0}` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def all_finite_sql(columns: Iterable[str]) -> str:
    """Build a predicate that checks all columns are finite. It never evaluates to null."""
    return f"coalesce({format_each('isfinite({0})', columns, ' AND ')}, false)"


def all_measured_sql(columns: Iterable[str]) -> str:
    """Build a predicate that checks all columns are finite and not the -9999 fault code.

    It never evaluates to null.
    """
    return f"coalesce({format_each('isfinite({0}) AND {0} <> -9999', columns, ' AND ')}, false)"


def number(expr: str) -> str:
    """Build an expression that parses a string as a finite double, or null if invalid."""
    text = f"replace(trim({expr}, ' '), ',', '.')"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def parse_timestamp_sql(
    date_expr: str,
    time_expr: str,
    formats: Iterable[str] = ("%Y/%m/%d %H%M UTC", "%Y-%m-%d %H:%M"),
) -> str:
    """Build an expression that parses date and time strings as a timestamp.

    The result is null unless it round-trips to the same text.
    """
    text = f"(trim({date_expr}, ' ') || ' ' || trim({time_expr}, ' '))"
    attempts = (
        f"if(strftime(try_strptime({text}, {fmt}), {fmt}) = {text} AND {text} NOT LIKE '0000%',"
        f" try_strptime({text}, {fmt}), NULL)"
        for fmt in map(repr, formats)
    )
    return f"coalesce({', '.join(attempts)})::TIMESTAMPTZ"


def round_two_decimals_sql(expr: str) -> str:
    """Build an expression that rounds a double to two decimals using its exact binary value."""
    return f"printf('%.2f', {expr})::DOUBLE"


def hash_bucket_sql(salt: str, key: str, num_buckets: int) -> str:
    """Build an expression that assigns a key to a deterministic hash bucket."""
    return f"('0x' || md5('{salt}:42:' || {key})[:8])::BIGINT % {num_buckets}"


IS_COMPLETE = all_finite_sql(MODEL_COLUMNS)
IS_HELD_OUT = f"{hash_bucket_sql('split', 'obs_id', 100)} >= 80"
LINEAR_FORMULA = "(25 + precipitation * 0.1e0 + (pressure - 1013) * 0.01e0 + (humidity - 50) * 0.05e0)"
RAIN_FORMULA = "(25 + precipitation * 0.1e0)"
IS_PARSED = format_each("{0} IS NOT NULL", ("obs_ts", *MEASUREMENTS), " AND ")
FEATURE_LIST = ", ".join(FEATURES)
MEASUREMENT_LIST = ", ".join(MEASUREMENTS)
LATEST_MODEL_ID = (
    "(SELECT max_by(model_id, (deployed_at, model_id)) FROM saved_forests)"
)

# Parquet statistics exclude NaN, so DuckDB may skip an upper-bound check that only NaN would fail.
VIOLATIONS = """concat_ws(',',
    if(isfinite(precipitation) AND precipitation BETWEEN 0 AND 50, NULL, 'precipitation'),
    if(isfinite(pressure) AND pressure BETWEEN 900 AND 1050, NULL, 'pressure'),
    if(isfinite(humidity) AND humidity BETWEEN 0 AND 100, NULL, 'humidity'),
    if(hour_utc % 1 = 0 AND hour_utc BETWEEN 0 AND 23, NULL, 'hour_utc'),
    if(month_utc % 1 = 0 AND month_utc BETWEEN 1 AND 12, NULL, 'month_utc'))"""


def cell(column: str) -> str:
    """Build an expression that extracts a required column's raw value from a row of `lines`."""
    return f"cells[list_position(header, '{EXPORT_HEADERS[column]}')]"


_MISSING_COLUMNS = ", ".join(
    f"if(list_contains(header, '{name}'), NULL, '{column}')"
    for column, name in EXPORT_HEADERS.items()
)

# Defines `files`, their data `lines`, and the typed `readings` from loadable files. DuckDB only
# decodes UTF-8, so each Latin-1 byte is first converted to its percent-encoded UTF-8 form.
EXPORTS_CTE = rf"""
escaped AS (
    SELECT * EXCLUDE (file_bytes), regexp_replace(
        regexp_replace(hex(file_bytes), '(..)', '%\1', 'g'), '%([89AB])', '%c2%\1', 'g'
    ).replace('%C', '%c3%8').replace('%D', '%c3%9').replace('%E', '%c3%a').replace('%F', '%c3%b')
        AS escapes
    FROM export_files
), decoded AS (
    SELECT * EXCLUDE (escapes), regexp_split_to_array(url_decode(escapes), '\r?\n') AS all_lines
    FROM escaped
), headed AS (
    SELECT *, [trim(name, ' ' || chr(9) || chr(160)) FOR name IN split(all_lines[9], ';')] AS header
    FROM decoded
), files AS MATERIALIZED (
    SELECT *, concat_ws(',', {_MISSING_COLUMNS}) AS missing_columns FROM headed
), lines AS (
    SELECT *, split(line_text, ';') AS cells
    FROM (
        SELECT * EXCLUDE (all_lines), unnest(all_lines) AS line_text,
               generate_subscripts(all_lines, 1)::INT AS line_no
        FROM files
    )
    WHERE line_no > 9 AND line_text <> ''
), readings AS MATERIALIZED (
    SELECT export_id, station_id, line_no, line_text,
           {parse_timestamp_sql(cell("date"), cell("time"))} AS obs_ts,
           {", ".join(f"{number(cell(name))} AS {name}" for name in MEASUREMENTS)}
    FROM lines WHERE missing_columns = ''
)"""


def _preamble_number_sql(key: str) -> str:
    matching_lines = (
        f"[line FOR line IN all_lines[:8] IF split(line, ';')[1] = '{key}']"
    )
    return number(f"split({matching_lines}[1], ';')[2]")


# Extends `EXPORTS_CTE` with `sites`: exports whose preamble has latitude, longitude and altitude.
SITES_CTE = f"""{EXPORTS_CTE}, sites AS (
    SELECT station_id, received_at, export_id, {_preamble_number_sql("LATITUDE:")} AS latitude,
           {_preamble_number_sql("LONGITUDE:")} AS longitude, {_preamble_number_sql("ALTITUDE:")} AS altitude
    FROM files WHERE latitude + longitude + altitude IS NOT NULL
)"""

# Defines `feed`: deduplicated readings parsed into typed columns.
FEED_CTE = f"""
feed AS (
    SELECT *, hour(obs_ts)::INT AS hour_utc, month(obs_ts)::INT AS month_utc
    FROM (
        SELECT DISTINCT *, {parse_timestamp_sql("date_text", "time_text")} AS obs_ts,
               {", ".join(f"{number(name + '_text')} AS {name}" for name in MEASUREMENTS)}
        FROM feed_readings
    )
)"""

# Defines `hours`: the most recently received observation for each station and hour.
HOURS_CTE = """
hours AS (
    SELECT *, date_trunc('hour', obs_ts) AS obs_hour, count(*) OVER station_hour AS versions
    FROM observations WHERE obs_ts IS NOT NULL
    WINDOW station_hour AS (PARTITION BY station_id, date_trunc('hour', obs_ts))
    QUALIFY row_number() OVER (station_hour ORDER BY received_at DESC, obs_id DESC) = 1
)"""

# Defines `scores`: holdout scores with a finite label and prediction, plus their residuals.
SCORES_CTE = f"""
scores AS (
    SELECT *, temperature - prediction AS residual
    FROM holdout_scores WHERE {all_finite_sql(["temperature", "prediction"])}
)"""

# Defines `asked`: deduplicated requests, with hour and month truncated.
DISTINCT_REQUESTS_CTE = """
asked AS (
    SELECT DISTINCT * REPLACE (trunc(hour_utc) AS hour_utc, trunc(month_utc) AS month_utc)
    FROM requests
)"""

# Requires WITH RECURSIVE and an `inputs` CTE with a unique `id`, a `model_id` and the features.
# Defines `walk` (every node an input visits) and `scored` (the inputs with their `prediction`).
FOREST_TRAVERSAL_CTE = f"""
nodes AS (
    SELECT model_id, unnest(nodes, recursive := true) FROM saved_forests
), walk AS (
    SELECT id, {FEATURE_LIST}, nodes.*, NULL::VARCHAR AS tested, 0e0 AS step
    FROM inputs JOIN nodes ON nodes.model_id = inputs.model_id AND node_no = 1
    UNION ALL
    SELECT id, {FEATURE_LIST}, child.*, walk.feature, child.node_mean - walk.node_mean
    FROM walk JOIN nodes child
      ON child.model_id = walk.model_id AND child.tree_no = walk.tree_no
     AND child.node_no = 2 * walk.node_no + (
         CASE walk.feature {format_each("WHEN '{0}' THEN {0}", FEATURES, " ")} END > walk.threshold)::INT
), scored AS (
    SELECT * FROM inputs JOIN (
        SELECT id, sum(node_mean ORDER BY tree_no) / count(*) AS prediction
        FROM walk WHERE feature IS NULL GROUP BY id
    ) USING (id)
)"""

# Scores requests that have finite features with the latest forest, using `FOREST_TRAVERSAL_CTE`.
SCORED_REQUESTS_CTE = f"""{DISTINCT_REQUESTS_CTE}, inputs AS (
    SELECT request_id AS id, {LATEST_MODEL_ID} AS model_id, * FROM asked WHERE {all_finite_sql(FEATURES)}
), {FOREST_TRAVERSAL_CTE}"""
