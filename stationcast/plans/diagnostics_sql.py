"""DuckDB SQL reference queries for the diagnostic jobs."""

from stationcast.plans.shared_sql import SCORES_CTE

# Requires a `scores` relation with `run_id`, `temperature` and `residual` columns.
RESIDUAL_HISTOGRAM_CTE = """
spans AS (
    SELECT run_id, if(min(residual) = max(residual), 0.5e0, 0) AS margin,
           min(residual) - margin AS lo, max(residual) + margin AS hi,
           min(temperature) AS actual_min, max(temperature) AS actual_max
    FROM scores GROUP BY run_id
), counts AS (
    SELECT run_id, least(floor((residual - lo) / (hi - lo) * 30), 29)::INT AS bin_no, count(*) AS n
    FROM scores JOIN spans USING (run_id) GROUP BY ALL
), histogram AS (
    SELECT run_id, bin_no, lo + (hi - lo) * bin_no / 30 AS lower_edge,
           lo + (hi - lo) * (bin_no + 1) / 30 AS upper_edge, coalesce(n, 0) AS n,
           actual_min, actual_max
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM spans)
    LEFT JOIN counts USING (run_id, bin_no)
)"""

HOLDOUT_DIAGNOSTICS = (
    f"WITH {SCORES_CTE}, {RESIDUAL_HISTOGRAM_CTE} SELECT * FROM histogram"
)

EXPORT_PREDICTIONS = """
SELECT *, temperature - prediction AS residual
FROM (
    SELECT * REPLACE (if(isfinite(temperature), temperature, NULL) AS temperature,
                      if(isfinite(prediction), prediction, NULL) AS prediction)
    FROM holdout_scores
)
"""

ACTUAL_VS_PREDICTED_GRID = f"""
WITH {SCORES_CTE}
SELECT run_id, floor(2 * temperature) / 2 AS actual_from,
       floor(2 * prediction) / 2 AS predicted_from, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share,
       actual_from = predicted_from AS on_diagonal
FROM scores GROUP BY 1, 2, 3
"""

HOLDOUT_ERROR_METRICS = f"""
WITH {SCORES_CTE}
SELECT run_id, scope, scope_key, count(*) AS n, avg(residual) AS bias, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       if(min(temperature) < max(temperature), 1 - avg(residual ** 2) / var_pop(temperature), NULL)
           AS r2
FROM (
    SELECT run_id, temperature, residual, 'all' AS network,
           coalesce(region_code, 'unknown') AS region, station_id::VARCHAR AS station
    FROM scores LEFT JOIN stations USING (station_id)
) UNPIVOT (scope_key FOR scope IN (network, region, station))
GROUP BY ALL
"""

ERROR_BY_HOUR_AND_MONTH = f"""
WITH {SCORES_CTE}
SELECT run_id, coalesce(h, -1)::INT AS hour_utc, coalesce(m, -1)::INT AS month_utc, count(*) AS n,
       avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       count(*) FILTER (residual > 0) AS too_low
FROM (SELECT *, hour(obs_ts) AS h, month(obs_ts) AS m FROM scores WHERE obs_ts IS NOT NULL)
GROUP BY run_id, CUBE (h, m)
"""

WORST_MISSES_PER_STATION = f"""
WITH {SCORES_CTE}
SELECT run_id, station_id, row_number() OVER (
           PARTITION BY run_id, station_id ORDER BY abs(residual) DESC, example_id
       )::INT AS miss_rank,
       example_id, obs_ts, temperature, prediction, residual
FROM scores QUALIFY miss_rank <= 10
"""

RESIDUAL_AUTOCORRELATION = f"""
WITH {SCORES_CTE}, hours AS (
    SELECT run_id, station_id, floor(epoch(obs_ts) / 3600)::BIGINT AS hour_no, avg(residual) AS r
    FROM scores WHERE obs_ts IS NOT NULL GROUP BY ALL
)
SELECT a.run_id, lag_hours::INT AS lag_hours, count(*) AS pairs,
       if(count(*) >= 3 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL)
           AS correlation
FROM (SELECT *, unnest(generate_series(1, 24)) AS lag_hours FROM hours) a
JOIN hours b
  ON b.run_id = a.run_id AND b.station_id = a.station_id AND b.hour_no = a.hour_no + lag_hours
GROUP BY 1, 2
"""

COMPARE_RUNS = f"""
WITH {SCORES_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n,
       sqrt(avg(a.residual ** 2)) AS rmse_a, sqrt(avg(b.residual ** 2)) AS rmse_b,
       count(*) FILTER (abs(a.residual) < abs(b.residual)) AS a_wins,
       count(*) FILTER (abs(a.residual) > abs(b.residual)) AS b_wins,
       count(*) FILTER (abs(a.residual) = abs(b.residual)) AS ties,
       avg(abs(a.prediction - b.prediction)) AS mean_disagreement
FROM scores a JOIN scores b ON a.example_id = b.example_id AND a.run_id < b.run_id
GROUP BY ALL
"""

CALIBRATION_BY_DECILE = f"""
WITH {SCORES_CTE}
SELECT run_id, decile::INT AS decile, count(*) AS n, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
       avg(temperature) AS mean_actual
FROM (
    SELECT *, 10 * (row_number() OVER (run ORDER BY prediction, example_id) - 1)
        // count(*) OVER run + 1 AS decile
    FROM scores WINDOW run AS (PARTITION BY run_id)
) GROUP BY ALL
"""

PREDICTION_INTERVAL_COVERAGE = f"""
WITH {SCORES_CTE}, misses AS (
    SELECT run_id, abs(residual) AS miss, day(obs_ts) % 2 = 1 AS calibrates
    FROM scores WHERE obs_ts IS NOT NULL
), runs AS (
    SELECT run_id, count(*) FILTER (calibrates) AS calibration_rows,
           count(*) FILTER (NOT calibrates) AS verify_rows,
           list(miss ORDER BY miss) FILTER (calibrates) AS sorted
    FROM misses GROUP BY run_id
), margins AS (
    SELECT run_id, level_pct, calibration_rows, verify_rows,
           sorted[((calibration_rows + 1) * level_pct + 99) // 100] AS half_width
    FROM (SELECT *, unnest([80, 90, 95]) AS level_pct FROM runs)
)
SELECT margins.*, avg((miss <= half_width)::INT) FILTER (NOT calibrates) AS coverage
FROM margins JOIN misses USING (run_id) GROUP BY ALL
"""
