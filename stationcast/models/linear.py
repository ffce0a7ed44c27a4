"""Least-squares and Huber fits of the linear fallback's four coefficients to the archive."""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.execution import register_package_by_value
from stationcast.functions.sql_text import double_sql
from stationcast.functions.values import all_valid_measurements
from stationcast.models.fallbacks import BASE_TEMPERATURE, deviation_from_neutral
from stationcast.operators.regions import with_region
from stationcast.schema import LABEL, MEASUREMENTS, SENSOR_FEATURES
from stationcast.sources.tables import create_typed_df

COEFFICIENTS = ("intercept", *(f"b_{name}" for name in SENSOR_FEATURES))
MIN_ROWS = 10
HUBER_THRESHOLD = 2.0

_TERMS = ("one", *SENSOR_FEATURES)
_VARIABLES = (*_TERMS, LABEL)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_MIN_EIGENVALUE = 1e-9
_STEP_TOLERANCE = 1e-9
_MAX_PASSES = 200


def least_squares_by_region(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return least-squares `COEFFICIENTS` and `rmse` per region; null if the fit is not unique.

    A single pass aggregates the variables' cross products, first by station and then by region.
    Each region then only needs to solve a small system of normal equations.
    """
    sums = _product_sums()
    station_stats = (
        _build_design_matrix(observations)
        .groupBy("station_id")
        .agg(*_alias_columns(sums), *_feature_min_max())
    )
    region_stats = (
        with_region(station_stats, stations)
        .groupBy("region_code")
        .agg(
            F.sum("one_one").cast("bigint").alias("n"),
            F.array(*map(F.sum, sums)).alias("sums"),
            F.expr(
                " AND ".join(f"min({x}_min) < max({x}_max)" for x in SENSOR_FEATURES)
            ).alias("vary"),
        )
    )
    result_cols = [*COEFFICIENTS, "rmse"]

    @F.pandas_udf(", ".join(f"{name} double" for name in result_cols))
    def solve(sums: pd.Series, inputs_vary: pd.Series) -> pd.DataFrame:
        fits = pd.DataFrame(
            map(_solve_least_squares, sums, inputs_vary), columns=result_cols
        )
        return fits.assign(intercept=fits["intercept"] + BASE_TEMPERATURE)

    register_package_by_value()
    return region_stats.withColumn("fit", solve("sums", "vary")).select(
        "region_code", "n", "fit.*"
    )


def fit_huber(observations: DataFrame, threshold: float = HUBER_THRESHOLD) -> DataFrame:
    """Return one row of `COEFFICIENTS` minimising mean Huber loss; null if features are collinear.

    Spark ML's Huber regression fits a scale along with the coefficients, whereas this threshold is
    fixed in degrees. The loss is therefore minimised directly, starting from the least-squares fit.
    """
    design_df = _build_design_matrix(observations)
    inputs_vary_expr = F.expr(
        " AND ".join(f"min({x}) < max({x})" for x in SENSOR_FEATURES)
    )
    n, sums, inputs_vary = design_df.agg(
        F.count("*"), F.array(*_product_sums().values()), inputs_vary_expr
    ).first()
    *initial_coefficients, rmse = _solve_least_squares(sums, inputs_vary)
    fit = [None] * (len(COEFFICIENTS) + 1)
    if not np.isnan(rmse):
        best = _minimise_huber(design_df, np.array(initial_coefficients), threshold)
        intercept, *slopes = best.coefficients.tolist()
        fit = [intercept + BASE_TEMPERATURE, *slopes, best.loss]
    schema = ", ".join(
        ["n bigint", *(f"{name} double" for name in (*COEFFICIENTS, "mean_loss"))]
    )
    return create_typed_df(observations.sparkSession, [(n, *fit)], schema)


def _build_design_matrix(observations: DataFrame) -> DataFrame:
    """Select `_VARIABLES` from valid rows, centred near zero for numerically stable sums."""
    return observations.where(all_valid_measurements(MEASUREMENTS)).select(
        "station_id",
        F.lit(1.0).alias("one"),
        *(deviation_from_neutral(name).alias(name) for name in SENSOR_FEATURES),
        (F.col(LABEL) - BASE_TEMPERATURE).alias(LABEL),
    )


def _product_sums() -> dict[str, Column]:
    pairs = itertools.combinations_with_replacement(_VARIABLES, 2)
    return {f"{a}_{b}": F.expr(f"sum({a} * {b})") for a, b in pairs}


def _feature_min_max() -> list[Column]:
    return [
        F.expr(f"{agg}({x}) AS {x}_{agg}")
        for x in SENSOR_FEATURES
        for agg in ("min", "max")
    ]


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _build_symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_least_squares(sums: list[float], inputs_vary: bool | None) -> list[float]:
    """Return the coefficients and RMSE from `_product_sums`; all NaN if the fit is undetermined."""
    nan_result = [np.nan] * (len(COEFFICIENTS) + 1)
    if not inputs_vary or sums[0] < MIN_ROWS:
        return nan_result
    moments = _build_symmetric_matrix(sums, len(_VARIABLES)) / sums[0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    feature_cov = covariance[:-1, :-1]
    feature_label_cov = covariance[:-1, -1]
    if not np.isfinite(covariance).all() or feature_cov.diagonal().min() <= 0:
        return nan_result
    stddevs = np.sqrt(feature_cov.diagonal())
    if (
        np.linalg.eigvalsh(feature_cov / np.outer(stddevs, stddevs))[0]
        < _MIN_EIGENVALUE
    ):
        return nan_result
    slopes = np.linalg.solve(feature_cov, feature_label_cov)
    mse = max(covariance[-1, -1] - slopes @ feature_label_cov, 0.0)
    return [means[-1] - slopes @ means[:-1], *slopes, np.sqrt(mse)]


class _HuberState(NamedTuple):
    """The loss, negative gradient and inlier and outlier curvature at the given coefficients."""

    coefficients: np.ndarray
    loss: float
    downhill: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray


def _minimise_huber(
    design_df: DataFrame, initial_coefficients: np.ndarray, threshold: float
) -> _HuberState:
    """Minimise Huber loss with damped Newton steps, typically about five, at one data pass each.

    Zero damping gives a pure Newton step. Full damping gives an iteratively reweighted least
    squares (IRLS) step, which converges more slowly but never increases the loss.
    """
    best = _evaluate_huber_loss(design_df, initial_coefficients, threshold)
    damping = 1e-3
    for _ in range(_MAX_PASSES):
        curvature = best.inlier_curvature + damping * best.outlier_curvature
        step = np.linalg.solve(curvature, best.downhill)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best
        trial = _evaluate_huber_loss(design_df, best.coefficients + step, threshold)
        if trial.loss < best.loss:
            best, damping = trial, max(damping / 10, 1e-6)
        elif damping < 1 and not np.isclose(trial.loss, best.loss, rtol=1e-13, atol=0):
            damping = min(damping * 100, 1.0)
        else:
            return trial
    raise RuntimeError(f"The Huber fit did not settle in {_MAX_PASSES} passes")


def _evaluate_huber_loss(
    design_df: DataFrame, coefficients: np.ndarray, threshold: float
) -> _HuberState:
    estimate_sql = " + ".join(
        f"{double_sql(b)} * {x}" for b, x in zip(coefficients, _TERMS)
    )
    threshold_sql = double_sql(threshold)
    weighted_df = design_df.selectExpr(
        *_TERMS, f"{LABEL} - ({estimate_sql}) AS error"
    ).selectExpr(
        *_TERMS,
        "error",
        f"greatest(-{threshold_sql}, least(error, {threshold_sql})) AS pull",
        f"if(abs(error) <= {threshold_sql}, 1D, 0D) AS inlier",
        f"if(abs(error) <= {threshold_sql}, 0D, {threshold_sql} / abs(error)) AS outlier",
    )

    def average_terms(terms: list[str]) -> Column:
        return F.expr(
            f"array({', '.join(f'sum({term}) / count(*)' for term in terms)})"
        )

    products = [
        f"{a} * {b}" for a, b in itertools.combinations_with_replacement(_TERMS, 2)
    ]
    loss, negative_gradient, *curvatures = weighted_df.agg(
        F.expr("avg(pull * (error - pull / 2))"),
        average_terms([f"pull * {x}" for x in _TERMS]),
        average_terms([f"inlier * {product}" for product in products]),
        average_terms([f"outlier * {product}" for product in products]),
    ).first()
    inlier_curvature, outlier_curvature = (
        _build_symmetric_matrix(part, len(_TERMS)) for part in curvatures
    )
    return _HuberState(
        coefficients,
        loss,
        np.array(negative_gradient),
        inlier_curvature,
        outlier_curvature,
    )
