"""Test approximate quantiles, model fits and resampling against brute-force references."""

import numpy as np
import pandas as pd
import pytest

from stationcast.models import station_bias
from stationcast.models.linear import COEFFICIENTS
from stationcast.models.registry import get_latest_forest
from stationcast.plans import archive, diagnostics, scoring
from stationcast.schema import FEATURES, MEASUREMENTS
from stationcast.sources.tables import read_table
from tests.brute_force import (
    complete_observations,
    predict,
    measured_observations,
    rms,
    to_pandas,
    usable_scores,
)
from tests.made_up import START, make_observation, read_pandas_table, write_tables


@pytest.fixture(params=["odd_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_is_quantile(value, values, probability, relative_error):
    assert (values < value).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= value).sum() >= (probability - relative_error) * len(values) - 1


def build_design_matrix(pdf):
    features = [pdf.precipitation, pdf.pressure - 1013, pdf.humidity - 50]
    return np.column_stack([np.ones(len(pdf)), *features])


def test_measurement_percentiles_are_within_rank_tolerance(spark, tables):
    result = to_pandas(archive.approx_measurement_percentiles(spark, tables))
    observations = read_pandas_table(tables, "observations")
    for name in MEASUREMENTS:
        values = observations[name][
            np.isfinite(observations[name]) & (observations[name] != -9999)
        ]
        percentiles = result[result.measurement == name].sort_values("pct")
        assert percentiles.pct.tolist() == list(range(1, 100)) and set(
            percentiles.n
        ) == {len(values)}
        assert percentiles.cut_value.is_monotonic_increasing
        for row in percentiles.itertuples():
            assert_is_quantile(row.cut_value, values, row.pct / 100, 0.001)


def test_residual_quantiles_are_within_rank_tolerance(spark, tables):
    groups = usable_scores(tables).groupby(["run_id", "station_id"]).residual
    rows = diagnostics.approx_residual_quantiles(spark, tables).collect()
    assert {row[:2]: row.n for row in rows} == groups.size().to_dict()
    for row in rows:
        for value, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_is_quantile(value, groups.get_group(row[:2]), probability, 0.01)


def test_permutation_importance_averages_over_all_permutations(spark, odd_tables):
    pdf = complete_observations(odd_tables)
    forest = get_latest_forest(read_table(spark, odd_tables, "saved_forests"))
    result = to_pandas(scoring.permutation_importance(spark, odd_tables)).set_index(
        "feature"
    )
    baseline_rmse = rms(pdf.temperature - predict(forest, pdf))
    for name in FEATURES:
        counts = pdf[name].value_counts()
        variants = (pdf.assign(**{name: value}) for value in counts.index)
        mse_values = [
            rms(pdf.temperature - predict(forest, variant)) ** 2 for variant in variants
        ]
        permuted_rmse = np.sqrt(np.average(mse_values, weights=counts))
        expected = [
            len(pdf),
            baseline_rmse,
            permuted_rmse,
            permuted_rmse - baseline_rmse,
        ]
        assert result.loc[name].tolist() == pytest.approx(expected, abs=1e-8)


def test_rmse_intervals_match_station_level_bootstrap(spark, tables):
    scores = usable_scores(tables)
    rows = diagnostics.rmse_confidence_intervals(spark, tables).collect()
    assert {row.run_id for row in rows} == set(scores.run_id)
    for row in rows:
        run = scores[scores.run_id == row.run_id]
        stations = (
            (run.residual**2).groupby(run.station_id).agg(["sum", "size"]).to_numpy()
        )
        assert row[1:4] == pytest.approx((len(run), len(stations), rms(run.residual)))
        assert row.rmse_low <= row.rmse <= row.rmse_high
        if len(stations) >= 30:
            totals = (
                np.random.default_rng(1)
                .choice(stations, (20_000, len(stations)))
                .sum(axis=1)
            )
            bootstrap_rmse = np.sqrt(totals[:, 0] / totals[:, 1])
            assert 0.005 <= np.mean(bootstrap_rmse < row.rmse_low) <= 0.06
            assert 0.94 <= np.mean(bootstrap_rmse < row.rmse_high) <= 0.995


def test_regional_coefficients_match_least_squares(spark, tables):
    pdf = measured_observations(tables).merge(
        read_pandas_table(tables, "stations"), "left"
    )
    regions = pdf.groupby(pdf.region_code.fillna("unknown"))
    result = scoring.refit_linear_fallback(spark, tables).collect()
    assert {row.region_code: row.n for row in result} == regions.size().to_dict()
    for row in result:
        region = regions.get_group(row.region_code)
        expected = np.linalg.lstsq(build_design_matrix(region), region.temperature)[0]
        rmse = rms(region.temperature - build_design_matrix(region) @ expected)
        assert row[2:] == pytest.approx((*expected, rmse))


def test_robust_fit_has_zero_huber_loss_gradient(spark, tables):
    pdf = measured_observations(tables)
    [fit] = scoring.robust_linear_fallback(spark, tables).collect()
    residuals = pdf.temperature.to_numpy() - build_design_matrix(pdf) @ [
        fit[name] for name in COEFFICIENTS
    ]
    losses = np.where(abs(residuals) <= 2, residuals**2 / 2, 2 * abs(residuals) - 2)
    assert (fit.n, fit.mean_loss) == pytest.approx((len(pdf), losses.mean()))
    assert abs(residuals.clip(-2, 2) @ build_design_matrix(pdf)).max() / len(pdf) < 1e-6


def test_robust_fit_is_insensitive_to_extreme_outliers(spark, tmp_path):
    rows = []
    for n in range(500):
        rain = n % 3
        pressure = 1000 + n % 29
        humidity = 40 + n % 47
        temperature = 1e7 if n % 100 == 0 else 20 - rain + 0.1 * (pressure - 1013)
        rows.append((n, 1, START, START, temperature, rain, pressure, humidity, 0, 2))
    tables = write_tables(tmp_path, observations=rows)
    [fit] = scoring.robust_linear_fallback(spark, tables).collect()
    assert [fit[name] for name in COEFFICIENTS] == pytest.approx(
        [20, -1, 0.1, 0], abs=0.1
    )


@pytest.mark.parametrize(
    "inputs",
    [
        [(n % 3, 990.1 + n, 40 + n * n) for n in range(9)],
        [(n % 3, 990.1, 40 + n) for n in range(40)],
        [(n % 3, 990.1 + n / 10, 40 + n + n % 3 / 10) for n in range(40)],
    ],
    ids=["too few rows", "constant input", "dependent inputs"],
)
def test_underdetermined_linear_fits_are_null(spark, tmp_path, inputs):
    rows = [
        (n, 1, START, START, n % 7, *values, 0, 2) for n, values in enumerate(inputs)
    ]
    tables = write_tables(tmp_path, observations=rows)
    null_fit = (len(rows), None, None, None, None, None)
    assert scoring.refit_linear_fallback(spark, tables).collect() == [
        ("unknown", *null_fit)
    ]
    assert scoring.robust_linear_fallback(spark, tables).collect() == [null_fit]


def assert_biases_minimize_loss(result, tables):
    scores = usable_scores(tables).dropna(subset="obs_ts")
    for run_id, actual in to_pandas(result).sort_values("station_id").groupby("run_id"):
        run = scores[scores.run_id == run_id]
        factors = (run.station_id, run.obs_ts.dt.date)
        design = np.hstack([pd.get_dummies(factor, dtype=float) for factor in factors])
        ridge = 10 * np.eye(design.shape[1])
        expected = np.linalg.solve(design.T @ design + ridge, design.T @ run.residual)
        stations = run.groupby("station_id").residual
        assert actual.n.tolist() == stations.size().tolist()
        assert actual.mean_residual.tolist() == pytest.approx(stations.mean().tolist())
        assert actual.station_bias.to_numpy() == pytest.approx(
            expected[: len(actual)], abs=1e-4
        )


def test_station_biases_minimize_ridge_loss(spark, tables, monkeypatch):
    monkeypatch.setattr(station_bias, "MATRIX_CELLS_PER_TASK", 100)
    result = diagnostics.separate_station_bias(spark, tables)
    assert set(to_pandas(result).run_id) == set(usable_scores(tables).dropna().run_id)
    assert_biases_minimize_loss(result, tables)


def test_station_biases_minimize_ridge_loss_above_max_direct_days(spark, odd_tables):
    scores = read_table(spark, odd_tables, "holdout_scores").where("run_id IN (1, 7)")
    result = station_bias.station_biases(scores, max_direct_days=5)
    assert set(to_pandas(result).run_id) == {1, 7}
    assert_biases_minimize_loss(result, odd_tables)


def test_clusters_are_converged_compact_and_numbered_by_first_station(
    spark, medium_tables
):
    result = to_pandas(
        archive.station_climate_clusters(spark, medium_tables).orderBy("station_id")
    )
    stations = measured_observations(medium_tables).groupby("station_id")
    means = stations[["temperature", "pressure", "humidity"]].mean().to_numpy()
    assert result.filter(like="mean_").to_numpy() == pytest.approx(means)
    assert result.cluster_no.drop_duplicates().tolist() == [0, 1, 2, 3, 4]

    points = (means - means.mean(axis=0)) / means.std(axis=0)
    centroids = (
        pd.DataFrame(points).groupby(result.cluster_no.to_numpy()).mean().to_numpy()
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == result.cluster_no.tolist()
    assert squared_distances.min(axis=1).sum() <= 0.55 * np.square(points).sum()


@pytest.mark.parametrize(
    ("temperatures", "clusters"),
    [
        ([30, 20, 30, 25], [0, 1, 0, 2]),
        ([20] * 40 + [21, 30, 40, 50, 900], [0] * 41 + [1, 2, 3, 4]),
    ],
)
def test_duplicate_points_do_not_produce_empty_clusters(
    spark, tmp_path, temperatures, clusters
):
    rows = [
        make_observation(n, n, 0, temperature)
        for n, temperature in enumerate(temperatures)
    ]
    result = archive.station_climate_clusters(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert [row.cluster_no for row in sorted(result.collect())] == clusters
