"""Test training run diagnostics on synthetic scores against hand-computed results."""

from stationcast.plans import diagnostics
from tests.made_up import NAN, at_hour


def score(example_id, residual, run=1, station=1, hour=0, prediction=20.0):
    obs_ts = None if hour is None else at_hour(hour)
    return (example_id, run, station, obs_ts, prediction + residual, prediction)


def test_grid_floors_positive_and_negative_values(example):
    pairs = [(-0.1, -0.5), (0.0, -0.1), (20.5, 20.99), (20.99, 20.5), (NAN, 1.0)]
    example.given(
        holdout_scores=[(n, 1, 1, None, *pair) for n, pair in enumerate(pairs)]
    ).expect(
        diagnostics.actual_vs_predicted_grid,
        (1, -0.5, -0.5, 1, 0.25, True),
        (1, 0.0, -0.5, 1, 0.25, False),
        (1, 20.5, 20.5, 2, 0.5, True),
    )


def test_null_regions_and_unmatched_stations_are_grouped_as_unknown(example):
    example.given(
        stations=[(1, "K1", None, "RA"), (2, "K2", None, None)],
        holdout_scores=[
            score(1, 1),
            score(2, -3),
            score(3, 1, station=2),
            score(4, 1, station=3),
        ],
    ).expect(
        diagnostics.holdout_error_metrics,
        (1, "network", "all", 4, 0.0, 1.5, 3**0.5, 0.0),
        (1, "region", "RA", 2, -1.0, 2.0, 5**0.5, -0.25),
        (1, "region", "unknown", 2, 1.0, 1.0, 1.0, None),
        (1, "station", "1", 2, -1.0, 2.0, 5**0.5, -0.25),
        (1, "station", "2", 1, 1.0, 1.0, 1.0, None),
        (1, "station", "3", 1, 1.0, 1.0, 1.0, None),
    )


def test_totals_by_hour_and_month_exclude_null_timestamps(example):
    scores = [
        score(1, 3, hour=5),
        score(2, 0, hour=6),
        score(3, -3, hour=245),
        score(4, 9, hour=None),
    ]
    example.given(holdout_scores=scores).expect(
        diagnostics.error_by_hour_and_month,
        (1, 5, 2, 1, 3.0, 3.0, 1),
        (1, 6, 2, 1, 0.0, 0.0, 0),
        (1, 5, 3, 1, -3.0, 3.0, 0),
        (1, 5, -1, 2, 0.0, 3.0, 1),
        (1, 6, -1, 1, 0.0, 0.0, 0),
        (1, -1, 2, 2, 1.5, 4.5**0.5, 1),
        (1, -1, 3, 1, -3.0, 3.0, 0),
        (1, -1, -1, 3, 0.0, 6**0.5, 1),
    )


def test_worst_misses_keeps_top_ten_and_breaks_ties_by_example_id(example):
    scores = [score(n, (-1) ** n) for n in range(10)] + [score(50, -2, hour=None)]
    example.given(holdout_scores=[*scores, score(60, 0, station=2)]).expect(
        diagnostics.worst_misses_per_station,
        (1, 1, 1, 50, None, 18.0, 20.0, -2.0),
        *(
            (1, 1, n + 2, n, at_hour(0), 20.0 + (-1) ** n, 20.0, (-1.0) ** n)
            for n in range(9)
        ),
        (1, 2, 1, 60, at_hour(0), 20.0, 20.0, 0.0),
    )


def test_autocorrelation_uses_hourly_means_and_requires_three_pairs(example):
    residuals = [(0, 0), (0.5, 2), (1, -1), (2, 1), (3, -1), (27, 5)]
    scores = [
        score(n, residual, hour=hour) for n, (hour, residual) in enumerate(residuals)
    ]
    example.given(holdout_scores=[*scores, score(9, 7, station=2, hour=4)]).expect(
        diagnostics.residual_autocorrelation,
        (1, 1, 3, -1.0),
        (1, 2, 2, None),
        (1, 3, 1, None),
        (1, 24, 1, None),
    )


def test_compare_runs_uses_shared_examples_and_counts_equal_absolute_errors_as_ties(
    example,
):
    predictions = {
        1: [21.0, 19.0, 23.0, 20.0],
        2: [19.0, 17.0, 20.0, NAN],
        3: [NAN] * 3 + [22.0],
    }
    scores = [
        (n, run, 1, None, 20.0, p)
        for run, values in predictions.items()
        for n, p in enumerate(values)
    ]
    example.given(holdout_scores=scores).expect(
        diagnostics.compare_runs,
        (1, 2, 3, (11 / 3) ** 0.5, (10 / 3) ** 0.5, 1, 1, 1, 7 / 3),
        (1, 3, 1, 0.0, 2.0, 1, 0, 0, 2.0),
    )


def test_tied_predictions_are_split_across_deciles_by_example_id(example):
    tied_scores = [score(n, n) for n in range(11)]
    distinct_scores = [
        score(n, 0, run=2, prediction=value) for n, value in enumerate([9.0, 5.0, 7.0])
    ]
    example.given(holdout_scores=tied_scores + distinct_scores).expect(
        diagnostics.calibration_by_decile,
        (1, 1, 2, 20.0, 20.0, 20.0, 20.5),
        *((1, decile, 1, 20.0, 20.0, 20.0, 20.0 + decile) for decile in range(2, 11)),
        (2, 1, 1, 5.0, 5.0, 5.0, 5.0),
        (2, 4, 1, 7.0, 7.0, 7.0, 7.0),
        (2, 7, 1, 9.0, 9.0, 9.0, 9.0),
    )


def test_interval_width_is_null_with_insufficient_calibration_rows(example):
    # 20 February is the validation set and 21 February is the calibration set.
    # With nine calibration rows, the quantile rank k is 8, 9 and 10 for the three levels.
    calibration_rows = [
        score(n, residual, hour=24)
        for n, residual in enumerate([1, -1, 1, 2, 2, -2, 3, -4, 6])
    ]
    validation_rows = [
        score(20 + n, residual) for n, residual in enumerate([0, 4, -5, 7])
    ]
    example.given(
        holdout_scores=[*calibration_rows, *validation_rows, score(1, 1, run=2)]
    ).expect(
        diagnostics.prediction_interval_coverage,
        (1, 80, 9, 4, 4.0, 0.5),
        (1, 90, 9, 4, 6.0, 0.75),
        (1, 95, 9, 4, None, None),
        *((2, level, 0, 1, None, None) for level in (80, 90, 95)),
    )
