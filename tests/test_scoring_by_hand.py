"""Tests for the request and scoring jobs against hand-computed results for a small test forest."""

from datetime import date
from functools import partial
from math import log

from stationcast.models.forest import Forest
from stationcast.models.registry import ModelRegistry
from stationcast.plans import scoring, training
from tests.made_up import NAN, at_hour, make_constant_forest, make_saved_forest_row

# Predicts 25 before 12:00 UTC and 28 from then on if humidity <= 60; otherwise 15 and 21.
FOREST = Forest.from_nodes(
    [
        (0, 1, "humidity", 60.0, 30, 20.0, 9.0),
        (0, 2, None, None, 10, 30.0, 1.0),
        (0, 3, "hour_utc", 11.5, 20, 15.0, 5.0),
        (0, 6, None, None, 4, 10.0, 3.0),
        (0, 7, None, None, 16, 16.0, 2.0),
        (1, 1, "hour_utc", 11.5, 30, 22.0, 9.0),
        (1, 2, None, None, 21, 20.0, 5.0),
        (1, 3, None, None, 9, 26.0, 9.0),
    ],
    model_id=5,
)
SAVED_FORESTS = [
    make_saved_forest_row(make_constant_forest(17.0, 9), at_hour(10)),
    make_saved_forest_row(make_constant_forest(17.0, 3), at_hour(20)),
    make_saved_forest_row(FOREST, at_hour(20)),
]


def make_request(
    request_id,
    hour=12.0,
    humidity=60.0,
    rain=0.0,
    pressure=1000.0,
    station_id=None,
    requested_at_hour=30,
):
    return (
        request_id,
        station_id,
        at_hour(requested_at_hour),
        rain,
        pressure,
        humidity,
        hour,
        2.0,
    )


def make_reading(
    obs_id, station_id, temperature, humidity, hour, rain=0.0, pressure=1000.0
):
    return (
        obs_id,
        station_id,
        None,
        at_hour(0),
        temperature,
        rain,
        pressure,
        humidity,
        hour,
        2,
    )


def test_best_forest_breaks_ties_by_lowest_model_id(example):
    observations = [
        make_reading(1, 1, 25.0, 60.0, 0),
        make_reading(2, 1, 30.0, 60.0, 12),
        make_reading(3, 2, 18.0, 0.0, 0),
    ]
    example.given(
        saved_forests=SAVED_FORESTS,
        observations=[*observations, make_reading(4, 3, NAN, 0.0, 0)],
    ).expect(
        scoring.best_forest_per_station, (1, 2, 5, 2**0.5, 2**0.5), (2, 1, 3, 1.0, 7.0)
    )


def test_temperature_imputation_applies_station_bias_when_available(example):
    example.given(
        saved_forests=SAVED_FORESTS,
        observations=[
            make_reading(1, 1, 26.0, 60.0, 0),
            make_reading(2, 1, 18.0, 61.0, 0),
            make_reading(3, 1, -9999.0, 61.0, 12),
            make_reading(4, 1, NAN, -9999.0, 12),
            make_reading(5, 2, None, 60.0, 12),
        ],
    ).expect(
        scoring.fill_missing_temperatures, (3, 1, 21.0, 2, 23.0), (5, 2, 28.0, 0, 28.0)
    )


def test_response_curves_and_default_fills_vary_one_feature_at_a_time(example):
    observations = [
        make_reading(1, 1, 16.0, 80.0, 0),
        make_reading(2, 1, 27.0, 40.0, 12),
        make_reading(3, 1, 9.0, NAN, 0),
    ]
    example.given(saved_forests=SAVED_FORESTS, observations=observations).expect(
        scoring.feature_response_curves,
        *(("precipitation", float(value), 2, 21.5) for value in range(0, 51, 5)),
        *(("pressure", float(value), 2, 21.5) for value in range(900, 1051, 15)),
        *(
            ("humidity", float(value), 2, 26.5 if value <= 60 else 18.0)
            for value in range(0, 101, 10)
        ),
        *(
            ("hour_utc", float(value), 2, 20.0 if value < 12 else 24.5)
            for value in range(24)
        ),
        *(("month_utc", float(value), 2, 21.5) for value in range(1, 13)),
    )
    example.expect(
        scoring.default_fill_cost,
        *(
            (feature, 2, 0.0, 1.0)
            for feature in ("none", "precipitation", "pressure", "month_utc")
        ),
        ("humidity", 2, -5.0, 41**0.5),
        ("hour_utc", 2, -3.0, 13**0.5),
    )


def test_fallback_accuracy_allows_null_hour_and_excludes_faulty_readings(example):
    example.given(
        observations=[
            make_reading(1, 1, 30.0, 70.0, None, rain=10.0, pressure=1013.0),
            make_reading(2, 1, 23.0, 50.0, 0, pressure=913.0),
            make_reading(3, 1, 23.0, -9999.0, 0),
        ]
    ).expect(
        scoring.fallback_accuracy,
        (1, "linear", 2, 1.0, 2.0, 5**0.5),
        (1, "rain", 2, 1.0, 3.0, 10**0.5),
    )


def test_refreshed_forest_preserves_unreached_nodes_and_loads_from_registry(
    spark, example, tmp_path
):
    observations = [
        make_reading(1, 1, 0.1, 60.0, 0),
        make_reading(2, 1, 0.1, 10.0, 0),
        make_reading(3, 1, 6.1, 70.0, 0),
    ]
    example.given(
        saved_forests=SAVED_FORESTS,
        observations=[*observations, make_reading(4, 1, NAN, 70.0, 20)],
    ).expect(
        partial(training.refresh_saved_forest, output_dir=str(tmp_path)),
        (0, 1, "humidity", 60.0, 20.0, 3, 2.1, 8.0),
        (0, 2, None, None, 30.0, 2, 0.1, 0.0),
        (0, 3, "hour_utc", 11.5, 15.0, 1, 6.1, 0.0),
        (0, 6, None, None, 10.0, 1, 6.1, 0.0),
        (0, 7, None, None, 16.0, 0, 16.0, 2.0),
        (1, 1, "hour_utc", 11.5, 22.0, 3, 2.1, 8.0),
        (1, 2, None, None, 20.0, 3, 2.1, 8.0),
        (1, 3, None, None, 26.0, 0, 26.0, 9.0),
    )
    assert (
        ModelRegistry(spark, f"{tmp_path}/registry").load(10).trees[0][2].node_mean
        == 0.1
    )
