"""Test the archive jobs on synthetic time series against hand-computed results."""

from datetime import date

import pytest

from stationcast.plans import archive
from tests.made_up import INF, NAN, at_hour, make_export_bytes, make_observation


def series(station_id, temperatures):
    """Build hourly observations from a list of temperatures or an hour-to-temperature dict."""
    readings = (
        temperatures.items()
        if isinstance(temperatures, dict)
        else enumerate(temperatures)
    )
    return [
        make_observation(10_000 * station_id + hour, station_id, hour, value)
        for hour, value in readings
    ]


def test_completeness_counts_distinct_hours_in_leap_year_february(example):
    null_ts_row = (1, 1, None, *make_observation(1, 1, 0, 20.0)[3:])
    null_hour_row = (*make_observation(2, 1, 9, 20.0)[:6], INF, 60.0, None, 2)
    rows = [
        *series(1, {0: 20.0, 1: -9999.0, 2: NAN, 240: None}),
        make_observation(3, 1, 0.5, 20.0),
    ]
    example.given(observations=[*rows, null_ts_row, null_hour_row]).expect(
        archive.station_completeness,
        (1, date(2024, 2, 1), 5, 1, 0, 1, 0, 1, 3, 2 / (29 * 24)),
        (1, date(2024, 3, 1), 1, 1, 0, 0, 0, 0, 0, 0.0),
    )


def test_outages_are_bounded_by_covered_hours_and_span_midnight(example):
    rows = series(
        1, {0: NAN, 1: 20.0, 3: 20.0, 4: 20.0, 23: -9999.0, 24: NAN, 50: 20.0, 52: NAN}
    )
    duplicates = [
        make_observation(1, 1, 23.5, NAN),
        make_observation(2, 1, 4.5, NAN, late=9),
    ]
    example.given(observations=rows + duplicates).expect(
        archive.station_outages,
        (1, at_hour(2), at_hour(2), 1, 0),
        (1, at_hour(5), at_hour(49), 45, 2),
    )


def test_flags_spikes_over_five_degrees_and_values_stuck_for_six_hours(example):
    example.given(
        observations=[
            *series(
                1,
                [20.0, 25.0, 20.0, 20.5, 26.0, 20.5, 20.0, 14.5, 20.0, 21.0, 40.0, NAN],
            ),
            *series(2, [18.0] * 5 + [19.0] * 6),
            *series(3, [18.0] * 3 + [NAN] + [18.0] * 3),
        ]
    ).expect(
        archive.suspect_temperatures,
        (1, at_hour(4), 10_004, 26.0, "spike"),
        (1, at_hour(7), 10_007, 14.5, "spike"),
        *((2, at_hour(hour), 20_000 + hour, 19.0, "stuck") for hour in range(5, 11)),
    )


def test_interpolates_only_gaps_of_up_to_six_hours(example):
    rows = series(1, [10.0, *[NAN] * 6, 17.0, *[-9999.0] * 7, 30.0]) + series(
        2, {0: 5.0, 2: 6.0}
    )
    example.given(observations=rows).expect(
        archive.interpolate_short_gaps,
        *((1, at_hour(hour), "temperature", 10.0 + hour, 6) for hour in range(1, 7)),
        (2, at_hour(1), "temperature", 5.5, 1),
        (2, at_hour(1), "pressure", 1000.0, 1),
        (2, at_hour(1), "humidity", 60.0, 1),
    )


def test_normals_aggregate_across_years_and_exclude_superseded_rows(example):
    rows = series(
        1, {3: 10.0, 27: 11.0, 51: 14.0, 366 * 24 + 3: 25.0, 75: 99.0, 4: 7.0}
    )
    example.given(
        observations=[*rows, make_observation(1, 1, 75, -9999.0, late=1)]
    ).expect(
        archive.hour_month_normals,
        (1, 2, 3, 4, 15.0, 12.5, 10.0, 25.0),
        (1, 2, 4, 1, 7.0, 7.0, 7.0, 7.0),
    )


def test_correlations_average_tied_ranks_and_are_null_for_constant_columns(example):
    example.given(observations=series(1, [0.0, 0.0, 2.0, 6.0, -9999.0]))
    rows = example.rows_of(archive.feature_correlations)
    assert len(rows) == 15 and {n for _, _, n, *_ in rows} == {4}
    assert [row for row in rows if row[3:] != (None, None)] == [
        pytest.approx(
            ("temperature", "hour_utc", 4, 10 / (24 * 5) ** 0.5, 4.5 / (4.5 * 5) ** 0.5)
        )
    ]


def test_neighbour_check_selects_five_nearest_stations_even_without_readings(example):
    def make_site_export(export_id, station_id, longitude, altitude):
        preamble = f"LATITUDE:;0\nLONGITUDE:;{longitude}\nALTITUDE:;{altitude}"
        return (export_id, station_id, "a.csv", at_hour(0), preamble.encode())

    # Relative to station 1, station 2 is across the date line and stations 6 and 7 are equidistant.
    locations = {
        1: (179, 0),
        2: (-179, 1000),
        3: (178, 0),
        4: (177, 0),
        5: (176, 0),
        6: (170, 0),
        7: (-172, 0),
    }
    exports = [
        make_site_export(10 + n, n, *location) for n, location in locations.items()
    ]
    readings = {
        1: [20.0, 20.0, 20.0],
        2: [10.0, 10.0],
        3: [30.0, -9999.0],
        6: [18.0, 18.0],
        8: [1.0],
    }
    rows = [
        row for n, values in readings.items() for row in series(n, values)
    ] + series(7, {2: 5.0})
    example.given(
        export_files=[
            make_site_export(0, 1, 0, 0),
            *exports,
            make_site_export(99, 1, 0, "high"),
        ],
        observations=rows,
    )
    actual = example.rows_of(archive.neighbour_temperature_check)
    assert sorted(row for row in actual if row[0] in (1, 8)) == [
        (1, at_hour(0), 20.0, 3, 18.0),
        (1, at_hour(1), 20.0, 2, 17.25),
        (1, at_hour(2), 20.0, 0, None),
    ]


@pytest.mark.parametrize(
    ("sited", "expected"),
    [
        ([], []),
        ([1], [(1, at_hour(0), 0.0, 0, None)]),
        (
            [1, 2],
            [
                (1, at_hour(0), 0.0, 1, 8.0),
                (2, at_hour(0), 8.0, 1, 0.0),
                (2, at_hour(1), 9.0, 0, None),
            ],
        ),
    ],
)
def test_neighbour_check_handles_few_sites_duplicate_ids_and_nulls(
    example, sited, expected
):
    # Deliberately malformed synthetic rows.
    null_ts_row = (5, 1, None, *make_observation(5, 1, 0, 20.0)[3:])
    duplicates = [make_observation(7, 2, 0, 6.0), *[make_observation(7, 2, 0, 8.0)] * 2]
    other_rows = [make_observation(8, 2, 1, 9.0), make_observation(9, None, 0, 30.0)]
    example.given(
        export_files=[(n, n, "a.csv", at_hour(0), make_export_bytes()) for n in sited]
        * 2,
        observations=[*series(1, [-0.0, None]), null_ts_row, *duplicates, *other_rows],
    )
    actual = sorted(example.rows_of(archive.neighbour_temperature_check))
    assert actual == expected
    assert "-0.0" not in [str(row[2]) for row in actual]
