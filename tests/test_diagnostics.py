"""Test edge cases in the data for diagnostic charts."""

from stationcast.operators.diagnostics import (
    actual_range,
    get_scatter_points,
    compute_residual_histogram,
)
from stationcast.sources.tables import create_typed_df
from tests.made_up import NAN


def make_scored_df(spark, residuals, region=None):
    rows = [
        (row_id, region, 20.0 + residual, 20.0)
        for row_id, residual in enumerate(residuals)
    ]
    return create_typed_df(
        spark, rows, "id int, region string, temperature double, prediction double"
    )


def test_only_last_bin_includes_upper_edge(spark):
    bins = sorted(
        compute_residual_histogram(make_scored_df(spark, [*range(31), NAN])).collect()
    )
    assert [row.n for row in bins] == [1] * 29 + [2]


def test_histogram_pads_range_by_half_a_degree_for_constant_residuals(spark):
    bins = sorted(
        compute_residual_histogram(make_scored_df(spark, [2, 2, 2])).collect()
    )
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (1.5, 2.5)
    assert [row.n for row in bins] == [0] * 15 + [3] + [0] * 14


def test_histogram_keeps_null_group_key(spark):
    scored_df = make_scored_df(spark, [0, 1, 4]).union(
        make_scored_df(spark, [0, 9], "north")
    )
    bins_df = compute_residual_histogram(scored_df, bins=2, by=["region"]).select(
        "region", "upper_edge", "n"
    )
    assert set(bins_df.collect()) == {
        (None, 2, 2),
        (None, 4, 1),
        ("north", 4.5, 1),
        ("north", 9, 1),
    }


def test_histogram_is_empty_without_valid_rows(spark):
    assert compute_residual_histogram(make_scored_df(spark, [NAN])).collect() == []


def test_identity_line_spans_actual_values(spark):
    assert actual_range(make_scored_df(spark, [3, 7, NAN])).collect() == [(23.0, 27.0)]


def test_scatter_points_are_sampled_only_when_max_points_is_set(spark):
    scored_df = make_scored_df(spark, range(200))
    all_points = set(get_scatter_points(scored_df, ["id"]).collect())
    sampled_points = set(get_scatter_points(scored_df, ["id"], max_points=20).collect())
    assert (len(all_points), len(sampled_points)) == (
        200,
        20,
    ) and sampled_points < all_points
