"""Test the outputs written by batch jobs and how reruns affect them."""

from datetime import date

import pandas as pd
import pytest

from stationcast.plans import archive, diagnostics, feed, scoring, training
from stationcast.plans.diagnostics_sql import EXPORT_PREDICTIONS
from stationcast.plans.feed_sql import PARSE_FEED_READINGS, UPSERT_FEED_INTO_ARCHIVE
from stationcast.sources.predictions import export_predictions
from stationcast.sources.tables import read_table
from tests.brute_force import usable_scores
from tests.comparison import assert_matches_sql, run_sql
from tests.made_up import at_hour, make_observation, read_pandas_table, write_tables


def test_republishing_month_overwrites_only_its_partition(spark, tmp_path):
    def publish(temperature, months=None):
        rows = [
            make_observation(1, 1, 239, temperature),
            make_observation(2, 1, 240, temperature),
        ]
        tables = write_tables(tmp_path / str(temperature), observations=rows)
        published = archive.publish_hourly_archive(spark, tables, str(tmp_path), months)
        return sorted(published.select("obs_month", "temperature").collect())

    assert publish(20.0) == publish(20.0) == [(2, 20.0), (3, 20.0)]
    assert publish(30.0, [date(2024, 3, 15)]) == [(2, 20.0), (3, 30.0)]
    assert (tmp_path / "hourly" / "obs_year=2024" / "obs_month=2").is_dir()


def test_reexporting_run_overwrites_only_that_run(spark, tmp_path):
    def export(prediction, run_ids=None):
        rows = [(1, run_id, 1, at_hour(0), 25.0, prediction) for run_id in (1, 2)]
        tables = write_tables(tmp_path / str(prediction), holdout_scores=rows)
        exported = diagnostics.export_predictions(spark, tables, str(tmp_path), run_ids)
        return sorted(exported.select("run_id", "residual").collect())

    assert export(20.0) == [(1, 5.0), (2, 5.0)]
    assert export(24.0, [2]) == [(1, 5.0), (2, 1.0)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_predictions_round_trip_in_each_file_format(
    spark, odd_tables, tmp_path, file_format
):
    scores = read_table(spark, odd_tables, "holdout_scores")
    exported = export_predictions(scores, str(tmp_path / "predictions"), file_format)
    assert_matches_sql(exported, EXPORT_PREDICTIONS, odd_tables)


def test_export_preserves_unrelated_files_in_output_dir(spark, odd_tables, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    scores = read_table(spark, odd_tables, "holdout_scores")
    with pytest.raises(FileExistsError):
        export_predictions(scores, str(tmp_path))
    export_predictions(scores, str(tmp_path), partition_by=["run_id"])
    assert (tmp_path / "notes.txt").exists()


def test_upsert_recovers_from_incomplete_commit_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    feed.upsert_feed_into_archive(spark, odd_tables, str(tmp_path))
    (tmp_path / "archive" / "changes" / "commit=1" / "_SUCCESS").unlink()
    for _ in range(2):
        merged = feed.upsert_feed_into_archive(spark, odd_tables, str(tmp_path))
        assert_matches_sql(merged, UPSERT_FEED_INTO_ARCHIVE, odd_tables)
    assert pd.read_parquet(tmp_path / "archive" / "changes" / "commit=2").empty

    parsed = run_sql(PARSE_FEED_READINGS, odd_tables).to_pandas()
    quarantined = pd.read_parquet(tmp_path / "quarantine").reading_id
    assert sorted(quarantined) == sorted(parsed.reading_id[~parsed.is_complete])


def test_every_reading_is_converted_or_rejected_and_counted(
    spark, odd_tables, tmp_path
):
    feed.convert_readings_with_defaults(spark, odd_tables, str(tmp_path))
    converted, rejected = (
        pd.read_parquet(tmp_path / name) for name in ("converted", "rejected")
    )
    input_ids = set(read_pandas_table(odd_tables, "feed_readings").reading_id)
    assert sorted([*converted.reading_id, *rejected.reading_id]) == sorted(input_ids)
    assert pd.read_parquet(tmp_path / "counts").iloc[0].tolist() == [
        len(converted),
        len(rejected),
    ]


def test_chart_tables_contain_all_prediction_pairs_and_per_run_ranges(
    spark, odd_tables, tmp_path
):
    diagnostics.holdout_diagnostics(spark, odd_tables, str(tmp_path))
    scores = usable_scores(odd_tables)
    ranges = pd.read_parquet(tmp_path / "actual_range").set_index("run_id")
    assert sorted(pd.read_parquet(tmp_path / "pairs").predicted) == sorted(
        scores.prediction
    )
    assert (
        ranges.actual_max.to_dict()
        == scores.groupby("run_id").temperature.max().to_dict()
    )


def test_train_and_test_sets_are_written_to_separate_partitions(
    spark, small_tables, tmp_path
):
    examples = training.split_training_examples(spark, small_tables, str(tmp_path))
    partition_dirs = {
        name: tmp_path / "examples" / f"subset={name}" for name in ("train", "test")
    }
    row_counts = {
        name: len(pd.read_parquet(path)) for name, path in partition_dirs.items()
    }
    assert dict(examples.groupBy("subset").count().collect()) == row_counts


def test_rescoring_overwrites_previous_scores(
    spark, odd_tables, small_tables, tmp_path
):
    scoring.score_archive(spark, odd_tables, str(tmp_path))
    rescored = scoring.score_archive(spark, small_tables, str(tmp_path))
    assert rescored.count() == scoring.score_archive(spark, small_tables).count()
