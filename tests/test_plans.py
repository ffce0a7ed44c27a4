"""Query plan tests for the scans, shuffles and expressions that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from stationcast.models.archive_scoring import score_observations
from stationcast.operators import export_audit, joins, run_errors
from stationcast.operators.archive import detect_feed_changes
from stationcast.operators.feed import is_clean, parse_feed
from stationcast.operators.hourly import get_latest_per_hour
from stationcast.plans import archive, diagnostics, feed, scoring
from stationcast.plans.archive_sql import NEIGHBOUR_TEMPERATURE_CHECK
from stationcast.sources.exports import parse_exports
from stationcast.sources.tables import read_table
from tests.comparison import assert_matches_sql
from tests.made_up import at_hour, make_observation, make_random_forest


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_parsing_and_scoring_avoid_shuffles_and_python_udfs(
    spark, small_tables, plan_of
):
    exports_df = read_table(spark, small_tables, "export_files")
    observations_df = read_table(spark, small_tables, "observations")
    for df in (
        parse_exports(exports_df, ["export_id"]),
        export_audit.rejected_lines(exports_df),
        score_observations(observations_df, make_random_forest(1)),
    ):
        narrow_operators = {"Scan", "ColumnarToRow", "Filter", "Project", "Generate"}
        assert set(extract_operators(plan_of(df))) <= narrow_operators


def test_filter_on_parsed_columns_does_not_repeat_parsing(spark, small_tables, plan_of):
    clean_df = parse_feed(read_table(spark, small_tables, "feed_readings")).filter(
        is_clean()
    )
    conditions = re.findall(r"^Condition : .*", plan_of(clean_df), re.MULTILINE)
    assert conditions and not any("RLIKE" in condition for condition in conditions)


@pytest.mark.parametrize(
    ("job", "shuffles", "unread"),
    [
        (archive.station_outages, 2, "received_at"),
        (archive.suspect_temperatures, 2, "pressure"),
        (archive.interpolate_short_gaps, 2, "precipitation"),
        (diagnostics.error_by_hour_and_month, 2, "station_id"),
        (diagnostics.compare_runs, 2, "station_id"),
        (scoring.best_forest_per_station, 1, "obs_ts"),
        (scoring.fallback_accuracy, 1, "hour_utc"),
    ],
)
def test_jobs_scan_once_prune_columns_and_aggregate_before_shuffle(
    spark, odd_tables, plan_of, job, shuffles, unread
):
    plan = plan_of(job(spark, odd_tables))
    operators = extract_operators(plan)
    [read_schema] = re.findall(r"^ReadSchema: .*", plan, re.MULTILINE)
    assert unread not in read_schema
    assert operators.count("Exchange") == shuffles
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_pairwise_comparison_plan_is_independent_of_run_count(spark, plan_of):
    def build_comparison(num_runs):
        columns = (
            f"id % {num_runs} AS run_id",
            f"id DIV {num_runs} AS example_id",
            "1D AS temperature",
        )
        return run_errors.compare_runs_pairwise(
            spark.range(600).selectExpr(*columns, "id / 7 AS prediction")
        )

    assert extract_operators(plan_of(build_comparison(4))) == extract_operators(
        plan_of(build_comparison(30))
    )
    assert build_comparison(30).count() == 30 * 29 / 2


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, plan_of):
    operators = extract_operators(
        plan_of(diagnostics.worst_misses_per_station(spark, small_tables))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(("lookup_rows", "salted"), [(10, False), (11, True)])
def test_lookup_join_is_salted_only_above_broadcast_threshold(
    spark, plan_of, monkeypatch, lookup_rows, salted
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    lookup_df = spark.range(lookup_rows).withColumn("value", F.col("id"))
    assert (
        "salt" in plan_of(joins.lookup_join(spark.range(100), lookup_df, ["id"]))
    ) == salted


def test_merged_archive_scans_each_layer_once_and_shuffles_only_changed_months(
    spark, example, plan_of
):
    reading = (1, 1, at_hour(5), "2024/02/20", "0000 UTC", "21", "0", "1000", "60")
    observations = [make_observation(1, 1, 0, 20.0), make_observation(2, 1, 240, 20.0)]
    example.given(observations=observations, feed_readings=[reading])
    plan = plan_of(feed.upsert_feed_into_archive(spark, str(example.folder)))
    march_location, february_location = re.findall(r"^Location: .*", plan, re.MULTILINE)
    assert (
        march_location.endswith("part=202403]") and "part=202402" in february_location
    )
    operators = [
        op for op in extract_operators(plan) if op in ("Scan", "Exchange", "Union")
    ]
    assert operators == ["Scan", "Scan", "Exchange", "Union"]


def test_feed_is_fully_cached_before_concurrent_writes(spark, odd_tables, monkeypatch):
    def get_fully_cached_rdd_ids():
        rdd_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    initial_ids = get_fully_cached_rdd_ids()
    new_ids = []
    monkeypatch.setattr(
        feed,
        "run_concurrently",
        lambda *_: new_ids.extend(get_fully_cached_rdd_ids() - initial_ids),
    )
    feed.upsert_feed_into_archive(spark, odd_tables)
    assert len(new_ids) == 1


def test_feed_change_detection_avoids_extra_shuffle(spark, odd_tables, plan_of):
    readings_df = parse_feed(read_table(spark, odd_tables, "feed_readings"))
    stored_df = readings_df.selectExpr(
        "*", "obs_ts AS obs_hour", "'kept' AS outcome"
    ).hint("merge")
    changes_df = detect_feed_changes(
        stored_df, get_latest_per_hour(readings_df, ["temperature"], "reading_id")
    )
    assert extract_operators(plan_of(changes_df)).count("Exchange") == 2


def test_readings_fan_out_to_neighbours_after_last_shuffle(spark, odd_tables, plan_of):
    operators = extract_operators(
        plan_of(archive.neighbour_temperature_check(spark, odd_tables))
    )
    shuffles_and_joins = [
        op for op in operators if op == "Exchange" or op.endswith("Join")
    ]
    assert shuffles_and_joins == [
        "BroadcastHashJoin",
        "Exchange",
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_neighbour_check_skips_broadcasts_above_threshold(
    spark, odd_tables, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = archive.neighbour_temperature_check(spark, odd_tables)
    operators = extract_operators(plan_of(result_df))
    assert "BroadcastExchange" not in operators and operators.count("Exchange") == 3
    assert_matches_sql(result_df, NEIGHBOUR_TEMPERATURE_CHECK, odd_tables)
