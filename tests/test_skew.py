"""Tests that operators that spread hot keys across tasks match their standard equivalents."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationcast.operators import hourly, joins
from stationcast.operators.ranking import with_running_totals
from stationcast.plans import archive, diagnostics, exports, scoring
from stationcast.plans.catalogue import get_sql_statement
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 10 < 8 THEN 0 WHEN id % 10 = 8 THEN NULL ELSE id % 700 END AS key"
    return spark.range(6000).selectExpr("id", key_expr, "id * 7919 % 13 AS amount")


def test_running_totals_match_window_sums(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("key")
    expected_df = df.select(
        "id",
        F.sum("amount").over(window.orderBy("amount", "id")),
        F.sum("amount").over(window),
    )
    totals_df = with_running_totals(df, ["key"], ["amount", "id"], ["amount"])
    assert_same_rows(totals_df.drop("key", "amount").collect(), expected_df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_distributes_hot_key(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_salted_join_preserves_nested_types_and_dotted_column_names(spark, skewed):
    df = skewed.selectExpr(
        "*", "struct(array(map('id', id)) AS maps) AS nested", "1 AS `a.b`"
    )
    joined_df = joins.salted_join(
        df, spark.range(500).selectExpr("id AS key"), ["key"], "left"
    )
    assert joined_df.filter("nested.maps[0].id = id AND `a.b` = 1").count() == 6000


@pytest.mark.parametrize(
    "job",
    [
        archive.feature_correlations,
        diagnostics.holdout_diagnostics,
        diagnostics.calibration_by_decile,
        exports.export_revisions,
        scoring.fill_missing_temperatures,
    ],
)
def test_jobs_match_sql_with_lookup_broadcast_disabled(
    spark, odd_tables, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_matches_sql(job(spark, odd_tables), get_sql_statement(job), odd_tables)


@pytest.mark.parametrize(
    "job",
    [
        archive.suspect_temperatures,
        archive.interpolate_short_gaps,
        diagnostics.residual_autocorrelation,
    ],
)
def test_time_series_jobs_match_sql_across_block_boundaries(
    spark, odd_tables, monkeypatch, job
):
    monkeypatch.setattr(hourly, "BLOCK_HOURS", 4)
    assert_matches_sql(job(spark, odd_tables), get_sql_statement(job), odd_tables)
