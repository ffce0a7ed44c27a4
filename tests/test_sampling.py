"""Tests that samples, splits and synthetic rows depend only on keys and seeds."""

import hashlib
import math

import numpy as np
import pytest

from stationcast.operators import sampling
from stationcast.plans.archive import demo_rows_for_empty_stations
from stationcast.schema import MODEL_COLUMNS
from stationcast.sources.synthetic import synthetic_observations
from tests.made_up import NAN, make_observation, write_tables


def ids(df):
    return sorted(row.id for row in df.collect())


def sample_by_smallest_digest(num_rows, sample_size):
    ids_by_digest = sorted(
        range(num_rows), key=lambda i: hashlib.md5(f"sample:42:{i}".encode()).digest()
    )
    return sorted(ids_by_digest[:sample_size])


@pytest.mark.parametrize("rows", [49, 50, 51, 5000])
def test_sample_selects_rows_with_smallest_digests(spark, rows):
    sample_df = sampling.cap_sample(spark.range(rows).repartition(7), ["id"], 50)
    assert ids(sample_df) == sample_by_smallest_digest(rows, 50)


def test_sample_is_unchanged_above_single_task_limit(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_SINGLE_TASK_SAMPLE", 10)
    assert ids(
        sampling.cap_sample(spark.range(5000), ["id"], 50)
    ) == sample_by_smallest_digest(5000, 50)


def test_sample_reaches_requested_size_with_duplicate_keys(spark):
    duplicate_keys_df = spark.range(5000).selectExpr("id % 2 AS id")
    assert sampling.cap_sample(duplicate_keys_df, ["id"], 50).count() == 50


def test_splits_are_disjoint_exhaustive_and_independent_of_partitioning(spark):
    weights = (6, 3, 1)
    split_ids = [
        ids(split)
        for split in sampling.train_test_split(spark.range(5000), ["id"], weights)
    ]
    repartitioned_splits = sampling.train_test_split(
        spark.range(5000).repartition(7), ["id"], weights
    )
    assert split_ids == [ids(split) for split in repartitioned_splits]
    assert sorted(sum(split_ids, [])) == list(range(5000))
    assert [len(split) / 5000 for split in split_ids] == pytest.approx(
        [0.6, 0.3, 0.1], abs=0.03
    )


def test_split_without_keys_covers_all_rows(spark):
    train_df, test_df = sampling.train_test_split(spark.range(1000))
    assert sorted(ids(train_df) + ids(test_df)) == list(range(1000))


def test_synthetic_observations_match_expected_distributions(spark):
    num_rows = 40_000
    observations_pdf = (
        synthetic_observations(spark, num_rows)
        .toArrow()
        .to_pandas()[list(MODEL_COLUMNS)]
    )
    means = np.array([25, 2, 1013, 60, 11.5, 6.5])
    stddevs = np.sqrt([25, 4, 100, 60**2 / 12, (24**2 - 1) / 12, (12**2 - 1) / 12])
    assert (
        abs(observations_pdf.mean() - means) < 5 * stddevs / math.sqrt(num_rows)
    ).all()
    assert observations_pdf.std().tolist() == pytest.approx(stddevs, rel=0.03)
    assert abs(observations_pdf.corr().to_numpy() - np.eye(6)).max() < 5 / math.sqrt(
        num_rows
    )
    assert set(observations_pdf.hour_utc) == set(range(24)) and set(
        observations_pdf.month_utc
    ) == set(range(1, 13))


def test_only_stations_without_complete_observations_get_demo_rows(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        stations=[
            (station_id, f"K{station_id}", None, None) for station_id in (1, 2, 3)
        ],
        observations=[make_observation(1, 1, 0, 20.0), make_observation(2, 2, 0, NAN)],
    )
    rows = sorted(demo_rows_for_empty_stations(spark, tables).collect())
    assert [row[:3] for row in rows] == [
        (s, n, "synthetic") for s in (2, 3) for n in range(1000)
    ]
    assert len({row.temperature for row in rows}) == 2000
    assert rows == sorted(demo_rows_for_empty_stations(spark, tables).collect())
