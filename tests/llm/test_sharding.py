"""Test Karmarkar-Karp sharding for group co-location, contiguous slots and load balance."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.llm import jobs, sharding
from tests.brute_force import to_pandas
from tests.llm.made_up import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.made_up import read_pandas_table


def compute_shard_loads(sizes, loads):
    return (
        np.bincount(sharding.partition_by_differencing(sizes, loads), sizes, len(loads))
        + loads
    )


def assert_contiguous(assignments):
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@given(st.lists(st.integers(0, 10**6), max_size=30))
@settings(deadline=None)
def test_two_shard_imbalance_matches_reference_differencing(sizes):
    remaining = sorted([0, *sizes])
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    assert np.ptp(compute_shard_loads(sizes, [0, 0])) == remaining[0]


def test_differencing_balances_better_than_greedy_assignment():
    sizes = np.random.default_rng(0).integers(1, 10**6, 300).tolist()
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert np.ptp(compute_shard_loads(sizes, [0] * 8)) < np.ptp(greedy_loads) / 5


def test_differencing_compensates_for_initial_loads():
    assert compute_shard_loads([1] * 14, [9, 0, 4]).tolist() == [9, 9, 9]


@pytest.mark.parametrize("hot_size", [1, 12, 400])
def test_multi_block_assignment_compensates_for_hot_key(spark, hot_size):
    skewed_df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id) AS own",
        f"if(id % 3 = 0, {hot_size}, 1 + id * 7919 % 97) AS bytes",
    )
    columns = map(F.col, ("bytes", "own", "id"))
    assignments = to_pandas(
        sharding.assign_shards(skewed_df, 4, *columns, block_groups=300)
    )
    assert sorted(assignments.id) == list(range(3000))
    assert assignments.groupby("own").shard.nunique().max() == 1
    assert (
        assignments.sort_values("slot")
        .groupby("shard")
        .id.is_monotonic_increasing.all()
    )
    assert_contiguous(assignments)
    loads = assignments.groupby("shard").bytes.sum()
    assert loads.max() <= max(1000 * hot_size, 1.001 * loads.mean())
    assert np.ptp(loads.nsmallest(3)) <= 0.001 * loads.mean()


def test_edge_case_rows_are_assigned_and_written_in_slot_order(spark, tmp_path):
    def assign(rows):
        docs_df = with_conflicting_columns(documents(spark, rows))
        return sharding.assign_shards(
            docs_df, 3, F.octet_length("text"), F.col("text"), F.col("doc_id")
        )

    assigned_df = assign(make_edge_case_rows())
    assert_columns_preserved(assigned_df, "shard", "slot")
    sharding.write_shards(assigned_df, str(tmp_path / "shards"))
    written = pd.read_parquet(tmp_path / "shards").astype({"shard": int})
    assert len(written) == len(make_edge_case_rows())
    assert written.groupby("text", dropna=False).shard.nunique().max() == 1
    assert (written.slot == written.groupby("shard").cumcount()).all()
    assert assign([]).collect() == []


def test_job_balances_bytes_and_colocates_duplicate_texts(spark, medium_tables):
    docs = read_pandas_table(medium_tables, "documents")
    assignments = to_pandas(jobs.balanced_shards(spark, medium_tables)).merge(docs)
    assert len(assignments) == len(docs)
    assert (
        assignments["size"] == assignments.text.str.encode("utf-8").str.len() + 1
    ).all()
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert np.ptp(np.bincount(assignments.shard, assignments["size"], 8)) <= 8
    assert_contiguous(assignments)
