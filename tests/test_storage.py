"""Tests for shared storage, Parquet upserts and the model registry."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stationcast.models.registry import ModelRegistry
from stationcast.sources import storage, upsert_table
from stationcast.sources.tables import create_typed_df
from stationcast.sources.upsert_table import UpsertTable
from tests.comparison import assert_same_rows
from tests.made_up import make_constant_forest, make_random_forest

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert_table, "MAX_LAYERS", 3)
    return UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition=F.expr("key DIV 10000")
    )


def get_file_mtimes(table_dir, pattern="*"):
    return {
        path: path.stat().st_mtime_ns
        for path in table_dir.glob(f"*/*/{pattern}/**/*.parquet")
    }


def upsert(table, rows, commit=None):
    table.upsert(
        create_typed_df(table.spark, rows, SCHEMA),
        commit,
        delete_where=F.isnull("value"),
    )


def make_stub_session(master, conf):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_data_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    storage.enable_checkpoints(cluster_session)
    assert cluster_session.sparkContext.folder == "hdfs:///shared"
    assert storage.new_shared_path(cluster_session, "x").startswith("hdfs:///shared/x-")


def test_checkpoint_dir_is_required_except_in_local_mode():
    local_session = make_stub_session("local[2]", {})
    assert Path(storage.get_shared_dir(local_session)).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(make_stub_session("yarn", {}))


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with storage.scratch_folder(spark, "test") as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert storage.is_complete(spark, scratch_dir)
    assert not storage.exists(spark, scratch_dir)


def test_upsert_inserts_replaces_and_deletes_all_rows_for_key(table):
    assert table.read().collect() == []
    upsert(table, [(1, "a"), (1, "b"), (2, "c"), (3, "d")])
    upsert(table, [(1, "e"), (2, None), (4, "f")])
    assert sorted(table.read().collect()) == [(1, "e"), (3, "d"), (4, "f")]
    assert sorted(table.read(before=1).collect()) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
    ]


@pytest.mark.parametrize(("unchanged", "is_joined"), [(0, False), (5000, True)])
def test_merge_on_read_is_consistent_for_large_and_small_changes(
    spark, tmp_path, capsys, unchanged, is_joined
):
    partition_expr = F.expr("coalesce(key DIV 10000, 0)")
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition_expr, one_row_per_key=True
    )
    assert table.read().collect() == []
    unchanged_rows = [
        (10_000, "elsewhere"),
        *((10 + n, str(n**3)) for n in range(unchanged)),
    ]
    upsert(table, [(1, "a"), (2, "b"), (3, "c"), (None, "d"), *unchanged_rows])
    upsert(table, [(1, "e"), (2, None), (4, "f"), (4, "f"), (None, "g")])
    expected = [
        (1, "e"),
        (3, "c"),
        (4, "f"),
        (4, "f"),
        (None, "d"),
        (None, "g"),
        *unchanged_rows,
    ]
    assert_same_rows(table.read().collect(), expected)
    table.read().explain()
    assert ("Join" in capsys.readouterr().out) == is_joined


def test_incomplete_commit_is_ignored_and_retry_is_idempotent(table, tmp_path):
    upsert(table, [(1, "a")])
    upsert(table, [(1, "b")])
    (tmp_path / "changes" / "commit=1" / "_SUCCESS").unlink()
    assert table.read().collect() == [(1, "a")]
    upsert(table, [(1, "b")])
    upsert(table, [(1, "b")], commit=1)
    assert table.read().collect() == [(1, "b")]


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(table, tmp_path):
    upsert(table, [(1, "a"), (2, "b"), (10_000, "elsewhere")])
    for path in get_file_mtimes(tmp_path, "part=1"):
        # Corrupt the file so that any read of this partition fails.
        path.write_bytes(b"unreadable")
    original_mtimes = get_file_mtimes(tmp_path, "part=1")
    for change in [(2, None), (3, "c"), (3, "d"), (4, "e")]:
        upsert(table, [change])
    assert sorted(table.read(partitions=[0]).collect()) == [
        (1, "a"),
        (3, "d"),
        (4, "e"),
    ]
    assert get_file_mtimes(tmp_path, "part=1") == original_mtimes
    assert (table.commits(), table.superseded()) == ([0, 3, 4], [])
    assert len(get_file_mtimes(tmp_path, "part=0")) == 3


def test_compaction_skips_large_base_layer_and_preserves_updates_and_deletes(
    table, tmp_path
):
    upsert(table, [(key, str(key**3)) for key in range(5000)])
    base_mtimes = get_file_mtimes(tmp_path)
    for change in [(1, None), (2, "x"), (2, "y"), (3, "z")]:
        upsert(table, [change])
    assert base_mtimes.items() <= get_file_mtimes(
        tmp_path
    ).items() and table.commits() == [0, 3, 4]
    assert sorted(table.read().filter("key < 5").collect()) == [
        (0, "0"),
        (2, "y"),
        (3, "z"),
        (4, "64"),
    ]


def test_superseded_commits_from_previous_writer_are_listed_but_not_deleted(
    spark, table
):
    for change in [(1, "a"), (1, "b"), (1, None)]:
        upsert(table, [change])
    reopened_table = UpsertTable(spark, table.path, SCHEMA, ["key"])
    upsert(reopened_table, [(2, "c")])
    upsert(reopened_table, [(2, "c")], commit=3)
    assert (
        reopened_table.read(before=3).collect(),
        reopened_table.read().collect(),
    ) == ([], [(2, "c")])
    assert reopened_table.commits() == [0, 1, 2, 3]
    assert f"{table.path}/changes/commit=0" in reopened_table.superseded()


def test_registry_serves_latest_successfully_promoted_model(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.serving() is None
    first_model = registry.save(make_random_forest(7), {"seed": 7}, 1.5)
    registry.promote(first_model.model_id)
    second_model = registry.save(make_constant_forest(20.0, model_id=None))
    assert (second_model.model_id, registry.settings(7)) == (8, {"seed": 7})
    assert registry.serving() == first_model

    registry.promote(second_model.model_id)
    assert registry.serving() == second_model
    (tmp_path / "service" / "promotion=2" / "_SUCCESS").unlink()
    assert registry.serving() == first_model
    with pytest.raises(LookupError):
        registry.promote(99)
