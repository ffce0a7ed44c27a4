"""Test loading directories of export files. All test files are synthetic."""

from datetime import UTC, datetime

import pandas as pd
import pytest

from stationcast.operators.loading import (
    LINE_KEY,
    NoObservationsError,
    load_observations,
)
from stationcast.plans import steps
from stationcast.plans.exports import load_export_folder
from stationcast.schema import EXPORT_HEADERS, MODEL_COLUMNS
from stationcast.sources import storage, whole_files
from stationcast.sources.export_folder import (
    write_delivery_files,
    read_export_files,
    read_station_csv,
)
from stationcast.sources.exports import ExportFormat
from stationcast.sources.tables import read_table
from tests.made_up import HEADER, make_export_bytes

LINE = "2020/02/29;2300 UTC;25,4;,2;1012,7;78"
VALUES = (25.4, 0.2, 1012.7, 78.0, 23, 2)


def reverse_fields(line):
    return ";".join(line.split(";")[::-1])


@pytest.fixture
def exports(tmp_path):
    export_dir = tmp_path / "raw exports"
    (export_dir / "2020").mkdir(parents=True)
    (export_dir / "plain.csv").write_bytes(
        make_export_bytes(LINE, "", LINE.replace("78", "wet"))
    )
    reordered = make_export_bytes(
        f"{reverse_fields(LINE)};x;",
        header=f" {reverse_fields(HEADER)} ;NOTA;",
        end="\r\n",
    )
    (export_dir / "2020" / "a+b 100%.csv").write_bytes(reordered)
    (export_dir / "no time.csv").write_bytes(
        make_export_bytes(LINE, header=HEADER.replace("Hora", "HORA"))
    )
    (export_dir / "empty.csv").write_bytes(b"")
    return str(export_dir)


def test_raw_columns_are_mapped_by_header_name(spark, exports):
    raw = (
        read_station_csv(spark, exports)
        .toArrow()
        .to_pandas()
        .set_index(["file_name", "line_no"])
    )
    assert raw[EXPORT_HEADERS["humidity"]].to_dict() == {
        ("plain.csv", 10): "78",
        ("plain.csv", 12): "wet",
        ("a+b 100%.csv", 10): "78",
        ("no time.csv", 10): "78",
    }
    assert raw["NOTA"].dropna().tolist() == ["x"]


def test_loads_valid_lines_regardless_of_column_order(spark, exports):
    loaded = load_observations(spark, exports)
    assert (
        loaded.select(*MODEL_COLUMNS, "origin").collect() == [(*VALUES, "export")] * 2
    )
    assert set(loaded.toArrow()["obs_ts"].to_pylist()) == {
        datetime(2020, 2, 29, 23, tzinfo=UTC)
    }


def test_load_supports_file_paths_globs_and_row_limit(spark, exports):
    paths = [f"{exports}/plain.csv", f"{exports}/{{19*,20*}}/*.csv", f"{exports}/p*"]
    assert load_observations(spark, paths).count() == 2
    assert load_observations(spark, paths, max_rows=1).count() == 1


def test_loads_custom_export_format(spark, tmp_path):
    headers = {column: f"é {column}" for column in EXPORT_HEADERS}
    text = "\n".join(["note", "|".join(headers.values()), LINE.replace(";", "|")])
    (tmp_path / "piped.txt").write_text(text, encoding="utf-8")
    fmt = ExportFormat(sep="|", encoding="UTF-8", skip_lines=1, headers=headers)
    loaded = load_observations(spark, str(tmp_path), fmt=fmt)
    assert loaded.select(*MODEL_COLUMNS).collect() == [VALUES]


@pytest.mark.parametrize(
    ("name", "error"),
    [("absent", FileNotFoundError), ("no time.csv", NoObservationsError)],
)
def test_failed_load_raises_unless_synthetic_fallback_is_enabled(
    spark, exports, name, error
):
    with pytest.raises(error):
        load_observations(spark, f"{exports}/{name}")
    synthetic = load_observations(spark, f"{exports}/{name}", on_error="synthetic")
    assert synthetic.dtypes == load_observations(spark, exports).dtypes
    assert synthetic.groupBy("origin").count().collect() == [("synthetic", 1000)]


def test_load_job_reports_unloadable_files_and_is_idempotent(spark, exports, tmp_path):
    output_dir = tmp_path / "out"
    for _ in range(2):
        assert load_export_folder(spark, exports, str(output_dir)).count() == 2
    unloadable = pd.read_parquet(output_dir / "unloadable_files")
    assert dict(zip(unloadable.file_name, unloadable.reason, strict=True)) == {
        "empty.csv": "no header line",
        "no time.csv": "header lacks time",
    }
    assert len(unloadable) == 2
    assert pd.read_parquet(output_dir / "loaded_rows").n.tolist() == [2]


def test_load_job_requires_input_dir_unless_synthetic_fallback_is_enabled(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        load_export_folder(spark, f"{tmp_path}/absent", f"{tmp_path}/out")
    synthetic = load_export_folder(
        spark, f"{tmp_path}/absent", f"{tmp_path}/out", on_error="synthetic"
    )
    assert synthetic.groupBy("origin").count().collect() == [("synthetic", 1000)]


def test_headers_that_differ_only_in_case_can_be_selected_and_written(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        make_export_bytes(f"x;{LINE};y", header=f"DATA;{HEADER};LINE_NO")
    )
    (tmp_path / "broken.csv").write_bytes(make_export_bytes(LINE, header=LINE))
    raw = read_station_csv(spark, f"{tmp_path}/*.csv")
    raw.write.parquet(f"{tmp_path}/raw")
    cells = raw.where("file_name = 'a.csv'").select("Data", "DATA (2)", "LINE_NO (2)")
    assert cells.collect() == [("2020/02/29", "x", "y")]
    assert "2300 UTC" not in raw.columns


@pytest.mark.parametrize("entries_per_task", [1, 1000])
def test_every_file_is_loaded_or_reported_under_a_unique_key(
    spark, tmp_path, monkeypatch, entries_per_task
):
    monkeypatch.setattr(whole_files, "ENTRIES_PER_TASK", entries_per_task)
    paths = ["_x.csv", "a/2020.csv", "b/2020.csv", "b/_c/d/2020.csv"]
    for path in [*paths, "a/.unfinished"]:
        (tmp_path / "in" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / path).write_bytes(make_export_bytes(LINE))
    loaded = load_export_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert sorted(loaded.select(*LINE_KEY).collect()) == [(path, 10) for path in paths]
    [rejected] = pd.read_parquet(tmp_path / "out" / "unloadable_files").itertuples()
    assert (rejected.file_path, rejected.reason) == (
        "a/.unfinished",
        "name begins with a dot",
    )


def test_delivery_file_round_trip_preserves_names_and_content(
    spark, odd_tables, tmp_path
):
    long_name_sql = (
        "SELECT 99999L, 1L, repeat('../é +%_.', 60), timestamp(NULL), binary('text')"
    )
    deliveries = read_table(spark, odd_tables, "export_files").union(
        spark.sql(long_name_sql)
    )
    for _ in range(2):
        assert (
            write_delivery_files(deliveries, f"{tmp_path}/laid out")
            == deliveries.count()
        )
    files = read_export_files(spark, f"{tmp_path}/laid out")
    columns = ["export_id", "station_id", "file_name", "file_bytes"]
    assert sorted(files.select(*columns).collect()) == sorted(
        deliveries.select(*columns).collect()
    )


def test_temporary_export_files_are_cleaned_up(spark, odd_tables):
    assert steps.loaded_lines(spark, odd_tables).count() > 0
    assert not storage.exists(spark, f"{storage.get_shared_dir(spark)}/exports-*")
