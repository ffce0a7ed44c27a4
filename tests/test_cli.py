"""Test the CLI end to end, from a folder of synthetic exports to an estimate."""

import pandas as pd
import pytest

from stationcast import cli
from stationcast.plans.catalogue import discover_jobs
from tests.made_up import START, make_export_bytes, write_rows


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_list_shows_all_jobs_and_excludes_helpers(run):
    job_names = [line.split()[0] for line in run("list").splitlines()]
    assert job_names == list(discover_jobs())
    assert not {"read_table", "replay_table", "load_export_folder"} & set(job_names)


def test_run_writes_job_result(run, small_tables, tmp_path):
    assert "rmse" in run(
        "run", "fallback_accuracy", "--tables", small_tables, "--output", tmp_path
    )
    assert set(pd.read_parquet(tmp_path / "result").method) == {"linear", "rain"}


def test_model_trained_with_custom_time_format_predicts_without_refitting(
    run, tmp_path, monkeypatch
):
    lines = [
        f"{1 + n // 24:02}.03.2024;{n % 24:02}h00;{n % 24};0;1000;60" for n in range(56)
    ]
    (tmp_path / "station.csv").write_bytes(make_export_bytes(*lines))
    output = tmp_path / "out"
    options = ("--max-rows", 50, "--time-format", "dd.MM.yyyy HH'h'mm")
    for _ in range(2):
        run("train", "--exports", tmp_path / "*.csv", "--output", output, *options)
    assert len(pd.read_parquet(output / "observations")) == 50

    monkeypatch.delattr("pyspark.ml.Pipeline._fit")
    requests = tmp_path / "requests.parquet"
    registry = output / "registry"
    write_rows(
        requests,
        "requests",
        [(n, 1, START, 0.0, 1000.0, 60.0, n, 3.0) for n in (2, 22, 22)],
    )
    run("answer", "--registry", registry, "--requests", requests, "--output", output)
    early, late = (
        pd.read_parquet(output / "answers").sort_values("request_id").itertuples()
    )
    assert early.method == late.method == "forest" and early.estimate < late.estimate
    stdout = run("estimate", "--registry", registry, "--hour", 22)
    assert stdout == f"{late.estimate:.2f} °C (forest)\n"


def test_estimate_without_model_uses_linear_fallback_and_rejects_invalid_input(run):
    assert run("estimate") == "26.00 °C (linear)\n"
    with pytest.raises(SystemExit, match="pressure,hour_utc"):
        run("estimate", "--pressure", 10, "--hour", 12.5)
