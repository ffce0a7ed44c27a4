"""Streaming tests covering file-by-file input, restarts between files and micro-batch replay."""

import threading
from datetime import date

import pandas as pd
import pytest

from stationcast.models.registry import ModelRegistry
from stationcast.plans import streams
from stationcast.schema import TABLE_SCHEMAS
from stationcast.sources import upsert_table
from stationcast.streaming.exports import start_ingest
from stationcast.streaming.feed import (
    start_cleaning,
    start_conditions_board,
    start_fault_episodes,
)
from stationcast.streaming.monitoring import start_error_alerts, start_live_accuracy
from stationcast.streaming.runner import append_batch, read_batches
from stationcast.streaming.serving import (
    start_fixed_model_serving,
    start_retraining,
    start_serving,
)
from stationcast.streaming.weather import start_daily_weather
from tests.brute_force import complete_observations, predict, to_pandas
from tests.made_up import (
    at_hour,
    make_constant_forest,
    make_export_bytes,
    make_observation,
    read_pandas_table,
    write_rows,
)

FOREST = make_constant_forest(20.0)


class StreamHarness:
    """Writes files to streaming source directories and simulates job crashes."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")

    def send(self, table, *rows):
        source_dir = self.folder / table
        write_rows(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, list(rows)
        )

    def stream(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return self.spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
            str(self.folder / table)
        )

    def forget_last_batch(self):
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        commits_dir = self.folder / "output" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def network(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def stored(job):
    return sorted(tuple(row.values()) for row in job.finish().toArrow().to_pylist())


def make_reading(reading_id, received_at_hour, temperature="25,0", time="0300 UTC"):
    return (
        reading_id,
        1,
        at_hour(received_at_hour),
        "2024/02/20",
        time,
        temperature,
        "0",
        "1000",
        "60",
    )


def make_request(request_id, requested_at_hour, pressure=1000.0):
    return (request_id, 1, at_hour(requested_at_hour), 0.0, pressure, 60.0, 12.0, 6.0)


def test_cleaning_deduplicates_readings_across_redelivery_and_batch_replay(network):
    def run():
        return stored(start_cleaning(network.stream("feed_readings"), network.output))

    assert run() == []
    network.send("feed_readings", make_reading(1, 3), make_reading(2, 3, "junk"))
    run()
    network.send(
        "feed_readings",
        make_reading(1, 3),
        make_reading(2, 3, "junk"),
        make_reading(3, 28),
    )
    run()
    network.forget_last_batch()
    assert [(row[0], row[-1]) for row in run()] == [(1, False), (3, True)]
    quarantine_pdf = pd.read_parquet(f"{network.output}/quarantine")
    assert list(zip(quarantine_pdf.failed, quarantine_pdf.temperature_text)) == [
        ("temperature", "junk")
    ]


def test_serving_deduplicates_retried_requests(network):
    def run():
        return stored(
            start_fixed_model_serving(
                network.stream("requests"), FOREST, network.output
            )
        )

    network.send("requests", make_request(1, 0))
    run()
    network.send("requests", make_request(1, 0), make_request(2, 1, pressure=10.0))
    run()
    network.forget_last_batch()
    assert run() == [(1, "answered", 1, 20.0), (2, "rejected", None, None)]


def test_conditions_board_ignores_late_and_faulty_readings_and_survives_compaction(
    network, monkeypatch
):
    def run():
        feed_df = network.stream("feed_readings")
        return stored(start_conditions_board(feed_df, FOREST, network.output))

    monkeypatch.setattr(upsert_table, "MAX_LAYERS", 2)
    network.send("feed_readings", make_reading(1, 3))
    initial_board = run()
    late_reading = make_reading(2, 9, time="0200 UTC")
    faulty_reading = make_reading(3, 9, "-9999", "0900 UTC")
    for reading in (late_reading, faulty_reading):
        network.send("feed_readings", reading)
        run()
    network.forget_last_batch()
    assert run() == initial_board == [(1, 1, at_hour(3), 25.0, 0.0, 1000.0, 60.0, 20.0)]
    assert (network.folder / "output" / "board" / "merged" / "commit=1").is_dir()


def test_late_fault_merges_two_episodes(network):
    def run():
        return stored(
            start_fault_episodes(network.stream("feed_readings"), network.output)
        )

    network.send(
        "feed_readings",
        make_reading(1, 1, ""),
        make_reading(2, 7, ""),
        make_reading(3, 20, ""),
    )
    assert len(run()) == 3
    network.send(
        "feed_readings",
        make_reading(4, 4, ""),
        make_reading(2, 7, ""),
        make_reading(5, 19, ""),
    )
    run()
    network.forget_last_batch()
    assert run() == [(1, at_hour(1), at_hour(7), 3), (1, at_hour(19), at_hour(20), 2)]


def test_correction_replaces_hourly_observation_in_daily_summary(network):
    def run():
        return stored(
            start_daily_weather(network.stream("observations"), network.output)
        )

    network.send(
        "observations",
        make_observation(1, 1, 0, 50.0),
        make_observation(2, 1, 1, 20.0, late=5),
    )
    run()
    network.send(
        "observations",
        make_observation(3, 1, 0, 10.0, late=900),
        make_observation(4, 1, 1, 99.0),
    )
    run()
    network.forget_last_batch()
    assert run() == [(1, date(2024, 2, 20), 2, 10.0, 20.0, 15.0, 0.0)]


def test_daily_summary_batch_writes_one_file_per_month(network):
    def run():
        return stored(
            start_daily_weather(network.stream("observations"), network.output)
        )

    for batch_id in range(2):
        rows = (
            make_observation(100 * batch_id + n, n // 2, n % 2 * 240, 20.0)
            for n in range(80)
        )
        network.send("observations", *rows)
        assert len(run()) == 80
        files = network.folder.glob(
            f"output/days/changes/commit={batch_id}/*/*.parquet"
        )
        assert sorted(path.parent.name for path in files) == [
            "part=202402",
            "part=202403",
        ]


def test_daily_summaries_handle_empty_batches_duplicate_ids_and_missing_values(network):
    def run():
        return start_daily_weather(
            network.stream("observations"), network.output
        ).finish()

    # Build deliberately malformed test rows.
    def make_row(obs_id, station_id, time, received_at, temperature, precipitation):
        return (
            obs_id,
            station_id,
            time,
            received_at,
            temperature,
            precipitation,
            None,
            None,
            None,
            None,
        )

    network.send("observations", make_row(1, 1, None, at_hour(0), 20.0, 1.0))
    assert run().collect() == []
    duplicate_rows = [make_row(2, 1, at_hour(0), at_hour(0), 12.0, 1.0)] * 2
    network.send(
        "observations",
        *duplicate_rows,
        make_row(3, 1, at_hour(1), at_hour(1), 20.0, 2.0),
    )
    run()
    network.send(
        "observations",
        make_row(2, 1, at_hour(0), at_hour(0), 10.0, 5.0),
        make_row(4, 1, at_hour(1), None, 99.0, 9.0),
        make_row(5, 2, at_hour(0), at_hour(0), -9999.0, float("nan")),
        make_row(6, None, at_hour(0), at_hour(0), 7.0, None),
    )
    day = date(2024, 2, 20)
    assert run().sort("station_id").collect() == [
        (None, day, 1, 7.0, 7.0, 7.0, None),
        (1, day, 2, 12.0, 20.0, 16.0, 3.0),
        (2, day, 1, None, None, None, None),
    ]


def test_later_observations_retract_alerts(network):
    def run():
        return stored(
            start_error_alerts(network.stream("observations"), FOREST, network.output)
        )

    network.send("observations", *(make_observation(n, 1, 0, 24.0) for n in range(12)))
    run()
    network.forget_last_batch()
    assert run() == [
        (1, at_hour(start_hour), 12, 4.0) for start_hour in (-18, -12, -6, 0)
    ]
    network.send(
        "observations", *(make_observation(20 + n, 1, 6, 20.0) for n in range(4))
    )
    assert run() == [(1, at_hour(-18), 12, 4.0)]


def test_live_accuracy_matches_pending_requests_and_applies_corrections(network):
    def run():
        sources = network.stream("requests"), network.stream("observations")
        return stored(start_live_accuracy(*sources, FOREST, network.output))

    network.send("requests", make_request(1, 0.5), make_request(2, 5))
    assert run() == [(date(2024, 2, 20), 2, 0, None, None)]
    network.send("observations", make_observation(1, 1, 0, 23.0))
    assert run() == [(date(2024, 2, 20), 2, 1, 3.0, 3.0)]
    network.send("observations", make_observation(2, 1, 0, 18.0, late=900))
    network.forget_last_batch()
    assert run() == [(date(2024, 2, 20), 2, 1, -2.0, 2.0)]


def test_ingest_replaces_file_rows_only_with_newer_loadable_export(network):
    def run():
        rows = stored(start_ingest(network.stream("export_files"), network.output))
        return [export_id for export_id, *_ in rows]

    content = make_export_bytes(*["2024/02/20;0300 UTC;25;0;1000;60"] * 2)
    network.send(
        "export_files",
        (1, 1, "a.csv", at_hour(5), content),
        (2, 1, "b.csv", at_hour(5), content),
    )
    run()
    network.send(
        "export_files",
        (3, 1, "a.csv", at_hour(4), content),
        (4, 1, "b.csv", at_hour(9), b"cut"),
    )
    assert run() == [1, 1, 2, 2]
    empty_export = make_export_bytes()
    network.send(
        "export_files",
        (5, 1, "a.csv", at_hour(6), empty_export),
        (6, 1, "b.csv", at_hour(5), content),
    )
    run()
    network.forget_last_batch()
    assert run() == [6, 6]
    assert pd.read_parquet(f"{network.output}/unloadable_files").export_id.tolist() == [
        4
    ]


def test_small_batch_after_large_history_triggers_retraining(spark, network):
    registry = ModelRegistry(spark, f"{network.folder}/registry")
    trainer_dir = network.output
    for request_id, obs_ids in enumerate([range(1000), range(1000, 1005)]):
        network.send(
            "observations", *(make_observation(n, 1, n, 20.0 + n % 5) for n in obs_ids)
        )
        start_retraining(network.stream("observations"), registry, trainer_dir).finish()
        network.send("requests", make_request(request_id, 0))
        responses = stored(
            start_serving(network.stream("requests"), registry, f"{trainer_dir}-server")
        )
    network.forget_last_batch()
    start_retraining(network.stream("observations"), registry, trainer_dir).finish()
    assert [model_id for _, model_id, *_ in responses] == registry.model_ids() == [1, 2]


def test_read_batches_skips_incomplete_batches(spark, tmp_path):
    for batch_id in range(2):
        append_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert read_batches(spark, str(tmp_path), "id bigint").collect() == [(0,)]


def test_backfill_is_idempotent(spark, small_tables, tmp_path):
    initial_rows = sorted(
        streams.stream_answer_requests(spark, small_tables, str(tmp_path)).collect()
    )
    assert len(list(tmp_path.glob("answers/batch=*"))) == 3
    rerun_rows = sorted(
        streams.stream_answer_requests(spark, small_tables, str(tmp_path)).collect()
    )
    assert rerun_rows == initial_rows


def test_serving_switches_to_each_retrained_model(spark, medium_tables, tmp_path):
    responses_pdf = to_pandas(
        streams.stream_retrain_and_serve(spark, medium_tables, str(tmp_path))
    )
    requests_pdf = read_pandas_table(medium_tables, "requests").drop_duplicates(
        "request_id"
    )
    assert sorted(responses_pdf.request_id) == sorted(requests_pdf.request_id)
    responses_pdf = requests_pdf.merge(responses_pdf).sort_values("requested_at")
    assert (
        responses_pdf.model_id.is_monotonic_increasing
        and responses_pdf.model_id.nunique() == 3
    )

    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    arrival_times = complete_observations(medium_tables).received_at
    for model_id, served_pdf in responses_pdf[responses_pdf.method == "forest"].groupby(
        "model_id"
    ):
        truncated_pdf = served_pdf.astype({"hour_utc": int, "month_utc": int})
        expected = predict(registry.load(model_id), truncated_pdf)
        assert served_pdf.estimate.to_numpy() == pytest.approx(expected, abs=0.0051)
        num_available_rows = sum(arrival_times < served_pdf.requested_at.min())
        assert registry.settings(model_id)["train_rows"] <= num_available_rows


def test_replay_delivers_requests_and_observations_concurrently_per_period(
    spark, small_tables, tmp_path, monkeypatch
):
    barrier = threading.Barrier(2, timeout=20)
    original_deliver = streams.ReplaySource.deliver

    def deliver_after_barrier(source, period, rows):
        barrier.wait()
        original_deliver(source, period, rows)

    monkeypatch.setattr(streams.ReplaySource, "deliver", deliver_after_barrier)
    responses_pdf = to_pandas(
        streams.stream_retrain_and_serve(spark, small_tables, str(tmp_path))
    )
    requests_pdf = read_pandas_table(small_tables, "requests").drop_duplicates(
        "request_id"
    )
    assert sorted(responses_pdf.request_id) == sorted(requests_pdf.request_id)
    assert (
        requests_pdf.merge(responses_pdf)
        .sort_values("requested_at")
        .model_id.is_monotonic_increasing
    )
