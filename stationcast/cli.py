"""The command line: list and run jobs, train from a folder of exports, and answer requests."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from stationcast.functions.parsing import TIME_FORMATS
from stationcast.models.registry import ModelRegistry
from stationcast.models.serving import predict_with_fallback
from stationcast.operators.requests import check_domains
from stationcast.plans import catalogue
from stationcast.plans.startup import answer_from_registry, train_from_exports
from stationcast.schema import DEFAULT_REQUEST, FEATURES
from stationcast.session import build_session
from stationcast.sources.exports import ExportFormat
from stationcast.sources.tables import create_typed_df, write_table

_ROWS_SHOWN = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", help="run a job over the stored tables")
    run_parser.add_argument("job", choices=catalogue.discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--tables", required=True, help="folder that holds the tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its result"
    )
    run_parser.set_defaults(command=_run_job)

    train_parser = subparsers.add_parser(
        "train", help="load raw exports, fit the forest and diagnose it"
    )
    train_parser.add_argument(
        "--exports", required=True, help="folder, file or glob of raw exports"
    )
    train_parser.add_argument(
        "--output", required=True, help="folder for the tables and the model"
    )
    train_parser.add_argument(
        "--max-rows", type=int, help="use a random sample of this many rows"
    )
    train_parser.add_argument(
        "--demo", action="store_true", help="if they are missing, use demo rows"
    )
    train_parser.add_argument(
        "--sep", default=ExportFormat.sep, help="what separates the cells"
    )
    train_parser.add_argument(
        "--encoding", default=ExportFormat.encoding, help="of the files"
    )
    train_parser.add_argument(
        "--skip-lines", type=int, default=ExportFormat.skip_lines, help="preamble"
    )
    train_parser.add_argument(
        "--time-format",
        action="append",
        default=list(TIME_FORMATS),
        help="a further Spark datetime pattern for the date and time cells, joined by a space",
    )
    train_parser.set_defaults(command=_train)

    answer_parser = subparsers.add_parser(
        "answer", help="answer a table of requests from a stored model"
    )
    answer_parser.add_argument(
        "--registry", required=True, help="the registry that `train` wrote"
    )
    answer_parser.add_argument(
        "--requests", required=True, help="a Parquet table of requests"
    )
    answer_parser.add_argument(
        "--output", required=True, help="folder for the table of answers"
    )
    answer_parser.set_defaults(command=_score_requests)

    estimate_parser = subparsers.add_parser(
        "estimate", help="estimate the temperature for one request"
    )
    estimate_parser.add_argument(
        "--registry", help="without one, the linear formula answers"
    )
    for name, value in DEFAULT_REQUEST.items():
        option = f"--{name.removesuffix('_utc')}"
        estimate_parser.add_argument(option, dest=name, type=float, default=value)
    estimate_parser.set_defaults(command=_estimate)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalogue.discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = catalogue.discover_jobs()[arguments.job]
    job_kwargs = (
        {"output_dir": arguments.output} if catalogue.writes_tables(job) else {}
    )
    result_df = job(build_session(), arguments.tables, **job_kwargs)
    if arguments.output:
        result_df = write_table(result_df, f"{arguments.output}/result")
    result_df.show(_ROWS_SHOWN, truncate=40)


def _train(arguments: argparse.Namespace) -> None:
    on_error = "synthetic" if arguments.demo else "raise"
    fmt = ExportFormat(
        arguments.sep, arguments.encoding, arguments.skip_lines, arguments.time_format
    )
    report_df = train_from_exports(
        build_session(),
        arguments.exports,
        arguments.output,
        arguments.max_rows,
        on_error,
        fmt,
    )
    report_df.show(_ROWS_SHOWN)


def _score_requests(arguments: argparse.Namespace) -> None:
    spark = build_session()
    registry = ModelRegistry(spark, arguments.registry)
    predictions_df = answer_from_registry(
        spark.read.parquet(arguments.requests), registry
    )
    write_table(predictions_df, f"{arguments.output}/answers").show(_ROWS_SHOWN)


def _estimate(arguments: argparse.Namespace) -> None:
    features = {name: getattr(arguments, name) for name in FEATURES}
    spark = build_session()
    request_df = create_typed_df(
        spark, [features], ", ".join(f"{name} double" for name in features)
    )
    model = (
        ModelRegistry(spark, arguments.registry).serving()
        if arguments.registry
        else None
    )
    if arguments.registry and model is None:
        raise SystemExit(f"No model is in service in {arguments.registry}")
    prediction = predict_with_fallback(check_domains(request_df), model).first()
    if not prediction.is_valid:
        raise SystemExit(f"Out of range: {prediction.violations}")
    print(f"{prediction.estimate:.2f} °C ({prediction.method})")
