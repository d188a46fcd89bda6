"""Command-line interface for listing and running batch and streaming jobs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from jobtally.plans import (
    analysis,
    catalog,
    demographics,
    disclosure,
    downloads,
    estimates,
    exchange,
    farm,
    forecast,
    models,
    payroll,
    production,
    quality,
    upkeep,
)
from jobtally.session import build_session
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import SHARED_FOLDER_KEY
from jobtally.storage.tables import store_table
from jobtally.streaming import STREAMS, read_landing

_JOB_MODULES = (
    production,
    catalog,
    payroll,
    estimates,
    disclosure,
    quality,
    upkeep,
    downloads,
    forecast,
    demographics,
    farm,
    analysis,
    models,
    exchange,
)

# Register every public function defined in a job module as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("jobtally").setLevel(logging.INFO)
    try:
        args.command(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"jobtally: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="jobtally", description="Regional job estimates on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs and streams").set_defaults(
        command=_list
    )

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--out", help="folder for stored tables, releases and exports"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    run_parser.set_defaults(command=_run)

    stream_parser = subparsers.add_parser(
        "stream", help="take in the files that land in a folder"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--out", required=True, help="folder for the stream's tables and checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "10 minutes"'
    )
    stream_parser.set_defaults(command=_stream)

    for subparser in (run_parser, stream_parser):
        subparser.add_argument(
            "--data",
            required=True,
            help="folders or catalog:SCHEMA with the inputs, by commas",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    for heading, jobs in (("Jobs", JOBS), ("Streams", STREAMS)):
        print(f"{heading}:")
        for name, job in jobs.items():
            print(f"  {name:<29} {job.__doc__.splitlines()[0].replace('``', '')}")


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    options = _parse_job_options(job, args.set)
    spark = _create_session(args)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, args.out, **options)
    else:
        result = job(spark, args.data, **options)
        result = store_table(result, args.out, args.job) if args.out else result
    result.show(args.show, truncate=40)


def _stream(args: argparse.Namespace) -> None:
    spark = _create_session(args)
    job = STREAMS[args.job](Inputs(spark, args.data), args.out)
    job.start(
        read_landing(spark, args.landing, job.input_table), args.every
    ).awaitTermination()
    job.result().show(args.show, truncate=40)


def _create_session(args: argparse.Namespace) -> SparkSession:
    """Create a session that checkpoints under ``--out`` unless a shared or checkpoint directory is already set."""
    spark = build_session(
        args.master, dict(setting.partition("=")[::2] for setting in args.conf)
    )
    if (
        args.out
        and not spark.conf.get(SHARED_FOLDER_KEY, None)
        and not spark.sparkContext.getCheckpointDir()
    ):
        spark.sparkContext.setCheckpointDir(f"{args.out}/confidential/scratch")
    return spark


def _parse_job_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs into keyword arguments. Values are JSON unless the option's default is a string."""
    defaults = job.__kwdefaults__ or {}
    options = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            valid_options = ", ".join(defaults) or "none"
            raise ValueError(
                f"{job.__name__} has no option {name!r}; its options are: {valid_options}"
            )
        try:
            options[name] = (
                value if isinstance(defaults[name], str) else json.loads(value)
            )
        except json.JSONDecodeError:
            raise ValueError(f"{name} takes a JSON value, not {value!r}") from None
    return options
