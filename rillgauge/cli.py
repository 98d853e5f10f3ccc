"""Run any job from the command line: ``python -m rillgauge JOB --data FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from rillgauge.catalogue import JOBS
from rillgauge.runtime import folders
from rillgauge.runtime.scratch import delete_scratch_folder
from rillgauge.runtime.session import build_session
from rillgauge.sources.delimited import write_delimited
from rillgauge.sources.tables import write_table

_RESULT_WRITERS = {"parquet": write_table, "csv": write_delimited}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="rillgauge", description="Run one job on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data",
            dest="data_dir",
            required=True,
            help="folder of the input tables or downloads",
        )
        command.add_argument(
            "--result",
            help="save the result as RESULT/JOB instead of showing its first rows",
        )
        command.add_argument(
            "--format",
            choices=_RESULT_WRITERS,
            default="parquet",
            help="format of --result",
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not supply one"
        )
        command.set_defaults(function=job)
        _add_job_options(command, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job on ``spark`` and write or show its result."""
    job = args.function
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        **{name: value for name, value in vars(args).items() if name in job_params}
    )
    if args.result:
        _RESULT_WRITERS[args.format](result, folders.join(args.result, args.job))
    else:
        result.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job in its own SparkSession and clean up its intermediate tables afterwards."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rillgauge").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            run(spark, args)
        finally:
            delete_scratch_folder(spark)


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name == "output_dir":
            command.add_argument(
                "--output",
                dest=name,
                required=True,
                help="folder for the files that the job writes",
            )
        elif isinstance(default, bool):
            command.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, (int, float)):
            command.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )
