"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from deedmill.jobs import Job, get_all_jobs
from deedmill.session import build_session
from deedmill.sources.csv_files import write_csv
from deedmill.sources.locations import Location
from deedmill.sources.store import Output, StoredTable


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with subcommands and options derived from the job signatures."""
    parser = argparse.ArgumentParser(prog="deedmill", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result; default: show it"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run one of ``jobs`` (default: the land-record jobs) and show or save its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_dir, file_format = (
        options.pop(name) for name in ("job", "save", "format")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedmill").setLevel(logging.INFO)

    spark = spark or build_session()
    result_df = job(spark, **options)
    if output_dir is None:
        result_df.show(truncate=40)
    elif file_format == "csv":
        print(write_csv(result_df, Output(Location(spark, output_dir))).path)
    else:
        table = StoredTable(Location(spark, output_dir))
        table.replace(result_df)
        print(table.newest().folder.path)


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            parser.add_argument(
                flag, type=_get_option_parser(parameter.annotation), required=True
            )
        else:
            option_parser = _get_option_parser(parameter.annotation)
            parser.add_argument(
                flag,
                type=option_parser,
                default=parameter.default,
                help="default: %(default)s",
            )


def _get_option_parser(annotation: type) -> Callable[[str], object]:
    """Return a function that parses an option string as a type like ``date`` or ``int | None``."""
    option_type = next(iter(get_args(annotation)), annotation)
    return date.fromisoformat if option_type is date else option_type
