"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from atalaya.plans import (
    associations,
    classifiers,
    clustering,
    dashboard,
    feed,
    forecasting,
    ingest,
    reports,
    series,
    streams,
    study,
    warehouse,
)
from atalaya.runtime import build_session

_MODULES = (
    ingest,
    warehouse,
    feed,
    reports,
    dashboard,
    series,
    forecasting,
    clustering,
    associations,
    classifiers,
    streams,
    study,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _add_cli_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if default is parameter.empty:
        subparser.add_argument(flag, required=True)
    elif default is None:
        subparser.add_argument(flag)
    elif default is False:
        subparser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        subparser.add_argument(flag, nargs="*", **default_kwargs)
    elif isinstance(default, list):
        subparser.add_argument(flag, type=json.loads, metavar="JSON", **default_kwargs)
    else:
        subparser.add_argument(flag, type=type(default), **default_kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its subcommand help."""
    parser = argparse.ArgumentParser(
        "atalaya", description="Spark jobs for incident reports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            # Keyword-only parameters are reserved for objects passed between jobs.
            if parameter.kind is not parameter.KEYWORD_ONLY:
                _add_cli_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("atalaya").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(f"atalaya {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
