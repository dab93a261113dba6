"""Command-line interface. Run ``python -m postlytics``, or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import dataclasses
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from postlytics.jobs.catalog import all_jobs
from postlytics.operators.cleaning import SpamRules
from postlytics.session import build_session
from postlytics.workflows import analysis, reporting, views

_RAW_FILE_COMMANDS = {
    "capture_files": analysis.capture_files,
    "analyse_files": analysis.run_analysis,
    "publish_files": views.publish_landed_files,
    "chart_files": reporting.chart_series_from_files,
    "roll_up_old_files": reporting.country_report,
}
_ARGUMENT_TYPES = {str: str, str | None: str, int: int}
_SETTINGS = (SpamRules, views.RankingLengths)


def _add_command(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    """Register a job as a subcommand. Scalar parameters become positional, or options if they have a default."""
    description = inspect.getdoc(job).replace("``", "")
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )

    def add_option(name: str, arg_type: type, default: object) -> None:
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help="(%(default)s)",
        )

    for parameter in inspect.signature(job).parameters.values():
        if parameter.annotation in _SETTINGS:
            for field in dataclasses.fields(parameter.annotation):
                add_option(field.name, field.type, field.default)
        elif parameter.annotation in _ARGUMENT_TYPES:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                add_option(
                    parameter.name,
                    _ARGUMENT_TYPES[parameter.annotation],
                    parameter.default,
                )
    subparser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet to a new folder",
    )
    subparser.add_argument(
        "--show",
        metavar="N",
        type=int,
        default=20,
        help="rows to print without --save (20)",
    )
    subparser.set_defaults(job=job)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print or save its result."""
    parser = argparse.ArgumentParser(
        "postlytics", description="Social-post analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (_RAW_FILE_COMMANDS | all_jobs()).items():
        _add_command(subparsers, name, job)
    arguments = vars(parser.parse_args(argv))
    job, output_path, n_rows = (arguments.pop(name) for name in ("job", "save", "show"))
    for name, parameter in inspect.signature(job).parameters.items():
        if (param_type := parameter.annotation) in _SETTINGS:
            arguments[name] = param_type(
                *(arguments.pop(field.name) for field in dataclasses.fields(param_type))
            )

    result = job(build_session(), **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(n_rows, truncate=60)
