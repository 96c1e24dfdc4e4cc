"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from hoopledger.plans import (
    audits,
    cleaning,
    dashboard,
    end_to_end,
    league,
    maintenance,
    pay,
    players,
    salary_models,
    teams,
    warehouse,
    warehouse_models,
    warehouse_updates,
)
from hoopledger.scratch import scratch_scope
from hoopledger.session import build_session
from hoopledger.streaming import box_scores, fixes, monitors, scoring

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    *(
        cleaning,
        warehouse,
        warehouse_updates,
        warehouse_models,
        end_to_end,
        audits,
        maintenance,
    ),
    *(players, teams, league, pay, salary_models, dashboard),
    *(box_scores, fixes, monitors, scoring),
)

_ARGUMENT_HELP = {
    "raw_dir": "folder with the four CSV exports",
    "delivery_dir": "folder with delivered salary CSV files",
    "processed_dir": "folder of the four cleaned Parquet datasets",
    "model_dir": "folder for the trained models; by default they lie with the namespace",
    "namespace": "catalog namespace of the tables and views",
    "data_dir": "folder of the raw Parquet tables, or a processed folder",
    "out_dir": "folder for what the job stores; without it nothing is kept",
    "filed_since": "start of the delivery, as 'YYYY-MM-DD hh:mm:ss' in UTC",
    "moment": "a time in UTC, as 'YYYY-MM-DD hh:mm:ss'",
    "update_dir": "folder with one delivery: any of raw_box_scores, box_score_fixes, raw_salaries and salary_files",
    "team_directory": "Parquet table that maps payroll names to team codes",
    "every": "keep running, and look for new files at this interval, such as '5 minutes'",
}


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take a session and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def main(
    argv: Sequence[str] | None = None,
    modules: Sequence[ModuleType] = _JOB_MODULES,
    description: str = "Basketball performance and pay analytics.",
) -> None:
    """Run the selected job and print or save its result."""
    arguments = vars(_build_parser(modules, description).parse_args(argv))
    job, output_path, num_rows = (
        arguments.pop(name) for name in ("job", "save", "rows")
    )
    csv_options = dict(arguments.pop("csv_options", []))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hoopledger").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = job(spark, **arguments, **csv_options)
        if output_path:
            result.write.mode("overwrite").parquet(output_path)
        else:
            result.show(num_rows, truncate=40)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_session = list(signature.parameters)[:1] == ["spark"]
    return (
        takes_session
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def _build_parser(
    modules: Sequence[ModuleType], cli_description: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopledger", description=cli_description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result there as Parquet, replacing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="how many rows to print (default: 40)"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is parameter.VAR_KEYWORD:
        subparser.add_argument(
            "--csv-option",
            dest="csv_options",
            action="append",
            default=[],
            nargs=2,
            metavar=("NAME", "VALUE"),
            help="an option of Spark's CSV reader, for all exports (multiLine true) or one (team_payroll.sep ';')",
        )
    else:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
            help=_ARGUMENT_HELP[parameter.name],
        )
