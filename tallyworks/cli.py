"""Command-line interface. Each report and operation is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from tallyworks import operations, plans
from tallyworks.plans.compliance.policy import Policy
from tallyworks.plans.ledger.lines import LedgerScope
from tallyworks.scratch import workspace
from tallyworks.session import build_session

Job = Callable[..., DataFrame]


def _from_json(
    kind: type[Policy] | type[LedgerScope], path: str
) -> Policy | LedgerScope:
    try:
        return kind.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error!r}") from error


_PARSERS = {
    date: date.fromisoformat,
    int: int,
    Policy: partial(_from_json, Policy),
    LedgerScope: partial(_from_json, LedgerScope),
}

_HELP = {
    "folder": "the folder of source tables, each at NAME.parquet",
    "store": "the folder that the job keeps its stored output in",
    "as_of": "the run date, like 2021-06-15",
    "closing": "the last day of the month that is closed, like 2021-05-31",
    "policy": "a JSON file with the programs and document rules",
    "scope": "a JSON file with receivable_codes, revenue_codes and since",
    "staff": "a Parquet table of staff_id and people_id, if events name people by staff number",
}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_reports() -> dict[str, Job]:
    """Return all reports keyed by name. Each takes a SparkSession and a directory of source tables."""
    reports = {}
    for domain in pkgutil.iter_modules(plans.__path__):
        reports |= discover_jobs(
            import_module(f"{plans.__name__}.{domain.name}.queries")
        )
    return reports


def _add_command(subparsers: argparse.Action, name: str, job: Job) -> None:
    summary = inspect.getdoc(job).splitlines()[0]
    subparser = subparsers.add_parser(name, help=summary, description=summary)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = {
            "type": _PARSERS.get(parameter.annotation, str),
            "help": _HELP.get(parameter.name),
        }
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(parameter.name, **options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                required=parameter.name == "store",
                **options,
            )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is shown",
    )
    subparser.set_defaults(job=job)


def run_command(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Job], argv: Sequence[str] | None
) -> None:
    """Register each job as a subcommand and run the one selected by ``argv``."""
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        _add_command(subparsers, name, job)

    arguments = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    job = arguments.pop("job")
    output_path = arguments.pop("output")
    spark = build_session()
    with workspace(spark):
        result = job(spark, **arguments)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a report or an operation."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Business reporting jobs for Spark."
    )
    run_command(parser, discover_reports() | discover_jobs(operations), argv)
