"""Command-line interface: ``loanloom <job> <data folder> [options]``."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from loanloom.jobs.analysis import run_analysis
from loanloom.jobs.multiline import load_multiline_csv
from loanloom.jobs.withdrawal import withdraw_deliveries
from loanloom.plans import (
    deliveries,
    lenders,
    loading,
    market,
    models,
    outliers,
    quality,
    streams,
)
from loanloom.register import StateFilter
from loanloom.session import build_session
from loanloom.sources.folders import write_table

Job = Callable[..., DataFrame]

# Commands that take files or a stored table instead of a data folder.
_PLAN_FREE_COMMANDS = {
    "analyze_csv_files": run_analysis,
    "load_multiline_csv": load_multiline_csv,
    "withdraw_deliveries": withdraw_deliveries,
}


def _states(text: str) -> StateFilter:
    return None if text.strip().lower() == "all" else text


# argparse settings by job parameter type. Any other type is passed through as a string.
_ARGPARSE_OPTIONS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
    StateFilter: {"type": _states, "metavar": "CODES|all"},
}


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the modules' public functions that return a DataFrame, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and name[0] != "_"
        if job.__annotations__.get("return") is DataFrame
    }


def get_available_jobs() -> dict[str, Job]:
    """Return the jobs defined in the ``plans`` modules, keyed by name."""
    return discover_jobs(
        loading, market, lenders, quality, outliers, deliveries, streams, models
    )


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run one job, optionally save its full result, and print the first rows."""
    offered = offered or _PLAN_FREE_COMMANDS | get_available_jobs()
    arguments = vars(_build_parser(offered).parse_args(argv))
    job, save_path, num_rows = (arguments.pop(name) for name in ("job", "save", "show"))
    result = job(build_session(), **arguments)
    if save_path:
        result = write_table(result, save_path)
    result.show(num_rows, truncate=False)


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loanloom", description="Run a job over a folder of tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="store the result as a Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=50, help="rows to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as an option if it has a default, otherwise as a positional argument."""
    kwargs = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
        return
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **kwargs
    )
