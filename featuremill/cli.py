"""Command-line interface with one subcommand per job or query. Options are derived from function signatures."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from featuremill import plans, streaming
from featuremill.runtime import build_session

JOB_PREFIX = "run_"
QUERY_PREFIXES = (
    "sensor_",
    "scores_",
    "market_",
    "solar_",
    "span_",
    "stream_",
    "narrow_",
)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all job and query functions, keyed by name."""
    commands = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and name.startswith(
                    (JOB_PREFIX, *QUERY_PREFIXES)
                ):
                    commands[name] = function
    return dict(sorted(commands.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected ``function`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="featuremill", description="Run a job or a query on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands().items():
        summary = inspect.getdoc(function).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function, result_dir=None)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is False:
                subparser.add_argument(option, action="store_true")
            elif parameter.default == ():
                subparser.add_argument(option, nargs="+", default=())
            elif isinstance(parameter.default, int):
                subparser.add_argument(
                    option,
                    type=int,
                    default=parameter.default,
                    help="default: %(default)s",
                )
            elif parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    option, required=parameter.default is parameter.empty
                )
        if not name.startswith(JOB_PREFIX):
            subparser.add_argument(
                "--result-dir",
                help="a new folder for the result, which is otherwise only previewed",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("featuremill").setLevel(logging.INFO)
    function = options.pop("function")
    result_dir = options.pop("result_dir")
    result_df = function(build_session(function.__name__), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
