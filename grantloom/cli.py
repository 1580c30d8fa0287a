"""Command-line interface: ``python -m grantloom <command> <location> [options]``.

Each query, job and stream is exposed as a subcommand of the same name, with its parameters as
options.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from grantloom import jobs, plans, streaming
from grantloom.errors import GrantloomError
from grantloom.model import Years
from grantloom.session import build_session
from grantloom.sources.delimited import write_csv

Commands = Mapping[str, Callable[..., DataFrame]]

_OPTION_KINDS = {
    str: {},
    str | None: {},
    int: {"type": int},
    int | None: {"type": int},
    bool: {"action": "store_true"},
    Years: {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")},
    Sequence[str]: {"nargs": "+"},
    Sequence[int | None]: {"type": int, "nargs": "*"},
    Mapping[str, Any] | None: {"type": json.loads, "metavar": "JSON"},
}


def commands() -> Commands:
    """Discover all patent jobs, queries and streams."""
    return commands_of(
        importlib.import_module(module_info.name)
        for package in (jobs, plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )


def commands_of(modules: Iterable[ModuleType]) -> Commands:
    """Collect the public functions that take a session and a location and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__.get("return") is DataFrame
    }


def build_parser(offered: Commands | None = None) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per function in ``offered`` (default: :func:`commands`)."""
    parser = argparse.ArgumentParser(
        prog="grantloom", description="Run one command on Spark."
    )
    parser.add_argument(
        "--spark-log", default="ERROR", metavar="LEVEL", help="default: ERROR"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in sorted((offered or commands()).items()):
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=function)
        _, source, *options = inspect.signature(function).parameters.values()
        subparser.add_argument(source.name)
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)r",
                **_OPTION_KINDS[option.annotation],
            )
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        output.add_argument(
            "--to-csv", metavar="FOLDER", help="save the whole result as CSV"
        )
        output.add_argument("--to-parquet", metavar="FOLDER", help="save it as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, offered: Commands | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser(offered).parse_args(argv))
    function, spark_log, num_rows, to_csv, to_parquet = (
        options.pop(name)
        for name in ("function", "spark_log", "show", "to_csv", "to_parquet")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantloom").setLevel(logging.INFO)
    try:
        spark = build_session()
        spark.sparkContext.setLogLevel(spark_log)
        result = function(spark, **options)
        if to_csv:
            write_csv(result, to_csv, mode="error")
        elif to_parquet:
            result.write.parquet(to_parquet)
        else:
            is_nested = any(
                dtype.startswith("array<struct") for _, dtype in result.dtypes
            )
            result.show(num_rows, truncate=False, vertical=is_nested)
    except (GrantloomError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
