"""Command-line interface for the jobs in `runsheet.commands` and the built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from runsheet import catalog, commands
from runsheet.session import build_session
from runsheet.sinks.folders import Folder
from runsheet.sinks.plain import read_plain, write_plain


def query(
    spark: SparkSession, name: str, tables: str, *, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a directory of tables.

    If `output` is set, rows are written to `<output>/result` and any files to `<output>/files`.
    """
    function = catalog.queries().get(name)
    if function is None:
        raise ValueError(f"There is no query {name}; see `runsheet list`")
    if output is None:
        return function(spark, tables)
    writes_files = "output" in inspect.signature(function).parameters
    df = (
        function(spark, tables, f"{output}/files")
        if writes_files
        else function(spark, tables)
    )
    result_dir = Folder(spark, f"{output}/result")
    with result_dir.next_edition() as staging_dir:
        write_plain(df, staging_dir)
    return read_plain(result_dir.current())


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, function in catalog.queries().items():
            print(f"{name:32}{_docstring_summary(function)}")
        return
    result = command(SparkSession.getActiveSession() or build_session(), **options)
    if result is not None:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "runsheet", description="Analyse function experiments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for name, command in (
        {"query": query} | catalog.public_functions(commands)
    ).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_docstring_summary(command),
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for `parameter`: positional if required, repeatable if default is ()."""
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(flag, action="store_true")
    elif default == ():
        parser.add_argument(flag, action="append", default=[])
    else:
        parser.add_argument(
            flag, default=default, type=str if default is None else type(default)
        )


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0]
