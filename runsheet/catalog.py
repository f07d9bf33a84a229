"""Discover the built-in queries and, where available, their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = [
    "plans",
    "execution",
    "inspection",
    "ingest",
    "reports",
    "workflows",
    "infrastructure",
    "analysis",
    "models",
    "orders",
    "streaming",
]


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module. All take (spark, tables)."""
    modules = (import_module(f"runsheet.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return the equivalent DuckDB statement for each query that has one.

    Statements are stored in each package's `sql` directory. Shared views are stored in
    `sql/views` and are prepended as CTEs to the statements that reference them.
    """
    views = _read_sql_files("sql/views")

    def inline_views(statement: str) -> str:
        dependencies = [name for name in views if re.search(rf"\b{name}\b", statement)]
        ctes = ",\n".join(
            f"{name} AS (\n{inline_views(views[name])})" for name in dependencies
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement
        )

    return {
        name: inline_views(statement)
        for name, statement in _read_sql_files("sql").items()
    }


def _read_sql_files(subfolder: str) -> dict[str, str]:
    folders = (
        resources.files(f"runsheet.{package}") / subfolder for package in PACKAGES
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in sorted(folder.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
