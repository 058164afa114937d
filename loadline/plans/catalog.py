"""Discover named queries and load their reference SQL."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions in the ``queries`` modules, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules([str(_FOLDER)]) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def has_sql(name: str) -> bool:
    return any(_FOLDER.glob(f"*/{name}.sql"))


def load_sql(name: str) -> str:
    """Load a query's reference SQL as one DuckDB statement over views named after the tables."""
    (path,) = _FOLDER.glob(f"*/{name}.sql")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named SQL statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )
