"""Look up the named queries and their independent reference implementations in DuckDB SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyard.plans import (
    delivery,
    errors,
    people,
    sessions,
    tools,
    trends,
    trial_runs,
    usage,
    warehouse,
)
from tallyard.streaming import replays

_QUERY_MODULES = (
    usage,
    people,
    sessions,
    tools,
    errors,
    trends,
    warehouse,
    delivery,
    trial_runs,
    replays,
)
_SQL_PACKAGES = ("tallyard.plans", "tallyard.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and a dataset directory."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_sql_file(name: str) -> str | None:
    candidates = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _SQL_PACKAGES
    )
    return next(
        (file.read_text("utf-8") for file in candidates if file.is_file()), None
    )


def _collect_ctes(reference: str, ctes: dict[str, str]) -> None:
    name, _, alias = reference.partition(" AS ")
    sql = _read_sql_file(name)
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            _collect_ctes(dependency, ctes)
    ctes.setdefault(alias or name, sql)


def duckdb_sql(name: str) -> str | None:
    """Build a single DuckDB statement for a query, or return None if it has no SQL equivalent.

    A file's ``-- uses:`` line lists the SQL files it depends on, which are included as CTEs. With
    ``file AS table``, the CTE shadows that table in the rest of the statement.
    """
    if _read_sql_file(name) is None:
        return None
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    main_query = ctes.pop(name)
    if not ctes:
        return main_query
    definitions = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{main_query})"
