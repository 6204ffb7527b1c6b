"""Discovery of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

from rosterlens.plans import (
    exports,
    maps,
    models,
    programme,
    quality,
    reports,
    requests,
    snapshots,
    streams,
    workbooks,
)

_QUERY_MODULES = (
    reports,
    exports,
    workbooks,
    requests,
    snapshots,
    quality,
    programme,
    maps,
    models,
    streams,
)
_SQL_DIR = files(__package__) / "sql"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def cross_check_sql() -> dict[str, str]:
    """Return reference DuckDB SQL by query name. It reads views named after the tables and favours clarity over scale."""
    names = sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )
    return {name: load_sql(name) for name in names}


def load_sql(name: str) -> str:
    """Load a SQL template, recursively replacing each ``$placeholder`` with the query or fragment of that name."""
    sql_path = next(
        path
        for path in (_SQL_DIR / f"{name}.sql", _SQL_DIR / "parts" / f"{name}.sql")
        if path.is_file()
    )
    template = Template(sql_path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_sql(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
