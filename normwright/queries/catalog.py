"""Look up queries and their equivalent SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from normwright.queries import (
    demand,
    estimates,
    models,
    norms,
    quality,
    snapshots,
    steps,
    streams,
    upkeep,
    workbooks,
    workflows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    workflows,
    workbooks,
    upkeep,
    norms,
    snapshots,
    quality,
    demand,
    streams,
    estimates,
    models,
    steps,
)
_SQL_FOLDER = resources.files(__package__) / "sql"

# Column macros available to the SQL files, in expansion order.
_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]"
_NUMBER_PATTERN = (
    r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))"
)
_SQL_MACROS = {
    "number": f"CASE WHEN regexp_full_match(strip(@), '{_NUMBER_PATTERN}') THEN TRY_CAST(strip(@) AS DOUBLE) END",
    "strip": f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "title": r"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(@, '\pL+|\PL+')], '')",
}


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the names of queries with a SQL equivalent. The others read workbooks, compute estimates or fit models."""
    return [name for name in all_queries() if (_SQL_FOLDER / f"{name}.sql").is_file()]


def get_equivalent_sql(name: str) -> str:
    """Return a DuckDB statement that produces the same rows as the query `name`, using views named after the tables.

    The SQL favors clarity over scalability and serves as the query's specification in the tests.
    """
    return expand_sql_template(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_template(select_sql: str) -> str:
    """Prepend the table definitions in `cleaned_tables.sql` to a SELECT statement and expand the macros."""
    statement = (_SQL_FOLDER / "cleaned_tables.sql").read_text(
        encoding="utf-8"
    ) + f"SELECT * FROM (\n{select_sql})"
    for macro, expansion in _SQL_MACROS.items():
        replacement = expansion.replace("\\", r"\\").replace("@", r"\1")
        statement = re.sub(rf"\b{macro}\(([\w.]+)\)", replacement, statement)
    return statement
