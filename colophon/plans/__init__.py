"""Predefined reports over a catalogue folder.

Each report is a function of ``(spark, folder)`` that selects the tables and settings for one
operator or job. Reports for jobs that write data are dry runs: they write only to a new work
folder, return their output, and leave the catalogue unchanged.

A ``.sql`` file next to a report computes the expected result independently in DuckDB SQL. The
tests compare the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_SQL_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def get_all_reports() -> dict[str, Report]:
    """Return all reports keyed by name, ordered by topic subpackage."""
    topics = (entry.name for entry in pkgutil.iter_modules(__path__) if entry.ispkg)
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in topics)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_expected_sql(report: Report) -> str | None:
    """Return the SQL for a report's expected result, or None if only bounds can be specified."""
    path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    return _read_sql_with_includes(path) if path.exists() else None


def _read_sql_with_includes(path: Path) -> str:
    """Read a SQL file, recursively replacing ``${name}`` with ``name.sql`` from this package."""

    def expand_include(match: re.Match[str]) -> str:
        return f"(\n{_read_sql_with_includes(Path(__file__).with_name(f'{match[1]}.sql'))})"

    return _SQL_INCLUDE_PATTERN.sub(expand_include, path.read_text(encoding="utf-8"))
