"""Registry of named queries, their equivalent SQL statements, and temporary views."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shelfproof.plans.catalog import queries as catalog
from shelfproof.plans.catalog.build import read_catalog
from shelfproof.plans.detection import queries as detection
from shelfproof.plans.feeds import queries as feeds
from shelfproof.plans.intake import queries as intake
from shelfproof.plans.reports import queries as reports
from shelfproof.sources.schemas import TABLE_SCHEMAS
from shelfproof.sources.tables import read_table
from shelfproof.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (intake, catalog, reports, detection, feeds, streaming)
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_named_queries() -> dict[str, Query]:
    """Return every public function of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def register_views(spark: SparkSession, folder: str) -> None:
    """Register a temp view for each table in `folder`, and for `catalog` if its inputs exist."""
    for name in TABLE_SCHEMAS:
        with suppress(FileNotFoundError):
            read_table(spark, folder, name).createOrReplaceTempView(name)
    with suppress(FileNotFoundError):
        read_catalog(spark, folder).createOrReplaceTempView("catalog")


def load_sql_statements() -> dict[str, str]:
    """Load the SQL statement of each named query that has a SQL equivalent."""
    return {
        name: load_sql_statement(name)
        for name in get_named_queries()
        if name in _read_sql_files()
    }


def load_sql_statement(name: str) -> str:
    """Load `name.sql` as a DuckDB statement over views of the input tables.

    A file may start with `-- uses: a, b` to include `a.sql` and `b.sql` as CTEs.
    """
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    for directive in _USES_DIRECTIVE_PATTERN.findall(_read_sql_files()[name]):
        for dependency in directive.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for module in _QUERY_MODULES
        for file in resources.files(module.__package__).joinpath("sql").iterdir()
    }
