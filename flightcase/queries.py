"""Query discovery and reference SQL loading.

Most queries have a ``sql/<name>.sql`` file next to their module. It is a simple, unoptimized DuckDB
implementation that returns the same rows, and the tests compare the two. The files in this
package's own ``sql`` folder define relations shared by several reference queries.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flightcase import plans, streaming
from flightcase.sources.tables import TableSource

Query = Callable[[SparkSession, TableSource], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all public ``(spark, data) -> DataFrame`` functions, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_query(member) and member.__module__ == module_info.name:
                    queries[name] = member
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL as a single DuckDB statement, or None if it has none."""
    sql_file = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    relations = _resolve_shared_relations(statement)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data"]
    return has_query_params and signature.return_annotation is DataFrame


def _resolve_shared_relations(statement: str) -> dict[str, str]:
    """Recursively load the shared relations that a statement references, in dependency order."""
    relations = {}
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        sql_file = resources.files(__package__) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            sql = sql_file.read_text(encoding="utf-8")
            relations |= _resolve_shared_relations(sql) | {name: sql}
    return relations
