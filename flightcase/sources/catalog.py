"""Synchronization of a Spark catalog namespace with a warehouse's tables.

A single-folder table is registered with its schema unchanged. A multi-folder table gets a trailing
``part`` partition column, with one partition per folder, and keeps the table root as its location.
Rows inserted through SQL without a ``part`` go to a default folder that the library also reads.
"""

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from flightcase.sources.tables import Table

# Tables are written concurrently, so writers can race to create the namespace.
_lock = threading.Lock()


def qualified_name(namespace: str, table: str) -> str:
    """Return the namespace-qualified table name for use in SQL and ``spark.table``."""
    return f"{quote_identifier(namespace)}.{table}"


def quote_identifier(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def register_tables(
    spark: SparkSession, namespace: str, location: str, tables: Mapping[str, Table]
) -> None:
    """Create or update catalog entries to point to each table's current folders.

    All stale entries are dropped before any are created. A partial failure leaves tables missing
    until the next call, but never exposes new dimensions alongside stale facts.
    """
    with _lock:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION {_quote_literal(location)}"
        )
        entries = [
            _CatalogEntry(qualified_name(namespace, name), table)
            for name, table in tables.items()
        ]
        stale_entries = [entry for entry in entries if not entry.needs_only_additions()]
        for entry in stale_entries:
            spark.sql(f"DROP TABLE IF EXISTS {entry.name}")
        for entry in entries:
            if entry in stale_entries:
                entry.create()
            else:
                entry.add_partitions(entry.name)


class _CatalogEntry:
    """Catalog entry for an external table. Dropping it does not delete any data files."""

    def __init__(self, name: str, table: Table):
        self.name = name
        self._table = table
        self._sql = table.spark.sql
        self._origin = f"Published from {table.location}"
        self._paths = {
            folder.replace("/part=", "-"): f"{table.location}/{folder}"
            for folder in table.folders()
        }

    def needs_only_additions(self) -> bool:
        catalog = self._table.spark.catalog
        if not catalog.tableExists(self.name):
            return False
        if catalog.getTable(self.name).description != self._origin:
            raise ValueError(
                f"{self.name} exists, and does not belong to this warehouse."
            )
        if "part" not in self._table.spark.table(self.name).columns:
            return False
        partitions = self._sql(f"SHOW PARTITIONS {self.name}").collect()
        return all(row[0].removeprefix("part=") in self._paths for row in partitions)

    def create(self) -> None:
        columns = self._table.schema
        clauses = f"USING parquet COMMENT {_quote_literal(self._origin)}"
        if len(self._paths) == 1:
            (path,) = self._paths.values()
            self._sql(
                f"CREATE TABLE {self.name} ({columns}) {clauses} LOCATION {_quote_literal(path)}"
            )
            return
        temp_name = f"{self.name}_{uuid.uuid4().hex}"
        partition_column = (
            f"part string DEFAULT {_quote_literal(self._table.open_folder())}"
        )
        self._sql(
            f"CREATE TABLE {temp_name} ({columns}, {partition_column}) {clauses} "
            f"PARTITIONED BY (part) LOCATION {_quote_literal(self._table.location)}"
        )
        self.add_partitions(temp_name)
        self._sql(f"ALTER TABLE {temp_name} RENAME TO {self.name}")

    def add_partitions(self, name: str) -> None:
        partitions = " ".join(
            f"PARTITION (part = {_quote_literal(part)}) LOCATION {_quote_literal(path)}"
            for part, path in self._paths.items()
        )
        self._sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
