"""Star schema storage, optionally registered in the Spark catalog."""

import uuid
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase import schemas
from flightcase.operators.numbering import get_max_id, number_rows
from flightcase.session import map_concurrently
from flightcase.sources import catalog, files
from flightcase.sources.commits import CommitLog
from flightcase.sources.tables import PendingWrite, Table, TableSource, read_table
from flightcase.workspace import create_work_folder, register_cleanup


class Warehouse:
    """Four dimension tables, two fact tables and the quarantine tables under one root folder.

    The folder can be passed as ``data`` to any query on the stored tables. With a ``namespace``,
    the six star schema tables can also be read by name, as ``namespace.table``. Writes through
    this instance update the catalog; call ``create`` to sync it with writes from other jobs.
    """

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.location = files.qualify_path(spark, location)
        self.namespace = namespace
        self._log = CommitLog(spark, self.location, self._publish)

    @classmethod
    def scratch(cls, spark: SparkSession, in_catalog: bool = False) -> "Warehouse":
        """Create an empty warehouse in a work folder, with a unique namespace if ``in_catalog``."""
        folder = create_work_folder(spark, "warehouse")
        if not in_catalog:
            return cls(spark, folder)
        namespace = f"flightcase_{uuid.uuid4().hex}"
        register_cleanup(
            folder, lambda: spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
        )
        return cls(spark, folder, namespace)

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data: TableSource, table_names: Iterable[str]
    ) -> "Warehouse":
        """Copy the given tables into a scratch warehouse for testing changes."""
        warehouse = cls.scratch(spark)
        map_concurrently(
            spark,
            lambda name: warehouse.replace(name, read_table(spark, data, name)),
            table_names,
        )
        return warehouse

    def create(self) -> None:
        """Create the namespace and any missing star schema tables, preserving existing data."""
        existing_tables = [
            name for name in schemas.STAR_TABLES if self.table(name).open_folder()
        ]
        self._publish(existing_tables)
        with self.transaction():
            for name in schemas.STAR_TABLES:
                self.table(name).create()

    def transaction(self) -> AbstractContextManager[None]:
        """Return a context manager that commits all writes in its block atomically on exit.

        Uncommitted writes are visible only to reads through this instance.
        """
        return self._log.transaction()

    def snapshot(self) -> dict[str, DataFrame]:
        """Return all tables as of one commit, as ``data`` for queries that may overlap a load."""
        versions = self._log.versions().items()
        return {
            name: self.table(name).read_folders(version.folders)
            for name, version in versions
        }

    def catalog_name(self, name: str) -> str:
        """Return a star schema table's qualified name, for use in SQL and ``spark.table``."""
        if not self.namespace:
            raise ValueError("This warehouse has no namespace in the catalog.")
        return catalog.qualified_name(self.namespace, name)

    def table(self, name: str) -> Table:
        """Return the named table. Facts are partitioned by month to keep corrections cheap."""
        return Table(
            self.spark,
            f"{self.location}/{name}",
            schemas.ddl(name),
            dated_by="date" if name.startswith("fact_") else None,
            log=self._log,
            keep_open=bool(self.namespace),
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def draft(
        self, name: str, df: DataFrame, set_aside: Column | None = None
    ) -> PendingWrite:
        """Stage rows for a table without committing them."""
        return self.table(name).draft(_conform_to_schema(df, name), set_aside)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the rows as written."""
        pending_write = self.draft(name, df)
        pending_write.replace()
        return pending_write.rows

    def append(self, name: str, df: DataFrame, label: str = "") -> None:
        """Append rows without rewriting existing data, at most once per ``label``."""
        self.table(name).append(_conform_to_schema(df, name), label)

    def append_missing(self, name: str, df: DataFrame) -> None:
        """Append only the rows that are not already in the table."""
        existing_df = self.read(name)
        self.append(name, df.select(existing_df.columns).subtract(existing_df))

    def insert(
        self, name: str, columns: Sequence[str], df: DataFrame, label: str = ""
    ) -> None:
        """Insert rows into the given columns of a star schema table, generating surrogate keys.

        As in ``INSERT INTO name (columns) SELECT``, the columns of ``df`` bind by position. Ids
        are consecutive, starting after the current maximum, and follow the order of ``df`` if it
        is sorted. Omitted optional columns are null; a null in a required column fails the insert.
        """
        _check_insert(name, columns, len(df.columns))
        id_column = schemas.id_column(name)
        numbered_df = number_rows(
            df.toDF(*columns), None, id_column, get_max_id(self.read(name), id_column)
        )

        def build_column_expr(column: str) -> Column:
            if column in schemas.OPTIONAL_COLUMNS:
                return F.col(column) if column in columns else F.lit(None)
            return F.coalesce(
                column, F.raise_error(f"{name}.{column} must not be null.")
            )

        select_exprs = [
            build_column_expr(column).alias(column) for column in schemas.TABLES[name]
        ]
        self.append(name, numbered_df.select(select_exprs), label)

    def _publish(self, changed_tables: list[str]) -> None:
        tables = {
            name: self.table(name)
            for name in schemas.STAR_TABLES
            if name in changed_tables
        }
        if self.namespace and tables:
            catalog.register_tables(self.spark, self.namespace, self.location, tables)


def _check_insert(name: str, columns: Sequence[str], num_values: int) -> None:
    if name not in schemas.STAR_TABLES:
        raise ValueError(
            f"{name} is none of the tables {', '.join(schemas.STAR_TABLES)}."
        )
    insertable = set(schemas.TABLES[name]) - {schemas.id_column(name)}
    if unknown := set(columns) - insertable:
        raise ValueError(
            f"An insert into {name} cannot name {', '.join(sorted(unknown))}."
        )
    if missing := insertable - set(columns) - schemas.OPTIONAL_COLUMNS:
        raise ValueError(
            f"An insert into {name} must name {', '.join(sorted(missing))}."
        )
    if not len(set(columns)) == len(columns) == num_values:
        raise ValueError(
            f"Rows of {num_values} values need as many different columns, not {columns}."
        )


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast columns by name to the table's schema, keeping any extra provenance columns last."""
    columns = schemas.TABLES[name]
    cast_exprs = [
        f"CAST({column} AS {data_type}) AS {column}"
        for column, data_type in columns.items()
    ]
    extra_columns = [
        catalog.quote_identifier(column)
        for column in df.columns
        if column not in columns
    ]
    return df.selectExpr(*cast_exprs, *extra_columns)
