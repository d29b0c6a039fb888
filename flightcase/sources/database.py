"""Read from and write to a relational database over JDBC."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from flightcase.workspace import materialize, scratch_folder

BATCH_SIZE = 10_000
_WRITE_ATTEMPTS = 3
_SETTINGS_PREFIX = "spark.flightcase.jdbc."

# Suppress the log file in the working directory. Tune for bulk inserts: large pages, infrequent
# checkpoints, and no lock escalation, since concurrent writers could never acquire a table lock.
_DERBY_DEFAULTS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.locks.escalationThreshold": "2000000000",
    "derby.storage.pageSize": "32768",
    "derby.storage.logSwitchInterval": "128000000",
    "derby.storage.checkpointInterval": "128000000",
}
_SQLSTATE_DATABASE_DROPPED = "08006"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are JDBC options such as ``user`` and ``password``."""

    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally in parallel using the integer partition column ``split_by``."""
        options = {"dbtable": table, "fetchsize": BATCH_SIZE}
        if split_by:
            column = self._quoted(spark, split_by)
            low, high = self._ask(
                spark, f"MIN({column}) AS low, MAX({column}) AS high", table
            )
            if low is not None:
                options |= {
                    "partitionColumn": split_by,
                    "lowerBound": low,
                    "upperBound": high,
                }
        return spark.read.format("jdbc").options(**self._options(), **options).load()

    def create_table(self, table: str, df: DataFrame) -> None:
        """Create a table, which must not already exist, and batch-insert each row exactly once.

        Tasks commit independently, so retrying a task that failed after its commit inserts
        duplicates. A row count check detects this and triggers a full overwrite.
        """
        spark = df.sparkSession
        with scratch_folder(spark, "outgoing") as staging_dir:
            df = materialize(df, staging_dir)
            expected_count = df.count()
            writer = df.write.format("jdbc").options(
                **self._options(), dbtable=table, batchsize=BATCH_SIZE
            )
            for attempt in range(_WRITE_ATTEMPTS):
                writer.mode("overwrite" if attempt else "errorifexists").save()
                (actual_count,) = self._ask(spark, "COUNT(*) AS row_total", table)
                if actual_count == expected_count:
                    return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}."
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Atomically append each row exactly once to an existing table, matching columns by name.

        Batches are loaded into a staging table, then copied with a single INSERT statement. The
        database populates the remaining columns, such as generated IDs.
        """
        spark = df.sparkSession
        target_cols = {
            column.lower(): column for column in self.read(spark, table).columns
        }
        if unknown_cols := [
            column for column in df.columns if column.lower() not in target_cols
        ]:
            raise ValueError(f"{table} has no column {unknown_cols[0]}.")
        columns = [target_cols[column.lower()] for column in df.columns]
        col_list = ", ".join(self._quoted(spark, column) for column in columns)
        with self.temporary_table("incoming", df.toDF(*columns)) as staging_table:
            self.execute(
                spark,
                f"INSERT INTO {table} ({col_list}) SELECT {col_list} FROM {staging_table}",
            )

    @contextmanager
    def temporary_table(self, prefix: str, df: DataFrame) -> Iterator[str]:
        """Write the DataFrame to a uniquely named table, yield its name, and drop it on exit."""
        table = f"{prefix}_{uuid.uuid4().hex[-12:]}"
        self.create_table(table, df)
        try:
            yield table
        finally:
            self.execute(df.sparkSession, f"DROP TABLE {table}")

    def execute(self, spark: SparkSession, sql: str) -> None:
        """Execute and commit a single statement that returns no rows."""
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(sql)

    def _options(self) -> dict[str, str | int]:
        return self.properties | {
            "url": self.url,
            "numPartitions": self.max_connections,
        }

    def _ask(self, spark: SparkSession, aggregates: str, table: str) -> Row:
        reader = spark.read.format("jdbc").options(**self._options())
        return (
            reader.option("query", f"SELECT {aggregates} FROM {table}").load().first()
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)


@contextmanager
def open_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield the given database, falling back to the session config and then to embedded Derby.

    The config keys are ``spark.flightcase.jdbc.url`` and any JDBC options under the same prefix.
    """
    options = {
        key.removeprefix(_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(_SETTINGS_PREFIX)
    }
    if database or "url" in options:
        yield database or Database(options.pop("url"), options)
    else:
        with embedded_database(spark) as embedded:
            yield embedded


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an in-memory Derby database and drop it on exit. No server or port is needed.

    The database is visible only to this process, so Spark must run in local mode.
    """
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Executors cannot see an embedded database; set {_SETTINGS_PREFIX}url."
        )
    java = spark._jvm.java
    for key, value in _DERBY_DEFAULTS.items():
        java.lang.System.getProperties().putIfAbsent(key, value)
    url = f"jdbc:derby:memory:flightcase{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(url)
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            # Derby reports a successful drop as an exception.
            if error.java_exception.getSQLState() != _SQLSTATE_DATABASE_DROPPED:
                raise
