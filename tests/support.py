"""Helpers for building small test tables and comparing results with DuckDB."""

import math
import re
from contextlib import contextmanager, suppress
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from flightcase import schemas
from flightcase.session import start_session

INPUT_TABLES = schemas.STAGED_TABLES | schemas.STAR_TABLES | schemas.ARCHIVE_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
}

# Default values for columns omitted from rows passed as dicts.
DEFAULTS = {
    "fact_flight": {
        "date": date(2020, 3, 1),
        "flight_number": 1,
        "tail_number": "N1",
        "cancelled": False,
        "duplicate": False,
        "distance": 400,
        "air_time": 60,
        "airline_id": 1,
        "origin_airport_id": 1,
        "origin_state_id": 1,
        "destination_airport_id": 2,
        "destination_state_id": 2,
    },
    "fact_case": {
        "date": date(2020, 3, 1),
        "cases": 0,
        "deaths": 0,
        "state_id": 1,
        "county_id": 1,
    },
    "raw_flights": {
        "file_name": "flights.csv",
        "fl_date": "2020-03-01",
        "mkt_carrier": "K1",
        "mkt_carrier_fl_num": "1",
        "tail_num": "N1",
        "origin": "AAA",
        "origin_state_abr": "NV",
        "dest": "BBB",
        "dest_state_abr": "EM",
        "cancelled": "0.00",
        "dup": "N",
        "air_time": "60.00",
        "distance": "400.00",
    },
    "raw_cases": {
        "file_name": "cases.csv",
        "date": "2020-03-01",
        "county": "Lake",
        "state": "Northvale",
        "fips": "01001",
        "cases": "5",
        "deaths": "0",
    },
}


def local_session(folder: Path):
    session = start_session(
        {
            # Allow one retry per failed task to mimic a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def measured_stages(spark):
    """Yield a list that is populated on exit with Spark metrics for stages completed in the block."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    stages = []
    yield stages
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        with suppress(
            Py4JJavaError
        ):  # Spark evicts skipped stages from the status store early.
            stage = context.statusStore().lastStageAttempt(stage_id)
            if stage.numCompleteTasks():
                stages.append(stage)


def shuffle_records_per_task(spark, stage) -> list[int]:
    store = spark.sparkContext._jsc.sc().statusStore()
    tasks = store.taskList(stage.stageId(), stage.attemptId(), 10_000)
    metrics = (tasks.apply(index).taskMetrics().get() for index in range(tasks.size()))
    return [task.shuffleReadMetrics().recordsRead() for task in metrics]


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits all batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from complete tuples, or dicts filled in with defaults and 1-based ids."""
    columns = INPUT_TABLES[name]
    records = [
        (
            {schemas.id_column(name): row_id} | DEFAULTS.get(name, {}) | row
            if isinstance(row, dict)
            else dict(zip(columns, row, strict=True))
        )
        for row_id, row in enumerate(rows, 1)
    ]
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in columns.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    return sorted(to_tuples(df.select(*(columns or ["*"])).toArrow()), key=_sort_key)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB, in order if the SQL sorts its result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _schema_signature(actual) == _schema_signature(expected)
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    assert len(actual_rows) == len(expected_rows)
    if not re.search(r"^ORDER BY", sql, re.MULTILINE):
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
