from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from flightcase.sources.database import Database, embedded_database, open_database
from tests.odd_tables import NAMES
from tests.support import make_df, collect_sorted, settings


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def test_rows_round_trip_with_partitioned_read(spark, database):
    counties_df = make_df(spark, "dim_county", list(enumerate(NAMES, -3)))
    database.create_table("counties", counties_df)
    stored_df = database.read(spark, "counties", split_by="county_id")
    assert stored_df.rdd.getNumPartitions() == database.max_connections
    assert collect_sorted(stored_df) == collect_sorted(counties_df)


def test_inserts_all_rows_across_multiple_batches(spark, database):
    database.create_table("numbers", spark.range(25_000, numPartitions=1))
    assert collect_sorted(database.read(spark, "numbers")) == [
        (n,) for n in range(25_000)
    ]


def test_create_table_does_not_overwrite_existing_table(spark, database):
    database.create_table("numbers", spark.range(2))
    with pytest.raises(AnalysisException):
        database.create_table("numbers", spark.range(5))
    assert collect_sorted(database.read(spark, "numbers")) == [(0,), (1,)]


def test_append_to_existing_table_is_atomic(spark, database):
    database.execute(
        spark,
        "CREATE TABLE airline (id INT GENERATED ALWAYS AS IDENTITY, "
        "code VARCHAR(10) NOT NULL, name VARCHAR(255))",
    )
    for values in ("('Kite', 'K1')", "('Peña', 'P2'), (NULL, 'W9')"):
        database.append("airline", spark.sql(f"VALUES {values} AS rows(name, code)"))
    with pytest.raises(Py4JJavaError):
        database.append("airline", spark.sql("VALUES ('OK'), (NULL) AS rows(code)"))
    with pytest.raises(ValueError, match="no column title"):
        database.append("airline", spark.sql("SELECT 'Kite' AS title"))

    stored_df = database.read(spark, "airline")
    assert collect_sorted(stored_df, "code", "name") == [
        ("K1", "Kite"),
        ("P2", "Peña"),
        ("W9", None),
    ]
    assert collect_sorted(stored_df, "id") == [(1,), (2,), (3,)]
    assert database.read(spark, "sys.systables").where("tabletype = 'T'").count() == 1


def test_task_retry_leaves_no_duplicate_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_with_duplicates(writer):
        monkeypatch.undo()
        original_save(writer)
        spark.range(3).write.jdbc(database.url, "numbers", mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_with_duplicates)
    database.create_table("numbers", spark.range(10))
    assert collect_sorted(database.read(spark, "numbers")) == [(n,) for n in range(10)]


def test_open_database_uses_session_config(spark):
    jdbc_conf = {
        "spark.flightcase.jdbc.url": "jdbc:none",
        "spark.flightcase.jdbc.queryTimeout": "9",
    }
    with settings(spark, jdbc_conf), open_database(spark) as database:
        assert database == Database("jdbc:none", {"queryTimeout": "9"})


def test_embedded_database_raises_on_cluster():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="flightcase.jdbc.url"), embedded_database(
        cluster_session
    ):
        pass


def test_repr_omits_connection_properties():
    # Dummy password used only in this test.
    assert "made-up" not in repr(Database("jdbc:none", {"password": "made-up"}))
