import uuid
from datetime import date
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flightcase import workspace
from flightcase.plans.loading.schema import validate_star_schema
from flightcase.schemas import STAR_TABLES
from flightcase.sources import files
from flightcase.sources.tables import Table, read_table
from flightcase.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table [1]"), "id bigint")


@pytest.fixture
def published(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path / "it's here"), f"test_{uuid.uuid4().hex}"
    )
    warehouse.create()
    return warehouse


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted(df)]


def test_new_table_is_empty(table):
    assert not table.exists()
    assert ids(table.read()) == []


def test_replace_can_read_from_target_table(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert ids(table.read()) == [10, 11, 15]


def test_table_uses_latest_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path / "run 12:30"), "id bigint")
    for version in range(40):
        table.commit([f"folder{version}"], f"label{version}")
    assert table.folders() == ["folder39"]
    assert len(table.labels()) == 40


def test_uncommitted_and_failed_writes_are_not_visible(spark, table):
    table.replace(spark.range(2))
    table.draft(spark.range(50))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where(F.assert_true(F.col("id") < 8).isNull()))
    assert ids(table.read()) == [0, 1]


def test_labelled_append_is_idempotent(spark, table):
    for label in ("week 1/a.b-c", "week 1/a.b-c", "week 2"):
        Table(spark, table.location, table.schema).append(spark.range(1), label)
    assert ids(table.read()) == [0, 0]
    assert table.labels() == ["week 1/a.b-c", "week 2"]


def test_labels_are_preserved_on_replace_and_cleared_on_reset(spark, table):
    table.append(spark.range(1), "april")
    table.replace(table.read())
    table.append(spark.range(1), "april")
    assert ids(table.read()) == [0]

    table.draft(spark.range(7, 8)).start_over()
    table.append(spark.range(1), "april")
    assert ids(table.read()) == [0, 7]


@pytest.mark.parametrize("kept", [0, 3, 5])
def test_quarantined_rows_are_excluded_from_table(spark, table, kept):
    staged_write = table.draft(spark.range(5), set_aside=F.col("id") >= kept)
    staged_write.replace()
    assert (ids(table.read()), ids(staged_write.aside)) == (
        list(range(kept)),
        list(range(kept, 5)),
    )


def test_date_partitioned_table_prunes_by_month(spark, tmp_path):
    schema = "id int, day string"
    table = Table(spark, str(tmp_path), schema, dated_by="day")
    days = ["2020-01-31", "2020-02-01", "2020-02-29", "2021-02-01", "no date", None]
    table.append(spark.createDataFrame(list(enumerate(days)), schema))
    lookup_df = spark.createDataFrame([(0, "2020-02-10"), (0, "")], schema)
    assert ids(table.read_folders(table.folders_for(lookup_df))) == [1, 2, 4, 5]


def test_roll_over_deletes_only_versions_from_same_run(spark, table):
    Table(spark, table.location, table.schema).roll_over(spark.range(1))
    previous_run_dirs = table.folders()
    for size in range(2, 8):
        table.roll_over(spark.range(size))
    assert table.read().count() == 7
    assert ids(table.read_folders(previous_run_dirs)) == [0]
    assert (
        len(
            set(files.list_names(spark, table.location))
            - {"_commits", *previous_run_dirs}
        )
        == 3
    )


def test_unused_folders_lists_superseded_quarantined_and_uncommitted_data(spark, table):
    table.replace(spark.range(1))
    staged_write = table.draft(spark.range(10, 14), set_aside=F.col("id") == 13)
    staged_write.replace()
    table.append(spark.range(20, 21))
    table.draft(spark.range(30, 31))
    unused_paths = map(files.escape_glob, table.unused_folders())
    assert ids(spark.read.parquet(*unused_paths)) == [0, 13, 30]


def test_releasing_scratch_dir_drops_its_namespace(spark):
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    warehouse.create()
    assert spark.catalog.databaseExists(warehouse.namespace)
    workspace.release(spark, warehouse.location)
    assert not spark.catalog.databaseExists(warehouse.namespace)


def test_repeated_schema_creation_preserves_rows(spark, published):
    name = published.catalog_name("dim_county")
    spark.sql(f"INSERT INTO {name} VALUES (1, 'Lake')")
    Warehouse(spark, published.location, published.namespace).create()
    assert (
        collect_sorted(spark.table(name))
        == collect_sorted(published.read("dim_county"))
        == [(1, "Lake")]
    )
    catalog_tables = spark.catalog.listTables(published.namespace)
    assert {table.name for table in catalog_tables if not table.isTemporary} == set(
        STAR_TABLES
    )


def test_create_rejects_tables_owned_by_another_warehouse(spark, published, tmp_path):
    published.append("dim_county", make_df(spark, "dim_county", [(1, "Lake")]))
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path / "elsewhere"), published.namespace).create()
    assert ids(spark.table(published.catalog_name("dim_county"))) == [1]


def test_catalog_reflects_appends_and_replacements(spark, published):
    name = published.catalog_name("fact_flight")
    flights_df = make_df(
        spark, "fact_flight", [{"date": date(2020, month, 1)} for month in (1, 2, 3)]
    )
    published.replace("fact_flight", flights_df.where("flight_id < 3"))
    published.append("fact_flight", flights_df.where("flight_id = 3"))
    assert collect_sorted(spark.table(name), *flights_df.columns) == collect_sorted(
        flights_df
    )
    published.replace("fact_flight", flights_df.where("flight_id = 2"))
    assert ids(spark.table(name)) == [2]
    assert ids(read_table(spark, published.location, "fact_flight")) == [2]


def test_published_fact_table_keeps_location_and_accepts_sql_inserts(spark, published):
    name = published.catalog_name("fact_case")
    for month in range(1, 9):
        record = {"record_id": month, "date": date(2020, month, 1)}
        published.append("fact_case", make_df(spark, "fact_case", [record]))
    location_df = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'")
    assert unquote(location_df.first().data_type) == f"{published.location}/fact_case"

    columns = ", ".join(STAR_TABLES["fact_case"])
    spark.sql(
        f"INSERT INTO {name} ({columns}) VALUES (9, DATE '2020-02-02', 1, 0, 1, 1)"
    )
    assert (
        ids(spark.table(name)) == ids(published.read("fact_case")) == list(range(1, 10))
    )


def test_transaction_commits_writes_atomically(spark, warehouse):
    external_reader = Warehouse(spark, warehouse.location)

    def append_to_both_tables():
        warehouse.append("dim_county", make_df(spark, "dim_county", [(1, "Lake")]))
        warehouse.append("fact_case", make_df(spark, "fact_case", [{}]))
        assert ids(warehouse.read("dim_county")) == [1]
        assert external_reader.snapshot() == {}

    with pytest.raises(ConnectionError), warehouse.transaction():
        append_to_both_tables()
        raise ConnectionError
    with warehouse.transaction():
        append_to_both_tables()
    assert {name: ids(df) for name, df in external_reader.snapshot().items()} == {
        "dim_county": [1],
        "fact_case": [1],
    }


def test_insert_with_column_list_continues_id_sequence(spark, warehouse):
    warehouse.replace(
        "dim_airline", make_df(spark, "dim_airline", [(2, "K1", ""), (7, "K2", "")])
    )
    existing_files = set(warehouse.read("dim_airline").inputFiles())
    airlines_df = spark.sql("VALUES ('Kite', 'K1'), ('Wren', 'W9') ORDER BY 1 DESC")
    for _ in range(2):
        warehouse.insert("dim_airline", ["name", "code"], airlines_df)
    assert collect_sorted(warehouse.read("dim_airline"))[2:] == [
        (8, "W9", "Wren"),
        (9, "K1", "Kite"),
        (10, "W9", "Wren"),
        (11, "K1", "Kite"),
    ]
    assert existing_files < set(warehouse.read("dim_airline").inputFiles())


def test_fact_insert_allows_omitting_only_nullable_columns(spark, warehouse):
    flight_df = make_df(spark, "fact_flight", [{}]).drop(
        "flight_id", "air_time", "cancelled"
    )
    warehouse.insert("fact_flight", flight_df.columns, flight_df)
    with pytest.raises(PySparkException, match="tail_number must not be null"):
        warehouse.insert(
            "fact_flight", flight_df.columns, flight_df.replace("N1", None)
        )
    assert collect_sorted(
        warehouse.read("fact_flight"), "flight_id", "air_time", "distance"
    ) == [(1, None, 400)]


@pytest.mark.parametrize(
    "columns",
    [
        ["code", "title"],
        ["code"],
        ["airline_id", "code", "name"],
        ["code", "name", "name"],
    ],
)
def test_insert_rejects_invalid_columns_before_writing(spark, warehouse, columns):
    with pytest.raises(ValueError):
        warehouse.insert(
            "dim_airline", columns, spark.range(1).select(["id"] * len(columns))
        )
    assert not files.exists(spark, warehouse.location)


def test_appended_columns_are_matched_by_name(spark, warehouse):
    warehouse.append("dim_county", spark.sql("SELECT 'Lake' AS name, 1 AS county_id"))
    assert collect_sorted(warehouse.read("dim_county")) == [(1, "Lake")]


def test_validation_detects_schema_mismatch(spark, tmp_path, empty_dir):
    for name in ("dim_airline", "dim_airport", "dim_state", "dim_county", "fact_case"):
        read_table(spark, empty_dir, name).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/fact_flight.parquet")
    with pytest.raises(ValueError, match="fact_flight"):
        validate_star_schema(spark, str(tmp_path))


def test_scratch_dirs_are_created_under_checkpoint_dir(spark):
    root = files.qualify_path(spark, spark.conf.get("spark.checkpoint.dir"))
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        parent, _, name = scratch_dir.rpartition("/")
        assert parent == root and name in files.list_names(spark, root)
    assert name not in files.list_names(spark, root)


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_release_rejects_unmanaged_dirs(spark, tmp_path):
    with pytest.raises(ValueError):
        workspace.release(spark, str(tmp_path))
    assert tmp_path.exists()
