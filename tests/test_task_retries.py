"""Write jobs must produce the same tables when tasks fail partway through and are retried."""

from flightcase.plans.loading.dimensions import read_stored_dimensions
from flightcase.plans.loading.full import (
    load_delivery,
    load_warehouse_bulk,
    table_summary,
)
from flightcase.plans.maintenance.flights import merge_flight_corrections, merge_flights
from flightcase.queries import get_reference_sql
from flightcase.sources.database import embedded_database
from flightcase.sources.delivery import Delivery
from flightcase.sources.tables import read_table
from flightcase.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, fail_first_attempt, collect_sorted


def assert_unique(df, column):
    assert df.select(column).distinct().count() == df.count()


def test_full_load_writes_rows_exactly_once_on_retry(spark, warehouse, sample_dir):
    delivery = Delivery.from_tables(spark, sample_dir)
    for name in ("raw_flights", "raw_cases"):
        delivery.tables[name] = fail_first_attempt(delivery.tables[name].repartition(3))
    load_delivery(warehouse, delivery)
    assert_matches_sql(
        table_summary(warehouse), sample_dir, get_reference_sql(load_warehouse_bulk)
    )
    assert_unique(warehouse.read("fact_flight"), "flight_id")
    assert_unique(warehouse.read("fact_case"), "record_id")


def test_merge_inserts_flights_exactly_once_on_retry(spark, sample_dir):
    warehouse = Warehouse.copy_of(spark, sample_dir, ["fact_flight"])
    raw_flights_df = fail_first_attempt(
        read_table(spark, sample_dir, "raw_flights").repartition(3)
    )
    merged_df = merge_flights(
        warehouse, raw_flights_df, read_stored_dimensions(spark, sample_dir)
    )
    expected_sql = f"SELECT action, count(*) AS count FROM ({get_reference_sql(merge_flight_corrections)})"
    assert_matches_sql(
        merged_df.groupBy("action").count(), sample_dir, f"{expected_sql} GROUP BY 1"
    )
    assert_unique(merged_df, "flight_id")


def test_database_write_rolls_back_batches_from_failed_task(spark):
    with embedded_database(spark) as database:
        database.create_table(
            "numbers", fail_first_attempt(spark.range(50_000, numPartitions=2))
        )
        assert collect_sorted(database.read(spark, "numbers")) == [
            (n,) for n in range(50_000)
        ]
