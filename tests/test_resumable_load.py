import pytest

from flightcase.plans.loading.resumable import ResumableFlightLoad
from flightcase.sources import files
from flightcase.sources.tables import Table
from tests.small_delivery import make_dimension_dfs
from tests.support import make_df, collect_sorted

# Each file has two identical valid rows and one row with an unknown carrier.
LINES = [
    {"file_name": name, "mkt_carrier": carrier}
    for name in "abc"
    for carrier in ("K1", "K1", "ZZ")
]


def make_resumable_load(warehouse, raw_rows=LINES, files_per_batch=1):
    spark = warehouse.spark
    raw_df = make_df(spark, "raw_flights", raw_rows)
    return ResumableFlightLoad(
        warehouse, raw_df, make_dimension_dfs(spark), files_per_batch
    )


@pytest.mark.parametrize(
    "failing_table", ["load_ledger", "rejected_flights", "fact_flight"]
)
def test_restart_recovers_from_failed_commit(warehouse, monkeypatch, failing_table):
    original_commit = Table.commit

    def fail_on_second_batch(table, folders, label=""):
        if table.location.endswith(failing_table) and table.labels():
            raise ConnectionError
        original_commit(table, folders, label)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "commit", fail_on_second_batch)
        make_resumable_load(warehouse).run()
    flights = warehouse.table("fact_flight")
    first_batch_folders = flights.folders()
    restarted_loader = make_resumable_load(warehouse)
    assert collect_sorted(restarted_loader.committed_files(), "file_name") == [("a",)]
    assert flights.read().count() == 2

    assert restarted_loader.run() == 2
    loaded_rows = collect_sorted(
        flights.read(also="line_id bigint"), "line_id", "flight_id"
    )
    assert [line_id for line_id, _ in loaded_rows] == [1, 2, 4, 5, 7, 8]
    assert len({flight_id for _, flight_id in loaded_rows}) == 6
    assert collect_sorted(warehouse.read("rejected_flights"), "line_id") == [
        (3,),
        (6,),
        (9,),
    ]
    assert set(first_batch_folders) < set(flights.folders())


def test_completed_load_is_noop_until_new_files_arrive(spark, warehouse):
    assert make_resumable_load(warehouse, files_per_batch=10).run() == 1
    files_before = files.list_files(spark, warehouse.location, recursive=True)
    assert make_resumable_load(warehouse).run() == 0
    assert files.list_files(spark, warehouse.location, recursive=True) == files_before

    assert make_resumable_load(warehouse, [*LINES, {"file_name": "0"}]).run() == 1
    assert warehouse.read("fact_flight").count() == 7
