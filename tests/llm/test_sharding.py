import numpy as np
import pyarrow.parquet as pq
import pytest

from flightcase.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import fail_first_attempt, collect_sorted, settings


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.positions(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.numbers(positions)) == list(indices)


def test_permutation_scales_to_trillions_of_rows_without_lookup_table():
    permutation = Permutation(5 * 10**12)
    indices = np.array([0, 1, 5 * 10**12 - 1])
    assert list(permutation.numbers(permutation.positions(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.positions(indices + 1)


def test_permutation_is_well_shuffled_and_depends_on_seed():
    indices = np.arange(10_000)
    orders = [Permutation(len(indices), seed).positions(indices) for seed in (0, 1)]
    correlations = np.corrcoef([indices, np.roll(orders[0], 1), *orders])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"], ids=["small", "large"])
def test_shard_and_slot_are_determined_by_id_rank(spark, broadcast_limit):
    ids = [None, -(2**63), *(n**5 for n in range(100)), 2**63 - 1]
    docs_df = table(spark, "documents", zip(ids, EDGE_CASE_TEXTS * 20)).repartition(5)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        actual = collect_sorted(
            assign_shards(docs_df, 7, seed=4), "doc_id", "slot", "shard", "position"
        )
    positions = Permutation(len(ids), seed=4).positions(np.arange(len(ids)))
    assert set(actual) == {
        (doc_id, *divmod(pos, 7), "mine") for doc_id, pos in zip(ids, positions)
    }


def test_duplicate_rows_get_distinct_slots(spark):
    sharded_df = assign_shards(table(spark, "documents", [(1, "same")] * 5), 3)
    assert collect_sorted(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, 0),
    ]


def test_shard_is_written_in_slot_order(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        write_shards(
            assign_shards(spark.range(300), 3, order=["id"]), str(tmp_path / "out")
        )
    parts = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    assert len(parts) > 1
    assert sum((pq.read_table(part)["slot"].to_pylist() for part in parts), []) == list(
        range(100)
    )


def test_task_retries_do_not_change_slot_assignments(spark, without_broadcast):
    input_df = spark.range(500, numPartitions=3)
    baseline_df, retried_df = (
        assign_shards(df, 4, ["id"]) for df in (input_df, fail_first_attempt(input_df))
    )
    assert collect_sorted(retried_df) == collect_sorted(baseline_df)
