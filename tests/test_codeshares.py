"""Tests for codeshare linking: edge cases, skewed legs and shuffle volume."""

import random

import pytest
from pyspark.sql import functions as F

from flightcase.plans.audits import codeshares
from flightcase.plans.audits.codeshares import link_codeshare_flights
from flightcase.queries import get_reference_sql
from flightcase.schemas import ROUTE_KEY
from tests.support import (
    assert_matches_sql,
    make_df,
    measured_stages,
    collect_sorted,
    shuffle_records_per_task,
)

NUM_FLIGHTS = 20_000
DUPLICATE = {"duplicate": True}


def links(spark, *flights: dict) -> list[tuple]:
    linked_df = link_codeshare_flights(
        spark, {"fact_flight": make_df(spark, "fact_flight", flights)}
    )
    return collect_sorted(
        linked_df,
        "flight_id",
        "candidates",
        "operated_flight_id",
        "operating_airline_id",
    )


def run_linking_stages(spark, tail_number_expr: str, copy_every: int) -> list:
    """Link generated flights on a single date and route, and return the stage metrics.

    ``tail_number_expr`` is a SQL expression over ``id`` that determines each flight's aircraft.
    """
    flights_df = spark.range(NUM_FLIGHTS, numPartitions=4).selectExpr(
        "id AS flight_id",
        "DATE '2020-03-01' AS date",
        f"'N' || ({tail_number_expr}) AS tail_number",
        "false AS cancelled",
        f"id % {copy_every} = 0 AS duplicate",
        "id % 3 AS airline_id",
        "int(id % 10) AS air_time",
        *(f"1 AS {column}" for column in ("flight_number", "distance")),
        *(
            f"1L AS {column}"
            for column in (*ROUTE_KEY, "origin_state_id", "destination_state_id")
        ),
    )
    with measured_stages(spark) as stages:
        linked_rows = collect_sorted(
            link_codeshare_flights(spark, {"fact_flight": flights_df})
        )
    assert len(linked_rows) == NUM_FLIGHTS // copy_every
    return stages


def test_shuffles_flights_at_most_twice_when_every_leg_has_duplicate(
    spark, without_broadcast
):
    stages = run_linking_stages(spark, "id div 10", copy_every=10)
    assert sum(stage.shuffleWriteRecords() > NUM_FLIGHTS / 2 for stage in stages) <= 2
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3 * NUM_FLIGHTS


def test_legs_without_duplicates_are_filtered_before_shuffle(spark, without_broadcast):
    stages = run_linking_stages(spark, "id div 10", copy_every=1_000)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < NUM_FLIGHTS / 10


def test_skips_broadcast_when_duplicated_legs_exceed_threshold(
    spark, odd_dir, without_broadcast, monkeypatch
):
    monkeypatch.setattr(codeshares, "_MAX_HASHED_LEGS", 0)
    monkeypatch.delattr(F, "broadcast")
    linked_df = link_codeshare_flights(spark, odd_dir)
    assert_matches_sql(linked_df, odd_dir, get_reference_sql(link_codeshare_flights))


def test_skewed_leg_is_reduced_before_shuffle(spark, without_broadcast):
    stages = run_linking_stages(spark, "0", copy_every=100)
    assert (
        max(max(shuffle_records_per_task(spark, stage)) for stage in stages)
        < NUM_FLIGHTS / 50
    )


def test_legs_with_many_candidates_match_pairwise_reference_sql(spark, make_tables):
    random_choice = random.Random(1).choice
    choices = {
        "tail_number": ["N1", "n1", "N2", ""],
        "origin_airport_id": range(60),
        "airline_id": range(4),
        "air_time": [None, 0, 50, 60],
        "duplicate": [True, False, None],
    }
    rows = [
        {column: random_choice(values) for column, values in choices.items()}
        for _ in range(1_500)
    ]
    data_dir = make_tables(fact_flight=rows)
    assert_matches_sql(
        link_codeshare_flights(spark, data_dir),
        data_dir,
        get_reference_sql(link_codeshare_flights),
    )


@pytest.mark.parametrize("key", ["date", "tail_number", *ROUTE_KEY])
def test_excludes_flights_with_null_leg_key(spark, key):
    null_key = {key: None}
    assert links(
        spark, null_key | {"airline_id": 2}, null_key | DUPLICATE, DUPLICATE
    ) == [(3, 0, None, None)]


def test_flight_with_null_airline_counts_as_candidate_but_is_never_linked(spark):
    null_airline = {"airline_id": None}
    assert links(
        spark, {"airline_id": 2}, null_airline, DUPLICATE, null_airline | DUPLICATE
    ) == [(3, 2, 1, 2)]


def test_duplicate_and_null_ids_are_counted_on_both_join_sides(spark):
    operated = {"flight_id": 7, "airline_id": 2}
    codeshare = DUPLICATE | {"flight_id": 8}
    assert links(spark, operated, operated, codeshare, codeshare) == [(8, 2, 7, 2)] * 2
    assert links(spark, operated | {"airline_id": 3}, operated, codeshare) == [
        (8, 2, 7, 3)
    ]
    null_id = {"flight_id": None}
    assert links(spark, operated | null_id, codeshare | null_id) == [(None, 1, None, 2)]
