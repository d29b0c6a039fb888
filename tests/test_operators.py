import random
import statistics
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightcase.operators.lookup import (
    every_match,
    first_match,
    deduplicate_names,
    look_up,
)
from flightcase.operators.medians import exact_medians
from flightcase.operators.numbering import number_rows, rank_descending
from flightcase.operators.series import (
    as_of_join,
    change_since_last,
    daily_change,
    daily_change_or_null,
)
from flightcase.operators.sizing import (
    prepare_lookup,
    is_broadcastable,
    prefilter_by_keys,
    estimate_prefiltered_count,
)
from flightcase.operators.versions import upsert
from flightcase.sources.tables import read_table
from tests import support
from tests.support import make_df, collect_sorted


def day(offset: int) -> date:
    return date(2020, 2, 26) + timedelta(offset)


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("without_broadcast")


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.integers(1, 2), st.integers(0, 12)),
        st.integers(-(2**31), 2**31 - 1),
        min_size=10,
    )
)
def test_daily_change_uses_previous_calendar_day(spark, counters):
    rows = [(key, day(offset), value) for (key, offset), value in counters.items()]
    series = spark.createDataFrame(rows, "key int, date date, value int")
    changes = series.select(
        "key",
        "date",
        daily_change("value", ["key"]),
        daily_change_or_null("value", ["key"]),
    )
    expected = []
    for (key, offset), value in sorted(counters.items()):
        previous = counters.get((key, offset - 1))
        nullable_change = None if previous is None else value - previous
        expected.append((key, day(offset), value - (previous or 0), nullable_change))
    assert collect_sorted(changes) == expected


def test_date_gap_resets_daily_change_but_not_change_since_last(spark):
    rows = [(1, day(0), 5), (1, day(1), 8), (1, day(2), 7), (1, day(4), 12)]
    series = spark.createDataFrame(rows, "key int, date date, value int")
    changes = series.select(
        "date", daily_change("value", ["key"]), change_since_last("value", ["key"])
    )
    assert [row[1:] for row in collect_sorted(changes)] == [
        (5, 5),
        (3, 3),
        (-1, -1),
        (12, 5),
    ]


def test_as_of_join_ignores_future_rows(spark):
    series = spark.createDataFrame(
        [(1, day(1), 10), (1, day(5), 50)], "key int, date date, n int"
    )
    left_df = spark.createDataFrame(
        [(1, day(0)), (1, day(1)), (1, day(4)), (1, day(99)), (2, day(5))],
        "key int, date date",
    )
    assert [
        row[2:] for row in collect_sorted(as_of_join(left_df, series, ["key"]))
    ] == [
        (None, None),
        (day(1), 10),
        (day(1), 10),
        (day(5), 50),
        (None, None),
    ]


def test_row_numbers_are_consecutive_for_sparse_sort_keys(spark, either_size):
    sort_keys = sorted([-(2**63), -1, *range(2**20 - 3, 2**20 + 3), 2**45, 2**63 - 1])
    df = make_df(spark, "dim_county", [(key, "") for key in reversed(sort_keys)])
    numbered = number_rows(df, "county_id", "number", after=100)
    assert collect_sorted(numbered, "number", "county_id") == list(
        enumerate(sort_keys, 101)
    )


def test_ties_share_a_rank(spark, either_size):
    counts = [2**40, 7, 7, 7, 2**21, 1, 2**21]
    df = make_df(spark, "dim_county", [(count, "") for count in counts])
    expected = sorted(
        (count, 1 + sum(other > count for other in counts)) for count in counts
    )
    assert (
        collect_sorted(rank_descending(df, "county_id", "rank"), "county_id", "rank")
        == expected
    )


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {size: [rng.randint(1, 6) for _ in range(size)] for size in range(1, 20)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = exact_medians(
        spark.createDataFrame(rows, "key int, value int"), ["key"], "value"
    )
    assert collect_sorted(medians) == [
        (n, n, statistics.median(values)) for n, values in groups.items()
    ]


def test_duplicate_lookup_key_returns_all_matches_or_lowest_id(spark, either_size):
    airlines = make_df(
        spark, "dim_airline", [(7, "K1", ""), (3, "k1", ""), (9, "", "")]
    )
    df = spark.createDataFrame(
        [(1, "K1"), (2, None), (3, "K1 ")], "line int, code string"
    )
    all_matches, first_matches = (
        build_index(airlines, "code", "airline_id")
        for build_index in (every_match, first_match)
    )
    assert collect_sorted(look_up(df, "code", all_matches, "id"), "line", "id") == [
        (1, 3),
        (1, 7),
        (2, 9),
    ]
    assert collect_sorted(look_up(df, "code", first_matches, "id", "left"), "id") == [
        (3,),
        (9,),
        (None,),
    ]


def test_deduplicate_names_keeps_first_spelling(spark):
    df = spark.createDataFrame(
        [(5, "PENA"), (2, "Peña"), (9, None)], "line int, county string"
    )
    assert collect_sorted(deduplicate_names(df, "county", "line")) == [
        (2, "Peña"),
        (9, ""),
    ]


def test_upsert_updates_and_inserts(spark):
    target_df = spark.createDataFrame(
        [(1, "kept"), (2, "old")], "key int, value string"
    )
    updates_df = spark.createDataFrame(
        [("new", 2), ("added", 3)], "value string, key int"
    )
    assert collect_sorted(upsert(target_df, updates_df, ["key"])) == [
        (1, "kept"),
        (2, "new"),
        (3, "added"),
    ]


def test_prepare_lookup_makes_small_aggregate_broadcastable(spark, sample_dir):
    airline_counts = (
        read_table(spark, sample_dir, "fact_flight").groupBy("airline_id").count()
    )
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert not is_broadcastable(airline_counts)
        assert is_broadcastable(prepare_lookup(airline_counts))


@pytest.mark.parametrize("counts", [None, (10, 2), (10**9, 10**7)])
def test_prefilter_keeps_rows_with_matching_keys(spark, counts):
    assert collect_sorted(
        prefilter_by_keys(spark.range(10), spark.range(2), ["id"], counts)
    ) == [(0,), (1,)]


@pytest.mark.parametrize("counts", [(0, 2), (10, 1_000), (10**9, 10**8)])
def test_prefilter_is_skipped_when_not_selective(spark, counts):
    df = spark.range(10)
    assert prefilter_by_keys(df, spark.range(2), ["id"], counts) is df
    assert estimate_prefiltered_count(*counts) == counts[0]
