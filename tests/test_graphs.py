"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pytest

from flightcase.operators.graph.arrival import earliest_arrivals
from flightcase.operators.graph.communities import find_communities
from flightcase.operators.graph.components import connected_components
from flightcase.operators.graph.pagerank import pagerank
from flightcase.operators.graph.reach import nodes_by_distance
from flightcase.plans.network.routes import airport_communities, airport_pagerank
from tests.support import collect_sorted, run_sql, to_tuples

MONTHLY_LINKS = """
    SELECT date_trunc('month', date)::DATE, origin_airport_id, destination_airport_id, count(*)
    FROM fact_flight
    WHERE cancelled IS NOT TRUE AND origin_airport_id <> destination_airport_id
    GROUP BY ALL
"""


def random_links() -> list[tuple]:
    """Generate three networks: sparse with sinks, over 64 nodes with a hub, and a single link."""
    rng = random.Random(3)
    sparse_nodes = [-(2**63), -65, -1, 0, 63, 64, 2**40, 2**63 - 1, *range(100, 110)]
    pairs = {(1, *rng.sample(sparse_nodes, 2)) for _ in range(14)} | {(3, 5, 4)}
    pairs |= {(2, *rng.sample(range(150), 2)) for _ in range(150)}
    pairs |= {(2, *rng.sample([0, spoke], 2)) for spoke in range(1, 150)}
    return [(*pair, rng.randint(1, 9)) for pair in sorted(pairs)]


def make_links_df(spark, links):
    column_names = ["network", "source", "target", "weight"]
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*links)], column_names)
    )


def shortest_path_lengths(links, both_ways=False) -> dict[tuple, dict[int, int]]:
    adjacency = defaultdict(set)
    for network, source, target, _ in links:
        adjacency[network, source].add(target)
        adjacency[network, target] |= {source} if both_ways else set()
    result = {}
    for network, start in adjacency:
        distances, queue = {start: 0}, [start]
        for node in queue:
            for target in adjacency[network, node] - distances.keys():
                distances[target] = distances[node] + 1
                queue.append(target)
        result[network, start] = distances
    return result


def stationary_distribution(links, damping) -> dict[tuple, float]:
    """Return the leading eigenvector of each network's full transition matrix."""
    probabilities = {}
    for network in {link[0] for link in links}:
        network_links = [link[1:] for link in links if link[0] == network]
        nodes = {
            node: i
            for i, node in enumerate(
                {endpoint for link in network_links for endpoint in link[:2]}
            )
        }
        weights = np.zeros((len(nodes), len(nodes)))
        for source, target, weight in network_links:
            weights[nodes[source], nodes[target]] += weight
        weights[weights.sum(axis=1) == 0] = 1
        transitions = damping * weights / weights.sum(axis=1, keepdims=True) + (
            1 - damping
        ) / len(nodes)
        stationary = np.linalg.matrix_power(transitions, 512)[0]
        probabilities |= {(network, node): stationary[i] for node, i in nodes.items()}
    return probabilities


def modularity(links, community) -> float:
    volumes, internal_weight = Counter(), 0
    for _, source, target, weight in links:
        volumes[community[source]] += weight
        volumes[community[target]] += weight
        internal_weight += 2 * weight * (community[source] == community[target])
    return internal_weight / volumes.total() - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def test_pagerank_matches_stationary_distribution(spark):
    links = random_links()
    scores = pagerank(make_links_df(spark, links), 0.5, tolerance=1e-7)
    actual = {row[:2]: row[2] for row in collect_sorted(scores)}
    assert actual == pytest.approx(stationary_distribution(links, 0.5), rel=1e-6)


def test_pagerank_converges_on_directed_cycle(spark):
    links = [(0, 1, 2, 1), (0, 2, 3, 1), (0, 3, 4, 1), (0, 4, 1, 1), (0, 9, 1, 1)]
    actual = {
        row[:2]: row[2]
        for row in collect_sorted(pagerank(make_links_df(spark, links), tolerance=1e-4))
    }
    assert actual == pytest.approx(stationary_distribution(links, 0.85), rel=1e-3)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_airport_pagerank_converges(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = stationary_distribution(
        to_tuples(run_sql(data_dir, MONTHLY_LINKS)), 0.85
    )
    actual = {
        row[:2]: row[2] for row in collect_sorted(airport_pagerank(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(5).sample(range(-(2**61), 2**61), 400)
    links = random_links() + [(4, *pair, 1) for pair in zip(chain, chain[1:])]
    expected = [
        (*key, min(reachable), len(reachable))
        for key, reachable in shortest_path_lengths(links, both_ways=True).items()
    ]
    assert collect_sorted(connected_components(make_links_df(spark, links))) == sorted(
        expected
    )


def test_reach_counts_nodes_by_shortest_distance(spark):
    links = random_links()
    links += [(5, a << 30, b << 30, 1) for network, a, b, _ in links if network == 2]
    expected = [
        (*key, distance, node_count)
        for key, distances in shortest_path_lengths(links).items()
        for distance, node_count in Counter(distances.values()).items()
        if distance
    ]
    assert collect_sorted(nodes_by_distance(make_links_df(spark, links))) == sorted(
        expected
    )


def test_earliest_arrivals_allows_longer_paths_but_not_same_day_connections(spark):
    def date_at(day):
        return date(2020, 3, 1) + timedelta(day)

    timetable = [
        (1, 4, 9),
        (1, 2, 1),
        (2, 3, 2),
        (3, 4, 3),
        (4, 5, 4),
        (2, 6, 1),
        (7, 1, 5),
    ]
    links = spark.createDataFrame(
        [(source, target, date_at(day)) for source, target, day in timetable],
        "source long, target long, date date",
    )
    seeds = spark.createDataFrame(
        [(1, date_at(0)), (1, date_at(7))], "node long, reached date"
    )
    assert collect_sorted(earliest_arrivals(links, seeds)) == [
        (day + 1, date_at(day)) for day in range(5)
    ]


def test_find_communities_recovers_planted_partition(spark):
    rng = random.Random(2)
    groups = [list(range(first, 60, 5)) for first in range(5)]
    links = [(0, *rng.sample(group, 2), 5) for group in groups for _ in range(60)]
    links += [(0, *rng.sample(range(60), 2), 1) for _ in range(30)]
    expected = sorted((node, group[0]) for group in groups for node in group)
    assert collect_sorted(find_communities(make_links_df(spark, links))) == expected


def test_find_communities_groups_each_isolated_pair(spark):
    links = make_links_df(spark, [(0, 1, 2, 1), (0, 4, 3, 1)])
    assert collect_sorted(find_communities(links)) == [(1, 1), (2, 1), (3, 3), (4, 3)]


def test_airport_communities_ignore_cancelled_flights_and_keep_unknown_airports(
    spark, make_tables
):
    def make_flights(origin, destination, count, cancelled=None):
        route = {"origin_airport_id": origin, "destination_airport_id": destination}
        return [route | {"cancelled": cancelled}] * count

    data_dir = make_tables(
        dim_airport=[(1, "AAA", "Ash"), (9, "ZZZ", "Unused")],
        fact_flight=[
            *make_flights(1, -2, 4),
            *make_flights(3, 4, 9),
            *make_flights(1, 4, 1),
            *make_flights(1, 3, 50, cancelled=True),
            *make_flights(5, 5, 2),
        ],
    )
    assert collect_sorted(airport_communities(spark, data_dir).drop("name")) == [
        (-2, None, -2, 2, 1, 8 / 9, 9, 4, 1.0),
        (1, "AAA", -2, 2, 1, 8 / 9, 9, 5, 0.8),
        (3, None, 3, 2, 4, 18 / 19, 19, 9, 1.0),
        (4, None, 3, 2, 4, 18 / 19, 19, 10, 0.9),
    ]


def test_airport_community_modularity_exceeds_random_and_state_baselines(
    spark, sample_dir
):
    links = to_tuples(run_sql(sample_dir, MONTHLY_LINKS))
    airports = airport_communities(spark, sample_dir).collect()
    community_by_airport = {row.airport_id: row.community_id for row in airports}
    airport_states_sql = (
        "SELECT origin_airport_id, mode(origin_state_id) FROM fact_flight GROUP BY ALL"
    )
    state_by_airport = defaultdict(
        int, to_tuples(run_sql(sample_dir, airport_states_sql))
    )

    served_airports = {airport for link in links for airport in link[1:3]}
    assert sorted(row.airport_id for row in airports) == sorted(served_airports)
    assert modularity(links, community_by_airport) > max(
        0.1, modularity(links, state_by_airport)
    )
    assert sum(row.flights for row in airports) == 2 * sum(link[3] for link in links)
    internal_flights = sum(
        weight
        for _, a, b, weight in links
        if community_by_airport[a] == community_by_airport[b]
    )
    assert sum(row.flights * row.internal_share for row in airports) == pytest.approx(
        2 * internal_flights
    )
    sizes = Counter(community_by_airport.values())
    for row in airports:
        assert row.community_size == sizes[row.community_id]
        assert (
            community_by_airport[row.hub_airport_id]
            == row.community_id
            <= row.airport_id
        )
