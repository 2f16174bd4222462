"""Tests comparing lineage traversals with pure-Python reference algorithms on synthetic graphs."""

import random
from datetime import timedelta

import pytest

from folioguard.operators import lineage
from tests.support import NOW, make_dataframe, rows

CHAIN_EDGES = [(f"t{n}", f"t{n + 1}", n) for n in range(150)]


def random_graph(seed, num_tables, num_edges):
    rng = random.Random(seed)
    pairs = [rng.sample(range(num_tables), 2) for _ in range(num_edges)]
    return [(f"t{source}", f"t{target}", rng.randrange(12)) for source, target in pairs]


def layered_graph(width, depth):
    """Return the edges of a DAG in which each derived table has two parents in the previous layer."""
    return [
        (
            f"t{layer * width + (index + offset) % width}",
            f"t{(layer + 1) * width + index}",
            layer,
        )
        for layer in range(depth)
        for index in range(width)
        for offset in (0, 1)
    ]


GRAPHS = {
    "chain": CHAIN_EDGES,
    "chain with a lookup table": [
        *CHAIN_EDGES,
        *(("lookup", target, -1) for _, target, _ in CHAIN_EDGES),
        ("raw", "lookup", -2),
    ],
    "wide and deep": layered_graph(8, 60),
    "ring": [*CHAIN_EDGES[:20], ("t20", "t0", 0)],
    "sparse": random_graph(1, 60, 90),
    "dense": random_graph(2, 25, 120),
}


def make_edges_df(spark, edges):
    timestamped_edges = [
        (source, target, NOW + timedelta(hours=hour)) for source, target, hour in edges
    ]
    return make_dataframe(
        spark, "source string, target string, event_time timestamp", timestamped_edges
    )


def shortest_distances_from(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            target for source, target, _ in edges if source in frontier
        } - distances.keys()
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture
def stored_passes(monkeypatch):
    calls = []
    original_materialize = lineage.materialize
    monkeypatch.setattr(
        lineage, "materialize", lambda df: calls.append(1) or original_materialize(df)
    )
    return calls


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_find_upstream_tables_returns_shortest_distances(spark, stored_passes, edges):
    derived_tables = {target for _, target, _ in edges}
    expected = [
        (table, start, depth, start not in derived_tables)
        for start in {source for source, _, _ in edges}
        for table, depth in shortest_distances_from(start, edges).items()
        if depth
    ]
    assert rows(lineage.find_upstream_tables(make_edges_df(spark, edges))) == sorted(
        expected
    )
    assert len(stored_passes) < 20


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_find_untagged_copies_returns_nearest_tagged_source(
    spark, stored_passes, edges
):
    tagged_tables = ["t0", "t3", "t10", "elsewhere"]
    nearest_sources = {}
    for start in tagged_tables:
        for table, depth in shortest_distances_from(start, edges).items():
            nearest_sources[table] = min(
                nearest_sources.get(table, (depth, start)), (depth, start)
            )
    actual_df = lineage.find_untagged_copies(
        make_edges_df(spark, edges),
        make_dataframe(spark, "table_name string", zip(tagged_tables * 2)),
    )
    assert rows(actual_df) == sorted(
        (table, start, depth)
        for table, (depth, start) in nearest_sources.items()
        if depth
    )
    assert len(stored_passes) < 20


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_exposure_propagates_only_in_event_time_order(spark, stored_passes, edges):
    exposed_at = {"t0": -1}
    for _ in edges:
        for source, target, hour in edges:
            if exposed_at.get(source, 999) <= hour < exposed_at.get(target, 999):
                exposed_at[target] = hour
    expected = sorted(
        (table, NOW + timedelta(hours=hour))
        for table, hour in exposed_at.items()
        if table != "t0"
    )
    assert (
        rows(lineage.find_exposed_tables(make_edges_df(spark, edges), "t0")) == expected
    )
    assert len(stored_passes) < 20


def test_find_exposed_tables_excludes_copies_made_before_exposure(spark):
    edges = [
        ("origin", "a", 5),
        ("a", "early", 4),
        ("a", "same time", 5),
        ("early", "below", 9),
    ]
    assert rows(
        lineage.find_exposed_tables(make_edges_df(spark, edges), "origin"), "table_name"
    ) == [("a",), ("same time",)]


@pytest.mark.parametrize(
    "edges", [GRAPHS["ring"], GRAPHS["sparse"]], ids=["ring", "sparse"]
)
def test_find_related_tables_traverses_upstream_and_downstream(spark, edges):
    start = edges[0][1]
    reversed_edges = [(target, source, hour) for source, target, hour in edges]
    expected = [
        (direction, table, depth)
        for direction, graph in {
            "downstream": edges,
            "upstream": reversed_edges,
        }.items()
        for table, depth in shortest_distances_from(start, graph).items()
        if depth
    ]
    assert rows(
        lineage.find_related_tables(make_edges_df(spark, edges), start)
    ) == sorted(expected)
