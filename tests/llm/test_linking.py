"""Tests for union-find and candidate bucket linking against a brute-force all-pairs reference."""

import random

import pytest
from pyspark.sql.functions import col

from folioguard.llm import components, linking
from folioguard.llm.steps import with_prefix_sums
from tests.llm.support import find_component_roots, cluster_by_jaccard
from tests.support import make_dataframe, keyed, rows


def link_in_one_bucket(spark, sets):
    contents = make_dataframe(
        spark,
        "node bigint, content array<bigint>",
        [(node, list(items)) for node, items in sets.items()],
    )
    members = contents.selectExpr("0L AS bucket", "node")
    forest = linking.link_buckets(
        members, lambda nodes: contents.join(nodes, "node", "left_semi"), 0.8
    )
    return {node: node for node in sets} | keyed(forest, "node", "parent")


def test_union_find_converges_quickly_on_shuffled_chain_and_random_graph(
    spark, monkeypatch
):
    rng = random.Random(0)
    passes = []
    original_store = components.store_counting
    monkeypatch.setattr(
        components,
        "store_counting",
        lambda *args: passes.append(1) or original_store(*args),
    )
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *(tuple(rng.choices(range(300, 700), k=2)) for _ in range(300)),
    ]
    forest = components.union_find(
        make_dataframe(
            spark, "node int, parent int", [*edges, *edges, (800, 800), (801, None)]
        )
    )
    assert keyed(forest, "node", "parent") == {
        n: root
        for n, root in find_component_roots(range(700), edges).items()
        if n != root
    }
    assert len(passes) < 16


@pytest.mark.parametrize("first_pivots", [linking.FIRST_PIVOTS, 2])
def test_large_bucket_matches_brute_force(spark, monkeypatch, first_pivots):
    monkeypatch.setattr(linking, "FIRST_PIVOTS", first_pivots)
    rng = random.Random(1)
    sets = {node: set(rng.sample(range(18), rng.randint(1, 12))) for node in range(200)}
    expected = cluster_by_jaccard(sets)
    assert 150 < len(set(expected.values())) < 200
    assert link_in_one_bucket(spark, sets) == expected


def test_comparisons_are_bounded_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = linking._compare
    monkeypatch.setattr(
        linking,
        "_compare",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_compare(pairs, *args),
    )
    near_duplicates = {node: {*range(50), 1000 + node} for node in range(600)}
    overlapping = {
        node: {*range(40), *range(node * 100, node * 100 + 12)}
        for node in range(600, 1200)
    }
    assert link_in_one_bucket(spark, near_duplicates | overlapping) == dict.fromkeys(
        near_duplicates, 0
    ) | {node: node for node in overlapping}
    assert sum(pair_counts) < 1200


@pytest.mark.parametrize("threshold", [0, 1.01])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        linking.to_fraction(threshold)


def test_prefix_sums_span_range_partitions(spark):
    numbers = spark.range(1000).withColumn("parity", col("id") % 2)
    totals = with_prefix_sums(numbers, ["id"], {"before": col("id")}, by="parity")
    assert rows(totals, "id", "before") == [
        (n, sum(range(n % 2, n, 2))) for n in range(1000)
    ]
