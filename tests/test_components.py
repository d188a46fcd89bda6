"""Tests for connected components, using chunks small enough to exercise the distributed passes."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from jobtally.operators.components import find_connected_components
from jobtally.operators.rows import with_group_aggregates
from tests.building import make_df, values

NODE_IDS = random.Random(0).sample([f"n{i:03d}" for i in range(400)], 400)
CHAIN_EDGES = list(zip(NODE_IDS[:120], NODE_IDS[1:120]))
STAR_EDGES = [(NODE_IDS[120], node) for node in NODE_IDS[120:250]]
RANDOM_EDGES = [
    tuple(random.Random(seed).choices(NODE_IDS[250:], k=2)) for seed in range(80)
]


@pytest.mark.parametrize("chunk_size", [3, 500_000])
def test_component_roots_match_reference_implementation(spark, chunk_size):
    edges = CHAIN_EDGES + STAR_EDGES + RANDOM_EDGES + STAR_EDGES
    components = {node: {node} for node in NODE_IDS}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(
            find_connected_components(
                make_df(spark, "a string, b string", edges), chunk_size
            )
        )
        == expected
    )


def test_graph_with_only_self_loops_returns_no_rows(spark):
    assert find_connected_components(
        make_df(spark, "a string, b string", [("x", "x")])
    ).isEmpty()


def test_group_aggregates_are_added_to_every_row_of_skewed_key(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    result_df = with_group_aggregates(skewed_df, "key", "id", highest=(F.max, "id"))
    assert values(
        result_df.groupBy(expr("highest = if(key = -1, 29997, id)")).count()
    ) == [(True, 30_000)]
