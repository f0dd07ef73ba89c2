"""Tests for hierarchies and connected components against Python reference implementations on generated graphs."""

from __future__ import annotations

from itertools import permutations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from secweave.operators.components import connected_components
from secweave.operators.hierarchy import (
    filter_roots,
    find_ancestors,
    flatten_hierarchy,
    build_flatten_query,
)
from secweave.session import create_local_df, temporary_settings
from tests.support import to_multiset

NODES_SCHEMA = "code string, parent string, name string"


def generate_malformed_forest(seed: int, num_trees: int = 40) -> list[tuple]:
    """Generate small trees with duplicate codes and rows, cycles, missing parents, and null codes and names."""
    rng, nodes = Random(seed), []
    for tree_id in range(num_trees):
        codes = [f"{tree_id}.{index}" for index in range(7)]
        for index, code in [*enumerate(codes), (7, rng.choice([*codes, None, ""]))]:
            parent = rng.choice(
                [
                    *codes[max(index - 2, 0) : index] * 6,
                    None,
                    "",
                    "missing",
                    rng.choice(codes),
                ]
            )
            nodes += [(code, parent, rng.choice([None, *"abcdefgh"]))] * rng.choice(
                [1, 1, 1, 1, 2]
            )
    return nodes


def reference_flatten(nodes: list[tuple]) -> list[tuple]:
    def traverse(path):
        codes = [node[0] for node in path]
        names = [node[2] for node in path]
        yield *path[-1], codes[0], names[0], (
            None if None in names else " > ".join(names)
        ), len(path)
        for node in nodes:
            if node[1] and node[1] == codes[-1] and node[0] not in codes:
                yield from traverse([*path, node])

    return [row for node in nodes if not node[1] for row in traverse([node])]


def flatten(spark, nodes, **options):
    return flatten_hierarchy(
        create_local_df(spark, nodes, NODES_SCHEMA), "code", "parent", "name", **options
    )


def test_flatten_matches_reference_on_malformed_forest(spark, either_plan):
    nodes = generate_malformed_forest(seed=1)
    assert to_multiset(flatten(spark, nodes)) == to_multiset(reference_flatten(nodes))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([*"abcd", "", None])] * 3), min_size=6, max_size=12
    )
)
def test_flatten_matches_reference_on_dense_graphs(spark, nodes):
    assert to_multiset(flatten(spark, nodes)) == to_multiset(reference_flatten(nodes))


def test_duplicate_ancestors_fan_out_descendant_rows(spark):
    nodes = [("a", None, "A")] * 300 + [("b", "a", "B")] * 300 + [("c", "b", "C")]
    assert to_multiset(flatten(spark, nodes).groupBy("code").count()) == to_multiset(
        [("a", 300), ("b", 90_000), ("c", 90_000)]
    )


def test_flatten_skips_subgraphs_unreachable_from_roots(spark):
    # There are 2^40 paths through the ladder graph and billions through the clique.
    ladder = [
        (f"{side}{level}", f"{parent_side}{level + 1}", "x")
        for level in range(40)
        for side in "LR"
        for parent_side in "LR"
    ]
    clique = [(code, parent, "x") for code, parent in permutations("abcdefghijklm", 2)]
    chain = [(str(level), str(level - 1) if level else None, "x") for level in range(9)]
    nodes = [*ladder, *clique, *chain, ("3", "L0", "x"), ("7", "a", "x")]
    assert to_multiset(flatten(spark, nodes)) == to_multiset(reference_flatten(chain))


def test_depth_is_unlimited_by_default(spark):
    chain = [
        (str(level), str(level - 1) if level else None, "x") for level in range(300)
    ]
    assert to_multiset(flatten(spark, chain)) == to_multiset(reference_flatten(chain))


def test_strict_flatten_raises_only_on_reachable_cycles(spark):
    disconnected_nodes = [
        ("root", None, "R"),
        ("a", "b", "A"),
        ("b", "a", "B"),
        ("own", "own", "O"),
    ]
    assert to_multiset(
        flatten(spark, disconnected_nodes, strict=True), "code"
    ) == to_multiset([("root",)])
    with pytest.raises(SparkRuntimeException, match="cycle through 'a'"):
        flatten(spark, [*disconnected_nodes, ("a", "root", "A")], strict=True).collect()


def test_flatten_enforces_max_depth(spark):
    chain = [("a", "", "A"), ("b", "a", "B"), ("c", "b", "C")]
    assert flatten(spark, chain, max_depth=3).count() == 3
    with pytest.raises(SparkRuntimeException, match="'c' lies deeper than 2 levels"):
        flatten(spark, chain, max_depth=2).collect()


def flatten_with_sql(spark, nodes, **options):
    create_local_df(spark, nodes, NODES_SCHEMA).createOrReplaceTempView(
        "nodes_under_test"
    )
    columns = "code parent name top_level_code top_level_name hierarchy_path resolved_depth".split()
    return spark.sql(
        build_flatten_query(
            "TABLE nodes_under_test", columns, "code", "parent", "name", **options
        )
    )


def test_recursive_query_matches_reference_and_pointer_doubling(spark):
    # Combine the forest, an unreachable clique, and small dense graphs kept disjoint by a numeric prefix.
    rng = Random(3)
    clique = [(code, parent, "x") for code, parent in permutations("abcdefghijklm", 2)]
    labels_by_graph = [
        [*(f"{graph_id}{letter}" for letter in "abcd"), "", None]
        for graph_id in range(30)
    ]
    nodes = [
        *generate_malformed_forest(seed=1),
        *clique,
        *(tuple(rng.choices(labels, k=3)) for labels in labels_by_graph * 9),
    ]
    assert (
        to_multiset(flatten_with_sql(spark, nodes))
        == to_multiset(reference_flatten(nodes))
        == to_multiset(flatten(spark, nodes))
    )


def test_session_recursion_limits_do_not_truncate_recursive_query(spark):
    chain = [
        (str(level), str(level - 1) if level else None, "it's") for level in range(7)
    ]
    with temporary_settings(
        spark,
        {
            "spark.sql.cteRecursionLevelLimit": "2",
            "spark.sql.cteRecursionRowLimit": "3",
        },
    ):
        assert to_multiset(flatten_with_sql(spark, chain)) == to_multiset(
            reference_flatten(chain)
        )
    assert flatten_with_sql(spark, chain[:3], max_depth=3).count() == 3
    with pytest.raises(Exception, match="RECURSION_LEVEL_LIMIT_EXCEEDED"):
        flatten_with_sql(spark, chain[:4], max_depth=3).collect()


def test_strict_recursive_query_raises_only_on_reachable_cycles(spark):
    disconnected_nodes = [
        ("root", None, "R"),
        ("a", "b", "A"),
        ("b", "a", "B"),
        ("own", "own", "O"),
    ]
    assert to_multiset(
        flatten_with_sql(spark, disconnected_nodes, strict=True), "code"
    ) == to_multiset([("root",)])
    with pytest.raises(Exception, match="cycle through 'a'"):
        flatten_with_sql(
            spark, [*disconnected_nodes, ("a", "root", "A")], strict=True
        ).collect()


def test_roots_have_a_null_or_empty_parent(spark):
    nodes_df = create_local_df(
        spark, [("a", None, "A"), ("b", "", "B"), ("c", "a", "C")], NODES_SCHEMA
    )
    assert to_multiset(filter_roots(nodes_df, "parent"), "code") == to_multiset(
        [("a",), ("b",)]
    )


def test_find_ancestors_matches_breadth_first_search(spark, either_plan):
    cycle = [(f"ring{index}", f"ring{(index + 1) % 9}", None) for index in range(9)]
    nodes = generate_malformed_forest(seed=2) + cycle
    edges = {
        (code, parent)
        for code, parent, _ in nodes
        if code is not None and parent is not None
    }
    expected = []
    for start in {code for code, _ in edges}:
        visited, frontier, distance = set(), {start}, 0
        while (
            frontier := {parent for code, parent in edges if code in frontier} - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(start, ancestor, distance) for ancestor in frontier]
    assert to_multiset(
        find_ancestors(create_local_df(spark, nodes, NODES_SCHEMA), "code", "parent")
    ) == to_multiset(expected)


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    components: dict[int, set] = {}
    for left, right in (edge for edge in edges if None not in edge):
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


def assert_components(spark, edges):
    actual_df = connected_components(
        create_local_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert to_multiset(actual_df) == to_multiset(reference_connected_components(edges))


def test_components_of_long_chains_and_a_random_graph(spark):
    rng = Random(3)
    shuffled = rng.sample(range(300), 300)
    ascending = range(1000, 1300)
    sparse_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    assert_components(
        spark,
        [*zip(shuffled, shuffled[1:]), *zip(ascending, ascending[1:]), *sparse_edges],
    )


def test_components_with_hub_duplicate_edge_self_loop_and_null_endpoint(
    spark, either_plan
):
    assert_components(
        spark, [*((99, leaf) for leaf in range(20)), (99, 3), (200, 200), (300, None)]
    )
