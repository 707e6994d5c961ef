"""Test tree and crew rollups, including deep hierarchies, cycles and dangling parent references."""

from collections import Counter
from random import Random

import pytest

from normwright.operators.hierarchy import compute_leaf_weights, compute_subtree_totals
from tests.support import create_dataframe, collect_sorted_rows

PARENT_MAPS = {
    "deep chain": {node: node - 1 for node in range(70)},
    "long cycle with a tail": {
        **{node: (node + 1) % 37 for node in range(37)},
        40: 5,
        41: 40,
        50: 50,
        60: None,
    },
    "random": {node: Random(node).choice([None, *range(90)]) for node in range(80)},
}


@pytest.mark.parametrize("parents", PARENT_MAPS.values(), ids=PARENT_MAPS)
def test_subtree_totals_count_each_node_once(spark, parents):
    expected = Counter()
    for node in parents:
        visited, current = set(), node
        while current in parents and current not in visited:
            visited.add(current)
            current = parents[current]
        expected.update(dict.fromkeys(visited, node + 1))
    nodes_df = create_dataframe(
        spark,
        "node bigint, parent bigint, value bigint",
        [(*edge, edge[0] + 1) for edge in parents.items()],
    )
    assert (
        dict(collect_sorted_rows(compute_subtree_totals(nodes_df, ["value"])))
        == expected
    )


def test_leaf_weights_sum_path_products_and_stop_at_cycles(spark):
    edges = [
        ("A", "B", 2),
        ("A", "B", 1),
        ("A", "x", 1),
        ("B", "x", 5),
        ("B", "A", 10),
        ("B", "y", 0),
        ("C", "C", 1),
    ]
    weights_df = compute_leaf_weights(
        create_dataframe(spark, "parent string, child string, weight double", edges)
    )
    assert collect_sorted_rows(weights_df) == [
        ("A", "x", 16),
        ("A", "y", 0),
        ("B", "x", 15),
        ("B", "y", 0),
    ]


def test_leaf_weights_avoid_path_enumeration_in_deep_dag(spark):
    edges = [
        (f"{parent}{level}", f"{child}{level + 1}", 1)
        for level in range(40)
        for parent in "ab"
        for child in "ab"
    ]
    weights_df = compute_leaf_weights(
        create_dataframe(spark, "parent string, child string, weight double", edges)
    )
    assert collect_sorted_rows(weights_df.filter("root = 'a0'")) == [
        ("a0", "a40", 2**39),
        ("a0", "b40", 2**39),
    ]


def test_leaf_weights_match_brute_force_with_multiple_cycles(spark):
    node_pairs = [
        "AB",
        "BC",
        "CA",
        "CB",
        "AD",
        "BD",
        "DE",
        "ED",
        "EE",
        "Ex",
        "Dy",
        "Cx",
        "FA",
        "FE",
        "GF",
        "Hy",
        "CH",
    ]
    edges = [
        (parent, child, weight) for weight, (parent, child) in enumerate(node_pairs, 1)
    ]
    expected = Counter()

    def traverse(path: str, path_weight: int) -> None:
        if path[-1].islower():
            expected[path[0], path[-1]] += path_weight
        for parent, child, edge_weight in edges:
            if parent == path[-1] and child not in path:
                traverse(path + child, path_weight * edge_weight)

    for root in "ABCDEFGH":
        traverse(root, 1)
    weights_df = compute_leaf_weights(
        create_dataframe(spark, "parent string, child string, weight double", edges)
    )
    assert {
        (root, leaf): weight for root, leaf, weight in collect_sorted_rows(weights_df)
    } == expected
