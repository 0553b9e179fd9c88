"""Test identity resolution against a pure-Python connected components implementation."""

import random
from collections import defaultdict

import pytest

from tests.support import to_multiset, table
from tillhouse.operators import identity
from tillhouse.operators.identity import (
    connected_components,
    compute_link_changes,
    find_key_components,
)


def groups(labelled_nodes):
    nodes_by_component = defaultdict(set)
    for node, component in labelled_nodes:
        nodes_by_component[component].add(node)
    assert sum(map(len, nodes_by_component.values())) == len(labelled_nodes)
    return {frozenset(nodes) for nodes in nodes_by_component.values()}


def expected_components(edges):
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if nodes & set(edge)]
        components = [nodes for nodes in components if nodes not in overlapping] + [
            frozenset(edge).union(*overlapping)
        ]
    return {nodes for nodes in components if len(nodes) > 1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    chain_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, node) for node in range(1001, 1150)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges[:20], (5000, 5000)]
    labelled_nodes = connected_components(
        table(spark, "a bigint; b bigint", edges)
    ).collect()
    assert groups(labelled_nodes) == expected_components(edges)


def test_keys_link_on_shared_non_null_values(spark, as_on_large_data):
    rows = [
        ("a", "x", "1"),
        ("b", "x", "1"),
        ("b", "y", "1"),
        ("c", "y", "1"),
        ("d", "y", "2"),
        ("e", "z", None),
        ("f", "z", None),
    ]
    components_df = find_key_components(
        table(spark, "key string; name string; kind string", rows),
        "key",
        ["name", "kind"],
    )
    assert groups(components_df.collect()) == {frozenset("abc")}


def test_no_components_when_keys_share_no_values(spark):
    assert (
        find_key_components(
            table(spark, "key string; name string", [("a", "x"), ("a", "x")]),
            "key",
            ["name"],
        ).collect()
        == []
    )


@pytest.fixture
def stored_links():
    """Map (key, name) links to component labels for a 30-key chain, a 50-key star, a pair and a singleton."""
    chain_links = {
        (f"c{i}", f"step {i + offset}"): "c9" for i in range(30) for offset in (0, 1)
    }
    star_links = {(f"h{i}", "hub"): "h3" for i in range(50)}
    return (
        chain_links
        | star_links
        | {("p1", "pair"): "p1", ("p2", "pair"): "p1", ("lone", "own"): "lone"}
    )


def run_extend_links(spark, links, rows):
    stored_df = table(
        spark,
        "key string; name string; component string",
        [(*link, links[link]) for link in links],
    )
    return compute_link_changes(
        stored_df, table(spark, "key string; name string", rows), "key", ["name"]
    )


def test_incremental_linking_contracts_stored_components_to_single_nodes(
    spark, stored_links, monkeypatch
):
    captured_edges = []
    original_fn = identity.connected_components
    monkeypatch.setattr(
        identity,
        "connected_components",
        lambda edges: captured_edges.append(to_multiset(edges)) or original_fn(edges),
    )
    rows = [
        ("x", "step 30"),
        ("x", "on"),
        ("y", "on"),
        ("z", "hub"),
        ("h1", "hub"),
        ("w", "alone"),
        ("v", None),
    ]
    labels = {"x": "c9", "y": "c9", "z": "h3", "w": "w"}
    expected = [(key, name, labels[key], "I") for key, name in rows if key in labels]
    assert to_multiset(run_extend_links(spark, stored_links, rows)) == to_multiset(
        expected
    )
    assert {node for edge in captured_edges[0] for node in edge} == {
        "c9",
        "x",
        "y",
        "h3",
        "z",
    }


def test_merging_components_relabels_only_smaller_ones(
    spark, stored_links, as_on_large_data
):
    changes_df = run_extend_links(
        spark, stored_links, [("p2", "step 4"), ("bridge", "own"), ("bridge", "pair")]
    )
    assert to_multiset(changes_df, "component") == {("c9",): 6}
    assert to_multiset(changes_df.filter("action = 'U'"), "key") == to_multiset(
        [("p1",), ("p2",), ("lone",)]
    )


def test_incremental_linking_matches_full_recompute(spark):
    rng = random.Random(6)
    rows = [(f"k{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(120)]
    links = {}
    for start in range(0, len(rows), 40):
        for key, name, component, action in run_extend_links(
            spark, links, rows[max(start - 5, 0) : start + 40]
        ).collect():
            assert (action == "U") == ((key, name) in links)
            links[key, name] = component
    actual = groups({(key, component) for (key, _), component in links.items()})
    assert actual == {
        frozenset(node for node in nodes if node[0] == "k")
        for nodes in expected_components(rows)
    }
