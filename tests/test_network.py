"""Tests for connected components, PageRank and set overlap against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from reelsync.operators.graphs import connected_components, page_rank
from reelsync.operators.overlap import find_top_overlapping_items
from reelsync.plans.network.credits import credit_components, credit_rank
from tests.compare import (
    assert_rows_equal,
    create_dataframe,
    sql_rows,
    collect_sorted_tuples,
)


def build_adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def credit_edges(data_dir):
    return [
        (("filmwork", edge["film_id"]), ("person", edge["person_id"]))
        for edge in sql_rows(data_dir, "FROM {{credit_edges}}")
    ]


def reference_components(nodes, edges):
    neighbours = build_adjacency(edges)
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        yield sorted(component)


def reference_pagerank(edges, iterations):
    neighbours = build_adjacency(edges)
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(iterations):
        contributions = {
            node: score / len(neighbours[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 / len(contributions)
            + 0.85 * sum(map(contributions.get, adjacent))
            for node, adjacent in neighbours.items()
        }
    return [(node, len(neighbours[node]), score) for node, score in scores.items()]


def test_credit_components(spark, data_dir):
    nodes = [
        (row["entity"], row["id"])
        for row in sql_rows(data_dir, "FROM {{entity_rows}} WHERE entity <> 'genre'")
    ]
    expected = []
    for component in reference_components(nodes, credit_edges(data_dir)):
        entity_counts, label = Counter(entity for entity, _ in component), min(
            map(":".join, component)
        )
        expected += [
            (*node, label, entity_counts["filmwork"], entity_counts["person"])
            for node in component
        ]
    assert_rows_equal(credit_components(spark, data_dir), expected)


def test_components_of_long_chain_star_and_isolated_nodes(spark, as_on_a_cluster):
    edges = (
        [(node, node + 1) for node in range(1000)]
        + [(1001, node) for node in range(1002, 1500)]
        + [(1500, 1501)]
    )
    nodes = range(1510)
    nodes_by_root = defaultdict(list)
    components_df = connected_components(
        spark.range(len(nodes)).toDF("node"),
        create_dataframe(spark, edges, "a long, b long"),
    )
    for node, root in collect_sorted_tuples(components_df.select("node", "root")):
        nodes_by_root[root].append(node)
    assert sorted(map(sorted, nodes_by_root.values())) == sorted(
        reference_components(nodes, edges)
    )


def test_credit_rank(spark, data_dir):
    expected = [
        (*node, degree, score)
        for node, degree, score in reference_pagerank(credit_edges(data_dir), 20)
    ]
    assert_rows_equal(credit_rank(spark, data_dir), expected)


def test_page_rank_with_hub_spanning_multiple_rows(spark, as_on_a_cluster):
    edges = [(0, node) for node in range(1, 3500)] + [
        (node, node + 1) for node in range(1, 3600, 3)
    ]
    assert_rows_equal(
        page_rank(create_dataframe(spark, edges, "a long, b long"), 3, 0.85),
        reference_pagerank(edges, 3),
    )


@pytest.mark.parametrize("crowd_size", [3, 1000])
def test_overlaps_are_exact_with_frequent_elements_duplicate_sets_and_large_set(
    spark, crowd_size
):
    rng = random.Random(4)
    elements = range(1000, 1060)
    elements_by_item = {
        item: set(rng.sample(elements, rng.randint(0, 6))) for item in range(150)
    }
    for item in rng.sample(range(150), 50):
        elements_by_item[item] |= set(rng.sample(elements[:4], rng.randint(2, 4)))
    for item in rng.sample(range(150), 30):
        elements_by_item[item] = set(elements[10:20])
    elements_by_item[77] = set(elements)

    expected = []
    for item, item_elements in elements_by_item.items():
        related = sorted(
            (-len(item_elements & other_elements), other)
            for other, other_elements in elements_by_item.items()
            if other != item and len(item_elements & other_elements) > 1
        )
        expected += [
            (item, other, -negated_overlap, rank)
            for rank, (negated_overlap, other) in enumerate(related[:5], 1)
        ]
    rows = [
        (item, element)
        for item, element_set in elements_by_item.items()
        for element in element_set
    ]
    assert_rows_equal(
        find_top_overlapping_items(
            create_dataframe(spark, rows, "item long, element long"), 5, crowd_size
        ),
        expected,
    )
