"""Tests for graph algorithms against reference implementations, on small inputs and an on-disk dataset."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from cotaste import Recommender
from cotaste.graph.communities import detect_item_communities
from cotaste.graph.components import find_item_components
from cotaste.graph.core import compute_k_core
from tests import brute_force
from tests.support import create_df, collect_sorted


def component_matrices(rows):
    """Yield the items and co-occurrence submatrix of each connected component."""
    counts = brute_force.cooccurrence(rows)
    components = defaultdict(list)
    for item, component_id in brute_force.connected_components(
        {row[1] for row in rows}, counts
    ).items():
        components[component_id].append(item)
    for items in components.values():
        yield items, np.array(
            [[counts[item, other] for other in items] for item in items], float
        )


def sum_of_powers(matrix):
    """Sum the Neumann series over powers 0 to 255. The truncation error is far below every test tolerance."""
    total = np.eye(len(matrix))
    for _ in range(8):
        total = total + matrix @ total
        matrix = matrix @ matrix
    return total


def modularity(edges, community_by_item):
    total_weight = sum(edges.values())
    internal_weight = 0
    degrees = Counter()
    for (item, other), weight in edges.items():
        degrees[community_by_item[item]] += weight
        internal_weight += weight * (
            community_by_item[item] == community_by_item[other]
        )
    return internal_weight / total_weight - sum(
        (degree / total_weight) ** 2 for degree in degrees.values()
    )


def test_connected_components_match_brute_force(sample):
    component_by_item = brute_force.connected_components(
        {row[1] for row in sample.rows}, brute_force.cooccurrence(sample.rows)
    )
    sizes = Counter(component_by_item.values())
    expected = sorted(
        (item, component_id, sizes[component_id])
        for item, component_id in component_by_item.items()
    )
    assert collect_sorted(find_item_components(sample.recommender.cells)) == expected


def test_long_path_graph_is_single_component(spark):
    rows = [(user, user + offset, 3.0) for user in range(500) for offset in (0, 1)]
    cells_df = Recommender.from_ratings(create_df(spark, rows)).cells
    assert collect_sorted(find_item_components(cells_df)) == [
        (item, 0, 501) for item in range(501)
    ]


def test_communities_are_connected_and_meet_baseline_modularity(sample):
    items = {row[1] for row in sample.rows}
    cooccurrence = brute_force.cooccurrence(
        list(brute_force.max_value_by_pair(sample.rows))
    )
    edges = {
        (item, other): weight
        for (item, other), weight in cooccurrence.items()
        if item != other
    }
    community_by_item = dict(
        collect_sorted(detect_item_communities(sample.recommender.cells))
    )
    internal_edges = [
        edge
        for edge in edges
        if community_by_item[edge[0]] == community_by_item[edge[1]]
    ]
    assert community_by_item == brute_force.connected_components(items, internal_edges)

    max_weight_neighbours = dict(
        sorted(edges, key=lambda edge: (edges[edge], -edge[1]))
    )
    baseline = brute_force.connected_components(items, max_weight_neighbours.items())
    assert modularity(edges, community_by_item) >= modularity(edges, baseline) - 1e-12


def test_k_core_matches_iterative_pruning(sample):
    core, previous_core = brute_force.max_value_by_pair(sample.rows), None
    while core != previous_core:
        previous_core = core
        user_degrees, item_degrees = Counter(user for user, _ in core), Counter(
            item for _, item in core
        )
        core = {
            pair: rating
            for pair, rating in core.items()
            if min(user_degrees[pair[0]], item_degrees[pair[1]]) >= 5
        }
    assert (
        collect_sorted(compute_k_core(sample.recommender.cells))
        == brute_force.to_sorted_rows(core)
        != []
    )
