"""The recommender's definitions in plain Python and exact fractions, for rows of (user, item, rating)."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import product

Pair = tuple[int, int]


def to_fraction(value: float) -> Fraction:
    return Fraction(repr(value))


def to_sorted_rows(values: Mapping[Pair, Fraction | int]) -> list[tuple]:
    return sorted((*key, float(value)) for key, value in values.items())


def items_by_user(rows: Iterable[tuple]) -> dict[int, set[int]]:
    grouped = defaultdict(set)
    for user, item, *_ in rows:
        grouped[user].add(item)
    return grouped


def users_by_item(rows: Iterable[tuple]) -> dict[int, set[int]]:
    return items_by_user((item, user) for user, item, *_ in rows)


def max_value_by_pair(rows: Iterable[tuple]) -> dict[Pair, Fraction]:
    return {
        (first, second): to_fraction(value) for first, second, value in sorted(rows)
    }


def cooccurrence(rows: list[tuple]) -> Counter[Pair]:
    histories = defaultdict(list)
    for user, item, *_ in rows:
        histories[user].append(item)
    return Counter(
        pair for items in histories.values() for pair in product(items, items)
    )


def scores(
    rows: list[tuple], matrix_entries: list[tuple] | None = None
) -> dict[Pair, Fraction]:
    if matrix_entries is None:
        matrix_entries = [(*cell, count) for cell, count in cooccurrence(rows).items()]
    item_totals = Counter()
    for item, _, count in matrix_entries:
        item_totals[item] += count
    raw_scores = defaultdict(Fraction)
    for ((item, other_item), count), ((user, rated_item), rating) in product(
        max_value_by_pair(matrix_entries).items(), max_value_by_pair(rows).items()
    ):
        if rated_item == other_item and item_totals[item]:
            raw_scores[user, item] += count * rating / item_totals[item]
    return {pair: round(value, 2) for pair, value in raw_scores.items() if value > 0}


def mean_rating_by_user(rows: list[tuple]) -> dict[int, Fraction]:
    return {
        user: sum(to_fraction(row[2]) for row in rows if row[0] == user) / len(items)
        for user, items in items_by_user(rows).items()
    }


def recommendations(
    rows: list[tuple], matrix_entries: list[tuple] | None = None
) -> dict[Pair, Fraction]:
    thresholds = mean_rating_by_user(rows)
    return {
        pair: score
        for pair, score in scores(rows, matrix_entries).items()
        if score >= thresholds[pair[0]]
    }


def apply_changes(rows: list[tuple], changes: list[tuple]) -> list[tuple]:
    """Apply changes in time order. Each must be a valid (change_id, user, item, kind, rating, changed_at) row."""
    for _, user, item, kind, rating, _ in sorted(
        changes, key=lambda change: (change[5], change[0])
    ):
        rows = [row for row in rows if row[:2] != (user, item)] + (
            [(user, item, rating)] if kind == "set" else []
        )
    return sorted(rows)


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right))


def connected_components(nodes: Iterable[int], edges: Iterable[Pair]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
