"""Connected components of the item graph."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.matrix import ITEM_PAIR_KEYS, symmetrize
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import choose_join_strategy, skew_join
from cotaste.sources.scratch import RollingCheckpoint, materialize

_MAX_HOPS = 3


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of symmetric edges with their label from (item_id, label), keeping other columns."""
    joiner = choose_join_strategy(edges, labels, ["item_id"])
    other_columns = [name for name in edges.columns if name not in ITEM_PAIR_KEYS]
    for _ in ITEM_PAIR_KEYS:
        labelled_edges = joiner.join(edges, labels)
        edges = labelled_edges.select("other_item_id", "label", *other_columns).toDF(
            *ITEM_PAIR_KEYS, *other_columns
        )
    return edges


def resolve_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Return the final (item_id, label) from materialized levels, each remapping some labels of the previous one."""
    resolved = levels[-1]
    for level, next_level in reversed(list(pairwise(levels))):
        joiner = choose_join_strategy(level, next_level, ["label"])
        joined = joiner.join(level, resolved.toDF("label", "next_label"), "left")
        resolved = joined.selectExpr("item_id", "coalesce(next_label, label) AS label")
    return materialize(resolved)


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return (item_id, label) for the vertices of an undirected graph, with one label per connected component.

    Uses randomized contraction: each iteration draws a new random order and merges every item into the first
    item in its neighbourhood. This shrinks any graph by a constant factor, so even a long path needs only a
    logarithmic number of iterations (Boegeholz et al., 2020). The hop count increases as the graph gets cheaper
    to search. Add a self-loop to include an isolated item in the result.
    """
    checkpoint = RollingCheckpoint()
    edges, _ = checkpoint.advance(symmetrize(edges.select(*ITEM_PAIR_KEYS)).distinct())
    levels = []
    while True:
        levels.append(
            materialize(
                _label_by_min_hash_neighbour(
                    edges, hops=min(len(levels) + 1, _MAX_HOPS), seed=len(levels)
                )
            )
        )
        contracted_edges = (
            relabel_edges(edges, levels[-1])
            .filter("item_id != other_item_id")
            .distinct()
        )
        edges, metrics = checkpoint.advance(contracted_edges, remaining=F.count("*"))
        if not metrics["remaining"]:
            return resolve_labels(levels)


def _label_by_min_hash_neighbour(edges: DataFrame, hops: int, seed: int) -> DataFrame:
    """Return (item_id, label), where the label is the item with the lowest hash within `hops` edges."""

    def select_min_hash_label(neighbour_labels: DataFrame) -> DataFrame:
        candidates = neighbour_labels.selectExpr(
            "item_id", "explode(array(item_id, label)) AS label"
        )
        return candidates.groupBy("item_id").agg(
            F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
        )

    labels = select_min_hash_label(edges.toDF("item_id", "label"))
    if hops > 1:
        joiner = choose_join_strategy(edges, labels, ["other_item_id"])
        for _ in range(hops - 1):
            labels = select_min_hash_label(
                joiner.join(edges, labels.toDF("other_item_id", "label"))
            )
    return labels


def assign_group_ids(labels: DataFrame) -> DataFrame:
    """Return (item_id, group_id, group_size) from materialized labels, using the smallest item ID as the group ID."""
    groups = labels.groupBy("label").agg(
        F.min("item_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labels, groups, ["label"]).drop("label")


def find_item_components(cells: DataFrame) -> DataFrame:
    """Return (item_id, component_id, component_size). Recommendations never cross component boundaries.

    Linking each rated item to the user's smallest item ID gives the same components as linking all pairs.
    """
    user_min_items = cells.groupBy("user_id").agg(
        F.min("item_id").alias("other_item_id")
    )
    labels = label_connected_components(
        skew_join(cells.select(*USER_ITEM_KEYS), user_min_items, ["user_id"])
    )
    return assign_group_ids(labels).toDF("item_id", "component_id", "component_size")
