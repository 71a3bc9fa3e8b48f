"""Community detection on the item co-rating graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.graph.components import (
    label_connected_components,
    resolve_labels,
    assign_group_ids,
    relabel_edges,
)
from cotaste.operators.matrix import ITEM_PAIR_KEYS, symmetrize, count_shared_raters
from cotaste.operators.ranking import top_k
from cotaste.operators.skew import skew_join
from cotaste.sources.scratch import materialize, materialize_with_metrics


def detect_item_communities(cells: DataFrame, merge_passes: int = 2) -> DataFrame:
    """Return (item_id, community_id), where each community is connected and identified by its smallest item ID.

    Each item is first grouped with the neighbour it shares the most raters with. Each subsequent pass merges
    pairs of communities that offer each other the highest modularity gain (Clauset et al., 2004). These pairs
    are disjoint, so their gains are additive and modularity never decreases.
    """
    edges = materialize(symmetrize(count_shared_raters(cells)))
    self_loops = cells.select("item_id", F.col("item_id").alias("other_item_id"))
    levels = [
        label_connected_components(
            _select_best_edges(edges, F.col("shared")).unionByName(self_loops)
        )
    ]
    for _ in range(merge_passes):
        community_edges = (
            relabel_edges(edges, levels[-1])
            .groupBy(*ITEM_PAIR_KEYS)
            .agg(F.sum("shared").alias("shared"))
        )
        edges, metrics = materialize_with_metrics(
            community_edges, weight=F.sum("shared")
        )
        levels.append(materialize(_find_modularity_merges(edges, metrics["weight"])))
    return assign_group_ids(resolve_labels(levels)).select(
        "item_id", F.col("group_id").alias("community_id")
    )


def _select_best_edges(edges: DataFrame, score: Column) -> DataFrame:
    return top_k(edges, ["item_id"], [score.desc(), "other_item_id"], 1).select(
        *ITEM_PAIR_KEYS
    )


def _find_modularity_merges(edges: DataFrame, total_weight: int | None) -> DataFrame:
    """Return (item_id, label) for a community graph, labelling each pair to be merged with its smaller ID."""
    degrees = materialize(
        edges.groupBy("item_id").agg(F.sum("shared").cast("double").alias("degree"))
    )
    edges_with_degrees = skew_join(
        edges.filter("item_id != other_item_id"), degrees, ["item_id"]
    )
    edges_with_degrees = skew_join(
        edges_with_degrees,
        degrees.toDF("other_item_id", "other_degree"),
        ["other_item_id"],
    )
    modularity_gain = F.col("shared") - F.col("degree") * F.col("other_degree") / F.lit(
        total_weight
    )
    mutual_best_pairs = (
        _select_best_edges(
            edges_with_degrees.filter(modularity_gain > 0), modularity_gain
        )
        .groupBy(
            F.greatest(*ITEM_PAIR_KEYS).alias("item_id"),
            F.least(*ITEM_PAIR_KEYS).alias("partner"),
        )
        .count()
        .filter("count = 2")
    )
    return degrees.join(mutual_best_pairs, "item_id", "left").select(
        "item_id", F.coalesce("partner", "item_id").alias("label")
    )
