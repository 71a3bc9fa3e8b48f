"""Approximate nearest-neighbour search for users, without a self-join on each item's raters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ranking import top_k, with_global_position
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import skew_join
from cotaste.operators.tiles import pack_tiles
from cotaste.settings import estimate_task_count
from cotaste.sources.scratch import materialize

# Number of MinHash values in each ordering's sort key.
_KEY_LENGTH = 8
# A 128-bit fingerprint shared by users with the same set of items.
_HISTORY_KEY_COLUMNS = ["digest", "second_digest"]


def find_similar_users(
    interactions: DataFrame, k: int = 5, orderings: int = 16, reach: int = 2
) -> DataFrame:
    """Return (user_id, other_user_id, jaccard) for each user's approximate `k` nearest neighbours by item set.

    Deduplicated histories are sorted `orderings` times by different MinHash keys, which places similar ones close
    together, as in an LSH forest (Bawa et al., 2005). Exact Jaccard similarity is computed for histories up to `reach`
    positions apart. Sorting has no buckets for a popular item to skew, so the work is linear in the number of users.
    """
    signatures = materialize(
        interactions.groupBy("user_id").agg(
            F.count("*").alias("size"),
            F.array(
                *[F.expr(f"min(hash({seed}, item_id))") for seed in range(orderings)]
            ).alias("minima"),
            *[
                F.expr(f"bit_xor(xxhash64({seed}, item_id)) AS {name}")
                for seed, name in enumerate(_HISTORY_KEY_COLUMNS)
            ],
        )
    )
    # Identify each history by its lowest user_id. Keeping k + 1 users leaves k after excluding self-matches.
    histories = materialize(
        top_k(signatures, _HISTORY_KEY_COLUMNS, ["user_id"], k + 1)
        .groupBy(*_HISTORY_KEY_COLUMNS, "size", "minima")
        .agg(
            F.min("user_id").alias("user_id"),
            F.collect_list("user_id").alias("members"),
        )
    )
    scored_pairs = _compute_jaccard(
        _find_sorted_neighbourhood_pairs(histories, orderings, reach),
        histories,
        interactions,
    )
    history_neighbours = materialize(
        _select_top_users_per_history(scored_pairs, histories, k + 1)
    )
    user_neighbours = skew_join(
        signatures.select("user_id", *_HISTORY_KEY_COLUMNS),
        history_neighbours,
        _HISTORY_KEY_COLUMNS,
    )
    return _top_k_neighbours(user_neighbours.filter("user_id != other_user_id"), k)


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    ranked = top_k(pairs, ["user_id"], [F.desc("jaccard"), "other_user_id"], k)
    return ranked.select("user_id", "other_user_id", "jaccard")


def _find_sorted_neighbourhood_pairs(
    histories: DataFrame, orderings: int, reach: int
) -> DataFrame:
    """Return distinct (user_id, other_user_id) pairs within `reach` positions in any ordering, lower ID first."""
    sort_keys = histories.withColumn(
        "ordering", F.explode(F.sequence(F.lit(0), F.lit(orderings - 1)))
    ).selectExpr(
        "xxhash64(ordering, minima[ordering]) AS key_0",
        *[
            f"minima[(ordering + {offset}) % {orderings}] AS key_{offset}"
            for offset in range(1, _KEY_LENGTH)
        ],
        "user_id",
    )
    ordered = with_global_position(sort_keys, sort_keys.columns).select(
        "user_id", "position"
    )
    successors = ordered.selectExpr(
        "user_id AS other_user_id",
        f"explode(sequence(position - {reach}, position - 1)) AS position",
    )
    pair_keys = ["user_id", "other_user_id"]
    pairs = ordered.join(successors, "position").filter("user_id != other_user_id")
    return (
        pairs.select(F.least(*pair_keys), F.greatest(*pair_keys))
        .toDF(*pair_keys)
        .distinct()
    )


def _compute_jaccard(
    candidates: DataFrame, histories: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Compute the exact `jaccard` of candidate pairs that share an item. Long histories are intersected by tile."""
    max_history_length, interaction_count = (
        histories.agg(F.max("size"), F.sum("size")).fillna(0).first()
    )
    history_items = skew_join(
        interactions.select(*USER_ITEM_KEYS),
        histories.select("user_id", "size"),
        ["user_id"],
    )
    tiles = pack_tiles(
        history_items,
        ["user_id", "size"],
        max_history_length,
        estimate_task_count(interactions.sparkSession, interaction_count),
    )
    item_lists = materialize(
        tiles.selectExpr("user_id", "size", "entries.item_id AS items")
    )
    intersection_size = F.sum(F.array_size(F.array_intersect("items", "other_items")))
    return (
        candidates.join(item_lists, "user_id")
        .join(
            item_lists.toDF("other_user_id", "other_size", "other_items"),
            "other_user_id",
        )
        .groupBy("user_id", "other_user_id")
        .agg(
            (
                intersection_size
                / (F.max("size") + F.max("other_size") - intersection_size)
            ).alias("jaccard")
        )
        .filter("jaccard > 0")
    )


def _select_top_users_per_history(
    scored_pairs: DataFrame, histories: DataFrame, k: int
) -> DataFrame:
    """For each history key, return the top `k` users from the most similar histories, including its own."""
    symmetric_pairs = scored_pairs.selectExpr(
        "stack(2, user_id, other_user_id, other_user_id, user_id) AS (user_id, other_user_id)",
        "jaccard",
    )
    self_pairs = histories.selectExpr(
        "user_id", "user_id AS other_user_id", "1d AS jaccard"
    )
    members = (
        _top_k_neighbours(symmetric_pairs.unionByName(self_pairs), k)
        .join(
            histories.selectExpr("user_id AS other_user_id", "members"), "other_user_id"
        )
        .withColumn("other_user_id", F.explode("members"))
    )
    return (
        _top_k_neighbours(members, k)
        .join(histories.select("user_id", *_HISTORY_KEY_COLUMNS), "user_id")
        .drop("user_id")
    )
