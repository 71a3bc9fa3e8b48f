"""Pruning and approximation methods for datasets where counting all item pairs is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.numbers import hashed_uniform
from cotaste.operators.matrix import ITEM_PAIR_KEYS, symmetrize, count_shared_raters
from cotaste.operators.product import SparseProduct
from cotaste.operators.ranking import top_k
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import choose_join_strategy, size_aware_join, skew_join
from cotaste.similarity.measures import set_cosine_expr
from cotaste.sources.scratch import materialize

# Loosens pruning bounds slightly so that floating-point error cannot drop a valid pair.
_SAFETY_FACTOR = 1 - 1e-9


def find_similar_items(interactions: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """Return (item_id, other_item_id, cosine) for exactly the pairs whose rater-set cosine is at least `min_cosine`.

    Only pairs from `generate_candidate_pairs` are counted, each by looking up the raters of its less popular item.
    """
    candidates = materialize(
        generate_candidate_pairs(interactions, min_cosine)
        .select(*ITEM_PAIR_KEYS, "raters", "other_raters")
        .distinct()
    )
    candidate_raters = SparseProduct(
        candidates, interactions.select(*USER_ITEM_KEYS), "item_id"
    ).terms()
    join_keys = ["user_id", "other_item_id"]
    shared_raters = size_aware_join(
        candidate_raters,
        interactions.select(*USER_ITEM_KEYS).toDF(*join_keys),
        join_keys,
        "left_semi",
    )
    overlaps = shared_raters.groupBy(*ITEM_PAIR_KEYS, "raters", "other_raters").agg(
        F.count("*").alias("shared")
    )
    cosines = overlaps.select(
        F.least(*ITEM_PAIR_KEYS), F.greatest(*ITEM_PAIR_KEYS), set_cosine_expr()
    ).toDF(*ITEM_PAIR_KEYS, "cosine")
    return cosines.filter(F.col("cosine") >= min_cosine)


def generate_candidate_pairs(interactions: DataFrame, min_cosine: float) -> DataFrame:
    """Return candidate rows with (item_id, other_item_id, raters, other_raters), at least one per similar pair.

    Uses prefix filtering (Bayardo et al., 2007). With t = `min_cosine`, a similar pair shares at least a fraction t
    of its less popular item's raters and t * t of the other's. Under a global rater ordering, their prefixes of
    relative length 1 - t and 1 - t * t must therefore overlap. Users with long histories would generate the most
    pairs, so they sort last and rarely fall in a prefix. Items are also bucketed into popularity bands, since an
    item with over 1 / (t * t) times the raters of another cannot be similar to it.
    """
    threshold = min_cosine * _SAFETY_FACTOR
    history_lengths = materialize(
        interactions.groupBy("user_id").agg(F.count("*").alias("length"))
    )
    with_lengths = materialize(
        skew_join(interactions.select(*USER_ITEM_KEYS), history_lengths, ["user_id"])
    )
    item_window = Window.partitionBy("item_id")
    preceding_raters = F.sum("count").over(item_window.orderBy("length")) - F.col(
        "count"
    )
    counts = with_lengths.groupBy("item_id", "length").count()
    ranks = counts.select(
        "item_id",
        "length",
        preceding_raters.alias("before"),
        F.sum("count").over(item_window).alias("raters"),
    )
    prefix_ranks = materialize(
        ranks.filter(F.col("before") <= F.col("raters") * (1 - threshold**2))
    )
    prefixes = materialize(skew_join(with_lengths, prefix_ranks, ["item_id", "length"]))

    band = F.floor(F.log(1 / threshold**2, "raters"))
    short_prefixes = prefixes.filter(
        F.col("before") <= F.col("raters") * (1 - threshold)
    ).select(F.xxhash64("user_id", band).alias("meeting"), "item_id", "raters")
    join_key = F.explode(
        F.array(F.xxhash64("user_id", band), F.xxhash64("user_id", band - 1))
    )
    long_prefixes = prefixes.select(join_key, "item_id", "raters").toDF(
        "meeting", "other_item_id", "other_raters"
    )
    pairs = SparseProduct(short_prefixes, long_prefixes, "meeting").terms()
    is_ordered = F.expr(
        "raters < other_raters OR raters = other_raters AND item_id < other_item_id"
    )
    return pairs.filter(
        is_ordered & (F.col("raters") >= F.col("other_raters") * threshold**2)
    )


def estimate_item_reach(
    interactions: DataFrame, precision_bits: int = 13, long_history: int = 64
) -> DataFrame:
    """Return (item_id, reach), the approximate count of users who rated the item or one sharing a rater with it.

    Builds a HyperLogLog sketch of each item's raters and merges the sketches of neighbouring items; 13 bits give an
    error of about 1%. Histories longer than `long_history` skip the self-join. Their items' sketches are merged once
    per user and joined back to each item, which covers the same neighbours at linear cost.
    """
    user_items = interactions.select(*USER_ITEM_KEYS)
    sketches = materialize(
        user_items.groupBy("item_id").agg(
            F.hll_sketch_agg("user_id", precision_bits).alias("sketch")
        )
    )
    sketch_union = F.hll_union_agg("sketch")
    heavy_users = materialize(
        user_items.groupBy("user_id")
        .count()
        .filter(F.col("count") > long_history)
        .drop("count")
    )
    join_strategy = choose_join_strategy(user_items, heavy_users, ["user_id"])

    edges = materialize(
        symmetrize(
            count_shared_raters(
                join_strategy.join(user_items, heavy_users, "left_anti")
            ).select(*ITEM_PAIR_KEYS)
        )
    )
    neighbour_sketches = skew_join(
        edges, sketches.toDF("other_item_id", "sketch"), ["other_item_id"]
    )

    heavy_user_items = join_strategy.join(user_items, heavy_users, "left_semi")
    user_sketches = materialize(
        skew_join(heavy_user_items, sketches, ["item_id"])
        .groupBy("user_id")
        .agg(sketch_union.alias("sketch"))
    )
    long_history_sketches = skew_join(heavy_user_items, user_sketches, ["user_id"])

    return (
        sketches.unionByName(neighbour_sketches.select("item_id", "sketch"))
        .unionByName(long_history_sketches.select("item_id", "sketch"))
        .groupBy("item_id")
        .agg(F.hll_sketch_estimate(sketch_union).alias("reach"))
    )


def sample_histories(
    interactions: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return (user_id, item_id, rating, keep_probability) for a uniform, deterministic sample of each user's items."""
    with_draws = interactions.select(
        *USER_ITEM_KEYS, "rating", hashed_uniform(seed, *USER_ITEM_KEYS).alias("draw")
    )
    sampled = top_k(with_draws, ["user_id"], ["draw", "item_id"], sample_size)
    probabilities = interactions.groupBy("user_id").agg(
        F.least(F.lit(1.0), sample_size / F.count("*")).alias("keep_probability")
    )
    return sampled.join(probabilities, "user_id").select(
        *USER_ITEM_KEYS, "rating", "keep_probability"
    )
