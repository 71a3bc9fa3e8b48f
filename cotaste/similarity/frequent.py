"""Frequent itemset mining for item pairs and triples.

An itemset is at most as frequent as any of its subsets (the Apriori property; Agrawal and Srikant, 1994), so
infrequent items and pairs are pruned before larger itemsets are generated. No frequent itemset is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.matrix import ITEM_PAIR_KEYS, count_shared_raters
from cotaste.operators.ratings import USER_ITEM_KEYS, count_item_raters
from cotaste.operators.skew import skew_join
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.scratch import materialize


def _filter_frequent_items(interactions: DataFrame, min_raters: int) -> DataFrame:
    frequent_items = (
        count_item_raters(interactions)
        .filter(F.col("raters") >= min_raters)
        .select("item_id")
    )
    return materialize(
        skew_join(
            interactions.select(*USER_ITEM_KEYS),
            frequent_items,
            ["item_id"],
            "left_semi",
        )
    )


def find_heavy_hitter_pairs(
    interactions: DataFrame, threshold_divisor: int = 5_000
) -> DataFrame:
    """Return (item_id, other_item_id, shared) for pairs with at least 1 / `threshold_divisor` of the total pair count.

    The total is derived from history lengths alone. Only items with enough raters to reach the threshold are
    paired, so the rest of the matrix is never computed and the counts are exact.
    """
    history_lengths = interactions.groupBy("user_id").count()
    ordered_pair_count = (
        history_lengths.agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0]
        or 0
    )
    min_shared = -(-ordered_pair_count // (2 * threshold_divisor))
    return count_shared_raters(_filter_frequent_items(interactions, min_shared)).filter(
        F.col("shared") >= min_shared
    )


def mine_association_rules(
    interactions: DataFrame, min_support: int = 20, min_confidence: float = 0.5
) -> DataFrame:
    """Return (first_item_id, second_item_id, then_item_id, support, confidence) for rules {first, second} -> then."""
    baskets = _filter_frequent_items(interactions, min_support)
    frequent_pairs = materialize(
        count_shared_raters(baskets).filter(F.col("shared") >= min_support)
    )

    user_pairs = self_join_groups(baskets, ["user_id"]).filter(
        "item_id < other_item_id"
    )
    frequent_user_pairs = skew_join(
        user_pairs, frequent_pairs.select(*ITEM_PAIR_KEYS), ITEM_PAIR_KEYS, "left_semi"
    ).select(
        "user_id",
        F.col("item_id").alias("lowest_item_id"),
        F.col("other_item_id").alias("item_id"),
    )
    frequent_triples = (
        self_join_groups(
            materialize(frequent_user_pairs), ["user_id", "lowest_item_id"]
        )
        .filter("item_id < other_item_id")
        .groupBy("lowest_item_id", *ITEM_PAIR_KEYS)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )

    low, middle, high = "lowest_item_id", *ITEM_PAIR_KEYS
    candidate_rules = F.array(
        F.array(low, middle, high),
        F.array(low, high, middle),
        F.array(middle, high, low),
    )
    rule_columns = ["first_item_id", "second_item_id", "then_item_id"]
    rules = frequent_triples.select(
        F.explode(candidate_rules).alias("rule"), "support"
    ).select(
        *[F.col("rule")[index].alias(name) for index, name in enumerate(rule_columns)],
        "support",
    )
    return (
        skew_join(
            materialize(rules),
            frequent_pairs.toDF(*rule_columns[:2], "shared"),
            rule_columns[:2],
        )
        .select(
            *rule_columns,
            "support",
            (F.col("support") / F.col("shared")).alias("confidence"),
        )
        .filter(F.col("confidence") >= min_confidence)
    )
