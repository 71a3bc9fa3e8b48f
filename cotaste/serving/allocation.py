"""Offer allocation across all users, subject to per-user limits and per-item capacities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ranking import top_k, with_global_position
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.sources.scratch import (
    RollingCheckpoint,
    get_table_size,
    materialize,
    stored_result,
)

_MEETS_CUTOFF_EXPR = "last_score IS NULL OR score > last_score OR score = last_score AND user_id <= last_user_id"


@stored_result
def allocate_offers(
    candidates: DataFrame, capacities: DataFrame, per_user: int = 3
) -> DataFrame:
    """Greedily select (user_id, item_id, score) rows by descending score, within the user and item limits.

    Ties are broken by lowest user id, then item id. `capacities` holds (item_id, capacity), at least 1 for every item.

    The greedy algorithm is sequential, but deferred acceptance gives the same result in parallel (Khan et al., 2016).
    Each user requests their top candidates that meet the item cutoffs. An item at capacity raises its cutoff to its
    lowest-ranked accepted request. In each later iteration, only rejected users submit new requests, and only the
    requested items are re-ranked, until there are no rejections.
    """
    candidates = materialize(candidates.select(*USER_ITEM_KEYS, "score"))
    capacities = materialize(capacities)

    def build_requests(eligible_df: DataFrame) -> DataFrame:
        ranked_df = top_k(
            eligible_df, ["user_id"], [F.desc("score"), "item_id"], per_user
        )
        return ranked_df.select(*USER_ITEM_KEYS, "score", F.lit(True).alias("is_new"))

    request_checkpoint = RollingCheckpoint()
    cutoff_checkpoint = RollingCheckpoint()
    requests = build_requests(candidates)
    cutoffs = None
    while True:
        requests, _ = request_checkpoint.advance(requests)
        requested_items = materialize(
            requests.filter("is_new").select("item_id").distinct()
        )
        competing_requests = skew_join(
            requests.drop("is_new"), requested_items, ["item_id"], "left_semi"
        )
        updated_cutoffs = _compute_item_cutoffs(competing_requests, capacities)
        rejected_requests = skew_join(
            competing_requests, updated_cutoffs, ["item_id"]
        ).filter(f"NOT ({_MEETS_CUTOFF_EXPR})")
        rejected_users = materialize(rejected_requests.select("user_id").distinct())
        if not get_table_size(rejected_users).rows:
            return requests.select(*USER_ITEM_KEYS, "score")

        unchanged_cutoffs = (
            updated_cutoffs.limit(0)
            if cutoffs is None
            else size_aware_join(cutoffs, requested_items, ["item_id"], "left_anti")
        )
        cutoffs, _ = cutoff_checkpoint.advance(
            unchanged_cutoffs.unionByName(updated_cutoffs)
        )
        retry_candidates = skew_join(
            candidates, rejected_users, ["user_id"], "left_semi"
        )
        new_requests = build_requests(
            skew_join(retry_candidates, cutoffs, ["item_id"], "left").filter(
                _MEETS_CUTOFF_EXPR
            )
        )
        retained_requests = size_aware_join(
            requests, rejected_users, ["user_id"], "left_anti"
        )
        requests = retained_requests.withColumn("is_new", F.lit(False)).unionByName(
            new_requests
        )


@stored_result
def _compute_item_cutoffs(requests: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return (item_id, last_score, last_user_id) for items at capacity, ranking requests in one distributed sort."""
    ranked_df = with_global_position(requests, ["item_id", F.desc("score"), "user_id"])
    item_demand = ranked_df.groupBy("item_id").agg(
        F.min("position").alias("first"), F.count("*").alias("requests")
    )
    items_at_capacity = item_demand.join(capacities, "item_id").filter(
        "requests >= capacity"
    )
    cutoff_requests = ranked_df.join(
        items_at_capacity.selectExpr("first + capacity - 1 AS position"), "position"
    )
    return cutoff_requests.selectExpr(
        "item_id", "score AS last_score", "user_id AS last_user_id"
    )
