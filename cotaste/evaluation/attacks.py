"""Detect shilling attacks: groups of accounts that promote or demote the same items together.

A single extreme rating is not evidence of an attack. Lockstep behaviour, however, is rare among genuine users:
the same accounts give the same extreme rating to several items, disagreeing with the other raters and often
within days of each other (Beutel et al., 2013).

A crowd that targets a single item produces no lockstep pairs, so it is detected as a burst instead: far more
ratings within hours than the item usually receives, with a mean well above or below its other ratings.

Votes are self-joined per account, never per item, so popular items stay cheap to process.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.times import time_bucket
from cotaste.graph.components import label_connected_components, assign_group_ids
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from cotaste.operators.skew import skew_join
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.scratch import materialize

# Sentinel period for comparing votes regardless of time.
_ALL_TIME_PERIOD = -(2**62)
_VOTE_COLUMNS = ["period", "item_id", "pushes"]
_VOTE_PAIR_COLUMNS = [*_VOTE_COLUMNS, "other_item_id", "other_pushes"]
# Pseudo-count that smooths an item's baseline rating towards the global mean, since small samples are noisy.
_PRIOR_RATINGS = 5


@dataclass(frozen=True)
class AttackDetectionConfig:
    """Thresholds for attack detection.

    high, low: a rating >= `high` is a vote for an item, and a rating <= `low` is a vote against it.
    burst: votes at most this far apart always share a period.
    min_accounts, min_overlap: two votes are in lockstep if at least `min_accounts` accounts cast both and the
        Jaccard similarity of their voters is at least `min_overlap`, within one period or over all time.
    min_shift: minimum average difference between a flagged group's ratings of its targets and everyone else's.
    min_slow_accounts, min_slow_cohesion: minimum size and cohesion (fraction of all possible votes cast on its
        targets) to flag a group without a burst, since its members may simply have similar preferences.
    crowd_span, min_crowd, min_crowd_shift: a crowd is at least `min_crowd` accounts that, within `crowd_span`,
        rate an item at least `min_crowd_shift` from its other ratings, all in the same direction. A crowd is
        flagged regardless of what else it rates.
    min_surprise: minimum z-score of both a burst's rating count and its mean, relative to the item's baseline.
    """

    high: float = 5.0
    low: float = 1.0
    burst: timedelta = timedelta(days=7)
    min_accounts: int = 5
    min_overlap: float = 0.5
    min_shift: float = 1.0
    min_slow_accounts: int = 10
    min_slow_cohesion: float = 0.9
    crowd_span: timedelta = timedelta(days=1)
    min_crowd: int = 10
    min_crowd_shift: float = 0.6
    min_surprise: float = 4.0


def detect_attacks(
    ratings: DataFrame, config: AttackDetectionConfig = AttackDetectionConfig()
) -> DataFrame:
    """Return one row per account in each group that votes in lockstep or rates as a crowd.

    The columns are group_id (the smallest member ID), user_id, accounts, in_burst, pushed_items and
    marked_down_items (counts of target items, on which at least `min_accounts` members voted the same way), shift,
    cohesion and flagged. Unflagged groups, such as fans of one series, are included for manual review.
    """
    deduplicated_ratings = materialize(
        filter_valid_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.avg("rating").alias("rating"), F.max("rated_at").alias("rated_at"))
    )
    is_push = F.col("rating") >= config.high
    extreme_votes = deduplicated_ratings.filter(
        is_push | (F.col("rating") <= config.low)
    ).withColumn("pushes", is_push)
    crowd_votes = _find_crowd_votes(deduplicated_ratings, config)
    lockstep_edges = _find_lockstep_accounts(extreme_votes, config).select(
        "user_id", "anchor", "period"
    )
    crowd_edges = crowd_votes.select(
        "user_id", "anchor", "period", F.lit(True).alias("in_crowd")
    )
    members = materialize(
        _group_accounts(
            lockstep_edges.withColumn("in_crowd", F.lit(False)).unionByName(crowd_edges)
        )
    )
    votes = extreme_votes.unionByName(
        crowd_votes.select(*extreme_votes.columns)
    ).distinct()

    majority_flags = [
        (F.avg(F.col(name).cast("int")) >= 0.5).alias(name)
        for name in ("in_burst", "in_crowd")
    ]
    group_stats = (
        members.groupBy("group_id")
        .agg(F.count("*").alias("accounts"), *majority_flags)
        .join(
            _compute_target_stats(
                members, materialize(votes), deduplicated_ratings, config
            ),
            "group_id",
        )
    )
    cohesion = F.col("votes_per_target") / F.col("accounts")
    is_large_and_cohesive = (F.col("accounts") >= config.min_slow_accounts) & (
        cohesion >= config.min_slow_cohesion
    )
    is_flagged = F.col("in_crowd") | (
        (F.col("shift") >= config.min_shift)
        & (F.col("in_burst") | is_large_and_cohesive)
    )
    classified_groups = materialize(
        group_stats.withColumns({"cohesion": cohesion, "flagged": is_flagged}).drop(
            "votes_per_target", "in_crowd"
        )
    )
    return skew_join(
        members.select("group_id", "user_id"), classified_groups, ["group_id"]
    )


def remove_attacker_ratings(ratings: DataFrame, attacks: DataFrame) -> DataFrame:
    """Drop all ratings from accounts flagged by `detect_attacks`."""
    flagged_users = attacks.filter("flagged").select("user_id")
    return skew_join(ratings, flagged_users, ["user_id"], "left_anti").select(
        *ratings.columns
    )


def _find_lockstep_accounts(
    votes: DataFrame, config: AttackDetectionConfig
) -> DataFrame:
    """Return each lockstep vote pair, with one row per account that cast both votes."""
    # Each period spans two time buckets, so adjacent periods overlap and no burst is split by a boundary.
    bucket = time_bucket(F.col("rated_at"), config.burst)
    periods = F.explode(F.array(F.lit(_ALL_TIME_PERIOD), bucket - 1, bucket)).alias(
        "period"
    )
    period_votes = votes.select(*USER_ITEM_KEYS, "pushes", periods).dropna()
    voter_counts = (
        period_votes.groupBy(*_VOTE_COLUMNS)
        .agg(F.count("*").alias("voters"))
        .filter(F.col("voters") >= config.min_accounts)
    )
    vote_pairs = self_join_groups(
        materialize(skew_join(period_votes, voter_counts, _VOTE_COLUMNS)),
        ["user_id", "period"],
    ).filter("item_id < other_item_id")

    shared_voters = F.col("count")
    jaccard = shared_voters / (F.col("voters") + F.col("other_voters") - shared_voters)
    lockstep_pairs = (
        vote_pairs.groupBy(*_VOTE_PAIR_COLUMNS, "voters", "other_voters")
        .agg(F.count("*").alias("count"), F.min("user_id").alias("anchor"))
        .filter(
            (shared_voters >= config.min_accounts) & (jaccard >= config.min_overlap)
        )
    )
    return materialize(
        skew_join(
            vote_pairs,
            materialize(lockstep_pairs.select(*_VOTE_PAIR_COLUMNS, "anchor")),
            _VOTE_PAIR_COLUMNS,
        )
    )


def _find_crowd_votes(ratings: DataFrame, config: AttackDetectionConfig) -> DataFrame:
    """Return the ratings in each crowd, with `period`, `pushes` and the crowd's smallest user ID as `anchor`."""
    bucket = time_bucket(F.col("rated_at"), config.crowd_span)
    global_stats = (
        ratings.agg(
            F.avg("rating"), F.stddev_pop("rating"), F.max(bucket) - F.min(bucket)
        )
        .fillna(0)
        .first()
    )
    global_mean = global_stats[0]
    global_stddev = global_stats[1]
    other_period_count = max(global_stats[2] / 2, 1)
    period_ratings = ratings.withColumn(
        "period", F.explode(F.array(bucket - 1, bucket))
    ).dropna(subset="period")
    item_stats = materialize(
        ratings.groupBy("item_id").agg(
            F.count("*").alias("raters"), F.sum("rating").alias("rating_sum")
        )
    )
    period_stats = period_ratings.groupBy("item_id", "period").agg(
        F.count("*").alias("size"), F.avg("rating").alias("mean")
    )

    size = F.col("size")
    other_count = F.col("raters") - F.col("size")
    expected_size = other_count / other_period_count
    baseline_mean = (
        F.col("rating_sum") - size * F.col("mean") + global_mean * _PRIOR_RATINGS
    ) / (other_count + _PRIOR_RATINGS)
    total_shift = F.abs(F.col("mean") - baseline_mean) * size
    bursts = (
        skew_join(
            materialize(period_stats.filter(size >= config.min_crowd)),
            item_stats,
            ["item_id"],
        )
        .filter(size - expected_size >= F.sqrt(expected_size) * config.min_surprise)
        .filter(total_shift >= F.sqrt(size) * global_stddev * config.min_surprise)
        .filter(total_shift >= (size - expected_size) * config.min_crowd_shift)
        .select(
            "item_id",
            "period",
            baseline_mean.alias("usual"),
            (F.col("mean") > baseline_mean).alias("pushes"),
        )
    )
    shift = F.expr("if(pushes, rating - usual, usual - rating)")
    votes = materialize(
        skew_join(period_ratings, materialize(bursts), ["item_id", "period"]).filter(
            shift >= config.min_crowd_shift
        )
    )
    crowds = votes.groupBy("item_id", "period").agg(
        F.min("user_id").alias("anchor"), F.count("*").alias("size")
    )
    return materialize(
        skew_join(
            votes,
            materialize(crowds.filter(size >= config.min_crowd)),
            ["item_id", "period"],
        )
    )


def _group_accounts(edges: DataFrame) -> DataFrame:
    """Return (user_id, group_id, in_burst, in_crowd), grouping by connected components of user-anchor edges."""
    labels = label_connected_components(
        edges.select("user_id", "anchor").toDF(*ITEM_PAIR_KEYS)
    )
    groups = assign_group_ids(labels).select(
        F.col("item_id").alias("user_id"), "group_id"
    )
    user_flags = edges.groupBy("user_id").agg(
        F.max(F.col("period") != _ALL_TIME_PERIOD).alias("in_burst"),
        F.max("in_crowd").alias("in_crowd"),
    )
    return groups.join(user_flags, "user_id")


def _compute_target_stats(
    members: DataFrame,
    votes: DataFrame,
    ratings: DataFrame,
    config: AttackDetectionConfig,
) -> DataFrame:
    """Compare each group's votes on its target items with those items' other ratings.

    The mean of the other ratings is smoothed by counting the global mean as one extra rating.
    """
    targets = (
        skew_join(votes, members, ["user_id"])
        .groupBy("group_id", "item_id", "pushes")
        .agg(F.count("*").alias("votes"), F.sum("rating").alias("vote_sum"))
        .filter(F.col("votes") >= config.min_accounts)
    )
    item_stats = ratings.groupBy("item_id").agg(
        F.count("*").alias("raters"), F.sum("rating").alias("rating_sum")
    )
    global_mean = F.lit(ratings.agg(F.avg("rating")).first()[0])
    baseline_mean = (F.col("rating_sum") - F.col("vote_sum") + global_mean) / (
        F.col("raters") - F.col("votes") + 1
    )
    lift = F.col("vote_sum") / F.col("votes") - baseline_mean
    return (
        skew_join(materialize(targets), item_stats, ["item_id"])
        .groupBy("group_id")
        .agg(
            F.count_if("pushes").alias("pushed_items"),
            F.count_if(~F.col("pushes")).alias("marked_down_items"),
            F.avg(F.when(F.col("pushes"), lift).otherwise(-lift)).alias("shift"),
            F.avg("votes").alias("votes_per_target"),
        )
    )
