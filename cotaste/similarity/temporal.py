"""Item-to-item signals based on rating timestamps. Rows without a rated_at are excluded."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.times import to_micros, time_bucket
from cotaste.operators.matrix import (
    ITEM_PAIR_KEYS,
    compute_cooccurrence,
    with_row_stats,
    with_weights,
)
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_timestamped_ratings
from cotaste.operators.skew import skew_join
from cotaste.sources.scratch import materialize

# User histories are sorted within time buckets of this duration.
_ORDERING_BUCKET_DURATION = timedelta(hours=1)


def compute_time_decayed_matrix(
    ratings: DataFrame, half_life: timedelta = timedelta(days=180)
) -> DataFrame:
    """Return (item_id, other_item_id, strength, weight), halving each rating's contribution every `half_life`.

    Age is measured from the latest rating, so the result does not depend on the run date.
    """
    timestamped = filter_timestamped_ratings(ratings).select(
        *USER_ITEM_KEYS, F.unix_micros("rated_at").alias("moment")
    )
    latest_micros = timestamped.agg(F.max("moment")).first()[0]
    weight = F.pow(0.5, (F.lit(latest_micros) - F.col("moment")) / to_micros(half_life))
    interactions = materialize(
        timestamped.groupBy(*USER_ITEM_KEYS).agg(F.sum(weight).alias("copies"))
    )
    matrix = with_weights(
        with_row_stats(materialize(compute_cooccurrence(interactions)))
    )
    return matrix.select(*ITEM_PAIR_KEYS, F.col("cooc").alias("strength"), "weight")


def sessionize_ratings(
    ratings: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return distinct (user_id, session, item_id). Inactivity longer than `gap` starts a new session.

    Rows are pre-aggregated into time buckets of width `gap`, which cannot contain a session boundary. The window
    then sorts each user's buckets, whose count is bounded by the time range regardless of the user's row count.
    """
    bucketed = materialize(
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS, time_bucket(F.col("rated_at"), gap).alias("slot"))
        .agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    )
    bucket_bounds = bucketed.groupBy("user_id", "slot").agg(
        F.unix_micros(F.min("first_at")).alias("start"),
        F.unix_micros(F.max("last_at")).alias("stop"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    with_gap_flags = bucket_bounds.withColumn(
        "after_pause", F.col("start") - F.lag("stop").over(user_window) > to_micros(gap)
    )
    sessions = with_gap_flags.select(
        "user_id", "slot", F.count_if("after_pause").over(user_window).alias("session")
    )
    joined = skew_join(
        bucketed.select(*USER_ITEM_KEYS, "slot"),
        materialize(sessions),
        ["user_id", "slot"],
    )
    return joined.select("user_id", "session", "item_id").distinct()


def compute_session_cooccurrence(
    ratings: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return (item_id, other_item_id, sessions), counting the sessions that contain both items."""
    session_items = materialize(sessionize_ratings(ratings, gap)).withColumn(
        "copies", F.lit(1)
    )
    return compute_cooccurrence(
        session_items, ["user_id", "session"]
    ).withColumnRenamed("cooc", "sessions")


def compute_item_transitions(ratings: DataFrame) -> DataFrame:
    """Return (item_id, next_item_id, transitions, probability) for consecutive items in users' first-rating order.

    To avoid sorting a whole history in one task, transitions are found within each time bucket, and then between
    the last item of one bucket and the first item of the next.
    """
    first_ratings = (
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS)
        .agg(F.min("rated_at").alias("rated_at"))
    )
    bucket_window = Window.partitionBy("user_id", "slice").orderBy(
        "rated_at", "item_id"
    )
    within_bucket_pairs = materialize(
        first_ratings.withColumn(
            "slice", time_bucket(F.col("rated_at"), _ORDERING_BUCKET_DURATION)
        ).select(
            *USER_ITEM_KEYS,
            "rated_at",
            F.lead("item_id").over(bucket_window).alias("other_item_id"),
            F.lag("item_id").over(bucket_window).isNull().alias("opens_slice"),
        )
    )
    is_last_in_bucket = F.col("other_item_id").isNull()
    next_boundary_item = F.lead("item_id").over(
        Window.partitionBy("user_id").orderBy("rated_at", "item_id")
    )
    cross_bucket_pairs = (
        within_bucket_pairs.filter(F.col("opens_slice") | is_last_in_bucket)
        .withColumn("next_end", next_boundary_item)
        .filter(is_last_in_bucket)
        .select("item_id", F.col("next_end").alias("other_item_id"))
    )
    counts = (
        within_bucket_pairs.select(*ITEM_PAIR_KEYS)
        .unionByName(cross_bucket_pairs)
        .dropna()
        .groupBy(*ITEM_PAIR_KEYS)
        .agg(F.count("*").alias("cooc"))
    )
    return with_weights(with_row_stats(materialize(counts))).select(
        "item_id",
        F.col("other_item_id").alias("next_item_id"),
        F.col("cooc").alias("transitions"),
        F.col("weight").alias("probability"),
    )
