"""Backtest nightly runs over the full rating history at roughly the cost of a single run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.numbers import to_thousandths
from cotaste.functions.times import utc_date
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from cotaste.operators.scoring import compute_rounded_scores, term_value_expr
from cotaste.operators.skew import SaltedJoiner, skew_join
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.scratch import materialize

_SIDE_PREFIXES = ("", "other_")


def replay_scores(ratings: DataFrame) -> DataFrame:
    """Return (user_id, item_id, first_day, rating, score) for each rated user-item pair.

    `first_day` is the UTC date on which the pair was first received, and `rating` is its highest rating that day.
    `score` is the point-in-time score from all rows received before that day, or null if they yield no score.

    This avoids building a matrix per day. A cell only increases on days when one of its two items is rated, so
    cumulative sums over those days give all its historical values. A pair's own rating also increments every cell
    needed to score it on its first day, so the row that increments a cell is also the one that reads its prior value.
    """
    daily_ratings = materialize(_aggregate_daily_ratings(ratings))
    pairs = self_join_groups(daily_ratings, ["user_id"]).withColumn(
        "added", F.col("copies") * F.col("other_copies")
    )
    row_increments = pairs.groupBy(
        "item_id", F.greatest("day", "other_day").alias("day")
    ).agg(F.sum(F.col("added").cast("decimal(38, 0)")).alias("added"))
    row_totals = materialize(
        row_increments.select(
            "item_id",
            "day",
            _sum_prior_days(["item_id"]).cast("double").alias("row_total"),
        )
    )

    # Keep each pair once, with the later entry on the left. The diagonal does not affect a first rating's score.
    left_key, right_key = (
        F.struct(
            F.col(f"{prefix}day").alias("day"), F.col(f"{prefix}item_id").alias("id")
        )
        for prefix in _SIDE_PREFIXES
    )
    unique_pairs = pairs.filter("item_id != other_item_id").filter(right_key < left_key)
    is_scoring_term = F.expr(
        "is_first AND other_day < day AND (other_next_day IS NULL OR day <= other_next_day)"
    )
    cell_increments = unique_pairs.select(
        F.least(*ITEM_PAIR_KEYS).alias("low"),
        F.greatest(*ITEM_PAIR_KEYS).alias("high"),
        "day",
        "added",
        F.when(is_scoring_term, F.col("user_id")).alias("user_id"),
        F.expr("item_id < other_item_id AS scores_low"),
        to_thousandths(F.col("other_highest")).alias("thousandths"),
    )
    terms = _add_prior_cooccurrence(cell_increments, ["low", "high"]).filter(
        "user_id IS NOT NULL AND cooc > 0"
    )
    dot_products = terms.groupBy(
        "user_id", F.expr("if(scores_low, low, high)").alias("item_id"), "day"
    ).agg(F.sum(term_value_expr()).alias("dot"))
    scores = compute_rounded_scores(
        skew_join(dot_products, row_totals, ["item_id", "day"], costly_rows=True)
    )
    first_ratings = daily_ratings.filter("is_first").selectExpr(
        *USER_ITEM_KEYS, "day AS first_day", "highest AS rating"
    )
    return first_ratings.join(
        scores.select(*USER_ITEM_KEYS, "score"), USER_ITEM_KEYS, "left"
    )


def _aggregate_daily_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user, item and date received.

    `copies` is that day's row count, and `highest` is the running maximum rating, valid until `next_day`.
    """
    user_item_window = Window.partitionBy(*USER_ITEM_KEYS).orderBy("day")
    return (
        filter_valid_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS, utc_date(F.col("received_at")).alias("day"))
        .agg(F.count("*").alias("copies"), F.max("rating").alias("highest"))
        .withColumns(
            {
                "highest": F.max("highest").over(user_item_window),
                "is_first": F.lag("day").over(user_item_window).isNull(),
                "next_day": F.lead("day").over(user_item_window),
            }
        )
    )


def _add_prior_cooccurrence(increments: DataFrame, keys: list[str]) -> DataFrame:
    """Add `cooc`, the sum of `added` for each row's cell over prior days. Hot keys are pre-aggregated by day."""
    hot_keys = SaltedJoiner.of(increments, keys).salts
    if hot_keys is None:
        return increments.withColumn("cooc", _sum_prior_days(keys))
    cold_rows = increments.join(hot_keys, keys, "left_anti")
    hot_rows = materialize(increments.join(hot_keys, keys, "left_semi"))
    daily_totals = hot_rows.groupBy(*keys, "day").agg(F.sum("added").alias("added"))
    prior_counts = materialize(
        daily_totals.select(*keys, "day", _sum_prior_days(keys).alias("cooc"))
    )
    return cold_rows.withColumn("cooc", _sum_prior_days(keys)).unionByName(
        skew_join(hot_rows, prior_counts, [*keys, "day"])
    )


def _sum_prior_days(keys: Sequence[str]) -> Column:
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("added").over(prior_days_window))
