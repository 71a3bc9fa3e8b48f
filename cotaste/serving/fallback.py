"""Popularity fallback: pad each user's personalized recommendations with popular items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ranking import top_k, with_global_position
from cotaste.operators.ratings import USER_ITEM_KEYS, count_item_raters
from cotaste.operators.skew import skew_join
from cotaste.plans.recommender import Recommender
from cotaste.settings import TILE_SIZE
from cotaste.sources.scratch import materialize


def get_popular_candidates(
    cells: DataFrame, users: DataFrame, excluded_items: DataFrame, k: int
) -> DataFrame:
    """Return (user_id, item_id, position) for at least the `k` most popular items not excluded for each user.

    For a user with n excluded items, the top n + k by popularity contain k eligible ones. Scanning only that prefix
    keeps the work linear without missing candidates. Long scans are split into chunks and distributed across tasks.
    """
    popularity_ranking = with_global_position(
        count_item_raters(cells), [F.desc("raters"), "item_id"]
    ).drop("raters")
    scan_depths = users.join(
        excluded_items.groupBy("user_id").count(), "user_id", "left"
    ).select("user_id", (F.coalesce("count", F.lit(0)) + k).alias("depth"))
    chunk_size = TILE_SIZE.get(cells.sparkSession)
    chunk_positions = F.sequence(
        "start", F.least("depth", F.col("start") + chunk_size - 1)
    )
    positions = (
        scan_depths.withColumn(
            "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(chunk_size)))
        )
        .repartition("user_id", "start")
        .select("user_id", F.explode(chunk_positions).alias("position"))
    )
    return skew_join(positions, popularity_ranking, ["position"]).join(
        excluded_items, USER_ITEM_KEYS, "left_anti"
    )


def fill_with_popular(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return (user_id, rank, item_id, origin) with `k` items per user in `ratings`, or fewer if items run out."""
    recommender = Recommender.from_ratings(ratings)
    personalized_df = materialize(
        top_k(
            recommender.recommendations(), ["user_id"], [F.desc("score"), "item_id"], k
        )
    )
    users = materialize(ratings.select("user_id").dropna().distinct())
    excluded_items = recommender.cells.select(*USER_ITEM_KEYS).unionByName(
        personalized_df.select(*USER_ITEM_KEYS)
    )
    popular_df = get_popular_candidates(recommender.cells, users, excluded_items, k)

    candidates = personalized_df.select(
        *USER_ITEM_KEYS, F.lit("personal").alias("origin"), F.col("rank").alias("place")
    ).unionByName(
        popular_df.select(
            *USER_ITEM_KEYS,
            F.lit("popular").alias("origin"),
            (F.col("position") + k).alias("place"),
        )
    )
    return top_k(candidates, ["user_id"], ["place"], k).select(
        "user_id", "rank", "item_id", "origin"
    )
