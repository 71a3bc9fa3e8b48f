"""Validate ratings and aggregate them into cells, user histories and user means.

A *cell* aggregates all rows of one user-item pair:

    user_id, item_id
    rating             the maximum rating, used for scoring
    copies             the row count, used for co-occurrence
    sum_thousandths    the sum of the ratings in thousandths, used for the user's mean

Duplicate rows are partially aggregated before the shuffle and never reach downstream steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste import schemas
from cotaste.functions.numbers import THOUSAND, is_finite, to_thousandths
from cotaste.operators.skew import group_colocated
from cotaste.sources.scratch import materialize

USER_ITEM_KEYS = ["user_id", "item_id"]


def _is_valid_rating() -> Column:
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return rows with non-null ids and a finite rating. Zero and negative ratings are valid."""
    return schemas.enforce_schema(ratings, schemas.RATINGS).filter(_is_valid_rating())


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Return valid ratings with a non-null `rated_at`."""
    return schemas.enforce_schema(ratings, schemas.DATED_RATINGS).filter(
        _is_valid_rating() & F.col("rated_at").isNotNull()
    )


def get_rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that fail validation, with a `reason` column."""
    reason = (
        F.when(F.col("user_id").isNull(), "no user_id")
        .when(F.col("item_id").isNull(), "no item_id")
        .otherwise("no finite rating")
    )
    return (
        schemas.enforce_schema(ratings, schemas.RATINGS)
        .filter(~_is_valid_rating())
        .withColumn("reason", reason)
    )


def get_interactions(ratings: DataFrame) -> DataFrame:
    """Return (user_id, item_id) for every valid rating, including duplicates."""
    return filter_valid_ratings(ratings).select(*USER_ITEM_KEYS)


def rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into one cell per user-item pair."""
    unmerged_cells = filter_valid_ratings(ratings).withColumns(
        {"copies": F.lit(1), "sum_thousandths": to_thousandths(F.col("rating"))}
    )
    return merge_cells(unmerged_cells)


def materialize_rating_cells(ratings: DataFrame) -> DataFrame:
    """Materialize `rating_cells`, clustered by user. `ratings` is read more than once and should be a stored table."""
    return materialize(
        group_colocated(filter_valid_ratings(ratings), "user_id", rating_cells)
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Merge cells with the same user and item. Equivalent to aggregating all their source rows at once."""
    return cells.groupBy(*USER_ITEM_KEYS).agg(
        F.max("rating").alias("rating"),
        F.sum("copies").alias("copies"),
        F.sum("sum_thousandths").alias("sum_thousandths"),
    )


def compute_user_means(cells: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return (user_id, rating_rows, item_count, sum_thousandths, mean_rating) per user, plus any `extra_aggs`.

    The mean divides the sum of all ratings by the number of *distinct* items, so duplicates inflate it.
    """
    totals = cells.groupBy("user_id").agg(
        F.sum("copies").alias("rating_rows"),
        F.count("*").alias("item_count"),
        F.sum("sum_thousandths").alias("sum_thousandths"),
        *extra_aggs,
    )
    return totals.withColumn("mean_rating", mean_rating())


def mean_rating() -> Column:
    """Return an expression for a user's mean rating from `sum_thousandths` and `item_count`."""
    return F.col("sum_thousandths") / (F.col("item_count") * THOUSAND)


def count_item_raters(cells: DataFrame) -> DataFrame:
    """Count the distinct users who rated each item, returning (item_id, raters)."""
    return cells.groupBy("item_id").agg(F.count("*").alias("raters"))


def build_user_histories(cells: DataFrame) -> DataFrame:
    """Return (user_id, history_length, items), with every row's item id comma-separated in ascending order.

    Only distinct items are collected and sorted. Duplicates are expanded when the string is built.
    """

    def repeat_item_id(cell: Column) -> Column:
        item_id = cell.item_id.cast("string")
        return F.concat(
            F.repeat(F.concat(item_id, F.lit(",")), (cell.copies - 1).cast("int")),
            item_id,
        )

    sorted_cells = F.sort_array(F.collect_list(F.struct("item_id", "copies")))
    return cells.groupBy("user_id").agg(
        F.sum("copies").alias("history_length"),
        F.array_join(F.transform(sorted_cells, repeat_item_id), ",").alias("items"),
    )


def count_history_items(histories: DataFrame, key: str = "user_id") -> DataFrame:
    """Count each item's occurrences in the `items` arrays per `key`, returning (key, item_id, copies)."""
    exploded = histories.select(key, F.explode("items").alias("item_id"))
    return exploded.groupBy(key, "item_id").agg(F.count("*").alias("copies"))
