"""Validate rating changes and propagate them to cells, the co-occurrence matrix and published scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste import schemas
from cotaste.functions.numbers import is_finite, to_thousandths
from cotaste.operators.matrix import ITEM_PAIR_KEYS, symmetrize
from cotaste.operators.product import SparseProduct
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import skew_join
from cotaste.sources.scratch import materialize


def _rejection_reason() -> Column:
    """Return an expression for a change's rejection reason, which is null if the change is valid."""
    kind = F.col("kind")
    return (
        F.when(
            F.col("user_id").isNull() | F.col("item_id").isNull(), "an id is missing"
        )
        .when(
            kind.isNull() | ~kind.isin("set", "delete"),
            "kind is neither set nor delete",
        )
        .when((kind == "set") & ~is_finite(F.col("rating")), "sets no finite rating")
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that fail validation, with a `reason` column."""
    validated = schemas.enforce_schema(changes, schemas.RATING_CHANGES).withColumn(
        "reason", _rejection_reason()
    )
    return validated.filter(F.col("reason").isNotNull())


def from_latest_change(name: str) -> Column:
    """Return an aggregate that selects column `name` from the latest change by changed_at, then change_id."""
    return F.max_by(name, F.struct("changed_at", "change_id"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each user-item pair.

    The output columns are (user_id, item_id, changed_at, change_id, rating). A null rating marks a delete.
    """
    valid_changes = schemas.enforce_schema(changes, schemas.RATING_CHANGES).filter(
        _rejection_reason().isNull()
    )
    return (
        valid_changes.withColumn(
            "rating", F.when(F.col("kind") == "set", F.col("rating"))
        )
        .groupBy(*USER_ITEM_KEYS)
        .agg(
            *[
                from_latest_change(name).alias(name)
                for name in ("changed_at", "change_id", "rating")
            ]
        )
    )


def apply_changes(ratings: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `ratings`, returning (user_id, item_id, rating).

    A changed pair ends up with at most one row. Unchanged pairs keep all their rows, including duplicates.
    """
    unchanged = skew_join(
        ratings.select(*USER_ITEM_KEYS, "rating"),
        latest_changes.select(*USER_ITEM_KEYS),
        USER_ITEM_KEYS,
        "left_anti",
    )
    return unchanged.unionByName(
        latest_changes.filter(F.col("rating").isNotNull()).select(
            *USER_ITEM_KEYS, "rating"
        )
    )


def changes_to_cells(latest_changes: DataFrame) -> DataFrame:
    """Convert each pair's latest change to a rating cell. Deletes produce a cell with `copies` set to 0."""
    rating = F.col("rating")
    return latest_changes.select(
        *USER_ITEM_KEYS,
        rating,
        rating.isNotNull().cast("bigint").alias("copies"),
        to_thousandths(rating).alias("sum_thousandths"),
    )


def compute_matrix_delta(old_cells: DataFrame, changed_cells: DataFrame) -> DataFrame:
    """Return the (item_id, other_item_id, cooc) delta to add to the matrix when `changed_cells` are applied.

    `old_cells` only needs to cover users with changes. Each changed cell is paired with its user's other cells, so
    one new rating in a history of n items costs n products rather than n * n.
    """
    old_counts = old_cells.select(*USER_ITEM_KEYS, F.col("copies").alias("old"))
    counts = materialize(
        old_counts.join(
            changed_cells.select(*USER_ITEM_KEYS, "copies"), USER_ITEM_KEYS, "full"
        ).select(
            *USER_ITEM_KEYS,
            F.coalesce("old", F.lit(0)).alias("old"),
            F.coalesce("copies", "old").alias("new"),
        )
    )
    other_counts = counts.toDF("user_id", "other_item_id", "other_old", "other_new")
    pairs = SparseProduct(counts.filter("old != new"), other_counts, "user_id").terms()
    # Deduplicate pairs where both cells changed, since the join emits them in both orders.
    unique_pairs = pairs.filter("other_old = other_new OR item_id <= other_item_id")
    upper_triangle = unique_pairs.groupBy(
        F.least(*ITEM_PAIR_KEYS).alias("item_id"),
        F.greatest(*ITEM_PAIR_KEYS).alias("other_item_id"),
    ).agg(
        F.sum(
            F.col("new") * F.col("other_new") - F.col("old") * F.col("other_old")
        ).alias("cooc")
    )
    return symmetrize(upper_triangle.filter("cooc != 0"))


def diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return (user_id, item_id, score) for pairs that differ between two score tables. A null score marks a delete."""
    joined = old_scores.withColumnRenamed("score", "old_score").join(
        new_scores, USER_ITEM_KEYS, "full"
    )
    return joined.filter(~F.col("score").eqNullSafe(F.col("old_score"))).select(
        *USER_ITEM_KEYS, "score"
    )
