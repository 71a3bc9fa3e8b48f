"""Item scoring: multiply the row-normalized co-occurrence matrix by each user's rating vector.

    raw(u, i) = sum over j of cooc(i, j) * rating(u, j) / row_total(i)

Items the user has not rated contribute nothing to the sum but still count toward the denominator. Only positive
raw scores are returned, rounded half-even to two decimals.

Functions in this module take rating cells (see `rating_cells`) and a matrix with a `row_total` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import THOUSAND, to_thousandths, divide_to_two_decimals
from cotaste.operators.matrix import ITEM_PAIR_KEYS
from cotaste.operators.product import SparseProduct
from cotaste.operators.ratings import USER_ITEM_KEYS
from cotaste.operators.skew import skew_join


@dataclass(frozen=True)
class IdBounds:
    """Restricts scoring to ids in the range [0, bound). `None` disables the filter.

    Out-of-range users and items still contribute to the matrix and to other items' sums, so the remaining scores
    are unaffected.
    """

    users: int | None = None
    items: int | None = None

    def restrict(
        self, cells: DataFrame, matrix: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Filter the rating cells by the user bound and the matrix rows by the item bound."""
        return _filter_by_id_bound(cells, "user_id", self.users), _filter_by_id_bound(
            matrix, "item_id", self.items
        )


UNBOUNDED = IdBounds()
# The fixed id ranges used by legacy runs.
LEGACY_BOUNDS = IdBounds(users=1_000, items=20_000)


def _filter_by_id_bound(rows: DataFrame, id_col: str, bound: int | None) -> DataFrame:
    return (
        rows
        if bound is None
        else rows.filter((F.col(id_col) >= 0) & (F.col(id_col) < bound))
    )


def build_rating_vectors(cells: DataFrame, *kept: str) -> DataFrame:
    """Return ratings as (user_id, other_item_id, thousandths) plus the `kept` columns, ready to join to the matrix."""
    return cells.select(
        "user_id",
        F.col("item_id").alias("other_item_id"),
        to_thousandths(F.col("rating")).alias("thousandths"),
        *kept,
    )


def term_value_expr() -> Column:
    """Return one term's contribution to a dot product, in thousandths."""
    return F.col("cooc") * F.col("thousandths")


def normalize_by_row_total(value_thousandths: Column) -> Column:
    """Divide a dot product or one of its terms by `row_total` and convert from thousandths, without rounding."""
    return F.try_divide(value_thousandths, F.col("row_total") * THOUSAND)


def build_score_terms(cells: DataFrame, matrix: DataFrame) -> DataFrame:
    """Join each matrix entry to every rating of its `other_item_id`."""
    return SparseProduct(build_rating_vectors(cells), matrix, "other_item_id").terms()


def compute_dot_products(
    cells: DataFrame,
    matrix: DataFrame,
    *extra_aggs: Column,
    with_block: bool = False,
    per_user: Sequence[str] = (),
) -> DataFrame:
    """Return (user_id, item_id, dot, rated) for every user-item pair with at least one term.

    `dot` is in thousandths. `rated` is derived from the matrix diagonal, which avoids joining all scores back to
    the ratings. `extra_aggs` are additional aggregates over the terms. Columns that describe a matrix row are
    passed through, as are the user-level columns of `cells` listed in `per_user`.
    """
    # Spark cannot prune a column once it is packed into arrays.
    pruned_matrix = matrix.drop("row_norm")
    return SparseProduct(
        build_rating_vectors(cells, *per_user), pruned_matrix, "other_item_id"
    ).aggregate(
        "user_id",
        ["item_id", *pruned_matrix.drop(*ITEM_PAIR_KEYS, "cooc").columns],
        F.sum(term_value_expr()).alias("dot"),
        F.max(F.col("item_id") == F.col("other_item_id")).alias("rated"),
        *extra_aggs,
        *[F.max(name).alias(name) for name in per_user],
        with_block=with_block,
    )


def filter_positive_scores(dot_products: DataFrame) -> DataFrame:
    """Keep dot products with a positive raw score. An external matrix may have a zero or negative `row_total`."""
    return dot_products.filter(F.col("dot") * F.signum("row_total") > 0)


def compute_rounded_scores(dot_products: DataFrame) -> DataFrame:
    """Keep rows with a positive raw score and add `score`, which may be 0.0 after rounding."""
    return filter_positive_scores(dot_products).withColumn(
        "score", divide_to_two_decimals(F.col("dot"), F.col("row_total"))
    )


def score_items(
    cells: DataFrame,
    matrix: DataFrame,
    bounds: IdBounds = UNBOUNDED,
    *,
    with_block: bool = False,
    per_user: Sequence[str] = (),
) -> DataFrame:
    """Return (user_id, item_id, rated, score) for all items that co-occur with an item in the user's history.

    `with_block` adds the user's `block`, so their scores can be ranked in the same task that aggregated them.
    `per_user` passes through user-level columns of `cells`, which avoids joining them to all scores.
    """
    dot_products = compute_dot_products(
        *bounds.restrict(cells, matrix), with_block=with_block, per_user=per_user
    )
    return compute_rounded_scores(dot_products).drop("dot", "row_total")


def build_candidate_terms(
    candidates: DataFrame, cells: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Return the dot product terms for the given distinct (user_id, item_id) pairs only.

    The cost scales with the candidates and their users' histories, not with the length of the matrix columns.
    """
    candidate_ratings = SparseProduct(
        candidates.select(*USER_ITEM_KEYS), build_rating_vectors(cells), "user_id"
    ).terms()
    return skew_join(candidate_ratings, matrix, ITEM_PAIR_KEYS, costly_rows=True)


def score_candidates(
    candidates: DataFrame, cells: DataFrame, matrix: DataFrame
) -> DataFrame:
    """Add `score` to distinct (user_id, item_id) pairs. Pairs without a positive raw score get null."""
    terms = build_candidate_terms(candidates, cells, matrix)
    dot_products = terms.groupBy(*USER_ITEM_KEYS, "row_total").agg(
        F.sum(term_value_expr()).alias("dot")
    )
    return candidates.join(
        compute_rounded_scores(dot_products).select(*USER_ITEM_KEYS, "score"),
        USER_ITEM_KEYS,
        "left",
    )


def predict_weighted_average(cells: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (user_id, item_id, support, prediction) for unrated items, using a raw count matrix.

    Normalizing by the counts of the rated items only keeps predictions on the rating scale (Sarwar et al.,
    2001). `support` is the number of rated items that contribute to the prediction.
    """
    dot_products = compute_dot_products(
        cells, counts, F.count("*").alias("support"), F.sum("cooc").alias("rated_total")
    )
    prediction = F.col("dot") / (F.col("rated_total") * THOUSAND)
    return dot_products.filter(~F.col("rated")).select(
        *USER_ITEM_KEYS, "support", prediction.alias("prediction")
    )
