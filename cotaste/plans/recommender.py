"""High-level recommender API over a DataFrame of ratings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from cotaste.operators.matrix import (
    compute_cooccurrence,
    materialize_by_column,
    with_row_stats,
)
from cotaste.operators.ratings import rating_cells
from cotaste.operators.scoring import UNBOUNDED, IdBounds, score_candidates, score_items
from cotaste.operators.selection import (
    USER_TOTAL_COLUMNS,
    judged_scores,
    recommend_items,
)
from cotaste.sources.scratch import materialize


class Recommender:
    """Item-based collaborative filtering using co-occurrence counts.

    The ratings are read once and aggregated into rating cells. The matrix is built lazily and reused by later calls.
    """

    def __init__(self, cells: DataFrame):
        self.cells = cells

    @classmethod
    def from_ratings(cls, ratings: DataFrame) -> Recommender:
        """Create a recommender from (user_id, item_id, rating) rows.

        Rows with a missing id or without a finite rating are ignored.
        """
        return cls(materialize(rating_cells(ratings)))

    @cached_property
    def counts(self) -> DataFrame:
        """The symmetric co-occurrence matrix: (item_id, other_item_id, cooc)."""
        return materialize_by_column(compute_cooccurrence(self.cells))

    @cached_property
    def matrix(self) -> DataFrame:
        """The co-occurrence matrix with row statistics: (item_id, other_item_id, cooc, row_total, row_norm)."""
        return with_row_stats(self.counts, symmetric=True)

    def scores(
        self, bounds: IdBounds = UNBOUNDED, *, with_block: bool = False
    ) -> DataFrame:
        """Return (user_id, item_id, rated, score) for all items related to a user's history. See `score_items`."""
        return score_items(self.cells, self.matrix, bounds, with_block=with_block)

    def judged_scores(
        self,
        bounds: IdBounds = UNBOUNDED,
        *,
        totals: Sequence[str] = USER_TOTAL_COLUMNS,
    ) -> DataFrame:
        """Return the scores with the user's `totals` columns, `mean_rating` and a `recommended` flag."""
        return judged_scores(*bounds.restrict(self.cells, self.matrix), totals)

    def recommendations(self, bounds: IdBounds = UNBOUNDED) -> DataFrame:
        """Return (user_id, item_id, score) for scores that are at least the user's mean rating."""
        return recommend_items(*bounds.restrict(self.cells, self.matrix))

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add `score` to distinct (user_id, item_id) pairs without scoring any others."""
        return score_candidates(candidates, self.cells, self.matrix)
