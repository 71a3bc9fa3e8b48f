"""Incremental, batch-by-batch maintenance of the recommender's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.errors import BatchOrderError
from cotaste.operators.changes import (
    changes_to_cells,
    compute_matrix_delta,
    diff_scores,
)
from cotaste.operators.matrix import compute_cooccurrence, compute_row_stats
from cotaste.operators.ratings import USER_ITEM_KEYS, merge_cells, rating_cells
from cotaste.operators.selection import recommend_items
from cotaste.operators.skew import lookup_join
from cotaste.plans.stored_ratings import ChangeLog
from cotaste.sources.paths import join_path
from cotaste.sources.scratch import scratch_scope, materialize
from cotaste.sources.sorted_tables import semi_join_with_pushdown
from cotaste.sources.versioned import MergeTable, TableLayout

_CELLS_LAYOUT = TableLayout(
    "user_id bigint, item_id bigint, rating double, copies bigint, sum_thousandths double",
    keys=("user_id", "item_id"),
    live="copies > 0",
)
_MATRIX_LAYOUT = TableLayout(
    "item_id bigint, other_item_id bigint, cooc bigint",
    keys=("item_id", "other_item_id"),
    merge=F.sum,
    live="cooc != 0",
)
# A secondary index of the cells sorted by item, and the matrix row statistics needed for scoring.
_RATERS_LAYOUT = TableLayout(
    "item_id bigint, user_id bigint, copies bigint",
    keys=("item_id", "user_id"),
    live="copies > 0",
)
_ROW_STATS_LAYOUT = TableLayout(
    "item_id bigint, row_total double, row_norm double", keys=("item_id",)
)
_RECOMMENDATIONS_LAYOUT = TableLayout(
    "user_id bigint, item_id bigint, score double",
    keys=("user_id", "item_id"),
    live="score IS NOT NULL",
)


class StoredRecommender:
    """Rating cells, co-occurrence matrix and recommendations persisted under one root path.

    Batch IDs increase monotonically. Each batch first updates the cells, via `add_ratings` or `apply_changes`, and
    is then propagated to the matrix and the recommendations. Each step commits once per ID, so a batch that fails
    at any point can safely be retried. Once it completes, every table matches a full rebuild.

    Every lookup uses its table's sort key, so a batch reads only the histories and matrix rows related to
    its changes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.cells = MergeTable(spark, join_path(path, "cells"), _CELLS_LAYOUT)
        self.matrix = MergeTable(spark, join_path(path, "matrix"), _MATRIX_LAYOUT)
        self.recommendations = MergeTable(
            spark, join_path(path, "recommendations"), _RECOMMENDATIONS_LAYOUT
        )
        self.log = ChangeLog(spark, path)
        self._raters = MergeTable(spark, join_path(path, "raters"), _RATERS_LAYOUT)
        self._rows = MergeTable(spark, join_path(path, "rows"), _ROW_STATS_LAYOUT)

    @scratch_scope()
    def add_ratings(self, batch_id: int, ratings: DataFrame) -> None:
        """Merge new ratings into the cells table."""
        cells = rating_cells(ratings)
        if not self.cells.is_first(batch_id):
            new_cells = materialize(cells)
            cells = merge_cells(
                new_cells.unionByName(
                    self.cells.read(
                        batch_id - 1, within=new_cells.select(*USER_ITEM_KEYS)
                    )
                )
            )
        self.cells.commit(batch_id, cells)

    def apply_changes(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert and delete cells, ignoring changes already applied or superseded by an earlier batch."""
        self.log.record(batch_id, changes)
        changed_keys = self.log.winners.differences(batch_id, "change_id").filter(
            "NOT old_change_id <=> new_change_id"
        )
        self.cells.commit(
            batch_id,
            changes_to_cells(
                self.log.winners.batch(batch_id).join(
                    changed_keys, USER_ITEM_KEYS, "left_semi"
                )
            ),
        )

    def users_of(self, batch_id: int) -> DataFrame:
        """Return the distinct user IDs in the cells written by a batch."""
        return self.cells.batch(batch_id).select("user_id").distinct()

    @scratch_scope()
    def update_matrix(self, batch_id: int) -> None:
        """Apply the co-occurrence delta from the batch's cells to the matrix."""
        if not self._is_due(self.matrix, batch_id):
            return
        if self.matrix.is_first(batch_id):
            delta = compute_cooccurrence(self.cells.read(batch_id))
        else:
            old_cells = self.cells.read(batch_id - 1, within=self.users_of(batch_id))
            delta = compute_matrix_delta(old_cells, self.cells.batch(batch_id))
        self.matrix.commit(batch_id, delta)

    @scratch_scope()
    def update_recommendations(
        self, batch_id: int, fixed_matrix: DataFrame | None = None
    ) -> None:
        """Upsert and delete recommendations for every user the batch may affect.

        Scoring uses the stored matrix unless `fixed_matrix` overrides it. An override must be passed for every
        batch, must be ready for scoring, and should ideally be sorted by other_item_id.
        """
        if not self._is_due(self.recommendations, batch_id):
            return
        if fixed_matrix is None:
            self.update_matrix(batch_id)
        if self.recommendations.is_first(batch_id):
            matrix = (
                self._index_everything(batch_id)
                if fixed_matrix is None
                else fixed_matrix
            )
            self.recommendations.commit(
                batch_id, recommend_items(self.cells.read(batch_id), matrix)
            )
            return

        affected_users = materialize(
            self._index_changes(batch_id)
            if fixed_matrix is None
            else self.users_of(batch_id)
        )
        cells = materialize(self.cells.read(batch_id, within=affected_users))
        rated_items = materialize(cells.select("item_id").distinct())
        if fixed_matrix is None:
            submatrix = self._columns(batch_id, rated_items)
        else:
            submatrix = materialize(
                semi_join_with_pushdown(
                    fixed_matrix, rated_items.toDF("other_item_id"), "other_item_id"
                )
            )
        recomputed = recommend_items(cells, submatrix)
        published = self.recommendations.read(batch_id - 1, within=affected_users)
        self.recommendations.commit(batch_id, diff_scores(published, recomputed))

    def _is_due(self, table: MergeTable, batch_id: int) -> bool:
        """Return whether the table has yet to commit this batch.

        Raises BatchOrderError if an earlier batch was skipped, which would permanently corrupt the table.
        """
        previous_batch_id = self.cells.batch_before(batch_id)
        if table.batch_before(batch_id) not in (None, previous_batch_id):
            raise BatchOrderError(
                f"batch {previous_batch_id} must be carried through before batch {batch_id}"
            )
        return not table.has_batch(batch_id)

    def _index_everything(self, batch_id: int) -> DataFrame:
        """Initialize the rater index and row statistics, and return the full matrix ready for scoring."""
        cooccurrence = self.matrix.read(batch_id)
        self._raters.commit(batch_id, self.cells.read(batch_id))
        self._rows.commit(batch_id, compute_row_stats(cooccurrence))
        return lookup_join(cooccurrence, self._rows.read(batch_id), ["item_id"])

    def _index_changes(self, batch_id: int) -> DataFrame:
        """Update the rater index and row statistics for a batch, and return the users it may affect.

        These are the batch's own users, plus anyone who rated an item that has or had an entry in a changed matrix row.
        """
        delta = self.matrix.batch(batch_id)
        changed_rows = materialize(
            self.matrix.read(batch_id, within=delta.select("item_id").distinct())
        )
        self._raters.commit(batch_id, self.cells.batch(batch_id))
        self._rows.commit(batch_id, compute_row_stats(changed_rows))
        affected_items = materialize(
            changed_rows.unionByName(delta)
            .select(F.col("other_item_id").alias("item_id"))
            .distinct()
        )
        raters = self._raters.read(batch_id, within=affected_items).select("user_id")
        return raters.unionByName(self.users_of(batch_id)).distinct()

    def _columns(self, batch_id: int, items: DataFrame) -> DataFrame:
        """Return the matrix columns for the given items, ready for scoring.

        The matrix is symmetric, so this reads the items' rows and transposes them.
        """
        submatrix = materialize(
            self.matrix.read(batch_id, within=items).toDF(
                "other_item_id", "item_id", "cooc"
            )
        )
        row_stats = materialize(
            self._rows.read(
                batch_id, within=materialize(submatrix.select("item_id").distinct())
            )
        )
        return lookup_join(submatrix, row_stats, ["item_id"])
