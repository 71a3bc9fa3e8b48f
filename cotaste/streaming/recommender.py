"""Streaming jobs that incrementally update the recommender's tables.

State is stored in tables of matrix cells rather than in one state row per user, so no user's history has to fit
in a single task, and each micro-batch is distributed across the cluster like a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.operators.matrix import prepare_external_matrix
from cotaste.operators.ratings import compute_user_means
from cotaste.plans.stored_recommender import StoredRecommender
from cotaste.sources.line_formats import RATING_LINES
from cotaste.sources.paths import join_path
from cotaste.sources.scratch import new_scratch_path, scratch_scope
from cotaste.sources.sorted_tables import write_sorted
from cotaste.sources.tables import overwrite_batch
from cotaste.sources.text import parse_and_materialize
from cotaste.sources.versioned import MergeTable, TableLayout
from cotaste.streaming.job import StreamJob

_PROFILES_LAYOUT = TableLayout(
    "user_id bigint, rating_rows bigint, items string, mean_rating double",
    keys=("user_id",),
)


class RecommenderStream(StreamJob):
    """Base class for streaming jobs that store their state in a `StoredRecommender`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.tables = StoredRecommender(spark, path)


class UserProfiles(RecommenderStream):
    """Maintains (user_id, rating_rows, items, mean_rating), upserting the users in each batch of ratings."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.profiles = MergeTable(spark, join_path(path, "profiles"), _PROFILES_LAYOUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.add_ratings(batch_id, batch_df)
        cells_df = self.tables.cells.read(
            batch_id, within=self.tables.users_of(batch_id)
        )
        item_ids_csv = F.concat_ws(",", F.sort_array(F.collect_list("item_id")))
        self.profiles.commit(
            batch_id, compute_user_means(cells_df, item_ids_csv.alias("items"))
        )

    def read(self) -> DataFrame:
        return self.profiles.read()


class LiveMatrix(RecommenderStream):
    """Maintains the co-occurrence matrix (item_id, other_item_id, cooc), adding only each batch's new pairs."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.add_ratings(batch_id, batch_df)
        self.tables.update_matrix(batch_id)

    def read(self) -> DataFrame:
        return self.tables.matrix.read()


class LiveRecommendations(LiveMatrix):
    """Maintains (user_id, item_id, score), also updating the matrix and user means as ratings arrive."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        super().process(batch_df, batch_id)
        self.tables.update_recommendations(batch_id)

    def read(self) -> DataFrame:
        return self.tables.recommendations.read()


class FixedMatrixRecommendations(RecommenderStream):
    """Maintains (user_id, item_id, score) from a stream of rating lines, scored against a supplied matrix."""

    def __init__(self, spark: SparkSession, path: str, matrix_df: DataFrame):
        super().__init__(spark, path)
        self._matrix = write_sorted(
            prepare_external_matrix(matrix_df),
            new_scratch_path(spark, "matrix"),
            ["other_item_id"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = parse_and_materialize(batch_df, RATING_LINES)
            overwrite_batch(
                parsed.rejected, join_path(self.path, "quarantine"), batch_id
            )
            self.tables.add_ratings(batch_id, parsed.rows)
        self.tables.update_recommendations(batch_id, self._matrix)

    def read(self) -> DataFrame:
        return self.tables.recommendations.read()
