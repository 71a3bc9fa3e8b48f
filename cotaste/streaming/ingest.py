"""Streaming jobs that parse, deduplicate and upsert incoming ratings."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cotaste.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings, rating_cells
from cotaste.plans.stored_ratings import StoredRatings
from cotaste.sources.line_formats import RATING_LINES
from cotaste.sources.paths import join_path
from cotaste.sources.scratch import scratch_scope
from cotaste.sources.tables import read_batches, overwrite_batch
from cotaste.sources.text import parse_and_materialize
from cotaste.streaming.job import StreamJob

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking this metric costs an extra read on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class RatingIngest(StreamJob):
    """Parses a (file_name, line) stream into a typed table and a quarantine table. Preserves `line_id` if present."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            parsed = parse_and_materialize(batch_df, RATING_LINES)
            overwrite_batch(
                parsed.rejected, join_path(self.path, "quarantine"), batch_id
            )
            overwrite_batch(parsed.rows, join_path(self.path, "ratings"), batch_id)

    def read(self) -> DataFrame:
        schema = "line_id bigint, file_name string, user_id bigint, item_id bigint, rating double"
        return read_batches(self.spark, join_path(self.path, "ratings"), schema)

    def quarantined(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        schema = "line_id bigint, file_name string, line string, reason string"
        return read_batches(self.spark, join_path(self.path, "quarantine"), schema)


class RatingDeduplicator(StreamJob):
    """Appends each distinct (user_id, item_id, rating, rated_at) once, no matter how late its duplicates arrive.

    This rules out a watermark, so the state holds every rating and is stored on disk. An aggregation is used
    instead of `dropDuplicates`, which would shuffle all duplicates of a rating to a single task.
    """

    def start(
        self, stream_df: DataFrame, *, every: str | None = None
    ) -> StreamingQuery:
        # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across retries.
        timestamped_df = filter_valid_ratings(stream_df).withColumn(
            "seen_at", F.current_timestamp()
        )
        flagged_df = timestamped_df.groupBy(*USER_ITEM_KEYS, "rating", "rated_at").agg(
            (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        )
        with _rocksdb_state_store(stream_df.sparkSession):
            return super().start(flagged_df, every=every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        overwrite_batch(
            batch_df.filter("is_new").drop("is_new"),
            join_path(self.path, "ratings"),
            batch_id,
        )

    def read(self) -> DataFrame:
        schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp"
        return read_batches(self.spark, join_path(self.path, "ratings"), schema)


class CurrentRatings(StreamJob):
    """Maintains one rating per user and item from a stream of upserts and deletes that may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = StoredRatings(spark, path)

    def create(self, ratings_df: DataFrame) -> None:
        """Initialize the table with the highest rating per user-item pair, unless it already exists."""
        self.table.create(rating_cells(ratings_df))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block. Explicit session settings take precedence."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONF if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
