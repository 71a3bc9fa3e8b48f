"""A persisted ratings table that supports batched upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cotaste.operators.changes import (
    apply_changes,
    from_latest_change,
    get_rejected_changes,
    get_latest_changes,
)
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_valid_ratings
from cotaste.sources.paths import join_path
from cotaste.sources.tables import overwrite_batch
from cotaste.sources.versioned import MergeTable, TableLayout, VersionedDirectory

# Deletes are kept as tombstones (null rating) so that an older, late-arriving change cannot undo them.
_LATEST_CHANGES_LAYOUT = TableLayout(
    "user_id bigint, item_id bigint, changed_at timestamp, change_id bigint, rating double",
    keys=("user_id", "item_id"),
    merge=from_latest_change,
)


class ChangeLog:
    """Tracks the latest change for each user-item pair and quarantines invalid changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.winners = MergeTable(
            spark, join_path(path, "changes"), _LATEST_CHANGES_LAYOUT
        )
        self.quarantine_path = join_path(path, "ignored_changes")

    def record(self, batch_id: int, changes: DataFrame) -> None:
        """Ingest a batch. Changes may be duplicated or arrive out of order, within or across batches."""
        if not self.winners.has_batch(batch_id):
            overwrite_batch(
                get_rejected_changes(changes), self.quarantine_path, batch_id
            )
            self.winners.commit(batch_id, get_latest_changes(changes))


class StoredRatings:
    """A base snapshot plus a change log, merged on read. Each merge writes only its batch, never the full table."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._starts = VersionedDirectory(spark, join_path(path, "start"))
        self.log = ChangeLog(spark, path)

    def create(self, ratings: DataFrame) -> None:
        """Write the valid ratings as the base snapshot, unless one already exists."""
        if not self._starts.is_committed(0):
            with self._starts.writing(0) as snapshot_dir:
                filter_valid_ratings(ratings).select(
                    *USER_ITEM_KEYS, "rating"
                ).write.mode("overwrite").parquet(snapshot_dir)

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply a batch of changes. Idempotent, even if the batch is replayed under a different ID."""
        self.log.record(batch_id, changes)

    def read(self) -> DataFrame:
        """Return (user_id, item_id, rating) with all merged changes applied."""
        return apply_changes(
            self._spark.read.parquet(self._starts.folder(0)), self.log.winners.read()
        )
