"""Versioned outputs with atomic commits on plain files. Concurrent writers are not supported."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cotaste.errors import BatchOrderError
from cotaste.sources.paths import join_path, exists, list_names, touch
from cotaste.sources.sorted_tables import semi_join_with_pushdown, write_sorted
from cotaste.sources.tables import empty_table

_COMMIT_MARKER = "_COMMITTED"
_VERSIONS_PER_BUCKET = 100


@dataclass(frozen=True)
class VersionedDirectory:
    """Numbered version directories under one path. A version is visible only once its commit marker exists.

    Versions are grouped into buckets of 100, so finding recent ones does not require listing the full history.
    """

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the path of a version, whether or not it is committed."""
        return join_path(
            self._shelf(version // _VERSIONS_PER_BUCKET), f"v{version:010d}"
        )

    def is_committed(self, version: int) -> bool:
        """Return whether the version has a commit marker."""
        return exists(self.spark, join_path(self.folder(version), _COMMIT_MARKER))

    def newest_first(self, as_of: int | None = None) -> Iterator[int]:
        """Yield the committed versions up to and including `as_of`, in descending order."""
        max_version = math.inf if as_of is None else as_of
        for bucket in self._numbers_in(self.path, max_version / _VERSIONS_PER_BUCKET):
            yield from filter(
                self.is_committed, self._numbers_in(self._shelf(bucket), max_version)
            )

    def latest(self, as_of: int | None = None) -> int | None:
        """Return the latest committed version up to and including `as_of`, or None."""
        return next(self.newest_first(as_of), None)

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield the directory of a version (the next one by default) and commit it if the block succeeds."""
        if version is None:
            latest_version = self.latest()
            version = 0 if latest_version is None else latest_version + 1
        yield self.folder(version)
        touch(self.spark, join_path(self.folder(version), _COMMIT_MARKER))

    def _shelf(self, bucket: int) -> str:
        return join_path(self.path, f"s{bucket:08d}")

    def _numbers_in(self, directory: str, upper_bound: float) -> list[int]:
        numbers = [
            int(name[1:])
            for name in list_names(self.spark, directory)
            if re.fullmatch(r"[sv]\d+", name)
        ]
        return sorted(
            (number for number in numbers if number <= upper_bound), reverse=True
        )


def latest_value(name: str) -> Column:
    """Return the column's value from the latest batch (last-write-wins merge rule)."""
    return F.max_by(name, "batch_id")


@dataclass(frozen=True)
class TableLayout:
    """Schema, keys and merge rules of a `MergeTable`.

    `merge` returns the aggregate that combines a column across rows with the same key. Merged rows that fail the
    SQL predicate `live` are treated as deleted.
    """

    schema: str
    keys: tuple[str, ...]
    merge: Callable[[str], Column] = latest_value
    live: str = "true"


class MergeTable:
    """A keyed merge-on-read Parquet table that accepts numbered batches of upserts, deletes or increments.

    Each batch writes only its own rows, and readers merge the batches by key. Commits are idempotent per batch
    ID, so retries are safe. The table is compacted into a snapshot every `compact_every` batches, so a read
    never opens more than that many directories. All files are sorted by the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        compact_every: int = 16,
    ):
        self._spark = spark
        self._layout = layout
        self._compact_every = compact_every
        self._schema = StructType.fromDDL(layout.schema)
        self._columns = self._schema.fieldNames()
        self._batches = VersionedDirectory(spark, join_path(path, "batches"))
        self._snapshots = VersionedDirectory(spark, join_path(path, "snapshots"))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.is_committed(batch_id)

    def batch_before(self, batch_id: int) -> int | None:
        """Return the ID of the last batch committed before `batch_id`, or None."""
        previous_ids = {
            self._batches.latest(batch_id - 1),
            self._snapshots.latest(batch_id - 1),
        }
        return max(previous_ids - {None}, default=None)

    def is_first(self, batch_id: int) -> bool:
        """Return whether no batch was committed before `batch_id`."""
        return self.batch_before(batch_id) is None

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Commit a batch unless it is already committed. `rows` must have at most one row per key."""
        if self.has_batch(batch_id):
            return
        latest_id = self._batches.latest()
        if latest_id is not None and latest_id > batch_id:
            raise BatchOrderError(
                f"batch {batch_id} comes after batch {latest_id} in {self._batches.path}"
            )
        self._write(self._batches, batch_id, rows)
        if len(self._folders(batch_id)) > self._compact_every:
            self._write(
                self._snapshots,
                batch_id,
                self.read(batch_id).repartitionByRange(*self._layout.keys),
            )

    def batch(self, batch_id: int) -> DataFrame:
        """Return the rows written by a single batch."""
        return self._scan([self._batches.folder(batch_id)]).select(*self._columns)

    def read(
        self, as_of: int | None = None, *, within: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of batch `as_of` (the latest by default).

        `within` holds distinct values of a subset of the key columns and filters rows before the merge. If it
        includes the leading key, the filter is pushed down to skip the parts of files that cannot match.
        """
        paths = self._folders(as_of)
        rows = self._scan(paths)
        if within is not None:
            rows = semi_join_with_pushdown(rows, within, self._layout.keys[0])
        if len(paths) > 1:
            keys = self._layout.keys
            merge_exprs = [
                self._layout.merge(name).alias(name)
                for name in self._columns
                if name not in keys
            ]
            rows = (
                rows.groupBy(*keys).agg(*merge_exprs)
                if merge_exprs
                else rows.select(*keys).distinct()
            )
        return rows.filter(self._layout.live).select(*self._columns)

    def differences(self, batch_id: int, column: str) -> DataFrame:
        """Return a batch's keys with `old_COLUMN` and `new_COLUMN`, null where the key is absent before or after it."""
        keys = list(self._layout.keys)
        batch_keys_df = self.batch(batch_id).select(*keys)
        old_df = self.read(batch_id - 1, within=batch_keys_df).select(
            *keys, F.col(column).alias(f"old_{column}")
        )
        new_df = self.read(batch_id, within=batch_keys_df).select(
            *keys, F.col(column).alias(f"new_{column}")
        )
        return old_df.join(new_df, keys, "full")

    def _folders(self, as_of: int | None) -> list[str]:
        snapshot_id = self._snapshots.latest(as_of)
        batch_ids = self._batches.newest_first(as_of)
        if snapshot_id is None:
            return [self._batches.folder(batch_id) for batch_id in batch_ids]
        uncompacted_ids = takewhile(lambda batch_id: batch_id > snapshot_id, batch_ids)
        return [
            self._snapshots.folder(snapshot_id),
            *map(self._batches.folder, uncompacted_ids),
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self._layout.schema}, batch_id bigint"
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self._spark, schema)
        )

    def _write(
        self, target_dir: VersionedDirectory, batch_id: int, rows: DataFrame
    ) -> None:
        typed_cols = [F.col(field.name).cast(field.dataType) for field in self._schema]
        output_df = rows.select(
            *typed_cols, F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        with target_dir.writing(batch_id) as version_path:
            write_sorted(output_df, version_path, self._layout.keys)
