"""A versioned co-occurrence matrix in text format, updated incrementally from batches of histories."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.operators.matrix import ITEM_PAIR_KEYS, compute_history_cooccurrence
from cotaste.plans.file_jobs import JobOptions, validate_and_read_inputs
from cotaste.sources.line_formats import COOCCURRENCE_LINES, HISTORY_LINES
from cotaste.sources.paths import join_path, exists, touch
from cotaste.sources.scratch import scratch_scope
from cotaste.sources.tables import overwrite_table
from cotaste.sources.text import compute_content_digest, write_text
from cotaste.sources.versioned import VersionedDirectory


def add_counts(existing: DataFrame, increments: DataFrame) -> DataFrame:
    """Upsert `increments` into the existing counts and return (item_id, other_item_id, cooc, status).

    Each pair's new count is its maximum existing count plus the sum of its increments.
    """
    combined = existing.select(
        *ITEM_PAIR_KEYS, F.col("cooc").alias("stored")
    ).unionByName(
        increments.select(*ITEM_PAIR_KEYS, F.col("cooc").alias("added")),
        allowMissingColumns=True,
    )
    old_count = F.max("stored")
    increment = F.sum("added")
    return combined.groupBy(*ITEM_PAIR_KEYS).agg(
        F.coalesce(old_count + increment, old_count, increment).alias("cooc"),
        F.when(increment.isNull(), "kept")
        .when(old_count.isNull(), "inserted")
        .otherwise("updated")
        .alias("status"),
    )


class VersionedMatrixStore:
    """Stores successive versions of a matrix as text, starting from the matrix at `start_path`.

    A merge commits its new version as the last step, so a failure at any point leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str, start_path: str):
        self._spark = spark
        self._start_path = start_path
        self._versions = VersionedDirectory(spark, path)

    def current_path(self) -> str:
        """Return the directory of the latest committed matrix, in the text format the scoring job reads."""
        latest_version = self._versions.latest()
        return (
            self._start_path
            if latest_version is None
            else join_path(self._versions.folder(latest_version), "matrix")
        )

    @scratch_scope()
    def merge(
        self,
        histories_path: str,
        *,
        batch_name: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Idempotently merge a batch of histories and return the matrix entries of the version that added it.

        A batch is identified by `batch_name`, or by its content digest by default, so a copy of already merged
        files is skipped.
        """
        batch_marker = "_BATCH_" + quote(
            batch_name or compute_content_digest(self._spark, histories_path), safe=""
        )
        for version_dir in map(self._versions.folder, self._versions.newest_first()):
            if exists(self._spark, join_path(version_dir, "matrix", batch_marker)):
                return self._spark.read.parquet(join_path(version_dir, "cells"))

        inputs = {
            COOCCURRENCE_LINES: self.current_path(),
            HISTORY_LINES: histories_path,
        }
        with self._versions.writing() as version_dir:
            matrix_path = join_path(version_dir, "matrix")
            existing, histories = validate_and_read_inputs(
                self._spark, inputs, matrix_path, JobOptions(strict=strict)
            )
            merged = overwrite_table(
                add_counts(existing, compute_history_cooccurrence(histories)),
                join_path(version_dir, "cells"),
            )
            write_text(merged, matrix_path, COOCCURRENCE_LINES)
            touch(self._spark, join_path(matrix_path, batch_marker))
        return merged
