"""Tuning settings that control how work is distributed across a cluster. None of them affects results."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark session setting with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a table that is broadcast.
BROADCAST_BYTES = Setting("spark.cotaste.broadcastBytes", 32 * 1024 * 1024)
# Maximum rows per join key that one task processes before the key is salted.
ROWS_PER_SALT = Setting("spark.cotaste.rowsPerSalt", 250_000)
# Target output rows per task in steps whose output is far larger than their input.
ROWS_PER_TASK = Setting("spark.cotaste.rowsPerTask", 2_000_000)
# Number of rows from one group that are packed into a single array.
TILE_SIZE = Setting("spark.cotaste.tileSize", 512)
# Number of vectors per side that a task holds when comparing users with items.
VECTORS_PER_BLOCK = Setting("spark.cotaste.vectorsPerBlock", 200_000)

MAX_TASKS = 200_000


def estimate_task_count(spark: SparkSession, output_rows: float) -> int:
    """Estimate the number of tasks for a step that expands its input to `output_rows` rows.

    Spark sizes tasks by input bytes, which gives such steps too little parallelism.
    """
    required_tasks = math.ceil(output_rows / ROWS_PER_TASK.get(spark))
    return min(max(required_tasks, spark.sparkContext.defaultParallelism), MAX_TASKS)
