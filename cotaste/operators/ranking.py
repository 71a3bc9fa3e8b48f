"""Per-group ranking and global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.sources.scratch import materialize


def top_k(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank`.

    Spark also applies the limit before the shuffle (for `k` up to 1000), so a hot key shuffles at most `k` rows
    per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global row number, `position`, in the given order without a single-partition sort."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return assign_positions_by_run(
        sorted_df.withColumn("run", F.spark_partition_id()), ["run"]
    )


def assign_positions_by_run(df: DataFrame, run_keys: Sequence[str]) -> DataFrame:
    """Replace `run_keys` with a 1-based `position` that numbers rows consecutively across runs in key order.

    A run is a contiguous sequence of rows from one task, such as a sorted partition or a file split. The number of
    runs is therefore bounded by the number of tasks or files, and only one offset per run is collected and broadcast.
    """
    indexed = materialize(df.withColumn("ordinal", F.monotonically_increasing_id()))
    run_stats = indexed.groupBy(*run_keys).agg(
        F.count("*").alias("length"), F.max("ordinal").alias("last")
    )
    sorted_runs = run_stats.toArrow().sort_by([(key, "ascending") for key in run_keys])
    offsets = pc.subtract(pc.cumulative_sum(sorted_runs["length"]), sorted_runs["last"])
    offsets_df = df.sparkSession.createDataFrame(
        sorted_runs.select(run_keys).append_column("shift", offsets)
    )
    return (
        indexed.join(F.broadcast(offsets_df), list(run_keys))
        .withColumn("position", F.col("ordinal") + F.col("shift"))
        .drop("ordinal", "shift", *run_keys)
    )
