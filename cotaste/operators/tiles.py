"""Tiled self-joins: split groups into arrays of bounded size (tiles) and generate the pairs within each group.

Co-occurrence is by definition a sum over the pairs within each history. Tiling splits that cross product into blocks
of about `TILE_SIZE` by `TILE_SIZE`, so a long history is spread across many tasks and no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.skew import skew_join
from cotaste.settings import TILE_SIZE, estimate_task_count
from cotaste.sources.scratch import materialize, materialize_with_metrics


def pack_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    max_group_size: int,
    num_partitions: int,
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Pack rows into (keys, tile, tile_count, entries), where `entries` holds the non-key columns of a tile's rows.

    `max_group_size` is the measured row count of the largest group. Pass the (keys, count) of all groups as
    `group_sizes` to avoid recounting. Rows must be distinct within a group.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    entries = F.collect_list(F.struct(*value_cols)).alias("entries")
    if max_group_size <= TILE_SIZE.get(rows.sparkSession):
        grouped = rows.repartition(num_partitions, *keys).groupBy(*keys).agg(entries)
        return grouped.withColumns({"tile": F.lit(0), "tile_count": F.lit(1)})

    large_groups = find_large_groups(
        rows.groupBy(*keys).count() if group_sizes is None else group_sizes, keys
    )
    return (
        with_tile_count(rows, large_groups, keys)
        .withColumn("tile", F.pmod(F.xxhash64(*value_cols), "tile_count"))
        .repartition(num_partitions, *keys, "tile")
        .groupBy(*keys, "tile", "tile_count")
        .agg(entries)
    )


def find_large_groups(
    group_sizes: DataFrame, keys: Sequence[str], count_col: str = "count"
) -> DataFrame:
    """Return (keys, tile_count) for groups whose row count exceeds the tile size."""
    tile_count = F.ceil(
        F.col(count_col) / TILE_SIZE.get(group_sizes.sparkSession)
    ).alias("tile_count")
    return materialize(group_sizes.select(*keys, tile_count).filter("tile_count > 1"))


def with_tile_count(
    rows: DataFrame, large_groups: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the `tile_count` of each row's group, defaulting to 1 for groups not returned by `find_large_groups`."""
    return skew_join(rows, large_groups, keys, "left").fillna({"tile_count": 1})


def self_join_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Self-join `rows` on `keys`, including self-pairs. Right-side columns are prefixed with `other_`.

    Aggregate duplicates into one weighted row first: the output is quadratic in a group's distinct entries.
    Pairs are generated within a task, so downstream aggregations combine them map-side before the shuffle.
    """
    return _build_tiled_pairs(rows, keys, one_triangle=False).drop("one_way")


def self_join_groups_triangular(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the `self_join_groups` pairs where `order_col` is at most its `other_` counterpart.

    This halves the work for large groups. `order_col` must be unique within a group.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    is_ordered = F.col(order_col) <= F.col(f"other_{order_col}")
    pairs = _build_tiled_pairs(rows, keys, one_triangle=True).filter(
        is_ordered | F.col("one_way")
    )
    swap_cols = [(name, f"other_{name}") for name in value_cols] + [
        (f"other_{name}", name) for name in value_cols
    ]
    needs_swap = F.col("one_way") & ~is_ordered
    return pairs.select(
        *keys,
        *[
            F.when(needs_swap, F.col(src)).otherwise(F.col(dest)).alias(dest)
            for dest, src in swap_cols
        ],
    )


def _build_tiled_pairs(
    rows: DataFrame, keys: Sequence[str], *, one_triangle: bool
) -> DataFrame:
    """Generate the row pairs within each group. `one_way` flags pairs whose rows come from different tiles."""
    spark = rows.sparkSession
    group_sizes, metrics = materialize_with_metrics(
        rows.groupBy(*keys).count(), most=F.max("count"), pairs=F.sum(F.pow("count", 2))
    )
    max_group_size = metrics["most"] or 0
    num_partitions = estimate_task_count(spark, metrics["pairs"] or 0)
    tiles = pack_tiles(rows, keys, max_group_size, num_partitions, group_sizes)

    blocks = tiles.filter("tile_count = 1").selectExpr(
        *keys, "false AS one_way", "entries", "entries AS other_entries"
    )
    if max_group_size > TILE_SIZE.get(spark):
        blocks = blocks.unionByName(
            _build_large_group_blocks(
                tiles.filter("tile_count > 1"), keys, num_partitions, one_triangle
            )
        )

    value_cols = [name for name in rows.columns if name not in keys]
    return blocks.select(*keys, "one_way", F.inline("entries"), "other_entries").select(
        *keys,
        "one_way",
        *value_cols,
        F.inline("other_entries").alias(*[f"other_{name}" for name in value_cols]),
    )


def _build_large_group_blocks(
    tiles: DataFrame, keys: Sequence[str], num_partitions: int, one_triangle: bool
) -> DataFrame:
    """Join each pair of tiles within a group, using a join key that is unique to that block."""
    min_right_tile, max_left_tile = (
        ("tile", "tile") if one_triangle else ("0", "tile_count - 1")
    )
    block_keys = [*keys, "tile", "other_tile"]
    left = tiles.selectExpr(
        *keys,
        "tile",
        f"explode(sequence({min_right_tile}, tile_count - 1)) AS other_tile",
        "entries",
    )
    right = tiles.selectExpr(
        *keys, f"explode(sequence(0, {max_left_tile}))", "tile", "entries"
    )
    partitioned_right = (
        right.toDF(*block_keys, "other_entries")
        .repartition(num_partitions, *block_keys)
        .hint("merge")
    )
    joined = left.repartition(num_partitions, *block_keys).join(
        partitioned_right, block_keys
    )
    return joined.selectExpr(
        *keys, "tile != other_tile AS one_way", "entries", "other_entries"
    )
