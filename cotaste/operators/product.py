"""Sparse matrix multiplication: a many-to-many join followed by an aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.sizes import estimate_row_bytes
from cotaste.operators.skew import SaltedJoiner, size_aware_join, skew_join
from cotaste.operators.tiles import find_large_groups, with_tile_count
from cotaste.settings import (
    BROADCAST_BYTES,
    ROWS_PER_SALT,
    ROWS_PER_TASK,
    TILE_SIZE,
    estimate_task_count,
)
from cotaste.sources.scratch import materialize, materialize_with_metrics


class _ProductStats(NamedTuple):
    left_rows: int
    right_rows: int
    right_bytes: int
    terms: float
    longest_column: int


class SparseProduct:
    """Join of two sparse matrices on their inner dimension, `join_key`.

    The joined rows (terms) far outnumber both the inputs and the result, so they are not shuffled individually.
    A small right side is broadcast. A large one is packed into arrays, shuffled to the left rows' partitions, and
    exploded and aggregated there. Both inputs are read more than once and should be cheap to compute.
    """

    def __init__(self, left: DataFrame, right: DataFrame, join_key: str):
        self._left = left
        self._right = right
        self._via = join_key

    def terms(self) -> DataFrame:
        """Return one row per matching pair of left and right rows, balanced across partitions."""
        return _ProductPartitioner(self._left, self._right, self._via).terms()

    def aggregate(
        self,
        owner_key: str,
        keys: Sequence[str],
        *aggregates: Column,
        at_least: tuple[str, str] | None = None,
        with_block: bool = False,
    ) -> DataFrame:
        """Aggregate the terms by `owner_key`, a left-side column, and any additional `keys`.

        `at_least` is a (right column, left column) pair. Only terms where right >= left are aggregated.
        `with_block` retains the `block` partitioning column for use with `get_owner_group_keys`.
        """
        partitioner = _ProductPartitioner(self._left, self._right, self._via, keys)
        predicate = " >= ".join(at_least) if at_least else "true"
        aggregated_dfs = [
            terms.filter(predicate).groupBy("block", owner_key, *keys).agg(*aggregates)
            for terms in partitioner.owned(owner_key)
        ]
        result = reduce(DataFrame.unionByName, aggregated_dfs)
        return result if with_block else result.drop("block")


def get_owner_group_keys(df: DataFrame, owner_key: str) -> list[str]:
    """Return the keys to group an aggregated product by owner, including `block` if present to avoid a shuffle."""
    return [owner_key, "block"] if "block" in df.columns else [owner_key]


class _ProductPartitioner:
    """Partitions the terms of a sparse product based on input size statistics."""

    def __init__(
        self, left: DataFrame, right: DataFrame, join_key: str, keys: Sequence[str] = ()
    ):
        self._spark = left.sparkSession
        self._left = left
        self._right = right
        self._via = join_key
        self._keys = keys
        self._loads, self._sizes = _compute_product_stats(
            left, right, join_key, [key for key in keys if key in right.columns]
        )
        self._tasks = estimate_task_count(
            self._spark, max(self._sizes.terms, self._sizes.left_rows)
        )
        self._packing_tasks = estimate_task_count(
            self._spark, self._sizes.left_rows + self._sizes.right_rows
        )
        self._broadcasts = self._sizes.right_bytes <= BROADCAST_BYTES.get(self._spark)

    def terms(self) -> DataFrame:
        """Return the joined terms without co-locating them by owner."""
        if self._broadcasts:
            return self._expand(
                self._left.repartition(self._tasks, *self._left.columns)
            )
        return self._expand(self._beside_tiles(self._left))

    def owned(self, owner_key: str) -> list[DataFrame]:
        """Return the joined terms with a `block` column determined by `owner_key`.

        The first DataFrame co-locates each owner's terms in one partition. Skewed owners that are too large for one
        task go in a second DataFrame, to be partially aggregated in the tasks that produce their terms.
        """
        max_terms_per_task = ROWS_PER_TASK.get(self._spark)
        regular_rows, skewed_dfs, owner_stats = self._left, [], None
        # Each owner joins to each right row at most once.
        if (
            not self._broadcasts
            or max(self._sizes.left_rows, self._sizes.right_rows) > max_terms_per_task
        ):
            owner_stats, metrics = materialize_with_metrics(
                self._owners(owner_key), most=F.max("terms")
            )
            if (metrics["most"] or 0) > max_terms_per_task:
                skewed_owners = SaltedJoiner.by_load(
                    owner_stats, [owner_key], F.col("terms"), max_terms_per_task
                ).salts
                regular_rows, skewed_rows = (
                    regular_rows.join(skewed_owners, owner_key, how)
                    for how in ("left_anti", "left_semi")
                )
                skewed_terms = self._expand(
                    skewed_rows if self._broadcasts else self._beside_tiles(skewed_rows)
                )
                skewed_dfs = [skewed_terms.withColumn("block", F.lit(0))]
        if self._broadcasts:
            partitioned = (
                regular_rows.repartition(self._tasks, owner_key)
                .sortWithinPartitions(owner_key)
                .withColumn("block", F.lit(0))
            )
        else:
            partitioned = self._in_blocks(regular_rows, owner_stats, owner_key)
        return [self._expand(partitioned), *skewed_dfs]

    def _owners(self, owner_key: str) -> DataFrame:
        """Return per-owner statistics as (owner_key, terms, home).

        `home` is a MinHash of the owner's output keys, so similar owners tend to fall in the same bucket.
        """
        key_stats = self._loads.filter("left_rows > 0").selectExpr(
            self._via, "home", "greatest(right_rows, 1) AS terms"
        )
        joined = skew_join(
            self._left.select(owner_key, self._via), key_stats, [self._via]
        )
        return joined.groupBy(owner_key).agg(
            F.sum("terms").alias("terms"), F.min("home").alias("home")
        )

    def _in_blocks(
        self, df: DataFrame, owner_stats: DataFrame, owner_key: str
    ) -> DataFrame:
        """Join each left row to its tiles and partition the result by owner block.

        Owners in the same MinHash bucket form one block, or several if their terms exceed half of `ROWS_PER_TASK`.
        Each tile is shuffled once per block that needs it rather than once per left row.

        The join does not expand terms, so its partition count is based on input rows. With as many map tasks as
        reduce tasks, the next shuffle would fragment into increasingly small chunks that compress poorly.
        """
        bucket_stats = owner_stats.groupBy("home").agg(F.sum("terms").alias("terms"))
        terms_per_block = math.ceil(ROWS_PER_TASK.get(self._spark) / 2)
        salted_owners, _, keys = SaltedJoiner.by_load(
            bucket_stats, ["home"], F.col("terms"), terms_per_block
        ).salt(owner_stats, bucket_stats)
        with_blocks = size_aware_join(
            df,
            materialize(salted_owners.select(owner_key, F.hash(*keys).alias("block"))),
            [owner_key],
            "left",
        )
        left, tiles, keys = self._aligned(
            with_blocks, self._packing_tasks, salt_by=["block"]
        )
        members_agg = _collect_sorted_structs(
            df.drop(self._via).columns, ids=[owner_key]
        ).alias("members")
        packed_left = _to_columnar(
            left.groupBy(*keys, "block").agg(members_agg), "members"
        )
        partitioned = (
            packed_left.join(tiles, keys)
            .drop("salt", "tile")
            .repartition(self._tasks, "block")
        )
        return _explode_columnar(partitioned.sortWithinPartitions("block"), "members")

    def _beside_tiles(self, df: DataFrame) -> DataFrame:
        """Join each left row to every tile of its matching right rows."""
        left, tiles, keys = self._aligned(df, max(self._tasks, self._packing_tasks))
        return left.join(tiles, keys).drop("salt", "tile")

    def _aligned(
        self, df: DataFrame, num_partitions: int, salt_by: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return co-partitioned left rows and right-side tiles, along with their join keys. Hot keys are salted.

        Each tile is packed in the task that joins it, so it is shuffled only once. When a join key spans several
        tiles, its left rows are replicated to each of them.
        """
        left, right, tile_keys = df, self._right, []
        value_cols = right.drop(self._via).columns
        if self._sizes.longest_column > TILE_SIZE.get(self._spark):
            left, right = (
                with_tile_count(side, self._long_columns, [self._via])
                for side in (left, right)
            )
            left = left.withColumn(
                "tile", F.expr("explode(sequence(0, tile_count - 1))")
            ).drop("tile_count")
            right = right.withColumn(
                "tile", F.pmod(F.xxhash64(*value_cols), "tile_count")
            ).drop("tile_count")
            tile_keys = ["tile"]
        left, right, salted_keys = self._hot_keys.salt(left, right, salt_by)
        keys = [*salted_keys, *tile_keys]
        tiles = (
            right.repartition(num_partitions, *keys)
            .groupBy(*keys)
            .agg(
                _collect_sorted_structs(value_cols, ids=self._keys[:1]).alias("entries")
            )
        )
        return (
            left.repartition(num_partitions, *keys),
            _to_columnar(tiles, "entries").hint("merge"),
            keys,
        )

    @cached_property
    def _long_columns(self) -> DataFrame:
        return find_large_groups(self._loads, [self._via], "right_rows")

    @cached_property
    def _hot_keys(self) -> SaltedJoiner:
        # Estimate load as terms per tile, capped so that a key never gets more salts than it has left rows.
        terms_per_left_row = F.least(
            "right_rows",
            F.lit(min(TILE_SIZE.get(self._spark), ROWS_PER_SALT.get(self._spark))),
        )
        return SaltedJoiner.by_load(
            self._loads, [self._via], F.col("left_rows") * terms_per_left_row
        )

    def _expand(self, df: DataFrame) -> DataFrame:
        return (
            df.join(F.broadcast(self._right), self._via)
            if self._broadcasts
            else _explode_columnar(df, "entries")
        )


def _compute_product_stats(
    left: DataFrame, right: DataFrame, join_key: str, keys: Sequence[str]
) -> tuple[DataFrame, _ProductStats]:
    """Return row and term counts per join key, and their totals. `home` is the minimum hash of `keys[0]`."""
    right_metadata = right.select(
        join_key,
        estimate_row_bytes(right).alias("size"),
        F.hash(keys[0] if keys else join_key).alias("home"),
    )
    combined = left.select(join_key).unionByName(
        right_metadata, allowMissingColumns=True
    )
    key_stats = combined.groupBy(join_key).agg(
        F.expr("count_if(size IS NULL) AS left_rows"),
        F.expr("count(size) AS right_rows"),
        F.expr("sum(size) AS right_bytes"),
        F.coalesce(F.min("home"), F.hash(join_key)).alias("home"),
    )
    materialized_stats, metrics = materialize_with_metrics(
        key_stats.selectExpr("*", "double(left_rows) * right_rows AS terms"),
        longest_column=F.max("right_rows"),
        **{
            name: F.sum(name)
            for name in ("left_rows", "right_rows", "right_bytes", "terms")
        },
    )
    return materialized_stats, _ProductStats(
        **{name: value or 0 for name, value in metrics.items()}
    )


def _collect_sorted_structs(columns: Sequence[str], ids: Sequence[str]) -> Column:
    """Collect a group's rows into a sorted array of structs.

    Sorting by the `ids` columns last creates runs of equal values, which improves shuffle compression.
    """
    return F.sort_array(
        F.collect_list(F.struct(*sorted(columns, key=lambda name: name in ids)))
    )


def _to_columnar(df: DataFrame, packed_col: str) -> DataFrame:
    """Convert an array of structs to a struct of arrays, saving 16 header bytes per element in the shuffle."""
    field_names = df.schema[packed_col].dataType.elementType.names
    return df.withColumn(
        packed_col,
        F.struct(*[F.col(packed_col)[name].alias(name) for name in field_names]),
    )


def _explode_columnar(df: DataFrame, packed_col: str) -> DataFrame:
    """Explode a struct of arrays from `_to_columnar` into one row per array index."""
    first_field, *other_fields = df.schema[packed_col].dataType.names
    passthrough_cols = df.drop(packed_col).columns
    exploded = df.select(*passthrough_cols, f"{packed_col}.*").select(
        *passthrough_cols,
        *other_fields,
        F.posexplode(first_field).alias("slot", first_field),
    )
    return exploded.select(
        *passthrough_cols,
        first_field,
        *[F.get(name, F.col("slot")).alias(name) for name in other_fields],
    )
