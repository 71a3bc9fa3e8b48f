"""Skew-aware joins that keep tasks balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.settings import BROADCAST_BYTES, MAX_TASKS, ROWS_PER_SALT
from cotaste.sources.scratch import get_table_size, materialize
from cotaste.sources.tables import literal_table

# Caps the number of hot keys. Any key past the cap accounts for less than 1 / MAX_HOT_KEYS of the load.
MAX_HOT_KEYS = 10_000
# Hot keys are estimated from a sample with about this many rows per salt bucket.
_SAMPLED_ROWS_PER_SALT = 1_000


@dataclass(frozen=True)
class BroadcastJoiner:
    """Join strategy for a table whose measured size is within the broadcast threshold."""

    keys: list[str]

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Broadcast `table` to avoid shuffling `rows`. Supports inner, left, left semi and left anti joins."""
        return rows.join(F.broadcast(table), self.keys, how)


@dataclass(frozen=True)
class SaltedJoiner:
    """Join strategy that salts hot keys. `salts` holds the number of salt buckets for each hot key."""

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
    ) -> SaltedJoiner:
        """Detect hot keys by sampling `rows`. Sampling error affects task balance but never the join result."""
        rows_per_salt = rows_per_salt or ROWS_PER_SALT.get(rows.sparkSession)
        return cls.in_sample(
            _sample_with_weights(rows.select(*keys), rows_per_salt), keys, rows_per_salt
        )

    @classmethod
    def in_sample(
        cls, sample: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
    ) -> SaltedJoiner:
        """Detect hot keys from a sample whose `stands_for` column holds each row's sampling weight."""
        key_loads = sample.groupBy(*keys).agg(F.sum("stands_for").alias("load"))
        return cls.by_load(key_loads, keys, F.col("load"), rows_per_salt)

    @classmethod
    def by_load(
        cls,
        key_loads: DataFrame,
        keys: Sequence[str],
        load: Column,
        rows_per_salt: int | None = None,
    ) -> SaltedJoiner:
        """Detect hot keys by evaluating `load` on a table with one row per key."""
        spark = key_loads.sparkSession
        num_salts = F.least(
            F.ceil(load / (rows_per_salt or ROWS_PER_SALT.get(spark))), F.lit(MAX_TASKS)
        )
        hot_keys = key_loads.select(*keys, num_salts.cast("int").alias("salts")).filter(
            "salts > 1"
        )
        top_keys = (
            hot_keys.orderBy(F.desc("salts"))
            .select(F.to_json(F.struct("*")))
            .take(MAX_HOT_KEYS)
        )
        if not top_keys:
            return cls(list(keys), None)
        return cls(
            list(keys),
            F.broadcast(
                literal_table(
                    spark, [json.loads(row[0]) for row in top_keys], hot_keys.schema
                )
            ),
        )

    def salt(
        self, rows: DataFrame, table: DataFrame, hash_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Salt the hot keys in `rows`, replicate them per salt in `table`, and return both with the join keys.

        The salt is a hash of `hash_cols` (all columns by default), so partitioning is deterministic across retries.
        """
        if self.salts is None:
            return rows, table, self.keys
        num_salts = F.coalesce("salts", F.lit(1))
        salted_rows = rows.join(self.salts, self.keys, "left").select(
            *rows.columns,
            F.pmod(F.xxhash64(*(hash_cols or rows.columns)), num_salts)
            .cast("int")
            .alias("salt"),
        )
        replicated_table = table.join(self.salts, self.keys, "left").select(
            *table.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
        )
        return salted_rows, replicated_table, [*self.keys, "salt"]

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join with each hot key spread across tasks. Supports inner, left, left semi and left anti joins."""
        salted_rows, replicated_table, keys = self.salt(rows, table)
        return salted_rows.join(replicated_table, keys, how).drop("salt")


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    costly_rows: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup table with one or a few rows per key.

    The table is broadcast if its measured size is small enough. Otherwise hot keys are salted, and detecting them
    takes an extra pass over `rows`. Set `costly_rows` to materialize `rows` first so they are computed only once.
    """
    if fits_broadcast(table):
        return BroadcastJoiner(list(keys)).join(rows, table, how)
    if costly_rows:
        rows = materialize(rows)
    return SaltedJoiner.of(rows, keys).join(rows, table, how)


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a left `skew_join` to a table with one row per key.

    Grouping the table tells the optimizer that the keys are unique, so it can eliminate the join when none of the
    table's columns are used, unless keys are salted.
    """
    deduplicated = table.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in table.columns if name not in keys]
    )
    return choose_join_strategy(rows, table, keys).join(rows, deduplicated, "left")


def choose_join_strategy(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> BroadcastJoiner | SaltedJoiner:
    """Choose a broadcast or salted join, reusable across iterations for similar rows and tables up to this size."""
    return (
        BroadcastJoiner(list(keys))
        if fits_broadcast(table)
        else SaltedJoiner.of(rows, keys)
    )


def star_join(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join facts to `dimensions`, a mapping of join key to table. One pass samples the hot keys for all joins."""
    large_dim_keys = [
        key for key, table in dimensions.items() if not fits_broadcast(table)
    ]
    sample = (
        materialize(
            _sample_with_weights(
                facts.select(*large_dim_keys), ROWS_PER_SALT.get(facts.sparkSession)
            )
        )
        if large_dim_keys
        else None
    )
    for key, table in dimensions.items():
        joiner = (
            SaltedJoiner.in_sample(sample, [key])
            if key in large_dim_keys
            else BroadcastJoiner([key])
        )
        facts = joiner.join(facts, table)
    return facts


def size_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to `table`, broadcasting it if it is small enough. Use `skew_join` if `rows` may have hot keys."""
    return rows.join(
        F.broadcast(table) if fits_broadcast(table) else table, list(keys), how
    )


def with_key_aggregates(
    rows: DataFrame, keys: Sequence[str], /, **totals: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Keys must not be null.

    When most keys are rare, grouping and joining back would shuffle the rows twice, while a window shuffles once.
    Rows with hot keys are not shuffled: their aggregates, at most `MAX_HOT_KEYS` rows, are broadcast instead.
    """
    window_aggs = {
        name: agg_expr.over(Window.partitionBy(*keys))
        for name, agg_expr in totals.items()
    }
    hot_keys = SaltedJoiner.of(rows, keys).salts
    if hot_keys is None:
        return rows.withColumns(window_aggs)
    cold_rows, hot_rows = (
        rows.join(hot_keys, list(keys), how) for how in ("left_anti", "left_semi")
    )
    hot_aggs = hot_rows.groupBy(*keys).agg(
        *[agg_expr.alias(name) for name, agg_expr in totals.items()]
    )
    combined = cold_rows.withColumns(window_aggs).unionByName(
        hot_rows.join(F.broadcast(hot_aggs), list(keys))
    )
    return combined.select(*rows.columns, *totals)


def group_colocated(
    rows: DataFrame, key: str, group_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `group_fn`, which groups by `key` and other columns, and colocate its output by `key`.

    Downstream sums per key then shuffle one row per key, regardless of how many tasks read the output. Rows with hot
    keys are partially aggregated before their shuffle and remain spread across partitions. `rows` is scanned more
    than once.
    """
    hot_keys = SaltedJoiner.of(rows, [key]).salts
    if hot_keys is None:
        return group_fn(rows.repartition(key)).sortWithinPartitions(key)
    cold_rows, hot_rows = (
        rows.join(hot_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return (
        group_fn(cold_rows.repartition(key))
        .unionByName(group_fn(hot_rows))
        .sortWithinPartitions(key)
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    return get_table_size(table).bytes <= BROADCAST_BYTES.get(table.sparkSession)


def derive_from_sample(
    source: DataFrame, transform_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive transformation to a sample of `source` and add weights for `SaltedJoiner.in_sample`."""
    fraction = _get_sample_fraction(ROWS_PER_SALT.get(source.sparkSession))
    return transform_fn(source.sample(fraction, seed=0)).withColumn(
        "stands_for", F.lit(1 / fraction)
    )


def _get_sample_fraction(rows_per_salt: int) -> float:
    return min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)


def _sample_with_weights(rows: DataFrame, rows_per_salt: int) -> DataFrame:
    fraction = _get_sample_fraction(rows_per_salt)
    return rows.sample(fraction, seed=0).withColumn("stands_for", F.lit(1 / fraction))
