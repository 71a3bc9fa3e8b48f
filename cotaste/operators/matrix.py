"""Sparse item-to-item co-occurrence matrix, stored as (item_id, other_item_id, cooc) rows. Missing entries are 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.ranking import top_k
from cotaste.operators.ratings import count_history_items, compute_user_means
from cotaste.operators.skew import lookup_join, skew_join
from cotaste.operators.tiles import self_join_groups_triangular, self_join_groups
from cotaste.sources.scratch import materialize

ITEM_PAIR_KEYS = ["item_id", "other_item_id"]
_WIDE_COUNT_TYPE = "decimal(38, 0)"


def build_item_pairs(
    cells: DataFrame, group_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return each group's contribution to each matrix entry as (*group_keys, item_id, other_item_id, pairs)."""
    pairs = self_join_groups(cells.select(*group_keys, "item_id", "copies"), group_keys)
    return pairs.select(
        *group_keys,
        *ITEM_PAIR_KEYS,
        (F.col("copies") * F.col("other_copies")).alias("pairs"),
    )


def compute_cooccurrence(
    cells: DataFrame, group_keys: Sequence[str] = ("user_id",), per: Sequence[str] = ()
) -> DataFrame:
    """Compute co-occurrence by summing the product of each item pair's `copies` over groups, diagonal included.

    `per` is a subset of `group_keys`; each combination of its values gets a separate matrix. Only the upper
    triangle is shuffled.
    """
    upper_triangle = self_join_groups_triangular(
        cells.select(*group_keys, "item_id", "copies"), group_keys, "item_id"
    )
    return symmetrize(
        upper_triangle.groupBy(*per, *ITEM_PAIR_KEYS).agg(
            F.sum(F.col("copies") * F.col("other_copies")).alias("cooc")
        )
    )


def compute_history_cooccurrence(histories: DataFrame) -> DataFrame:
    """Compute co-occurrence from a materialized table of `items` arrays, treating each row as a separate history.

    Row ids are assigned in scan order, so they are deterministic across task retries.
    """
    indexed = histories.select(
        "items", F.monotonically_increasing_id().alias("history_id")
    )
    return compute_cooccurrence(
        materialize(count_history_items(indexed, "history_id")), ["history_id"]
    )


def count_shared_raters(cells: DataFrame) -> DataFrame:
    """(item_id, other_item_id, shared) with item_id < other_item_id: the number of users who rated both."""
    upper_triangle = self_join_groups_triangular(
        cells.select("user_id", "item_id"), ["user_id"], "item_id"
    )
    return (
        upper_triangle.filter("item_id != other_item_id")
        .groupBy(*ITEM_PAIR_KEYS)
        .agg(F.count("*").alias("shared"))
    )


def symmetrize(triangle: DataFrame) -> DataFrame:
    """Build a full symmetric matrix from one of its triangles."""
    pair = F.struct(*ITEM_PAIR_KEYS)
    transposed = F.struct(
        F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")
    )
    pairs = F.when(F.col("item_id") == F.col("other_item_id"), F.array(pair)).otherwise(
        F.array(pair, transposed)
    )
    return triangle.select(
        F.inline(pairs),
        *[name for name in triangle.columns if name not in ITEM_PAIR_KEYS],
    )


def compute_row_contributions(cells: DataFrame) -> DataFrame:
    """Return each user's contribution to an item's row sum as (user_id, item_id, contribution), without a self-join."""
    history_lengths = compute_user_means(cells).select("user_id", "rating_rows")
    joined = skew_join(
        cells.select("user_id", "item_id", "copies"), history_lengths, ["user_id"]
    )
    return joined.select(
        "user_id",
        "item_id",
        (F.col("copies") * F.col("rating_rows")).alias("contribution"),
    )


def compute_row_totals(cells: DataFrame) -> DataFrame:
    """Return the co-occurrence row sums as (item_id, row_total), in time linear in the number of cells."""
    return (
        compute_row_contributions(cells)
        .groupBy("item_id")
        .agg(F.sum("contribution").alias("row_total"))
    )


def compute_row_stats(
    matrix: DataFrame, sum_col: str = "cooc", total_type: str = "double"
) -> DataFrame:
    """Return (item_id, row_total, row_norm) with each row's sum of `sum_col` and L2 norm of `cooc`.

    Integer counts are summed exactly as 38-digit decimals, since a popular item's total can overflow 64 bits.
    """
    counts = (
        F.col(sum_col)
        if dict(matrix.dtypes)[sum_col] == "double"
        else F.col(sum_col).cast(_WIDE_COUNT_TYPE)
    )
    return matrix.groupBy("item_id").agg(
        F.sum(counts).cast(total_type).alias("row_total"),
        F.sqrt(F.sum(F.pow("cooc", 2))).alias("row_norm"),
    )


def materialize_by_column(matrix: DataFrame) -> DataFrame:
    """Materialize a matrix in column-major order, splitting long columns across partitions.

    Column sums then shuffle about one row per column. Without this layout they approach one row per entry as the
    matrix grows, since a task rarely sees the same column twice and partial aggregation has little effect.
    """
    sort_keys = ITEM_PAIR_KEYS[::-1]
    return materialize(
        matrix.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def with_row_stats(
    matrix: DataFrame,
    sum_col: str = "cooc",
    total_type: str = "double",
    *,
    symmetric: bool = False,
) -> DataFrame:
    """Prepare a materialized matrix for scoring by joining the output of `compute_row_stats` to each entry.

    If `symmetric` is set, the stats are aggregated by column, which is cheaper after `materialize_by_column`.
    """
    stats_input = (
        matrix.withColumn("item_id", F.col("other_item_id")) if symmetric else matrix
    )
    row_stats = materialize(compute_row_stats(stats_input, sum_col, total_type))
    return lookup_join(matrix.select(*ITEM_PAIR_KEYS, "cooc"), row_stats, ["item_id"])


def with_weights(matrix: DataFrame) -> DataFrame:
    """Add a `weight` column equal to `cooc` / `row_total`, or null where the total is 0."""
    return matrix.withColumn("weight", F.try_divide("cooc", "row_total"))


def deduplicate_matrix_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate an external matrix to (item_id, other_item_id, cooc, copies, cooc_sum), keeping the max `cooc`."""
    return entries.groupBy(*ITEM_PAIR_KEYS).agg(
        F.max("cooc").alias("cooc"),
        F.count("*").alias("copies"),
        F.sum(F.col("cooc").cast(_WIDE_COUNT_TYPE)).alias("cooc_sum"),
    )


def prepare_external_matrix(
    entries: DataFrame, total_type: str = "double"
) -> DataFrame:
    """Prepare an external matrix for scoring without symmetrizing it.

    Duplicate entries are scored with their maximum count, but all of them contribute to `row_total`.
    """
    return with_row_stats(
        materialize(deduplicate_matrix_entries(entries)), "cooc_sum", total_type
    )


def build_pruned_matrices(matrix: DataFrame, cell_limits: Sequence[int]) -> DataFrame:
    """Build one scoring-ready matrix per limit, keeping the top `cell_limit` entries of each row.

    Ties are broken by ascending other_item_id. A pruned diagonal entry is retained with a count of 0, since
    scoring uses it to identify the items a user has rated.
    """
    top_entries = top_k(
        matrix, ["item_id"], [F.desc("cooc"), "other_item_id"], max(cell_limits)
    )
    entries_by_item = top_entries.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_item_id", "cooc"))).alias(
            "strongest"
        )
    )
    pruned = entries_by_item.withColumn(
        "cell_limit", F.explode(F.lit(list(cell_limits)))
    ).withColumn("kept", F.slice("strongest", 1, F.col("cell_limit")))
    zero_diagonal = F.struct(
        F.lit(0).alias("rank"),
        F.col("item_id").alias("other_item_id"),
        F.lit(0).cast("bigint").alias("cooc"),
    )
    has_diagonal = F.array_contains(F.col("kept.other_item_id"), F.col("item_id"))
    with_totals = pruned.select(
        "cell_limit",
        "item_id",
        F.aggregate(
            "kept.cooc", F.lit(0).cast("bigint"), lambda total, cooc: total + cooc
        ).alias("row_total"),
        F.when(has_diagonal, F.col("kept"))
        .otherwise(F.array_append("kept", zero_diagonal))
        .alias("kept"),
    )
    return with_totals.select(
        "cell_limit", "item_id", "row_total", F.inline("kept")
    ).drop("rank")
