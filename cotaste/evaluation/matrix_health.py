"""Co-occurrence matrix diagnostics: user contributions, drift over time and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.times import utc_date
from cotaste.operators.matrix import (
    ITEM_PAIR_KEYS,
    compute_cooccurrence,
    deduplicate_matrix_entries,
    compute_row_contributions,
)
from cotaste.operators.ranking import top_k
from cotaste.operators.ratings import (
    USER_ITEM_KEYS,
    filter_valid_ratings,
    filter_timestamped_ratings,
)
from cotaste.sources.scratch import materialize


def profile_history_lengths(ratings: DataFrame) -> DataFrame:
    """Return (min_length, user_count, rating_rows, pairs, pair_share) per power-of-two history length bucket."""
    length = F.col("count")
    length_bucket = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(length)) - 1
    )
    histogram = materialize(
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .count()
        .groupBy(length_bucket.alias("min_length"))
        .agg(
            F.count("*").alias("user_count"),
            F.sum(length).alias("rating_rows"),
            F.sum(length * length).alias("pairs"),
        )
    )
    return histogram.withColumn(
        "pair_share", F.col("pairs") / histogram.agg(F.sum("pairs")).scalar()
    )


def find_dominant_raters(cells: DataFrame) -> DataFrame:
    """Return (item_id, user_id, contribution, share) for the top contributor to each item's matrix row."""
    top_contributor = F.min_by("user_id", F.struct(-F.col("contribution"), "user_id"))
    return (
        compute_row_contributions(cells)
        .groupBy("item_id")
        .agg(
            top_contributor.alias("user_id"),
            F.max("contribution").alias("contribution"),
            (F.max("contribution") / F.sum("contribution")).alias("share"),
        )
    )


def compute_neighbour_drift(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return (item_id, rated_year, kept, overlap), comparing each item's top `k` neighbours year over year."""
    year = F.year(utc_date(F.col("rated_at"))).alias("year")
    cells = materialize(
        filter_timestamped_ratings(ratings)
        .groupBy(*USER_ITEM_KEYS, year)
        .agg(F.count("*").alias("copies"))
    )
    off_diagonal = compute_cooccurrence(
        cells, ["user_id", "year"], per=["year"]
    ).filter("item_id != other_item_id")
    neighbour_lists = (
        top_k(off_diagonal, ["item_id", "year"], [F.desc("cooc"), "other_item_id"], k)
        .groupBy("item_id", "year")
        .agg(F.collect_list("other_item_id").alias("neighbours"))
    )
    item_window = Window.partitionBy("item_id").orderBy("year")
    previous_neighbours = F.when(
        F.lag("year").over(item_window) == F.col("year") - 1,
        F.lag("neighbours").over(item_window),
    )
    retained_count = F.array_size(F.array_intersect("neighbours", "before")).cast(
        "bigint"
    )
    return (
        neighbour_lists.withColumn("before", previous_neighbours)
        .filter(F.col("before").isNotNull())
        .select(
            "item_id",
            F.col("year").alias("rated_year"),
            retained_count.alias("kept"),
            (
                retained_count / F.array_size(F.array_union("neighbours", "before"))
            ).alias("overlap"),
        )
    )


def audit_matrix(entries: DataFrame) -> DataFrame:
    """Return (item_id, other_item_id, problem) for each violation of the co-occurrence matrix invariants."""
    cells = materialize(deduplicate_matrix_entries(entries))
    is_diagonal = F.col("item_id") == F.col("other_item_id")
    unordered_pair_window = Window.partitionBy(
        F.least(*ITEM_PAIR_KEYS), F.greatest(*ITEM_PAIR_KEYS)
    )
    checks = {
        "repeated": F.col("copies") > 1,
        "not_positive": F.col("cooc") <= 0,
        "no_mirror": ~is_diagonal & (F.count("*").over(unordered_pair_window) == 1),
        "unequal_mirror": F.min("cooc").over(unordered_pair_window)
        != F.max("cooc").over(unordered_pair_window),
    }
    cell_violations = (
        cells.withColumns(checks)
        .unpivot(ITEM_PAIR_KEYS, list(checks), "problem", "found")
        .filter("found")
        .drop("found")
    )
    row_violations = (
        cells.groupBy("item_id")
        .agg(F.max(is_diagonal).alias("has_diagonal"))
        .filter(~F.col("has_diagonal"))
        .select(
            "item_id",
            F.col("item_id").alias("other_item_id"),
            F.lit("no_diagonal").alias("problem"),
        )
    )
    return cell_violations.unionByName(row_violations)
