"""Derive brand ratings from orders and genre ratings from movie ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.functions.numbers import is_finite, to_thousandths
from cotaste.operators.skew import skew_join, star_join

_BRAND_PATTERN = r"^Brand#([0-9]{1,18})\z"
_UNITS_PER_HALF_STAR = 5


def derive_brand_ratings(
    lineitem: DataFrame, orders: DataFrame, part: DataFrame
) -> DataFrame:
    """Return (user_id, item_id, rating) per customer and brand number.

    The rating is half a star per five units, rounded up, in the customer's largest order line for the brand.
    """
    brands = part.select(
        F.col("p_partkey").alias("l_partkey"),
        F.regexp_extract("p_brand", _BRAND_PATTERN, 1)
        .try_cast("bigint")
        .alias("item_id"),
    ).dropna()
    customers = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("user_id")
    ).dropna()
    valid_lines = lineitem.filter(
        is_finite(F.col("l_quantity")) & F.col("l_partkey").isNotNull()
    )
    raw_ratings = (
        star_join(
            valid_lines.select("l_orderkey", "l_partkey", "l_quantity"),
            {"l_partkey": brands, "l_orderkey": customers},
        )
        .groupBy("user_id", "item_id")
        .agg((F.max("l_quantity") / _UNITS_PER_HALF_STAR).alias("half_stars"))
    )
    # Compute the ceiling as a double, since `ceil` would clamp to the bigint range.
    rounded = F.rint("half_stars")
    rounded_up = F.when(rounded < F.col("half_stars"), rounded + 1).otherwise(rounded)
    return raw_ratings.select("user_id", "item_id", (rounded_up / 2).alias("rating"))


def aggregate_genre_ratings(cells: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rated movie count and maximum rating per user and genre as (user_id, genre, movies, rating)."""
    genres = movies.select(
        "item_id", F.explode(F.array_distinct("genres")).alias("genre")
    ).dropna()
    return (
        skew_join(cells.select("user_id", "item_id", "rating"), genres, ["item_id"])
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("movies"), F.max("rating").alias("rating"))
    )


def build_genre_cells(cells: DataFrame, movies: DataFrame) -> DataFrame:
    """Build cells with genres as items, each with one copy and the user's maximum rating in that genre."""
    return aggregate_genre_ratings(cells, movies).select(
        "user_id",
        F.col("genre").alias("item_id"),
        "rating",
        F.lit(1).cast("bigint").alias("copies"),
        to_thousandths(F.col("rating")).alias("sum_thousandths"),
    )
