"""Backfill and query the monthly history of the co-occurrence matrix."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotaste.functions.times import utc_date
from cotaste.operators.matrix import ITEM_PAIR_KEYS, symmetrize
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_timestamped_ratings
from cotaste.operators.tiles import self_join_groups
from cotaste.sources.paths import join_path
from cotaste.sources.scratch import scratch_scope, materialize

_SCHEMA = (
    "item_id bigint, other_item_id bigint, added bigint, cooc bigint, month_start date"
)


def _with_month(ratings: DataFrame) -> DataFrame:
    month = F.trunc(utc_date(F.col("rated_at")), "month")
    return filter_timestamped_ratings(ratings).select(
        *USER_ITEM_KEYS, month.alias("month")
    )


def _compute_monthly_growth(ratings: DataFrame) -> DataFrame:
    """Compute co-occurrence increments and running totals for all months in one pass.

    Each pair of ratings is attributed to the later of their two months.
    """
    monthly_counts = materialize(
        ratings.groupBy(*USER_ITEM_KEYS, "month").agg(F.count("*").alias("copies"))
    )
    increments = (
        self_join_groups(monthly_counts, ["user_id"])
        .filter("item_id <= other_item_id")
        .groupBy(
            *ITEM_PAIR_KEYS, F.greatest("month", "other_month").alias("month_start")
        )
        .agg(F.sum(F.col("copies") * F.col("other_copies")).alias("added"))
    )
    cumulative_window = Window.partitionBy(*ITEM_PAIR_KEYS).orderBy("month_start")
    return symmetrize(
        increments.withColumn("cooc", F.sum("added").over(cumulative_window))
    )


class MonthlyMatrix:
    """A table of (month_start, item_id, other_item_id, added, cooc), partitioned by UTC month of rated_at.

    Each partition contains the item pairs whose count increased that month, with the increment (`added`) and the
    month-end total (`cooc`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    @scratch_scope()
    def backfill(self, ratings: DataFrame) -> None:
        """Recompute and overwrite all monthly partitions."""
        growth = _compute_monthly_growth(_with_month(ratings)).hint(
            "rebalance", "month_start"
        )
        writer = growth.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("month_start").parquet(self._path)

    @scratch_scope()
    def rerun_month(self, ratings: DataFrame, month: date) -> None:
        """Overwrite one month's partition. Earlier months are collapsed into one to avoid most of the self-join work."""
        month_start = month.replace(day=1)
        collapsed_ratings = (
            _with_month(ratings)
            .filter(F.col("month") <= month_start)
            .withColumn(
                "month", F.greatest("month", F.add_months(F.lit(month_start), -1))
            )
        )
        growth = (
            _compute_monthly_growth(collapsed_ratings)
            .filter(F.col("month_start") == month_start)
            .drop("month_start")
        )
        growth.write.mode("overwrite").parquet(
            join_path(self._path, f"month_start={month_start.isoformat()}")
        )

    def read(self) -> DataFrame:
        """Read all partitions of the table."""
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(self._path)
            .select("month_start", *ITEM_PAIR_KEYS, "added", "cooc")
        )

    def at_end_of(self, month: date) -> DataFrame:
        """Return (item_id, other_item_id, cooc) as of the end of the month containing the given date."""
        history = self.read().filter(F.col("month_start") <= month)
        return history.groupBy(*ITEM_PAIR_KEYS).agg(
            F.max_by("cooc", "month_start").alias("cooc")
        )
