"""Top items by distinct raters over sliding windows of days."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotaste.functions.times import to_micros, utc_date
from cotaste.operators.ranking import top_k
from cotaste.operators.ratings import USER_ITEM_KEYS, filter_timestamped_ratings
from cotaste.settings import estimate_task_count
from cotaste.sources.paths import join_path
from cotaste.sources.tables import read_batches, overwrite_batch
from cotaste.sources.versioned import MergeTable, TableLayout
from cotaste.streaming.job import StreamJob

_VISITS_LAYOUT = TableLayout(
    "user_id bigint, item_id bigint, day date", keys=("day", "user_id", "item_id")
)
_COUNTS_LAYOUT = TableLayout(
    "window_start date, item_id bigint, raters bigint",
    keys=("window_start", "item_id"),
    merge=F.sum,
)
_RANKINGS_LAYOUT = TableLayout(
    "window_start date, rank int, item_id bigint, raters bigint",
    keys=("window_start", "rank"),
)


class TrendingItems(StreamJob):
    """Maintains (window_start, rank, item_id, raters) for sliding windows starting at each UTC midnight.

    Lateness is determined per row from rated_at and received_at. A watermark would make the result
    depend on arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        list_length: int = 10,
        window_days: int = 7,
        allowed_delay: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, path)
        self._list_length = list_length
        self._window_days = window_days
        self._allowed_delay = allowed_delay
        self._visits = MergeTable(spark, join_path(path, "visits"), _VISITS_LAYOUT)
        self._counts = MergeTable(spark, join_path(path, "counts"), _COUNTS_LAYOUT)
        self._lists = MergeTable(spark, join_path(path, "lists"), _RANKINGS_LAYOUT)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ratings_df = filter_timestamped_ratings(batch_df)
        is_late = F.unix_micros("received_at") - F.unix_micros("rated_at") > to_micros(
            self._allowed_delay
        )
        overwrite_batch(
            ratings_df.filter(is_late), join_path(self.path, "too_late"), batch_id
        )

        visits_df = ratings_df.filter(~is_late).select(
            *USER_ITEM_KEYS, utc_date(F.col("rated_at")).alias("day")
        )
        self._visits.commit(batch_id, visits_df.distinct())
        self._counts.commit(batch_id, self._new_raters(batch_id))

        # Counts only increase, so a ranking never shrinks and upserting by rank leaves no stale rows.
        updated_windows_df = (
            self._counts.batch(batch_id).select("window_start").distinct()
        )
        counts_df = self._counts.read(batch_id, within=updated_windows_df)
        self._lists.commit(
            batch_id,
            top_k(
                counts_df,
                ["window_start"],
                [F.desc("raters"), "item_id"],
                self._list_length,
            ),
        )

    def read(self) -> DataFrame:
        return self._lists.read()

    def too_late(self) -> DataFrame:
        """Return the ratings excluded for arriving after the allowed delay."""
        schema = "user_id bigint, item_id bigint, rating double, rated_at timestamp, received_at timestamp"
        return read_batches(self.spark, join_path(self.path, "too_late"), schema)

    def _new_raters(self, batch_id: int) -> DataFrame:
        """Count this batch's users per window and item, excluding those already counted there.

        Each visit fans out to multiple windows, so the partition count scales with the number of visits. Users are
        first counted per salt bucket (`lane`) to avoid skew from popular items.
        """
        visits_df = self._visits.batch(batch_id)
        num_partitions = estimate_task_count(
            self.spark, visits_df.count() * self._window_days
        )
        flagged_df = visits_df.withColumn("is_new", F.lit(True))
        if not self._visits.is_first(batch_id):
            offsets = F.explode(
                F.sequence(F.lit(1 - self._window_days), F.lit(self._window_days - 1))
            )
            lookup_keys_df = visits_df.withColumn("offset", offsets).select(
                *USER_ITEM_KEYS, F.date_add("day", "offset").alias("day")
            )
            existing_df = self._visits.read(
                batch_id - 1, within=lookup_keys_df.distinct()
            )
            flagged_df = flagged_df.unionByName(
                existing_df.withColumn("is_new", F.lit(False))
            )
        salted_df = flagged_df.withColumn(
            "lane", F.pmod(F.xxhash64("user_id"), F.lit(num_partitions))
        )
        new_raters_df = self._opened_windows(
            salted_df.repartition(num_partitions, "item_id", "lane")
        )
        partial_counts_df = (
            new_raters_df.groupBy(*_COUNTS_LAYOUT.keys, "lane")
            .count()
            .repartition(num_partitions, *_COUNTS_LAYOUT.keys)
        )
        return partial_counts_df.groupBy(*_COUNTS_LAYOUT.keys).agg(
            F.sum("count").alias("raters")
        )

    def _opened_windows(self, visits_df: DataFrame) -> DataFrame:
        """Return one row per user-item pair and window that has a new visit and none from an earlier batch."""
        day_asc_window = Window.partitionBy("item_id", "lane", "user_id").orderBy(
            "day", "is_new"
        )
        day_desc_window = Window.partitionBy("item_id", "lane", "user_id").orderBy(
            F.desc("day")
        )
        previous_day = F.lag("day").over(day_asc_window)
        next_existing_day = F.min(F.when(~F.col("is_new"), F.col("day"))).over(
            day_desc_window
        )
        start_ranges_df = visits_df.withColumns(
            {
                "first_start": F.greatest(
                    F.date_sub("day", self._window_days - 1),
                    F.date_add(previous_day, 1),
                ),
                "last_start": F.least(
                    "day", F.date_sub(next_existing_day, self._window_days)
                ),
            }
        )
        offset = F.explode(
            F.sequence(F.lit(0), F.datediff("last_start", "first_start"))
        )
        exploded_df = start_ranges_df.filter(
            "is_new AND first_start <= last_start"
        ).withColumn("offset", offset)
        return exploded_df.select(
            "item_id", "lane", F.date_add("first_start", "offset").alias("window_start")
        )
