"""Streaming results are independent of batch boundaries and of failures between write and commit."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cotaste import settings
from cotaste.cli import main
from cotaste.streaming.ingest import CurrentRatings, RatingIngest, RatingDeduplicator
from cotaste.streaming.job import table_stream
from cotaste.streaming.recommender import (
    FixedMatrixRecommendations,
    LiveRecommendations,
    UserProfiles,
)
from cotaste.streaming.trending import TrendingItems
from tests import brute_force
from tests.support import (
    CHANGES_SCHEMA,
    LINES_SCHEMA,
    MATRIX_SCHEMA,
    RATINGS_SCHEMA,
    RECEIVED_RATINGS_SCHEMA,
    INVALID_RATINGS,
    create_arrow_table,
    timestamp_at,
    generate_edge_case_ratings,
    create_df,
    collect_sorted,
    session_conf,
    collect_stage_metrics,
    write_files,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Feed each batch to a newly started job, and yield the job once it has processed all available input.

    The first attempt at the second batch fails between write and commit, forcing Spark to replay it.
    """
    input_dir = tmp_path / "inbox"
    job_path = str(tmp_path / "job")
    input_dir.mkdir()

    def fail_before_commit(job):
        original_process = job.process

        def process_and_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise OSError("power cut")

        job.process = process_and_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.catch_up(table_stream(spark, str(input_dir)))

    def run_batches(job_factory, schema, batches):
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(rows, schema), input_dir / f"{batch_index}.parquet"
            )
            if batch_index == 1:
                fail_before_commit(job_factory(spark, job_path))
            job = job_factory(spark, job_path)
            job.catch_up(table_stream(spark, str(input_dir)))
            yield job

    return run_batches


def test_lines_are_appended_or_quarantined_exactly_once(feed):
    # The malformed lines are synthetic test data.
    batches = [
        [(1, "a", "1,2,3"), (2, "a", "")],
        [(3, "a", "1,2,3"), (4, "b", "1,2")],
        [(5, "b", " 4,5,.5,x\r")],
    ]
    *_, job = feed(RatingIngest, LINES_SCHEMA, batches)
    assert collect_sorted(job.read()) == [
        (1, "a", 1, 2, 3.0),
        (3, "a", 1, 2, 3.0),
        (5, "b", 4, 5, 0.5),
    ]
    assert collect_sorted(job.quarantined().select("line_id")) == [(2,), (4,)]


def test_text_files_are_ingested_recursively_regardless_of_age(spark, tmp_path):
    state_path = str(tmp_path / "state")
    command = [
        "stream",
        "ingest",
        write_files(tmp_path / "inbox", new="1,2,3\r\n"),
        state_path,
    ]
    assert main(command, spark) == 0
    write_files(tmp_path / "inbox" / "late", old="4,5,1")
    os.utime(tmp_path / "inbox" / "late" / "old.txt", (1e9, 1e9))
    assert main(command, spark) == 0
    assert collect_sorted(RatingIngest(spark, state_path).read()) == [
        (None, "new.txt", 1, 2, 3.0),
        (None, "old.txt", 4, 5, 1.0),
    ]


def test_duplicates_are_dropped_regardless_of_arrival_delay(feed, tmp_path):
    undated = (1, 1, 3.0, None)
    dated = (1, 1, 3.0, timestamp_at())
    updated = (1, 1, 4.0, timestamp_at())
    historical = (2, 1, 1.0, timestamp_at(days=-900))
    rating_batches = [
        [undated, dated, dated],
        [undated, updated, (None, 1, 3.0, timestamp_at())],
        [dated, updated, historical],
    ]
    batches = [
        [(*row, timestamp_at(days=400 * batch_index)) for row in rows]
        for batch_index, rows in enumerate(rating_batches)
    ]
    *_, job = feed(RatingDeduplicator, RECEIVED_RATINGS_SCHEMA, batches)
    assert collect_sorted(job.read()) == [undated, dated, updated, historical]
    assert not list(tmp_path.rglob("*.delta")), "the state must not be kept on the heap"


def test_profiles_aggregate_across_batches(feed):
    batches = [
        [(1, 10, 4.0), (2, 1, 1.0)],
        [(1, 10, 4.0), *INVALID_RATINGS],
        [(1, 9, 2.0)],
    ]
    *_, job = feed(UserProfiles, RATINGS_SCHEMA, batches)
    assert collect_sorted(job.read()) == [(1, 3, "9,10", 5.0), (2, 1, "1", 1.0)]
    assert collect_sorted(job.profiles.batch(2).select("user_id")) == [(1,)]


def test_matrix_and_recommendations_are_current_after_every_batch(feed):
    rows = generate_edge_case_ratings(7)
    batches = [rows[0::3], rows[1::3], rows[2::3], []]
    processed_rows = []
    for batch, job in zip(
        batches,
        feed(
            LiveRecommendations,
            RATINGS_SCHEMA,
            [batch_rows + INVALID_RATINGS for batch_rows in batches],
        ),
    ):
        processed_rows += batch
        assert collect_sorted(job.tables.matrix.read()) == brute_force.to_sorted_rows(
            brute_force.cooccurrence(processed_rows)
        )
        assert collect_sorted(job.read()) == brute_force.to_sorted_rows(
            brute_force.recommendations(processed_rows)
        )


def test_last_remaining_recommendation_for_user_is_deleted(spark, feed):
    matrix_df = create_df(spark, [(5, 1, 1)], MATRIX_SCHEMA)
    batches = [
        [(1, "a", "1,1,3"), (2, "a", "2,1,4")],
        [(3, "a", "1,2,5")],
        [(4, "a", "1,3,0")],
    ]
    jobs = feed(
        lambda *args: FixedMatrixRecommendations(*args, matrix_df),
        LINES_SCHEMA,
        batches,
    )
    expected_for_both_users = [(1, 5, 3.0), (2, 5, 4.0)]
    assert [collect_sorted(job.read()) for job in jobs] == [
        expected_for_both_users,
        [(2, 5, 4.0)],
        expected_for_both_users,
    ]


def test_out_of_order_changes_do_not_overwrite_newer_changes(spark, feed):
    def create_job(*args):
        job = CurrentRatings(*args)
        job.create(
            create_df(spark, [(1, 1, 1.0), (1, 2, 1.0), (1, 3, 2.0), (1, 3, 4.0)])
        )
        return job

    batches = [
        [
            (10, 1, 1, "delete", None, timestamp_at(days=5)),
            (12, 1, 2, "set", 5.0, timestamp_at(days=5)),
        ],
        [
            (20, 1, 1, "set", 3.0, timestamp_at(days=4)),
            (11, 1, 2, "delete", None, timestamp_at(days=5)),
            (21, 1, 3, "flag", None, timestamp_at()),
        ],
        [
            (30, 2, 1, "set", 2.5, timestamp_at()),
            (31, 2, 9, "delete", None, timestamp_at()),
        ],
    ]
    *_, job = feed(create_job, CHANGES_SCHEMA, batches)
    assert collect_sorted(job.read()) == [(1, 2, 5.0), (1, 3, 4.0), (2, 1, 2.5)]
    assert collect_sorted(
        spark.read.parquet(job.table.log.quarantine_path).select("change_id")
    ) == [(21,)]


def test_trending_counts_distinct_users_per_window(feed):
    def make_rating(user_id, item_id, day, **delay):
        return (
            user_id,
            item_id,
            3.0,
            timestamp_at(days=day),
            timestamp_at(days=day, **delay),
        )

    late_rating = make_rating(9, 9, 0, hours=168, microseconds=1)
    batches = [
        [make_rating(1, 7, 1), make_rating(1, 7, 300)],
        [
            make_rating(1, 7, 0),
            make_rating(1, 7, 1),
            make_rating(1, 7, 1.5),
            late_rating,
        ],
        [make_rating(2, 8, 1, hours=168), make_rating(3, 8, 2, hours=-1)],
    ]
    *_, job = feed(
        lambda *args: TrendingItems(*args, list_length=1, window_days=2),
        RECEIVED_RATINGS_SCHEMA,
        batches,
    )
    expected_top_items = {
        -1: (7, 1),
        0: (7, 1),
        1: (8, 2),
        2: (8, 1),
        299: (7, 1),
        300: (7, 1),
    }
    assert collect_sorted(job.read()) == [
        (timestamp_at(days=day).date(), 1, *top_item)
        for day, top_item in expected_top_items.items()
    ]
    assert collect_sorted(job.too_late()) == [late_rating]


def test_trending_aggregates_large_batches_in_parallel(spark, tmp_path):
    rng = random.Random(0)
    job = TrendingItems(spark, str(tmp_path))
    events = [
        (rng.randrange(20), rng.randrange(3), rng.randrange(40)) for _ in range(400)
    ]
    rows = [
        (user_id, item_id, 3.0, timestamp_at(days=day), timestamp_at(days=day))
        for user_id, item_id, day in events
    ]
    with session_conf(spark, {settings.ROWS_PER_TASK.key: "50"}):
        stages = collect_stage_metrics(
            spark,
            lambda: job.process(
                create_df(spark, rows[:200], RECEIVED_RATINGS_SCHEMA), 0
            ),
        )
    assert max(stage.numCompleteTasks() for stage in stages) > 20
    job.process(create_df(spark, rows[200:], RECEIVED_RATINGS_SCHEMA), 1)
    user_item_windows = {
        (user_id, item_id, day - offset)
        for user_id, item_id, day in events
        for offset in range(7)
    }
    expected_counts = Counter(
        (timestamp_at(days=window_start).date(), item_id)
        for _, item_id, window_start in user_item_windows
    )
    assert {
        (window_start, item_id): count
        for window_start, _, item_id, count in collect_sorted(job.read())
    } == expected_counts
