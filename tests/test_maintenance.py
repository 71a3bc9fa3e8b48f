"""Tests that incremental table updates are idempotent and match a full rebuild after every batch."""

import math
import os
import random
from datetime import date

import pytest

from cotaste import StoredRecommender
from cotaste.errors import BatchOrderError
from cotaste.plans import matrix_archive
from cotaste.plans.backfill import MonthlyMatrix
from cotaste.plans.matrix_archive import VersionedMatrixStore
from cotaste.plans.stored_ratings import StoredRatings
from cotaste.queries import inputs
from tests import brute_force
from tests.support import (
    CHANGES_SCHEMA,
    DATED_RATINGS_SCHEMA,
    INVALID_RATINGS,
    timestamp_at,
    generate_edge_case_ratings,
    create_df,
    read_output_lines,
    measure_io_rows,
    collect_sorted,
    write_files,
)

RATING_ROWS = generate_edge_case_ratings(6)
INVALID_CHANGES = [
    (900, None, 1, "set", 1.0, timestamp_at(days=99)),
    (901, 0, 1, "SET", 1.0, timestamp_at(days=99)),
    (902, 0, 1, None, 1.0, timestamp_at(days=99)),
    (903, 0, 1, "set", math.nan, timestamp_at(days=99)),
    (904, 0, 1, "set", None, timestamp_at(days=99)),
]


def generate_random_changes(count):
    rng = random.Random(count)
    pairs = [row[:2] for row in RATING_ROWS[::5]] + [(500, 1), (500, 51), (0, 600)]
    change_types = ["set", "delete"]
    return [
        (
            index,
            *rng.choice(pairs),
            rng.choice(change_types),
            rng.randint(1, 10) / 2,
            timestamp_at(days=rng.randrange(3)),
        )
        for index in range(count)
    ]


def test_merging_changes_is_idempotent(spark, tmp_path, as_if_huge):
    changes = generate_random_changes(40)
    table = StoredRatings(spark, str(tmp_path))
    table.create(create_df(spark, RATING_ROWS + INVALID_RATINGS))
    for batch_id in (0, 0, 1):
        table.merge(
            batch_id,
            create_df(spark, changes + changes[:5] + INVALID_CHANGES, CHANGES_SCHEMA),
        )
        assert collect_sorted(table.read()) == brute_force.apply_changes(
            RATING_ROWS, changes
        )
    quarantine_df = spark.read.parquet(table.log.quarantine_path).filter("batch_id = 0")
    assert collect_sorted(quarantine_df.select("change_id")) == [
        change[:1] for change in INVALID_CHANGES
    ]


def test_matrix_and_recommendations_handle_out_of_order_changes(spark, tmp_path):
    changes = generate_random_changes(50)
    store = StoredRecommender(spark, str(tmp_path))
    store.add_ratings(0, create_df(spark, RATING_ROWS))
    store.update_matrix(0)
    store.update_recommendations(0)
    applied_changes = []
    for batch_id, batch in [
        (1, changes[25:]),
        (1, changes[25:]),
        (2, changes[:25]),
        (3, changes),
    ]:
        store.apply_changes(
            batch_id, create_df(spark, batch + INVALID_CHANGES, CHANGES_SCHEMA)
        )
        store.update_matrix(batch_id)
        store.update_recommendations(batch_id)
        applied_changes += batch
        rows = brute_force.apply_changes(RATING_ROWS, applied_changes)
        assert collect_sorted(store.matrix.read()) == brute_force.to_sorted_rows(
            brute_force.cooccurrence(rows)
        )
        assert collect_sorted(
            store.recommendations.read()
        ) == brute_force.to_sorted_rows(brute_force.recommendations(rows))
    assert store.cells.batch(3).isEmpty()


def test_rating_change_propagates_to_other_users_recommendations(
    spark, tmp_path, as_if_huge
):
    store = StoredRecommender(spark, str(tmp_path))
    store.add_ratings(0, create_df(spark, [(1, 1, 4.0), (2, 1, 3.0), (2, 2, 3.0)]))
    store.apply_changes(
        1, create_df(spark, [(1, 2, 2, "delete", None, timestamp_at())], CHANGES_SCHEMA)
    )
    for batch_id in (0, 1):
        store.update_matrix(batch_id)
        store.update_recommendations(batch_id)
    expected = [(1, 1, None, 4.0), (2, 2, 3.0, None)]
    assert collect_sorted(store.recommendations.differences(1, "score")) == expected


def test_matrix_update_fails_when_batch_is_skipped(spark, tmp_path):
    store = StoredRecommender(spark, str(tmp_path))
    for batch_id in range(3):
        store.add_ratings(batch_id, create_df(spark, [(1, batch_id, 3.0)]))
    store.update_matrix(0)
    with pytest.raises(BatchOrderError, match="batch 1 must"):
        store.update_matrix(2)


def test_histories_are_merged_into_text_matrix_exactly_once(
    spark, tmp_path, monkeypatch
):
    initial_matrix_dir = write_files(
        tmp_path / "start", part="7:7\t-4\n7:7\t-9\n5:7\t1\n"
    )
    histories_dir = write_files(tmp_path / "histories", part="1\t7,7,9\n")
    store = VersionedMatrixStore(spark, str(tmp_path / "archive"), initial_matrix_dir)

    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(matrix_archive, "touch", simulate_failure)
        store.merge(histories_dir)
    assert store.current_path() == initial_matrix_dir

    for batch_dir in (
        histories_dir,
        histories_dir,
        write_files(tmp_path / "copy", renamed="1\t7,7,9"),
    ):
        statuses = [row[-1] for row in collect_sorted(store.merge(batch_dir))]
        assert statuses == ["kept", "updated", "inserted", "inserted", "inserted"]
        assert sorted(read_output_lines(store.current_path())) == [
            "5:7\t1",
            "7:7\t0",
            "7:9\t2",
            "9:7\t2",
            "9:9\t1",
        ]
    store.merge(write_files(tmp_path / "more", part="2\t9\n"))
    assert "9:9\t2" in read_output_lines(store.current_path())


def test_rerun_month_overwrites_only_its_partition(spark, tmp_path):
    end_of_january = timestamp_at(days=31, microseconds=-1)
    rows = [
        (1, 1, 3.0, timestamp_at(days=-40)),
        (1, 2, 3.0, end_of_january),
        (1, 1, 3.0, timestamp_at(days=31)),
    ]
    table = MonthlyMatrix(spark, str(tmp_path))
    table.backfill(create_df(spark, [*rows, (1, 9, 3.0, None)], DATED_RATINGS_SCHEMA))
    assert collect_sorted(table.at_end_of(date(2024, 1, 15))) == [
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, 1),
    ]
    original_rows = collect_sorted(table.read())
    january_files = set((tmp_path / "month_start=2024-01-01").iterdir())

    february = date(2024, 2, 1)
    table.rerun_month(create_df(spark, rows, DATED_RATINGS_SCHEMA), february)
    assert collect_sorted(table.read()) == original_rows
    table.rerun_month(create_df(spark, rows[:2], DATED_RATINGS_SCHEMA), february)
    assert (
        collect_sorted(table.read())
        == [row for row in original_rows if row[0] != february]
        != original_rows
    )
    assert set((tmp_path / "month_start=2024-01-01").iterdir()) == january_files


def test_isolated_rating_update_uses_fraction_of_full_build_io(spark, tmp_path):
    store = StoredRecommender(spark, str(tmp_path))
    all_ratings_df = inputs.ratings(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    # Use mid-range IDs so that files cannot be skipped on min/max statistics alone.
    user, item = (
        unused_id_near_median(all_ratings_df, id_col)
        for id_col in ("user_id", "item_id")
    )

    def process_batch(batch_id, ratings_df):
        store.add_ratings(batch_id, ratings_df)
        store.update_recommendations(batch_id)

    build_io = measure_io_rows(spark, lambda: process_batch(0, all_ratings_df))
    update_io = measure_io_rows(
        spark, lambda: process_batch(1, create_df(spark, [(user, item, 4.0)]))
    )
    assert collect_sorted(store.recommendations.batch(1)) == [(user, item, 4.0)]
    assert 0 < update_io[0] < build_io[0] / 10 and 0 < update_io[1] < build_io[1] / 10


def unused_id_near_median(ratings_df, id_col):
    ids = [
        row[0] for row in collect_sorted(ratings_df.select(id_col).dropna().distinct())
    ]
    upper_half = ids[len(ids) // 2 :]
    return next(
        low + 1 for low, high in zip(upper_half, upper_half[1:]) if high > low + 1
    )
