"""Tests for scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cotaste.errors import BatchOrderError, PathError
from cotaste.serving.publication import PublishedTable
from cotaste.sources import versioned
from cotaste.sources.paths import list_names
from cotaste.sources.scratch import (
    RollingCheckpoint,
    new_scratch_path,
    scratch_scope,
    get_table_size,
    materialize,
    stored_result,
)
from cotaste.sources.versioned import MergeTable, TableLayout, VersionedDirectory
from tests.support import create_df, collect_sorted

LAYOUT = TableLayout(
    "key bigint, value bigint", keys=("key",), live="value IS NOT NULL"
)


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PathError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")


def test_scratch_tables_are_deleted_on_scope_exit_or_next_checkpoint(spark):
    unscoped_dir = get_table_dir(materialize(spark.range(1)))
    with scratch_scope():
        checkpoint = RollingCheckpoint()
        first_dir = get_table_dir(checkpoint.advance(spark.range(1))[0])
        second_dir = get_table_dir(checkpoint.advance(spark.range(2))[0])
        assert not first_dir.exists() and second_dir.exists()
    assert unscoped_dir.exists() and not second_dir.exists()


def test_upserts_and_deletes_are_merged_across_compactions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), LAYOUT, compact_every=2)
    assert collect_sorted(table.read()) == []
    batches = [
        [(1, 10), (2, 20)],
        [(1, None)],
        [(3, 30)],
        [(1, 11), (3, None)],
        [],
        [(2, 21)],
    ]
    for batch_id, rows in enumerate(batches):
        table.commit(batch_id, create_df(spark, rows, LAYOUT.schema))
    assert collect_sorted(table.read()) == [(1, 11), (2, 21)]
    assert collect_sorted(table.read(2)) == [(2, 20), (3, 30)]
    assert collect_sorted(table.differences(3, "value")) == [
        (1, None, 11),
        (3, 30, None),
    ]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) <= 2


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), LAYOUT)
    table.commit(0, create_df(spark, [(1, 10)], LAYOUT.schema))
    with pytest.raises(Exception, match="lost"):
        table.commit(
            2, spark.range(1).selectExpr("id AS key", "raise_error('lost') AS value")
        )
    assert collect_sorted(table.read()) == [(1, 10)]
    table.commit(2, create_df(spark, [(1, 12)], LAYOUT.schema))
    table.commit(2, create_df(spark, [(1, 99)], LAYOUT.schema))
    assert collect_sorted(table.read()) == [(1, 12)]
    with pytest.raises(BatchOrderError):
        table.commit(1, create_df(spark, [(1, 11)], LAYOUT.schema))


def test_publish_replaces_table_atomically(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    table.publish(spark.range(7, 8))
    assert collect_sorted(table.read()) == [(7,)]


def test_stored_result_records_size_and_deletes_intermediate_tables(spark):
    intermediate_dirs = []

    @stored_result
    def run_step():
        df = materialize(spark.range(5))
        intermediate_dirs.append(get_table_dir(df))
        return df.filter("id > 1")

    result = run_step()
    assert collect_sorted(result) == [(2,), (3,), (4,)] and get_table_size(result) == (
        3,
        48,
    )
    assert not intermediate_dirs[0].exists()


def test_latest_version_lookup_does_not_list_old_versions(spark, tmp_path, monkeypatch):
    versions = VersionedDirectory(spark, str(tmp_path))
    listed_names = []
    for version in (0, 99, 100, 250):
        with versions.writing(version):
            pass
    assert (
        list(versions.newest_first(249)) == [100, 99, 0] and versions.latest(-1) is None
    )
    monkeypatch.setattr(
        versioned,
        "list_names",
        lambda *args: listed_names.extend(list_names(*args)) or list_names(*args),
    )
    assert versions.latest() == 250
    assert [name for name in listed_names if name.startswith("v")] == ["v0000000250"]


def test_materialize_compresses_text_better_than_default_codec(spark, tmp_path):
    texts = spark.range(20_000).selectExpr("sha2(string(id), 256) AS text")
    texts.write.parquet(str(tmp_path / "plain"))
    materialized = materialize(texts)
    materialized_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in materialized.inputFiles()
    )
    assert materialized_bytes < 0.7 * sum(
        part_file.stat().st_size for part_file in (tmp_path / "plain").glob("*.parquet")
    )
    assert collect_sorted(materialized) == collect_sorted(texts)
