"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is materialized once as Parquet. Unlike a cache, it survives executor loss and
truncates the lineage. Its size is recorded during the write, so later steps can use it for planning without another
pass. Each application creates its own directory, which is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, ParamSpec
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cotaste.errors import PathError
from cotaste.functions.sizes import estimate_row_bytes
from cotaste.sources.paths import join_path, resolve_hadoop_path

_Arguments = ParamSpec("_Arguments")


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int


_APP_SCRATCH_DIR = f"cotaste-{uuid4().hex}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Even at its fastest level, Zstandard produces much smaller files than Spark's default, Snappy.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)
_sizes: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    scratch_dir = join_path(_get_checkpoint_dir(spark), _APP_SCRATCH_DIR)
    file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return join_path(scratch_dir, f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a scan of the result."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregate `metrics` over all rows in the same pass."""
    return _write(
        rows, new_scratch_path(rows.sparkSession, "table"), _active_scope.get(), metrics
    )


def get_table_size(table: DataFrame) -> TableSize:
    """Return a table's size. It is already cached for results of `materialize`; other tables require one pass."""
    if table not in _sizes:
        _sizes[table] = TableSize(*table.agg(*_size_metrics(table).values()).first())
    return _sizes[table]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in a block or function when it exits. Its results must be written by then."""
    with ExitStack() as cleanup:
        cleanup.callback(_active_scope.reset, _active_scope.set(cleanup))
        yield


def stored_result(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_scope = _active_scope.get()
        with scratch_scope():
            rows = step(*args, **kwargs)
            return _write(
                rows, new_scratch_path(rows.sparkSession, "table"), outer_scope, {}
            )[0]

    return wrapper


class RollingCheckpoint:
    """Keeps only the latest state of an iterative job, so scratch usage does not grow with the iteration count."""

    def __init__(self) -> None:
        self._latest_path: str | None = None

    def advance(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint the next state and compute its metrics, then delete this instance's previous checkpoint."""
        path = new_scratch_path(rows.sparkSession, "state")
        result = _write(rows, path, _active_scope.get(), metrics)
        if self._latest_path:
            _delete_scratch_table(rows.sparkSession, self._latest_path)
        self._latest_path = path
        return result


def _size_metrics(rows: DataFrame) -> dict[str, Column]:
    return {
        "stored_rows": F.count("*"),
        "stored_bytes": F.coalesce(F.sum(estimate_row_bytes(rows)), F.lit(0)),
    }


def _write(
    rows: DataFrame, path: str, scope: ExitStack | None, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    spark = rows.sparkSession
    observation = Observation()
    size_metrics = _size_metrics(rows)
    if scope:
        scope.callback(_delete_scratch_table, spark, path)
    observed = rows.observe(
        observation,
        *[expr.alias(name) for name, expr in (metrics | size_metrics).items()],
    )
    with _shuffle_cleanup_enabled(spark):
        observed.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    materialized = spark.read.schema(rows.schema).parquet(path)
    metric_values = observation.get
    _sizes[materialized] = TableSize(*[metric_values[name] for name in size_metrics])
    return materialized, {name: metric_values[name] for name in metrics}


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete shuffle files without waiting for GC, since a materialized table never rereads them."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _delete_scratch_table(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch table. `path` must come from `new_scratch_path` in this application."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise PathError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"
