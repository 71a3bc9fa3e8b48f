"""Typed Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from cotaste.sources.paths import join_path, exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`: a file or directory named `NAME.parquet`."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a scan of the written data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_quarantine_path(output_path: str) -> str:
    """Return the default directory for a job's rejected input records."""
    return f"{output_path.rstrip('/')}_quarantine"


def overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite one `batch_id` partition of an incremental table, so that retries are idempotent."""
    df.write.mode("overwrite").parquet(join_path(path, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches of an incremental table, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).drop("batch_id")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so that reading it starts no Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = F.from_json(
        F.lit(json.dumps(records)), ArrayType(row_type), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(rows))
