"""Helpers shared by all operators for handling IDs, text and pass-through columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cotaste.sources.scratch import get_table_size, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already configures a size.

    At Spark's default of 64 MB, copies of a single text batch use most of an executor's Python memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def sanitise_text(text: Column | str) -> Column:
    """Make text safe to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, since 64-bit hashes would collide across billions of rows."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def wrap_input_row(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` and nest all input columns in a `row` struct to avoid collisions with intermediate columns."""
    return df.select(F.struct("*").alias("row"), *columns)


def unwrap_input_row(wrapped_df: DataFrame, /, **outputs: Column) -> DataFrame:
    """Restore the columns nested by `wrap_input_row` and add `outputs`, replacing input columns of the same name."""
    row = F.col("row")
    for name, value in outputs.items():
        row = row.withField(name, value)
    return wrapped_df.select(row.alias("row")).select("row.*")


def deduplicate_by_id(df: DataFrame, id_column: str, content_column: str) -> DataFrame:
    """Drop rows with a null ID and keep the row with the greatest `content_column` value for each ID.

    The duplicate check reads only the ID column. If the IDs are already unique, the full rows are not shuffled.
    """
    non_null_df = df.filter(F.col(id_column).isNotNull())
    if not get_table_size(
        non_null_df.groupBy(id_column).count().filter("count > 1")
    ).rows:
        return non_null_df
    sort_key = F.struct(content_column, F.col("row").cast("string"))
    deduplicated_df = (
        wrap_input_row(non_null_df, id_column, content_column)
        .groupBy(id_column)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return unwrap_input_row(materialize(deduplicated_df))
