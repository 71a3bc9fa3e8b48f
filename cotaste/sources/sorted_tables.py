"""Parquet files sorted by key, so that predicate pushdown can skip pages that cannot match a lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.operators.skew import skew_join

_ROWS_PER_PAGE = 1_000
# Maximum number of lookup values pushed down as an IN list. Above this, a range filter is pushed down instead.
_MAX_IN_LIST_VALUES = 1_000


def write_sorted(df: DataFrame, path: str, sort_keys: Sequence[str]) -> DataFrame:
    """Overwrite a table with files that are each sorted by `sort_keys`, and return a scan of it."""
    writer = df.sortWithinPartitions(*sort_keys).write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    )
    writer.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def semi_join_with_pushdown(
    df: DataFrame, lookup_keys: DataFrame, sort_key: str
) -> DataFrame:
    """Semi-join `df` with the distinct rows in `lookup_keys`, pushing a `sort_key` filter down to the scan."""
    if sort_key in lookup_keys.columns:
        df = df.filter(_build_pushdown_filter(lookup_keys, sort_key))
    return skew_join(df, lookup_keys, lookup_keys.columns, "left_semi")


def _build_pushdown_filter(lookup_keys: DataFrame, key: str) -> Column:
    values = [
        row[key]
        for row in lookup_keys.select(key).distinct().take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(key).isin(values)
    return F.col(key).between(*lookup_keys.agg(F.min(key), F.max(key)).first())
