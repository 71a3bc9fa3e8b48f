"""Estimates of uncompressed row size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

WORD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size in bytes.

    Fixed-width columns are sized from the schema without being read, and arrays of fixed-width elements from
    their length. All other columns, including nested ones, are sized by their string representation.
    """
    size_exprs = [f"{WORD_BYTES * (len(df.columns) + 1)}L"]
    for field in df.schema:
        data_type = field.dataType
        quoted_name = "`" + field.name.replace("`", "``") + "`"
        if _count_fixed_width_words(data_type):
            continue
        if isinstance(data_type, ArrayType) and (
            element_words := _count_fixed_width_words(data_type.elementType)
        ):
            size_exprs.append(
                f"zeroifnull(array_size({quoted_name})) * {element_words * WORD_BYTES}L"
            )
        else:
            size_exprs.append(f"zeroifnull(octet_length(string({quoted_name})))")
    return F.expr(" + ".join(size_exprs))


def _count_fixed_width_words(data_type: DataType) -> int:
    """Return the size of a fixed-width type in 8-byte words, or 0 for a variable-width type."""
    if isinstance(data_type, StructType):
        field_words = [_count_fixed_width_words(field.dataType) for field in data_type]
        return sum(field_words) + 2 if all(field_words) else 0
    return int(
        isinstance(
            data_type,
            NumericType | BooleanType | DateType | TimestampType | TimestampNTZType,
        )
    )
