"""Schemas of the typed inputs, and DataFrame schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.errors import SchemaError

RATINGS = {"user_id": "bigint", "item_id": "bigint", "rating": "double"}
DATED_RATINGS = {**RATINGS, "rated_at": "timestamp"}
RATING_CHANGES = {
    "change_id": "bigint",
    **RATINGS,
    "kind": "string",
    "changed_at": "timestamp",
}

_WIDENABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}


def enforce_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Validate `df` against `schema` and upcast narrower numeric types. Extra columns pass through."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in schema.items()
        if actual_types.get(name)
        not in {expected_type, *_WIDENABLE_TYPES.get(expected_type, ())}
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    casts = {
        name: F.col(name).cast(expected_type)
        for name, expected_type in schema.items()
        if actual_types[name] != expected_type
    }
    return df.withColumns(casts)
