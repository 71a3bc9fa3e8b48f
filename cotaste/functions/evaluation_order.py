"""Helpers that control expression evaluation and code generation in Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that Spark does not inline it into filters and lambdas."""
    return F.explode(F.array(value))


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing downstream operators into a separate generated method.

    The JVM interprets very large methods instead of JIT-compiling them.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Use where no column can be added, such as inside lambdas."""
    return F.transform(F.array(value), body)[0]
