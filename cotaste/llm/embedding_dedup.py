"""Near-duplicate detection for embeddings: binary codes generate candidate pairs, verified by exact cosine similarity.

The quantiser is fitted on a bounded sample, then every vector is indexed and queried. Key length grows with the
logarithm of the row count, so each vector has only a few false-positive candidates at any scale, and hash tables are
added until the target recall is met. Indexing shuffles only keys and ids; a vector is shuffled only to the tiles in
which it has a candidate pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.llm.linking import (
    find_exact_duplicates,
    collapse_exact_duplicates,
    verify_candidates,
    assign_components,
)
from cotaste.llm.quantisation import MultiIndex, fit_index, l2_normalise
from cotaste.llm.rows import deduplicate_by_id
from cotaste.sources.scratch import get_table_size, materialize
from cotaste.sources.tables import empty_table

# Each hash table has 2 ** 6 times as many possible keys as there are vectors.
_EXTRA_KEY_BITS = 6
_NUM_PROBES = 2
_VECTOR_BATCH_SIZE = 1_024


def group_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.97,
    sample_size: int = 4_096,
) -> DataFrame:
    """Group near-duplicates, returning (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Candidate pairs are linked if their double-precision cosine similarity is at least `min_cosine`. The index finds
    about `recall` of the pairs at that threshold, and a higher fraction of more similar pairs. It is fitted on at most
    `sample_size` distinct vectors. `component_id` is the smallest vec_id in the connected component, and that vector
    is marked `kept`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Only vectors of
    the same dimension are compared, with a separate index and sample per dimension. Identical vectors are linked to
    each other. Rows are first deduplicated with `deduplicate_by_id`. Empty input returns no rows, and other columns
    are not read.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie above 0 and be at most 1")
    deduplicated_df = deduplicate_by_id(
        embeddings_df.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    records_df = deduplicated_df.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("payload")
    )
    valid_df = _filter_valid_vectors(records_df)
    duplicates_df = find_exact_duplicates(
        valid_df.select(
            "id",
            F.expr("concat(xxhash64(payload), ':', xxhash64(1, payload)) AS digest"),
        )
    )
    distinct_df = materialize(
        collapse_exact_duplicates(valid_df, duplicates_df).withColumn(
            "weight", F.lit(1)
        )
    )

    link_dfs = [
        empty_table(records_df.sparkSession, "id bigint, root bigint, n_links bigint")
    ]
    for vectors_df in _split_by_dimension(distinct_df):
        sample = (
            vectors_df.orderBy(F.xxhash64("id"))
            .limit(sample_size)
            .toArrow()["payload"]
            .combine_chunks()
        )
        key_bits = (
            math.ceil(math.log2(get_table_size(vectors_df).rows)) + _EXTRA_KEY_BITS
        )
        index = fit_index(_matrix(sample), key_bits, _NUM_PROBES, min_cosine, recall)
        link_dfs.append(
            verify_candidates(
                _postings(vectors_df, index),
                vectors_df,
                partial(_meets_cosine_threshold, min_cosine),
            )
        )
    return assign_components(
        records_df.select("id"), duplicates_df, reduce(DataFrame.unionByName, link_dfs)
    ).selectExpr("id AS vec_id", "n_links", "component_id", "id = component_id AS kept")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("payload", lambda x: F.abs(x) < float("inf"))
    return df.filter(is_finite & F.exists("payload", lambda x: x != 0))


def _split_by_dimension(vectors_df: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized DataFrame for each dimension with at least two vectors. The input must be materialized."""
    dimension_counts_df = (
        vectors_df.groupBy(F.size("payload")).count().filter("count > 1")
    )
    for dimension, count in sorted(dimension_counts_df.collect()):
        yield (
            vectors_df
            if count == get_table_size(vectors_df).rows
            else materialize(vectors_df.filter(F.size("payload") == dimension))
        )


def _postings(vectors_df: DataFrame, index: MultiIndex) -> DataFrame:
    keys_df = materialize(
        vectors_df.select("id", _keys("payload", index).alias("keys"))
    )
    table_expr = f"place DIV {_NUM_PROBES + 1}"
    probe_expr = f"place % {_NUM_PROBES + 1}"
    return keys_df.select("id", F.posexplode("keys").alias("place", "key")).selectExpr(
        f"xxhash64({table_expr}, key) AS bucket",
        "id",
        f"{probe_expr} = 0 AS listed",
        "true AS probing",
    )


def _keys(vector_col: str, index: MultiIndex) -> Column:
    @F.arrow_udf("array<bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
                keys = index.keys(
                    l2_normalise(_matrix(vectors.slice(start, _VECTOR_BATCH_SIZE)))
                )
                yield pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1, dtype=np.int32) * keys[0].size,
                    keys.ravel(),
                )

    return encode(vector_col)


def _meets_cosine_threshold(
    min_cosine: float, left: pa.Array, right: pa.Array
) -> np.ndarray:
    return l2_normalise(_matrix(left)) @ l2_normalise(_matrix(right)).T >= min_cosine


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
