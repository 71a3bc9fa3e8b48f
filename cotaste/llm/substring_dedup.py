"""Exact substring deduplication using suffix arrays sharded by content.

A *window* is the substring of `min_bytes` bytes starting at a given position. Its *anchor* is the minimum hash of
its substrings of half that length, so equal windows have equal anchors (a minimizer; Roberts et al., 2004).
Consecutive windows with the same anchor form a *fragment*.

1. Count the anchors. A fragment whose anchor occurs once contains no duplicates, so its bytes are never shuffled.
2. Shuffle the remaining fragments by anchor, aggregating identical ones into one row with a count. Split anchors
   that still have too many fragments by re-fragmenting with longer anchors, up to the full window length.
3. In each task, build suffix arrays over a few shards at a time. A candidate window is unique if its longest
   common prefix (LCP) with each of its two neighbours is shorter than `min_bytes`.

Only unique windows are mapped back to the documents, and each belongs to exactly one. A passage shared by a third
of all documents therefore costs one row per task and is never joined back to its occurrences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once, let
from cotaste.llm.batches import (
    concat_ranges,
    get_text_buffers,
    chunk_by_size,
    iter_text_slices,
    align_batches_to_groups,
)
from cotaste.llm.rows import wrap_input_row, deduplicate_by_id, unwrap_input_row
from cotaste.llm.suffix_array import compute_lcp_array, build_suffix_array
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.settings import TILE_SIZE, estimate_task_count
from cotaste.sources.scratch import materialize, stored_result

# Anchor lengths as fractions of the window length, one per fragmentation pass.
_ANCHOR_FRACTIONS = (0.5, 0.8, 0.95, 1.0)
_HASH_BLOCK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_BYTES_PER_ARRAY = 1 << 17


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte of `text` covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Matches are
    computed on the original input and never span document boundaries. Adds or replaces these columns:

    spans: the maximal removed ranges, as zero-based (start, end) byte offsets.
    kept: the remaining bytes. A removal may split a multi-byte character; use `make_valid_utf8` to repair it.

    Null text is treated as empty, and text shorter than a window is unchanged. Rows are first deduplicated with
    `deduplicate_by_id`, so duplicate rows do not count as repeated substrings. Empty input returns no rows.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    content = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    wrapped_docs = wrap_input_row(
        deduplicate_by_id(docs, "doc_id", "text"), F.col("doc_id").cast("bigint")
    )
    spans = repeated_spans(
        wrapped_docs.select("doc_id", content.alias("content")), min_bytes
    )
    docs_with_spans = size_aware_join(
        wrapped_docs, spans, ["doc_id"], "left"
    ).withColumn("spans", F.coalesce("spans", F.array()))
    cleaned_docs = docs_with_spans.withColumn(
        "kept", evaluate_once(let(content, partial(_remove_spans, F.col("spans"))))
    )
    return unwrap_input_row(cleaned_docs, spans=F.col("spans"), kept=F.col("kept"))


def _remove_spans(spans: Column, content: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(content))
    parts = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(parts, "").cast("binary")


@stored_result
def repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return (doc_id, spans) for each (doc_id, content binary) row that contains a repeated window."""
    candidates = _find_candidate_runs(docs, min_bytes)
    window_overlap = min_bytes - 1
    candidate_docs = size_aware_join(
        docs, candidates.select("doc_id"), ["doc_id"], "left_semi"
    )
    texts = size_aware_join(candidate_docs, candidates, ["doc_id"]).selectExpr(
        "doc_id", "content", "inline(runs)"
    )
    passages = texts.selectExpr(
        "doc_id",
        "offset AS start",
        "1L AS copies",
        f"substring(content, offset + 1, windows + {window_overlap}) AS content",
    )
    fragments = passages.withColumn(
        "fragments",
        evaluate_once(_extract_fragments("content", min_bytes, _ANCHOR_FRACTIONS[0])),
    )
    shards = _build_bounded_shards(_slice_fragments(fragments, min_bytes), min_bytes)
    runs = candidates.selectExpr("doc_id", "inline(runs)")
    num_partitions = estimate_task_count(
        docs.sparkSession, runs.agg(F.zeroifnull(F.sum("windows"))).first()[0]
    )
    unique_boundaries = (
        shards.repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_iter_unique_window_boundaries, min_bytes),
            "doc_id bigint, edge int",
        )
    )
    candidate_boundaries = runs.selectExpr(
        "doc_id", "explode(array(offset, offset + windows)) AS edge"
    )
    # Unique ranges are nested in candidate ranges, so boundaries with an odd count delimit the repeated ranges.
    boundary_counts = (
        candidate_boundaries.unionByName(unique_boundaries)
        .groupBy("doc_id", "edge")
        .count()
    )
    boundaries = (
        boundary_counts.filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    return boundaries.select(
        "doc_id", _to_covered_spans(F.col("edges"), min_bytes).alias("spans")
    )


def _to_covered_spans(boundaries: Column, min_bytes: int) -> Column:
    """Convert ranges of window start offsets to byte spans, merging overlapping or adjacent spans."""

    def is_outer_boundary(boundary: Column, index: Column) -> Column:
        gap = F.when(index % 2 == 0, boundary - F.get(boundaries, index - 1)).otherwise(
            F.get(boundaries, index + 1) - boundary
        )
        return F.coalesce(gap >= min_bytes, F.lit(True))

    def build_spans(outer_boundaries: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(outer_boundaries) - 1, F.lit(2)),
            lambda i: F.struct(
                outer_boundaries[i].alias("start"),
                (outer_boundaries[i + 1] + min_bytes - 1).alias("end"),
            ),
        )

    return let(F.filter(boundaries, is_outer_boundary), build_spans)


@stored_result
def _find_candidate_runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return (doc_id, runs) with each document's contiguous runs of fragments whose anchors occur more than once.

    A duplicated passage is one entry regardless of length. Its anchors are later recomputed rather than joined back.
    """
    fragments = materialize(
        docs.select(
            "doc_id",
            F.inline(_extract_fragments("content", min_bytes, _ANCHOR_FRACTIONS[0])),
        )
    )
    anchor_stats = fragments.groupBy("anchor").agg(
        F.expr("count(*) > 1 OR any(recurs) AS shared")
    )
    candidates = skew_join(
        fragments,
        materialize(anchor_stats.filter("shared").select("anchor")),
        ["anchor"],
        "left_semi",
    )
    boundaries = candidates.groupBy("doc_id").agg(
        F.expr("collect_list(offset) AS starts"),
        F.expr("collect_list(offset + windows) AS ends"),
    )
    starts = F.sort_array(F.array_except("starts", "ends"))
    ends = F.sort_array(F.array_except("ends", "starts"))
    runs = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("offset"), (end - start).alias("windows")
        ),
    )
    return boundaries.select("doc_id", runs.alias("runs"))


def _slice_fragments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Explode (doc_id, start, copies, content, fragments) into one row per fragment with its slice of the content."""
    return texts.selectExpr(
        "doc_id", "start", "copies", "content", "inline(fragments)"
    ).selectExpr(
        "anchor",
        f"substring(content, offset + 1, windows + {min_bytes - 1}) AS content",
        "copies",
        "doc_id",
        "start + offset AS start",
    )


def _build_bounded_shards(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate fragments and split oversized shards. `doc_id` and `start` are valid only when `copies` is 1."""
    max_shard_size = TILE_SIZE.get(fragments.sparkSession)
    shards = []
    for next_fraction in (*_ANCHOR_FRACTIONS[1:], None):
        aggregations = [
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
        ]
        distinct_fragments = materialize(
            fragments.groupBy("anchor", "content").agg(*aggregations)
        )
        anchor_stats = distinct_fragments.groupBy("anchor").agg(
            F.count("*").alias("size"), F.min("copies").alias("fewest_copies")
        )
        unresolved_anchors = materialize(
            anchor_stats.filter("fewest_copies = 1").select("anchor", "size")
        )
        pending = skew_join(distinct_fragments, unresolved_anchors, ["anchor"])
        needs_split = (F.col("size") > max_shard_size) & F.lit(
            next_fraction is not None
        )
        shards.append(pending.filter(~needs_split).drop("size"))
        if unresolved_anchors.filter(needs_split).isEmpty():
            break
        subfragments = evaluate_once(
            _extract_fragments("content", min_bytes, next_fraction)
        )
        fragments = _slice_fragments(
            pending.filter(needs_split).withColumn("fragments", subfragments), min_bytes
        )
    return reduce(DataFrame.unionByName, shards)


def _iter_unique_window_boundaries(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, shard_offsets in align_batches_to_groups(batches, ["anchor"]):
        shard_bytes = np.add.reduceat(
            pc.binary_length(batch["content"]).to_numpy(), shard_offsets[:-1]
        )
        for start, stop in chunk_by_size(shard_bytes, _BYTES_PER_ARRAY):
            yield _find_unique_window_boundaries(
                batch[shard_offsets[start] : shard_offsets[stop]], min_bytes
            )


def _find_unique_window_boundaries(
    fragments: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    """Return (doc_id, edge) for the start and end of each range of unique windows in a batch of complete shards."""
    data, offsets = get_text_buffers(fragments["content"])
    # Runs of identical bytes are induced one step at a time, so confine them to a fragment with a non-UTF-8 separator.
    data = np.insert(data, offsets[1:], 0xFF)
    fragment_starts = offsets[:-1] + np.arange(len(fragments))
    window_counts = np.diff(offsets) - min_bytes + 1
    copies = np.zeros(len(data), np.int64)
    copies[concat_ranges(fragment_starts, window_counts)] = np.repeat(
        fragments["copies"].to_numpy(), window_counts
    )

    suffixes = build_suffix_array(data, min_bytes)
    suffixes = suffixes[copies[suffixes] > 0]
    duplicate_indices = np.flatnonzero(
        compute_lcp_array(data, suffixes, min_bytes) == min_bytes
    )
    is_unique = copies == 1
    is_unique[suffixes[duplicate_indices]] = is_unique[
        suffixes[duplicate_indices + 1]
    ] = False

    boundaries = np.flatnonzero(np.diff(is_unique, prepend=False))
    fragment_indices = np.searchsorted(fragment_starts, boundaries, side="right") - 1
    doc_offsets = (
        boundaries
        - fragment_starts[fragment_indices]
        + fragments["start"].to_numpy()[fragment_indices]
    )
    return pa.record_batch(
        {
            "doc_id": fragments["doc_id"].take(fragment_indices),
            "edge": doc_offsets.astype(np.int32),
        }
    )


def _extract_fragments(content: str, min_bytes: int, anchor_fraction: float) -> Column:
    """Split a binary column into fragments. `recurs` flags those containing their anchor substring more than once."""
    anchor_bytes = round(min_bytes * anchor_fraction)

    @F.arrow_udf(
        "array<struct<offset: int, windows: int, anchor: bigint, recurs: boolean>>"
    )
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield _split_into_fragments(
                *get_text_buffers(texts), min_bytes, anchor_bytes
            )

    return split_texts(content)


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> pa.ListArray:
    anchors = np.zeros(len(data), np.uint64)
    starts_with_anchor = np.zeros(len(data), bool)
    for block_start in range(0, len(data) - min_bytes + 1, _HASH_BLOCK_SIZE):
        hashes = _sliding_reduce(
            data[block_start : block_start + _HASH_BLOCK_SIZE + min_bytes - 1].astype(
                np.uint64
            ),
            anchor_bytes,
            _combine_hashes,
        )
        min_hashes = _sliding_reduce(
            hashes,
            min_bytes - anchor_bytes + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        anchors[block_start : block_start + len(min_hashes)] = min_hashes
        starts_with_anchor[block_start : block_start + len(min_hashes)] = (
            hashes[: len(min_hashes)] == min_hashes
        )

    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    # An anchor that starts one window and persists in the next must recur. Split these periodic runs to cap their size.
    recurring = np.flatnonzero(starts_with_anchor & ~is_boundary[1:])
    is_boundary[recurring[1:][np.diff(recurring // min_bytes) == 1] + 1] = True

    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    text_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fields = {
        "offset": (starts - offsets[text_indices]).astype(np.int32),
        "windows": np.diff(boundaries).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "recurs": np.diff(np.searchsorted(recurring, boundaries)) > 0,
    }
    has_full_window = starts < window_ends[text_indices]
    fragments = pa.StructArray.from_arrays(
        [values[has_full_window] for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[has_full_window], offsets).astype(np.int32), fragments
    )


def _sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values, doubling the covered width on each pass."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = combine(values[:-step], values[step:], width)
        width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_BASE, reach, 2**64)) + right
