"""Exact self-join on the Jaccard similarity of word shingles, using universe partitioning (Deng et al., 2015).

Similar sets differ in at most H shingles, where H is derived from their sizes. Set sizes are grouped into bands, and
each band hash-partitions the shingles into more than H segments. A set is indexed in its own band and also probes
the lower bands that can contain a match. Any H + 1 *probe units* allocated over its segments are guaranteed to find
every match: a segment's first unit finds equal subsets, and its second finds subsets that differ by one shingle,
using their one-deletion neighbourhoods.

1. Count subset frequencies across the corpus. A set with H + 1 unique subsets has a zero-cost allocation and is
   pruned. This eliminates most documents before any neighbourhood is built.
2. Index the subsets and neighbourhoods of the remaining sets. A unit's cost is the length of the posting lists it
   would read. Each set selects its H + 1 cheapest units, which avoids boilerplate and empty segments.
3. Verify candidates on their actual words rather than on hashes.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cotaste.llm.batches import concat_ranges, chunk_by_size, align_batches_to_groups
from cotaste.llm.linking import (
    find_exact_duplicates,
    collapse_exact_duplicates,
    verify_candidates,
    assign_components,
)
from cotaste.llm.rows import (
    wrap_input_row,
    deduplicate_by_id,
    sanitise_text,
    unwrap_input_row,
)
from cotaste.operators.skew import size_aware_join, with_key_aggregates
from cotaste.sources.scratch import materialize, stored_result

# Maximum set size in each band.
_BAND_UPPER_BOUNDS = [int(8 * 1.5**band) for band in range(50)]
_SHINGLES_PER_WEIGHT = 256
# Penalty for empty subsets: their posting lists yield false positives, while most others repeat the same few matches.
_FALSE_CANDIDATE_COST = 64
_SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SUBSETS_SCHEMA = "id bigint, n_shingles bigint, digest binary, band int, listed boolean, slack int, subsets array<bigint>"
_VARIANTS_SCHEMA = "id bigint, band int, listed boolean, spare_units int, segment int, signature bigint, whole boolean, empty boolean"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie from 1 to 100 percent"
            )

    def bands(self, size: int) -> range:
        """Return the bands that can contain a match no larger than `size`, ending with the set's own band."""
        min_match_size = math.ceil(size * self.percent / 100)
        return range(
            bisect_left(_BAND_UPPER_BOUNDS, min_match_size),
            bisect_left(_BAND_UPPER_BOUNDS, size) + 1,
        )

    def segments(self, band: int) -> int:
        """Return a band's segment count, set above the pigeonhole minimum so expensive segments can be skipped."""
        n_units = self.units(_BAND_UPPER_BOUNDS[band], band, larger_partners=True)
        return n_units + n_units // 8 + 2

    def units(self, size: int, band: int, *, larger_partners: bool) -> int:
        """Return the number of probe units needed: the maximum symmetric difference with a match in `band`, plus one."""
        if larger_partners and size <= _BAND_UPPER_BOUNDS[band]:
            max_match_size = size * 100 // self.percent
        else:
            max_match_size = min(size, _BAND_UPPER_BOUNDS[band])
        return (size + max_match_size) * (100 - self.percent) // (
            100 + self.percent
        ) + 1


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Group near-duplicate documents into connected components, with no false negatives.

    Returns (doc_id, n_shingles, component_id, n_links) for each (doc_id, text) row, after applying
    `deduplicate_by_id`. `component_id` is the smallest doc_id in the component. Other input columns are not read,
    and empty input produces no rows.

    Text is tokenised on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated
    as a single shingle. A null text or one without words has no shingles and matches nothing.
    """
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    texts = unique_docs.select(
        F.col("doc_id").cast("bigint").alias("id"), sanitise_text("text").alias("text")
    )
    subsets = materialize(
        texts.mapInArrow(partial(_generate_subsets, similarity), _SUBSETS_SCHEMA)
    )
    duplicates = find_exact_duplicates(subsets.filter("listed"))
    deduplicated = collapse_exact_duplicates(
        subsets.filter("n_shingles > 0"), duplicates
    )
    candidates = materialize(
        size_aware_join(texts, _find_candidate_sets(deduplicated), ["id"])
    )

    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
    payloads = candidates.select(
        "id", "copies", weight.alias("weight"), F.col("text").alias("payload")
    )
    links = verify_candidates(
        _postings(candidates, similarity),
        payloads,
        partial(_meets_jaccard_threshold, similarity),
    )
    grouped = assign_components(
        subsets.filter("listed").select("id", "n_shingles"), duplicates, links
    )
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` component, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = materialize(
        group_near_duplicates(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return unwrap_input_row(
        size_aware_join(
            wrap_input_row(docs, "doc_id"), duplicate_ids, ["doc_id"], "left_anti"
        )
    )


def _find_candidate_sets(subsets: DataFrame) -> DataFrame:
    """Return (id, n_shingles, copies, bands), listing the bands where a set has too few unique subsets to be pruned.

    `slack` is the number of subsets a set can share and still be pruned. Only shared subsets, which are rare, are
    joined back to their sets.
    """
    signatures = subsets.select("id", "band", F.explode("subsets").alias("signature"))
    shared_signatures = with_key_aggregates(
        signatures, ["signature"], sets=F.count("*")
    ).filter("sets > 1")
    shared_counts = shared_signatures.groupBy("id", "band").agg(
        F.count("*").alias("shared")
    )
    candidate_bands = (
        subsets.drop("subsets")
        .join(shared_counts, ["id", "band"])
        .filter("shared > slack")
    )
    return materialize(
        candidate_bands.groupBy("id", "n_shingles", "copies").agg(
            F.collect_list("band").alias("bands")
        )
    )


@stored_result
def _postings(unsettled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (bucket, id, listed, probing) for the inverted index entries and the selected probes."""
    variants = materialize(
        unsettled.select("id", "text", "bands").mapInArrow(
            partial(_generate_deletion_variants, similarity), _VARIANTS_SCHEMA
        )
    )
    variants_with_counts = with_key_aggregates(
        variants,
        ["signature"],
        subsets=F.count_if(F.expr("listed AND whole")),
        deletions=F.count_if(F.expr("listed AND NOT whole")),
        any_whole=F.max("whole"),
        sets=F.count("*"),
    )
    # Deletion variants are only compared with full subsets, and most match none, so filter them out early.
    shared_variants = materialize(
        variants_with_counts.filter("any_whole AND sets > 1").drop("any_whole", "sets")
    )
    index = shared_variants.filter("listed").select(
        F.xxhash64("signature", "whole").alias("bucket"), "id"
    )

    # Unit 1 matches subsets against subsets. Unit 2 matches subsets against deletion variants, and vice versa.
    lookups = shared_variants.selectExpr(
        "*", "explode(if(whole, array(1, 2), array(2))) AS unit"
    ).selectExpr(
        *("id", "band", "spare_units", "segment", "unit"),
        "xxhash64(signature, unit = 1 OR NOT whole) AS bucket",
        "CASE WHEN unit = 1 THEN subsets - int(listed) WHEN whole THEN deletions ELSE subsets END "
        f"* if(empty, {_FALSE_CANDIDATE_COST}, 1) AS cost",
    )
    sorted_lookups = (
        lookups.filter("cost > 0").repartition("id").sortWithinPartitions("id", "band")
    )
    probes = sorted_lookups.mapInArrow(_allocate_probes, "bucket bigint, id bigint")
    return index.selectExpr("*", "true AS listed", "false AS probing").unionByName(
        probes.selectExpr("*", "false AS listed", "true AS probing")
    )


def _allocate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in align_batches_to_groups(batches, ["id", "band"]):
        columns = [batch[name].to_numpy() for name in ("segment", "unit", "cost")]
        spare_units = batch["spare_units"].to_numpy()
        masks = [
            select_cheapest_units(
                *[column[start:stop] for column in columns], spare_units[start]
            )
            for start, stop in pairwise(offsets)
        ]
        yield batch.select(["bucket", "id"]).filter(np.concatenate(masks))


def select_cheapest_units(
    segments: np.ndarray, units: np.ndarray, costs: np.ndarray, spare_units: int
) -> np.ndarray:
    """Return a mask of the lookups that remain after dropping a set's `spare_units` most expensive units.

    A segment's second unit requires its first, so when the second is cheaper, both are assigned their mean cost.
    """
    unit_indices = 2 * segments + units - 1
    first_costs, second_costs = (
        np.bincount(unit_indices, costs, 2 * segments.max() + 2).reshape(-1, 2).T
    )
    mean_costs = (first_costs + second_costs) / 2
    adjusted_costs = np.column_stack(
        [np.minimum(first_costs, mean_costs), np.maximum(second_costs, mean_costs)]
    ).ravel()
    is_selected = np.ones(len(adjusted_costs), bool)
    is_selected[np.argsort(adjusted_costs, kind="stable")[::-1][:spare_units]] = False
    return is_selected[unit_indices]


def _generate_subsets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "id": pa.int64(),
            "n_shingles": pa.int64(),
            "digest": pa.binary(),
            "band": pa.int32(),
            "listed": pa.bool_(),
            "slack": pa.int32(),
            "subsets": pa.list_(pa.int64()),
        }
    )
    for documents in _iter_document_slices(batches):
        rows = []
        for document in documents:
            shingles = _hash_shingles(document["text"], similarity.shingle_words)
            size = len(shingles)
            bands = similarity.bands(len(shingles))
            digest = blake2b(shingles, digest_size=16).digest() if size else None
            for band in bands:
                n_units = similarity.units(size, band, larger_partners=True)
                subsets = _partition_shingles(
                    shingles, band, similarity.segments(band)
                )[1].view(np.int64)
                rows.append(
                    (
                        document["id"],
                        size,
                        digest,
                        band,
                        band == bands[-1],
                        len(subsets) - n_units,
                        subsets,
                    )
                )
        yield pa.record_batch(list(zip(*rows)), schema)


def _generate_deletion_variants(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of each subset and of its variants with one shingle deleted."""
    for documents in _iter_document_slices(batches):
        band_rows, variants = [], []
        for document in documents:
            shingles = _hash_shingles(document["text"], similarity.shingle_words)
            for band in document["bands"]:
                n_segments = similarity.segments(band)
                spare_units = 2 * n_segments - similarity.units(
                    len(shingles), band, larger_partners=False
                )
                band_rows.append(
                    (
                        document["id"],
                        band,
                        len(shingles) <= _BAND_UPPER_BOUNDS[band],
                        spare_units,
                    )
                )
                segments, subsets = _partition_shingles(shingles, band, n_segments)
                signatures = np.append(subsets, subsets[segments] - shingles).view(
                    np.int64
                )
                segment_ids = np.append(np.arange(n_segments), segments).astype(
                    np.int32
                )
                sizes = np.bincount(segments, minlength=n_segments)
                is_empty = np.append(sizes == 0, sizes[segments] == 1)
                variants.append(
                    (
                        segment_ids,
                        signatures,
                        np.arange(len(segment_ids)) < n_segments,
                        is_empty,
                    )
                )
        lengths = [len(segment_ids) for segment_ids, *_ in variants]
        dtypes = (np.int64, np.int32, bool, np.int32)
        columns = [
            np.repeat(np.array(values, dtype), lengths)
            for values, dtype in zip(zip(*band_rows), dtypes)
        ]
        names = [field.split()[0] for field in _VARIANTS_SCHEMA.split(",")]
        yield pa.record_batch([*columns, *map(np.concatenate, zip(*variants))], names)


def _iter_document_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            yield batch[start:stop].to_pylist()


def _hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted hashes of a text's distinct shingles."""
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingle_words = max(min(shingle_words, len(words)), 1)
    shingles = np.zeros(len(words) - shingle_words + 1, np.uint64)
    for offset in range(shingle_words):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _partition_shingles(
    shingles: np.ndarray, band: int, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's segment and each segment's signature.

    Signatures are sums of hashes, so a shingle can be deleted by subtracting its hash.
    """
    segments = (((shingles >> 32) * np.uint64(n_segments)) >> 32).astype(np.intp)
    signatures = (
        np.arange(n_segments, dtype=np.uint64) + np.uint64(band << 32)
    ) * _HASH_MULTIPLIER
    np.add.at(signatures, segments, shingles)
    return segments, signatures


def _meets_jaccard_threshold(
    similarity: SimilarityConfig, left: pa.Array, right: pa.Array
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) pairs that meet the Jaccard threshold.

    Exact intersection sizes come from multiplying the incidence matrices of shingles found in more than one text.
    """
    texts = left if left.equals(right) else pa.concat_arrays([left, right])
    shingle_ids, text_indices = _assign_shingle_ids(texts, similarity.shingle_words)
    sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    text_indices = text_indices[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    overlap = np.zeros((len(left), len(right)), np.int64)
    chunk_size = 4096
    for start in range(0, np.count_nonzero(is_shared), chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(texts), columns[chunk][-1] - start + 1), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlap += (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    return 100 * overlap >= similarity.percent * (
        sizes[: len(left), None] + sizes[-len(right) :] - overlap
    )


def _assign_shingle_ids(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text index) pairs as two arrays. Shingle ids are collision-free."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    word_ids = (
        tokens.flatten().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
    )
    bounds = tokens.offsets.to_numpy()
    counts = np.maximum(np.diff(bounds) - shingle_words + 1, 1)
    starts = concat_ranges(bounds[:-1], counts)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    shingle_ids = word_ids[starts]
    for offset in range(1, shingle_words):
        next_word_ids = np.where(
            starts + offset < bounds[text_indices + 1],
            word_ids.take(starts + offset, mode="clip"),
            0,
        )
        shingle_ids = np.unique(
            shingle_ids * (len(word_ids) + 1) + next_word_ids, return_inverse=True
        )[1]
    return np.divmod(np.unique(shingle_ids * len(texts) + text_indices), len(texts))
