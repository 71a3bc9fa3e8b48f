"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split only if it exceeds the sequence capacity. Spark counts the chunks of each length, and the packing
plan is built from that histogram alone, which has at most `capacity` entries for any corpus. Each sequence starts with
the longest remaining chunk, and a subset sum picks the lengths that fill it most tightly. The pattern is repeated while
enough chunks remain. Spark then ranks the chunks of each length, and a chunk's rank determines its sequence and offset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once
from cotaste.llm.byte_bpe import ID_BYTES, encode_token_ids
from cotaste.llm.rows import wrap_input_row, deduplicate_by_id, unwrap_input_row
from cotaste.operators.ranking import with_global_position
from cotaste.sources.scratch import materialize, stored_result
from cotaste.sources.tables import literal_table

_SLOTS_SCHEMA = (
    "length bigint, first_position bigint, end_position bigint, first_sequence bigint, per_sequence bigint, "
    "first_offset bigint"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns (doc_id, start, length, doc_tokens, ids), with `ids` in the binary format of `encode_token_ids`. Null or
    empty text yields one chunk containing only `end_id`. Documents are first deduplicated with `deduplicate_by_id`.
    Empty input returns no rows, and other columns are not read.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    ids = F.concat(encode_token_ids("text", tokenizer_path), _token_id_literal(end_id))
    return (
        docs.select("doc_id", evaluate_once(ids).alias("ids"))
        .withColumn("doc_tokens", F.expr(f"octet_length(ids) DIV {ID_BYTES}"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))),
        )
        .select(
            "doc_id",
            "start",
            F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity)).alias(
                "length"
            ),
            "doc_tokens",
            F.substring(
                "ids", F.col("start") * ID_BYTES + 1, capacity * ID_BYTES
            ).alias("ids"),
        )
    )


@stored_result
def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and a contiguous `offset`, both zero-based, to each (doc_id, start, length) chunk.

    Chunks of equal length are assigned in (doc_id, start) order, regardless of partitioning. Other columns are
    preserved unless their names collide with the added columns.
    """
    wrapped = materialize(wrap_input_row(pieces, "length", "doc_id", "start"))
    counts = dict(wrapped.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    slots = literal_table(
        pieces.sparkSession, list(_generate_slots(counts, capacity)), _SLOTS_SCHEMA
    )
    assigned = (
        with_global_position(wrapped, ["length", "doc_id", "start"])
        .join(F.broadcast(slots), "length")
        .filter("position >= first_position AND position < end_position")
    )
    return unwrap_input_row(
        assigned,
        sequence_id=F.expr(
            "first_sequence + (position - first_position) DIV per_sequence"
        ),
        offset=F.expr(
            "first_offset + (position - first_position) % per_sequence * length"
        ),
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, padding_id: int = 0
) -> DataFrame:
    """Concatenate assigned chunks into rows of (sequence_id, n_tokens, doc_ids, offsets, ids).

    The offsets mark attention boundaries. `ids` is padded to `capacity` unless the sequence length is a power of two.
    """
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.call_function(
        "rpad", ids, F.lit(capacity * ID_BYTES), _token_id_literal(padding_id)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def solve_subset_sum(target: int, counts: Mapping[int, int]) -> Counter[int]:
    """Return how many chunks of each length to take from `counts` to get closest to `target` without exceeding it.

    Bit t of `reachable` is set if some subset sums to t. The search stops at the first exact fit, so passing
    lengths in descending order saves the short chunks, which fit anywhere.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, available in counts.items():
        if reachable >> target:
            break
        if length <= target:
            steps.append((length, reachable))
            for _ in range(min(available, target // length)):
                reachable |= (reachable << length) & mask
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, reachable_before in reversed(steps):
        while not (reachable_before >> total) & 1:
            total -= length
            selected[length] += 1
    return selected


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield (pattern of chunk lengths, number of sequences using it) until all chunks are packed.

    Each pattern leaves too few chunks of some length to be used again, so the number of patterns is bounded in
    terms of `capacity` alone.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + solve_subset_sum(
            capacity - longest, remaining | {longest: remaining[longest] - 1}
        )
        repeats = min(remaining[length] // count for length, count in pattern.items())
        yield pattern, repeats
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]


def _generate_slots(
    counts: Mapping[int, int], capacity: int
) -> Iterator[dict[str, int]]:
    """For each length in each pattern, yield its range of sorted chunks and their starting sequence and offset."""
    lengths = sorted(counts)
    next_position = dict(
        zip(lengths, accumulate((counts[length] for length in lengths), initial=1))
    )
    sequence_id = 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, count in pattern.items():
            first_position = next_position[length]
            next_position[length] += count * repeats
            yield {
                "length": length,
                "first_position": first_position,
                "end_position": next_position[length],
                "first_sequence": sequence_id,
                "per_sequence": count,
                "first_offset": offset,
            }
            offset += count * length
        sequence_id += repeats


def _token_id_literal(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))
