"""Corpus-wide deduplication of lines that match an earlier line exactly or within a small edit distance.

Exact duplicates are first removed by fingerprint. The distinct lines then go through a segment-partition join
(Pass-Join; Li et al., 2011): if a line is split into `max_edits` + 1 segments, any similar line contains at least one
of them unchanged, at nearly the same position. Each line is indexed by its segments and probes the index with the
few substrings that could be a segment of a line of each eligible length. Candidates are verified with a banded
bit-parallel edit distance. Lines long enough to have an edit limit above `max_edits` are handled in `long_lines`.

Only DataFrame functions are used, and only hashes are shuffled until the candidate lines are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import evaluate_once
from cotaste.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    banded_levenshtein,
    bigram_sketch,
)
from cotaste.llm.long_lines import similar_long_lines, max_edit_limit
from cotaste.llm.rows import (
    WORD_PATTERN,
    wrap_input_row,
    fingerprint,
    deduplicate_by_id,
    unwrap_input_row,
)
from cotaste.operators.skew import size_aware_join, skew_join
from cotaste.settings import TILE_SIZE, estimate_task_count
from cotaste.sources.scratch import get_table_size, materialize, stored_result

_LINE_KEY = ["doc_id", "line_no"]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20, edit_percent: int = 0
) -> DataFrame:
    """Remove lines from `text` that are exact or near duplicates of an earlier line, ordered by doc_id and position.

    Text is split on line feeds. Two lines are near duplicates if both have at least `min_chars` code points and their
    Levenshtein distance is at most `max_edits` or `edit_percent`% of the longer line's length, whichever is greater.
    An earlier line counts as a match even if it is itself removed. Lines without words are always kept. Adds
    `n_lines`, `n_equal_lines` and `n_similar_lines`, overwriting columns of the same name and preserving the rest.

    A null text stays null and has no lines. A document whose lines are all removed is kept with an empty text.
    `deduplicate_by_id` is applied first to make ids unique. Empty input produces no rows.
    """
    if min_chars <= max_edits:
        raise ValueError("min_chars must exceed max_edits, so that no segment is empty")
    if not 0 <= edit_percent <= 50:
        raise ValueError(
            "edit_percent must lie between 0 and 50, so that no segment is empty"
        )
    wrapped_docs = wrap_input_row(deduplicate_by_id(docs, "doc_id", "text"), "doc_id")
    retained_lines = _find_retained_lines(
        wrapped_docs.select("doc_id", "row.text"), max_edits, min_chars, edit_percent
    )
    annotated_docs = (
        size_aware_join(wrapped_docs, retained_lines, ["doc_id"], "left")
        .withColumn("lines", evaluate_once(F.split("row.text", "\n")))
        .withColumns(
            {"kept": F.coalesce("kept", F.array()), "similar": F.zeroifnull("similar")}
        )
    )
    lines = F.col("lines")
    n_lines = F.zeroifnull(F.array_size("lines")).cast("bigint")
    return unwrap_input_row(
        annotated_docs,
        text=F.when(
            lines.isNotNull(),
            F.array_join(F.transform("kept", lambda line_no: lines[line_no]), "\n"),
        ),
        n_lines=n_lines,
        n_equal_lines=n_lines - F.size("kept") - F.col("similar"),
        n_similar_lines=F.col("similar"),
    )


@stored_result
def _find_retained_lines(
    docs: DataFrame, max_edits: int, min_chars: int, edit_percent: int
) -> DataFrame:
    """Return (doc_id, kept, similar): the line numbers to keep and the count of near-duplicate lines to remove."""
    distinct_lines = materialize(
        _find_first_occurrences(docs, max_edits, min_chars, edit_percent)
    )
    near_duplicates = _find_near_duplicate_lines(
        _find_candidate_lines(docs, distinct_lines, max_edits), max_edits
    )
    if edit_percent:
        long_lines = distinct_lines.filter(
            F.col("comparable") & (max_edit_limit(edit_percent) > max_edits)
        )
        long_matches = similar_long_lines(
            _attach_line_text(docs, long_lines), edit_percent, max_edits + 1
        )
        near_duplicates = materialize(
            near_duplicates.unionByName(
                long_matches.withColumn("similar", F.lit(True))
            ).distinct()
        )
    return (
        size_aware_join(
            distinct_lines.select(*_LINE_KEY), near_duplicates, _LINE_KEY, "left"
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.isnull("similar"), F.col("line_no")))
            ).alias("kept"),
            F.count("similar").alias("similar"),
        )
    )


@stored_result
def _attach_line_text(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Return (doc_id, line_no, line, n_chars) for each (doc_id, line_no) in `places`."""
    line_numbers = materialize(
        places.groupBy("doc_id").agg(F.collect_list("line_no").alias("wanted"))
    )
    texts = size_aware_join(docs, line_numbers, ["doc_id"]).withColumn(
        "lines", evaluate_once(F.split("text", "\n"))
    )
    lines = texts.selectExpr(
        "doc_id",
        "inline(transform(wanted, at -> struct(at AS line_no, lines[at] AS line)))",
    )
    return lines.withColumn("n_chars", F.length("line").cast("bigint"))


def _find_first_occurrences(
    docs: DataFrame, max_edits: int, min_chars: int, edit_percent: int
) -> DataFrame:
    """Return (doc_id, line_no, n_chars, comparable, keys) for the first occurrence of each distinct line.

    Lines without words are never deduplicated. `keys` is set only for comparable lines whose edit limit is `max_edits`.
    """
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumns(
        {
            "has_word": F.col("line").rlike(WORD_PATTERN),
            "n_chars": F.length("line").cast("bigint"),
        }
    )
    lines = lines.withColumn(
        "comparable", F.col("has_word") & (F.col("n_chars") >= min_chars)
    )
    keys = F.when(
        F.expr(f"comparable AND n_chars * {edit_percent} DIV 100 <= {max_edits}"),
        _segment_keys(max_edits),
    )
    dedup_key = fingerprint("line", F.when(~F.col("has_word"), F.struct(*_LINE_KEY)))
    occurrence = F.struct(*_LINE_KEY, "n_chars", "comparable", keys.alias("keys"))
    keyed_lines = lines.select(
        dedup_key.alias("identity"), occurrence.alias("occurrence")
    )
    return (
        keyed_lines.groupBy("identity.high", "identity.low")
        .agg(F.min("occurrence").alias("first"))
        .select("first.*")
    )


def _segment_keys(max_edits: int) -> Column:
    """Build join keys by hashing (indexed length, segment number, substring). The line's own segments come first.

    If segment i is the first to match, there are at most i edits before it and `max_edits` - i after it. This limits
    the shifts to probe: two edits need only twelve keys in total.
    """
    segments = range(max_edits + 1)

    def build_key_expr(length_diff: int, segment: int, shift: int) -> str:
        length = f"(n_chars - {length_diff})"
        start, end = (
            f"{length} * {boundary} DIV {len(segments)}"
            for boundary in (segment, segment + 1)
        )
        return f"xxhash64({length}, {segment}, substring(line, {start} + {shift + 1}, {end} - {start}))"

    index_specs = [(0, segment, 0) for segment in segments]
    probe_specs = [
        (length_diff, segment, shift)
        for length_diff in segments
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
        and (length_diff, segment, shift) not in index_specs
    ]
    return F.array(
        *[F.expr(build_key_expr(*spec)) for spec in index_specs + probe_specs]
    )


@stored_result
def _find_candidate_lines(
    docs: DataFrame, distinct: DataFrame, max_edits: int
) -> DataFrame:
    """Return (doc_id, line_no, line, postings, sketch) for lines that share an index bucket with another line."""
    postings = distinct.select(
        *_LINE_KEY, F.posexplode(F.array_distinct("keys")).alias("number", "key")
    ).select(*_LINE_KEY, "key", (F.col("number") <= max_edits).alias("indexed"))
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("size"), F.bool_or("indexed").alias("in_index")
    )
    shared_buckets = materialize(
        buckets.filter("in_index AND size > 1").select("key", "size")
    )
    line_postings = (
        skew_join(postings, shared_buckets, ["key"])
        .repartition("doc_id")
        .groupBy(*_LINE_KEY)
        .agg(F.collect_list(F.struct("key", "indexed", "size")).alias("postings"))
    )
    doc_postings = materialize(
        line_postings.groupBy("doc_id").agg(
            F.collect_list(F.struct("line_no", "postings")).alias("wanted")
        )
    )
    texts = size_aware_join(docs, doc_postings, ["doc_id"]).withColumn(
        "lines", evaluate_once(F.split("text", "\n"))
    )
    lines = texts.select("doc_id", "lines", F.inline("wanted")).withColumn(
        "line", F.expr("lines[line_no]")
    )
    return lines.select(
        *_LINE_KEY, evaluate_once(F.col("line")).alias("line"), "postings"
    ).withColumn("sketch", bigram_sketch(F.col("line")))


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return (doc_id, line_no, similar) for lines that are near duplicates of an earlier line.

    Skewed buckets are split into tiles, and the tile pairs are distributed across tasks. The semi join stops at a
    line's first match without materializing pairs. The sketch filter skips most comparisons, with no false negatives.
    """
    spark = candidates.sparkSession
    n_tiles = F.ceil(F.col("size") / TILE_SIZE.get(spark))
    postings = candidates.select(
        F.struct(*_LINE_KEY).alias("place"), "line", "sketch", F.inline("postings")
    ).select(
        "*",
        F.pmod(F.xxhash64("place"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("met"),
    )
    n_partitions = estimate_task_count(spark, get_table_size(candidates).bytes)
    later = postings.repartition(n_partitions, "key", "tile", "met").alias("later")
    earlier = postings.repartition(n_partitions, "key", "met", "tile").alias("earlier")
    same_tile_pair = F.expr(
        "later.key = earlier.key AND later.tile = earlier.met AND later.met = earlier.tile"
    )
    passes_prefilter = F.expr(
        f"bit_count(later.sketch ^ earlier.sketch) <= {SKETCH_BITS_PER_EDIT * max_edits} "
        "AND (later.indexed OR earlier.indexed) AND earlier.place < later.place"
    )
    distance = F.when(
        passes_prefilter,
        banded_levenshtein(F.col("later.line"), F.col("earlier.line"), max_edits),
    )
    matched = later.join(
        earlier.hint("merge"), same_tile_pair & (distance <= max_edits), "left_semi"
    )
    return materialize(
        matched.select("place.*", F.lit(True).alias("similar")).distinct()
    )
