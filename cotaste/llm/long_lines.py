"""Segment-partition similarity join for lines whose edit distance limit grows with their length.

Lines are grouped into bands by edit limit, with one segment length per band. The longer of two similar lines has one
more segment than its limit, so the other must contain one of them unchanged. Enumerating every shift of every segment
would need a number of keys quadratic in the limit. Instead, each segment-length window is keyed by its minimizer, the
n-gram with the smallest hash. Equal windows have equal minimizers, so no pair is missed, and adjacent windows tend to
share a minimizer.

N-grams are short, so unrelated lines in a large corpus share them by chance. Two lossless filters prune these matches
before pairs are generated: the n-gram must be in the same zone of both lines, and a few hash bits of each n-gram in
the window must match.

Candidate pairs are enumerated only for small buckets. Lines that share a passage produce many large buckets with
nearly the same members. These are merged into clusters (the `crowd` column), whose lines are compared inside the join,
at most once per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import add_codegen_barrier, let
from cotaste.llm.edit_distance import WORDS_PER_EDIT, count_unshared_words
from cotaste.operators.skew import (
    SaltedJoiner,
    derive_from_sample,
    size_aware_join,
    skew_join,
    with_key_aggregates,
)
from cotaste.settings import TILE_SIZE, estimate_task_count
from cotaste.sources.scratch import (
    get_table_size,
    materialize,
    materialize_with_metrics,
    stored_result,
)

# Capping the segment length misses no pairs, and longer segments would prune few extra false positives.
_MAX_SEGMENT_LENGTH = 19
_OFFSET_BITS = 5
# At two bits each, the n-grams of a segment and of its overlapping windows then fit in one bigint.
_MAX_GRAMS_PER_WINDOW = 7
# The index is several times the size of the text, so it is shuffled a few half-bands at a time.
_NUM_PASSES = 8
_MIN_CHARS_PER_PASS = 32 << 20
_MAX_SMALL_BUCKET_SIZE = 8
# Longer lines count as multiple rows when sizing tiles.
_CHARS_PER_TILE_ROW = 1024
# Levenshtein exits early on dissimilar lines, after about limit^2 steps. Below this length, that is cheaper
# than splitting the lines into words.
_MIN_CHARS_FOR_WORD_BOUND = 2048


@stored_result
def similar_long_lines(lines: DataFrame, percent: int, min_limit: int) -> DataFrame:
    """Return (doc_id, line_no) for each line that is similar to an earlier line.

    `lines` is a materialized table of (doc_id, line_no, n_chars, line). A pair's edit limit is `percent` of the
    longer line's length, rounded down. Pairs with a limit below `min_limit` are left to the caller.
    """
    banded = lines.withColumn("band", F.explode(_length_bands(percent, min_limit)))
    half_bands = banded.withColumn("half", F.expr("explode(array(-band, band))"))
    grams = _get_grams_per_window(percent, min_limit)
    # The postings query plan is large, so sample once to detect the hot keys of all passes.
    sample = materialize(
        derive_from_sample(
            half_bands,
            lambda rows: _postings(rows, percent, grams).select("half", "key"),
        )
    )
    indexes = []
    for halves in _plan_passes(banded):
        pass_postings = _postings(
            half_bands.filter(_is_in_pass(halves, percent)), percent, grams
        ).drop("half")
        indexes.append(
            _find_shared_postings(
                pass_postings, sample.filter(F.col("half").isin(halves)), grams
            )
        )

    def union_pairs(find_pairs: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return reduce(
            DataFrame.unionByName,
            [materialize(find_pairs(postings)) for postings in indexes],
        )

    # One comparison confirms most near-duplicates. Only the remaining lines are paired with all their candidates.
    earliest_pairs = union_pairs(
        lambda postings: _find_earliest_pairs(postings, percent)
    )
    settled = _verified(
        earliest_pairs.groupBy("place").agg(F.min("other").alias("other")),
        lines,
        percent,
    )
    candidates = union_pairs(
        lambda postings: _find_small_bucket_pairs(
            postings.filter("crowd IS NULL"), settled, percent
        )
    )
    matched = materialize(
        settled.unionByName(_verified(candidates.distinct(), lines, percent))
    )
    hot_postings = reduce(DataFrame.unionByName, indexes).filter("crowd IS NOT NULL")
    return matched.unionByName(
        _find_similar_in_hot_buckets(hot_postings, matched, lines, percent)
    ).select("place.*")


def _length_bands(percent: int, min_limit: int) -> Column:
    """Return the bands of a line and of the longer lines it could match.

    A band is an edit limit truncated to its two most significant bits.
    """

    def to_band(limit: Column) -> Column:
        return limit - limit % F.call_function(
            "shiftleft", F.lit(1), F.greatest(F.length(F.bin(limit)) - 2, F.lit(0))
        )

    lowest_limit = F.expr(f"greatest(n_chars * {percent} DIV 100, {min_limit})")
    return F.array_distinct(
        F.transform(F.sequence(lowest_limit, max_edit_limit(percent)), to_band)
    )


def max_edit_limit(percent: int) -> Column:
    """Return the largest edit limit between a line of length `n_chars` and any similar line."""
    return F.expr(f"n_chars * {percent} DIV {100 - percent}")


def _plan_passes(banded: DataFrame) -> list[list[int]]:
    """Group all half-bands into passes of roughly equal size. There are two bands per doubling of line length.

    A negated band identifies the first halves of that band's lines.
    """
    band_sizes = sorted(banded.groupBy("band").agg(F.sum("n_chars")).collect())
    capacity = max(
        sum(chars for _, chars in band_sizes) / _NUM_PASSES, _MIN_CHARS_PER_PASS
    )
    passes, pass_chars = [[]], 0
    for half, chars in [
        (half, chars / 2) for band, chars in band_sizes for half in (-band, band)
    ]:
        if pass_chars and pass_chars + chars > capacity:
            passes, pass_chars = [*passes, []], 0
        passes[-1].append(half)
        pass_chars += chars
    return passes


def _is_in_pass(halves: list[int], percent: int) -> Column:
    """Build the row filter for one pass. The length range only lets the scan skip lines in other bands."""
    bands = [abs(half) for half in halves] or [0]
    in_range = F.col("n_chars").between(
        min(bands) * (100 - percent) // percent, (max(bands) + 1) * 150 // percent
    )
    return in_range & F.col("half").isin(halves)


@stored_result
def _find_shared_postings(
    postings: DataFrame, sample: DataFrame, grams: int
) -> DataFrame:
    """Return (key, crowd, place, n_chars, indexed, first, last) for buckets shared by multiple lines.

    `place` is the line ID, (doc_id, line_no). `first` and `last` are the n-gram's lowest and highest positions.
    `crowd` is the cluster ID: null for a small bucket, otherwise a MinHash of its lines, which similar buckets
    tend to share.

    Postings are shuffled once by minimizer, then grouped by window within each partition.
    Postings whose minimizer is a hot key in `sample` are split by window before the shuffle.
    """
    count_aggs = {"size": F.count("*"), "in_index": F.max("indexed")}
    bound_aggs = {
        f"{agg}_{name}": F.expr(f"{agg}({name})")
        for agg in ("min", "max")
        for name in ("doc_id", "line_no")
    }
    member_aggs = bound_aggs | {"crowd": F.min(F.xxhash64("doc_id", "line_no"))}
    is_large = F.col("size") > min(
        _MAX_SMALL_BUCKET_SIZE, TILE_SIZE.get(postings.sparkSession)
    )

    def filter_shared(
        rows: DataFrame, keys: list[str], aggs: dict[str, Column]
    ) -> DataFrame:
        window_aggs = {
            name: agg.over(Window.partitionBy(*keys)) for name, agg in aggs.items()
        }
        return rows.withColumns(window_aggs).filter("in_index AND size > 1")

    hot_keys = SaltedJoiner.in_sample(sample, ["key"]).salts
    cold = postings if hot_keys is None else postings.join(hot_keys, "key", "left_anti")
    with_stats = filter_shared(
        _explode_windows(filter_shared(cold, ["key"], count_aggs), grams),
        ["key", "window"],
        count_aggs | member_aggs,
    )
    if hot_keys is not None:
        hot = _explode_windows(
            materialize(postings.join(hot_keys, "key", "left_semi")), grams
        )
        with_stats = with_stats.unionByName(
            with_key_aggregates(hot, ["key", "window"], **count_aggs, **member_aggs)
        )
    return (
        with_stats.filter(
            "in_index AND (min_doc_id < max_doc_id OR min_line_no < max_line_no)"
        )
        .groupBy(
            "key",
            "window",
            F.when(is_large, F.col("crowd")).alias("crowd"),
            "doc_id",
            "line_no",
            "n_chars",
        )
        .agg(
            F.max("indexed").alias("indexed"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        )
        .withColumns(
            {"key": F.xxhash64("key", "window"), "place": F.struct("doc_id", "line_no")}
        )
        .drop("window", "doc_id", "line_no")
    )


def _get_max_segment_length(percent: int) -> int:
    return min(99 // percent, _MAX_SEGMENT_LENGTH)


def _get_grams_per_window(percent: int, min_limit: int) -> int:
    min_width = min(
        100 * min_limit // (percent * (min_limit + 1)), _get_max_segment_length(percent)
    )
    return min(max(min_width // 2, 1), _MAX_GRAMS_PER_WINDOW)


def _postings(halves: DataFrame, percent: int, grams_per_window: int) -> DataFrame:
    """Return one posting of (doc_id, line_no, n_chars, half, key, spot, indexed) per minimizer.

    `indexed` flags the minimizers of the line's own segments. From high bits to low, `spot` packs the n-gram's
    position, its offset in the segment, and two hash bits of each n-gram that can share a window with it.

    Relative to the middle of its line, an unchanged n-gram shifts by at most half the edit limit. A zone is wider
    than the limit, so an indexed n-gram can match in at most one adjacent zone and is emitted there too.

    Each row processes the windows that start in one segment. Hashes are held in separate columns so that Spark
    uses codegen; a higher-order function over an array would be interpreted.
    """
    max_width = _get_max_segment_length(percent)
    overlap = grams_per_window - 1
    width = F.expr(f"int(least(100 * band DIV ({percent} * (band + 1)), {max_width}))")
    gram_chars = f"(width - {overlap})"
    line_cols = ["doc_id", "line_no", "n_chars"]
    limit = f"(n_chars * {percent} DIV 100)"
    first_segment = F.expr(
        f"if(half < 0, 0, int(greatest((n_chars - {limit}) DIV 2 - {overlap}, 0) DIV width))"
    )
    last_segment = f"int(least(n_chars - width, if(half < 0, (n_chars + {limit}) DIV 2, n_chars)) DIV width)"
    offsets = range(-overlap, max_width + grams_per_window)

    def slice_segments(encoded: Column) -> Column:
        starts = F.expr(
            f"sequence(4 * width * first + 1, 4 * width * greatest({last_segment}, first) + 1, 4 * width)"
        )
        return F.transform(
            starts,
            lambda start: F.substring(encoded, start, 8 * F.col("width") + 4 * overlap),
        )

    def hash_gram(offset: int) -> str:
        digest = f"xxhash64(substring(stretch, {4 * (offset + overlap) + 1}, 4 * {gram_chars}))"
        return f"shiftleft({digest}, {_OFFSET_BITS}) | {max(offset, 0)} AS gram_{offset + overlap}"

    bits = [
        f"shiftleft(shiftright(gram_{i}, {_OFFSET_BITS}) & 3, {2 * i})"
        for i in range(len(offsets))
    ]
    fingerprint = f"{' | '.join(bits)} AS trail"
    # Emit each minimizer only from the last window that has it.
    minimizers = [
        f"if({i} < width AND window_{i} != window_{i + 1}, window_{i}, NULL)"
        for i in range(max_width)
    ]
    encoded = F.encode(F.concat(F.lit(" " * overlap), "line"), "UTF-32")
    segments = F.posexplode(let(encoded, slice_segments)).alias("number", "stretch")
    zone, low_zone, high_zone = (
        f"floor((2L * at - n_chars + {shift}) / (4 * band))"
        for shift in (0, f"-{limit}", limit)
    )
    base_cols = [*line_cols, "band", "half", "width"]
    context_bits = (
        f"shiftrightunsigned(trail, 2 * offset) & {(1 << 2 * (2 * overlap + 1)) - 1}"
    )
    gram_cols = [f"gram_{i}" for i in range(overlap, len(offsets))]
    hashed = (
        halves.withColumn("width", F.zeroifnull(width))
        .withColumn("first", first_segment)
        .select(*base_cols, "first", segments)
        .withColumn("stretch", F.coalesce("stretch", F.lit(b"")))
        .selectExpr(*base_cols, "first + number AS segment", *map(hash_gram, offsets))
        .selectExpr(*base_cols, "segment", fingerprint, *gram_cols)
    )
    windows = _compute_sliding_minima(
        add_codegen_barrier(hashed), gram_cols, grams_per_window
    )
    return (
        add_codegen_barrier(windows)
        .selectExpr("*", f"band <= {limit} AND segment <= {limit} AS own")
        .selectExpr(
            "*",
            f"posexplode(array(if(own, window_0, NULL), {', '.join(minimizers)})) AS (entry, minimizer)",
        )
        .selectExpr("*", f"int(minimizer & {(1 << _OFFSET_BITS) - 1}) AS offset")
        .selectExpr("*", "segment * width + offset AS at")
        .filter(
            f"at + {gram_chars} <= n_chars AND (entry > 0 OR {low_zone} != {high_zone})"
        )
        .selectExpr(
            "*", f"if(entry > 0, {zone}, {low_zone} + {high_zone} - {zone}) AS zone"
        )
        .filter("(zone < 0) = (half < 0)")
        .selectExpr(
            *line_cols,
            "half",
            f"xxhash64(shiftright(minimizer, {_OFFSET_BITS}), band, zone) AS key",
            f"shiftleft(bigint(at), 32) | shiftleft(bigint(offset), {32 - _OFFSET_BITS}) | {context_bits} AS spot",
            "own AND minimizer = window_0 AS indexed",
        )
    )


def _compute_sliding_minima(
    rows: DataFrame, cols: list[str], window_size: int
) -> DataFrame:
    """Replace `cols` with `window_0`, `window_1`, etc., each the minimum of `window_size` consecutive columns."""
    other_cols, span = rows.drop(*cols).columns, 1
    while span < window_size:
        step = min(span, window_size - span)
        rows = rows.selectExpr(
            *other_cols,
            *[f"if({a} < {b}, {a}, {b}) AS {a}" for a, b in zip(cols, cols[step:])],
        )
        cols, span = cols[:-step], span + step
    return rows.selectExpr(
        *other_cols, *[f"{name} AS window_{i}" for i, name in enumerate(cols)]
    )


def _explode_windows(postings: DataFrame, grams_per_window: int) -> DataFrame:
    """Explode each posting into one row per window containing its n-gram. Equal windows get the same `window` value."""
    bits = f"shiftright(spot, 2 * ({grams_per_window - 1} - offset)) & {(1 << 2 * grams_per_window) - 1}"
    return postings.withColumn(
        "offset", F.explode(F.lit(list(range(grams_per_window))))
    ).selectExpr(
        "doc_id",
        "line_no",
        "n_chars",
        "key",
        f"shiftleft({bits}, {_OFFSET_BITS}) | offset AS window",
        "int(shiftright(spot, 32)) AS at",
        f"indexed AND offset = (shiftright(spot, {32 - _OFFSET_BITS}) & {(1 << _OFFSET_BITS) - 1}) AS indexed",
    )


def _passes_position_filter(percent: int) -> Column:
    """Build the position filter for candidate pairs.

    A shared n-gram's shifts relative to the start and to the end of the line each require that many edits.
    """
    min_shift = "later.first - earlier.last"
    max_shift = "later.last - earlier.first"
    length_diff = "(later.n_chars - earlier.n_chars)"
    min_edits = f"greatest({min_shift}, -({max_shift}), 0) + greatest({min_shift} - {length_diff}, {length_diff} - ({max_shift}), 0)"
    return F.expr(
        f"100 * greatest({min_edits}, abs{length_diff}) <= {percent} * greatest(later.n_chars, earlier.n_chars) "
        "AND (later.indexed OR earlier.indexed) AND earlier.place < later.place"
    )


def _find_earliest_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return (place, other), pairing each line with the earliest candidate that is first in one of its buckets."""
    earliest = F.min(F.struct("place", "n_chars", "indexed", "first", "last"))
    with_earliest = with_key_aggregates(postings, ["key"], earlier=earliest).alias(
        "later"
    )
    return (
        with_earliest.filter(_passes_position_filter(percent))
        .groupBy("place")
        .agg(F.min("earlier.place").alias("other"))
    )


def _find_small_bucket_pairs(
    postings: DataFrame, settled: DataFrame, percent: int
) -> DataFrame:
    """Return all candidate pairs (place, other) in small buckets whose later line is not in `settled`."""
    later = size_aware_join(postings, settled, ["place"], "anti").alias("later")
    candidates = later.join(postings.alias("earlier").hint("merge"), "key").filter(
        _passes_position_filter(percent)
    )
    return candidates.selectExpr("later.place", "earlier.place AS other").distinct()


@stored_result
def _find_similar_in_hot_buckets(
    postings: DataFrame, settled: DataFrame, lines: DataFrame, percent: int
) -> DataFrame:
    """Return the IDs of lines not in `settled` that have a similar earlier line in one of their clusters.

    Each line is replicated to every tile of its clusters, so clusters are shuffled a few at a time.
    """
    spark = lines.sparkSession
    members = materialize(postings.select("place", "n_chars", "crowd").distinct())
    num_tiles = F.ceil(
        F.sum(F.ceil(F.col("n_chars") / _CHARS_PER_TILE_ROW)) / TILE_SIZE.get(spark)
    )
    tiled = skew_join(
        members,
        materialize(members.groupBy("crowd").agg(num_tiles.alias("tiles"))),
        ["crowd"],
    )
    per_line = tiled.groupBy("place").agg(
        F.collect_list(F.struct("crowd", "tiles")).alias("seats")
    )
    flagged = materialize(
        size_aware_join(
            per_line, settled.withColumn("settled", F.lit(True)), ["place"], "left"
        )
    )
    texts, metrics = materialize_with_metrics(
        size_aware_join(
            lines.select(
                F.struct("doc_id", "line_no").alias("place"), "n_chars", "line"
            ),
            flagged,
            ["place"],
        ),
        chars=F.expr(
            "zeroifnull(sum(n_chars * aggregate(seats.tiles, 0L, (total, tiles) -> total + tiles)))"
        ),
    )
    chars_per_pass = max(
        2 * get_table_size(lines).bytes / _NUM_PASSES, _MIN_CHARS_PER_PASS
    )
    num_passes = min(max(math.ceil(metrics["chars"] / chars_per_pass), 1), _NUM_PASSES)
    num_partitions = estimate_task_count(spark, metrics["chars"] / num_passes)
    cluster_lines = texts.select(
        "*", F.col("seats.crowd").alias("crowds"), F.inline("seats")
    ).drop("seats")
    batches = [
        cluster_lines.filter(F.pmod("crowd", F.lit(num_passes)) == i)
        for i in range(num_passes)
    ]
    return reduce(
        DataFrame.unionByName,
        [
            materialize(_semi_join_tiles(batch, percent, num_partitions))
            for batch in batches
        ],
    ).distinct()


def _semi_join_tiles(
    cluster_lines: DataFrame, percent: int, num_partitions: int
) -> DataFrame:
    """Compare every pair of tiles in a cluster with a semi join, which emits no pairs and stops at a line's first match.

    Two lines are compared only in the first cluster they share.
    """
    replicated = cluster_lines.selectExpr(
        "*",
        "pmod(xxhash64(place), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS met",
    )
    later = (
        replicated.filter("settled IS NULL")
        .repartition(num_partitions, "crowd", "tile", "met")
        .alias("later")
    )
    earlier = replicated.repartition(num_partitions, "crowd", "met", "tile").alias(
        "earlier"
    )
    same_tile = F.expr(
        "later.crowd = earlier.crowd AND later.tile = earlier.met AND later.met = earlier.tile"
    )
    max_length = F.greatest("later.n_chars", "earlier.n_chars")
    is_candidate = (
        F.expr("100 * abs(later.n_chars - earlier.n_chars)") <= percent * max_length
    ) & F.expr(
        "earlier.place < later.place AND array_min(array_intersect(later.crowds, earlier.crowds)) = later.crowd"
    )
    is_match = F.when(
        is_candidate,
        _is_similar(F.col("later.line"), F.col("earlier.line"), max_length, percent),
    )
    return later.join(earlier.hint("merge"), same_tile & is_match, "left_semi").select(
        "place"
    )


@stored_result
def _verified(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return the distinct `place` values of the (place, other) pairs whose lines are within their edit limit.

    Texts are never broadcast: a broadcast is built in a single process, which holds several copies while doing so.
    """
    pairs = materialize(pairs)
    line_ids = materialize(
        pairs.select(F.explode(F.array("place", "other")).alias("place")).distinct()
    )
    keyed_lines = lines.select(F.struct("doc_id", "line_no").alias("place"), "line")
    texts = materialize(size_aware_join(keyed_lines, line_ids, ["place"], "left_semi"))
    with_line = SaltedJoiner.of(pairs, ["place"]).join(pairs, texts.hint("merge"))
    text_pairs = SaltedJoiner.of(pairs, ["other"]).join(
        with_line, texts.toDF("other", "other_line").hint("merge")
    )
    max_length = F.greatest(F.length("line"), F.length("other_line")).cast("bigint")
    return (
        text_pairs.filter(
            _is_similar(F.col("line"), F.col("other_line"), max_length, percent)
        )
        .select("place")
        .distinct()
    )


def _is_similar(
    line: Column, other: Column, max_length: Column, percent: int
) -> Column:
    """Check whether the edit distance is within `percent` of `max_length`, the length of the longer line."""
    limit = F.call_function("div", max_length * percent, F.lit(100)).cast("int")
    is_candidate = (max_length < _MIN_CHARS_FOR_WORD_BOUND) | (
        count_unshared_words(line, other) <= WORDS_PER_EDIT * limit
    )
    return F.when(is_candidate, F.call_function("levenshtein", line, other, limit) >= 0)
