"""Column expressions for bounded edit distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cotaste.functions.evaluation_order import let

MAX_EDIT_LIMIT = 30
# A substitution removes two bigrams and adds two.
SKETCH_BITS_PER_EDIT = 4
# Deleting a space removes two words and adds one.
WORDS_PER_EDIT = 3


def banded_levenshtein(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or `limit` + 1 if it exceeds `limit`.

    Implements Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Bit vectors hold the vertical deltas
    of one column of the DP matrix, for the 2 * limit + 1 rows around the diagonal. The distance never decreases along
    the diagonal that ends in the last cell, so the scan short-circuits once it exceeds the limit.
    """
    if not 0 <= limit <= MAX_EDIT_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_EDIT_LIMIT}")
    band_mask = (2 << 2 * limit) - 1
    padding_mask = (1 << limit) - 1

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column, column: Column
    ) -> Column:
        return F.struct(
            vertical_pos.alias("rises"),
            vertical_neg.alias("falls"),
            distance.alias("distance"),
            column.alias("column"),
        )

    def compute_distance(left_chars: Column, right_chars: Column) -> Column:
        length_diff = F.size(left_chars) - F.size(right_chars)

        def advance(state: Column, char: Column) -> Column:
            def find_diagonal_zeros(match_mask: Column) -> Column:
                carry_bits = (
                    match_mask.bitwiseAND(state.rises) + state.rises
                ).bitwiseXOR(state.rises)
                return (
                    carry_bits.bitwiseOR(match_mask)
                    .bitwiseOR(state.falls)
                    .bitwiseAND(band_mask)
                )

            def compute_next_state(diagonal_zeros: Column) -> Column:
                horizontal_pos = state.falls.bitwiseOR(
                    diagonal_zeros.bitwiseOR(state.rises).bitwiseXOR(band_mask)
                )
                shifted_zeros = F.shiftright(diagonal_zeros, 1)
                return make_state(
                    diagonal_zeros.bitwiseAND(state.rises).bitwiseOR(
                        shifted_zeros.bitwiseOR(horizontal_pos).bitwiseXOR(band_mask)
                    ),
                    shifted_zeros.bitwiseAND(horizontal_pos),
                    state.distance + 1 - F.bit_get(diagonal_zeros, length_diff + limit),
                    state.column + 1,
                )

            match_bits = [
                F.when(
                    F.get(left_chars, state.column + (bit - limit)) == char,
                    _long_literal(1 << bit),
                ).otherwise(0)
                for bit in range(2 * limit + 1)
            ]
            match_mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), match_bits)
            return F.when(state.distance > limit, state).otherwise(
                let(let(match_mask, find_diagonal_zeros), compute_next_state)
            )

        initial_state = make_state(
            _long_literal(band_mask ^ padding_mask),
            _long_literal(padding_mask),
            F.abs(length_diff),
            F.lit(0),
        )
        return F.least(
            F.aggregate(right_chars, initial_state, advance).distance, F.lit(limit + 1)
        )

    return let(
        _split_characters(left),
        lambda left_chars: let(
            _split_characters(right),
            lambda right_chars: compute_distance(left_chars, right_chars),
        ),
    )


def bigram_sketch(text: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram's hash toggles one bit. One edit changes at most four bits."""

    def build_sketch(chars: Column) -> Column:
        hashes = F.transform(chars, lambda char, i: F.hash(char, F.get(chars, i + 1)))
        return F.aggregate(
            hashes,
            _long_literal(0),
            lambda acc, bigram_hash: acc.bitwiseXOR(
                F.call_function("shiftleft", _long_literal(1), bigram_hash)
            ),
        )

    return let(_split_characters(text), build_sketch)


def count_unshared_words(left: Column, right: Column) -> Column:
    """Return the size of the symmetric difference of two texts' word sets. One edit increases it by at most three."""
    left_words = F.split(left, " ")
    right_words = F.split(right, " ")
    return F.size(F.array_except(left_words, right_words)) + F.size(
        F.array_except(right_words, left_words)
    )


def _split_characters(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
