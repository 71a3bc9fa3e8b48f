"""Tests for tokenization, the subset-sum solver and sequence packing."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cotaste.llm import queries
from cotaste.llm.byte_bpe import encode_token_ids
from cotaste.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    place_pieces,
    plan_sequences,
    solve_subset_sum,
)
from tests.llm.support import (
    TEXTS_SCHEMA,
    create_dirty_texts_df,
    generate_random_text,
    tokenizer_path,
)
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def byte_bpe():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def decode_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(database=None, deadline=None)
@given(
    st.integers(0, 40),
    st.dictionaries(st.integers(1, 25), st.integers(0, 3), max_size=5),
)
def test_subset_sum_solution_is_optimal(capacity, length_counts):
    selected = solve_subset_sum(capacity, length_counts)
    totals = map(
        sum,
        product(
            *[
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            ]
        ),
    )
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(length_counts)


def test_plan_for_trillion_pieces_is_compact_and_uses_each_once():
    rng = random.Random(0)
    length_counts = {length: rng.randint(1, 10**10) for length in range(1, 257)}
    plan = list(plan_sequences(length_counts, 256))
    used_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 256
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == length_counts and len(plan) < 1_000


def test_per_word_encoding_matches_full_text_encoding(spark, byte_bpe, encode):
    rng = random.Random(1)
    fragments = [
        *" \n\t\r  　\x85'.,1²éßÿ×÷中😀\x00",
        "  ",
        "the",
        "'s",
        "'ll",
        "I",
        "<|endoftext|>",
    ]
    texts = [None, "", "x" * 20_000, "ends in blank lines\n\n", "starts with a word"]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    actual = collect_sorted(
        create_df(spark, enumerate(texts), TEXTS_SCHEMA).select(
            "doc_id", encode_token_ids("text", byte_bpe)
        )
    )
    assert [decode_token_ids(ids) for _, ids in actual] == list(map(encode, texts))
    with pytest.raises(ValueError, match="byte-level"):
        encode_token_ids("text", tokenizer_path("word_bpe_49k.json"))


def test_documents_round_trip_through_packed_sequences(spark, byte_bpe, encode):
    rng = random.Random(2)
    texts = {
        doc_id: generate_random_text(rng, rng.choice([1, 3, 3, 9, 30]))
        for doc_id in range(40)
    }
    texts |= {-1: None, -2: "", 2**40: generate_random_text(rng, 3_000)}
    placements_df = place_pieces(
        tokenize_and_chunk(create_dirty_texts_df(spark, texts), byte_bpe, 48, end_id=1),
        48,
    )
    sequences = {
        row[0]: (row[1], decode_token_ids(row[-1]))
        for row in collect_sorted(assemble_sequences(placements_df, 48, padding_id=7))
    }
    restored = {doc_id: [] for doc_id in texts}
    for doc_id, _, length, *_, sequence_id, offset in collect_sorted(placements_df):
        restored[doc_id] += sequences[sequence_id][1][offset : offset + length]
    assert restored == {doc_id: [*encode(text), 1] for doc_id, text in texts.items()}
    assert all(
        ids[n_tokens:] == [7] * (0 if n_tokens.bit_count() == 1 else 48 - n_tokens)
        for n_tokens, ids in sequences.values()
    )
    assert (
        collect_sorted(
            queries.build_packing_manifest(create_df(spark, [], TEXTS_SCHEMA))
        )
        == []
    )


def test_packs_corpus_without_gaps_and_with_low_padding(
    spark, data_dir, database, encode
):
    token_ids = {
        doc_id: [*encode(text), 1]
        for doc_id, text in database.sql(
            "SELECT doc_id, text FROM documents"
        ).fetchall()
    }
    sequence_lengths = Counter()
    pieces = collect_sorted(queries.packed_sequences(spark, data_dir))
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset in sorted(
        pieces, key=lambda row: row[-1]
    ):
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
        assert (
            doc_tokens == len(token_ids[doc_id])
            and offset == sequence_lengths[sequence_id]
        )
        sequence_lengths[sequence_id] += length
    assert (
        sequence_lengths.total()
        == sum(map(len, token_ids.values()))
        > 0.99 * 2048 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 2048
