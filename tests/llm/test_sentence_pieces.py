"""Tests for Viterbi segmentation against the SentencePiece encoder and exhaustive search."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cotaste.llm.sentence_pieces import SentencePieceModel
from cotaste.llm.viterbi import Segmenter, Vocabulary
from tests.llm.support import (
    TEXTS_SCHEMA,
    generate_random_text,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(tokenizer_path("piece_bpe_32k.model"))


def test_unigram_path_is_highest_scoring_segmentation():
    rng = random.Random(0)
    tokens = sorted(
        {*"abc", *("".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40))}
    )
    pieces = {
        token: (piece_id, -rng.uniform(1, 6)) for piece_id, token in enumerate(tokens)
    }
    segmenter = Segmenter(
        Vocabulary(pieces, byte_ids=[], unknown_id=99, size=100, merges=False)
    )

    def iter_segmentations(word):
        if not word:
            yield []
        for token in filter(word.startswith, tokens):
            yield from (
                [token, *rest] for rest in iter_segmentations(word[len(token) :])
            )

    def score_path(path):
        return sum(pieces[token][1] for token in path)

    words = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(200)]
    for word, ids in zip(words, segmenter.encode_words(pa.array(words)).to_pylist()):
        path = [tokens[piece_id] for piece_id in ids]
        assert "".join(path) == word and score_path(path) == pytest.approx(
            max(map(score_path, iter_segmentations(word)))
        )
    assert segmenter.encode_words(pa.array(["a?", ""])).to_pylist() == [[0, 99], []]


def test_token_ids_match_sentencepiece_and_round_trip(spark, model):
    rng = random.Random(1)
    fragments = [
        *" \n\r\t.;-=1éßж中😀\U0010ffff\x00",
        "    ",
        "the",
        "ing",
        "tion",
        "a",
        "<s>",
        "<0x41>",
    ]
    texts = [
        None,
        "",
        " ",
        " " * 70,
        "a" * 3_001,
        "one▁two",
        generate_random_text(rng, 60_000),
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(400)]
    docs_df = with_conflicting_columns(create_df(spark, enumerate(texts), TEXTS_SCHEMA))
    encoded_df = docs_df.withColumn("encoded", model.encode("text")).select(
        "doc_id", "encoded.*"
    )
    processor = SentencePieceProcessor(model_proto=model.serialized)
    assert collect_sorted(encoded_df.withColumn("decoded", model.decode("ids"))) == [
        (doc_id, processor.encode(text), "▁" not in text, text.replace("▁", " "))
        for doc_id, text in enumerate(text or "" for text in texts)
    ]


def test_handles_special_and_invalid_ids_and_empty_input(spark, model):
    ids_df = create_df(
        spark,
        enumerate([None, [], [1, 2], [0, None, -5, 10**6], [258]]),
        "number int, ids array<int>",
    )
    decoded = collect_sorted(ids_df.select("number", model.decode("ids").alias("text")))
    assert [text for _, text in decoded] == ["", "", "", "⁇  ⁇  ⁇  ⁇ ", "�"]
    assert (
        collect_sorted(
            create_df(spark, [], TEXTS_SCHEMA).select(
                model.encode("text").ids.alias("ids")
            )
        )
        == []
    )
