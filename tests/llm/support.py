"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_query_plan

TEXTS_SCHEMA = "doc_id bigint, text string"
DOCUMENTS_SCHEMA = f"{TEXTS_SCHEMA}, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "count",
    "col",
    "words",
    "lines",
    "kept",
    "spans",
    "parts",
    "salt",
    "position",
    "a.b",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def create_dirty_texts_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Create a DataFrame of the texts plus a duplicate row, a duplicate ID, a null ID and conflicting columns.

    Dropping null IDs and deduplicating by ID leaves exactly the given texts.
    """
    first_id, first_text = next(iter(texts.items()))
    dirty_rows = [(first_id, first_text), (first_id, None), (None, first_text)]
    return with_conflicting_columns(
        create_df(spark, [*texts.items(), *dirty_rows], TEXTS_SCHEMA).repartition(3)
    )


def generate_random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ba", "ne", "ri", "ko", "su", "an", "el", "ph", "ve", "gé", "zu", "ya"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, items: Iterable[str], num_edits: int, alphabet: list[str] | str
) -> list[str]:
    """Return a copy of the sequence with random insertions, deletions and substitutions."""
    items = list(items)
    for _ in range(num_edits):
        position = rng.randint(0, len(items))
        items[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return items


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not [
        node for node in ("Python", "Pandas", "InArrow") if node in get_query_plan(df)
    ]
