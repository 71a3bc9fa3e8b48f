"""Byte-level BPE tokenization using a `tokenizers` JSON file, with token ids cached per distinct word."""

from __future__ import annotations

import json
import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cotaste.llm.batches import (
    WordCache,
    concat_lists,
    get_text_buffers,
    split_words,
    iter_text_slices,
)
from cotaste.llm.rows import sanitise_text

ID_BYTES = 4

# Latin letters after an optional space always form a single pre-token, so they can skip the pre-tokenizer.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTE_MAP = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}

_BYTE_VALUES = np.arange(256)
_BYTE_TO_CHAR = pa.array(
    [chr(_NON_PRINTABLE_BYTE_MAP.get(byte, byte)) for byte in range(256)],
    pa.large_string(),
)
_IS_LETTER = np.isin(_BYTE_VALUES, list(string.ascii_letters.encode()))
# UTF-8 continuation bytes that follow 0xC3 in the letters À to ÿ, excluding the non-letters × and ÷.
_IS_LETTER_CONTINUATION = ~np.isin(_BYTE_VALUES, [0x97, 0xB7])
_IS_ASCII_NON_LETTER = (_BYTE_VALUES < 128) & ~_IS_LETTER
# Non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
_IS_NON_SPACE_START = (_BYTE_VALUES > 32) & ~np.isin(
    _BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)


def encode_token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Tokenize text into a binary column of packed little-endian uint32 token ids. Null is treated as empty.

    No special tokens are added, and any that appear in the input are encoded as ordinary text. The tokenizer file
    is read when the plan is built and shipped to the executors in the UDF closure.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(json.loads(tokenizer_json))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        encode_cached = WordCache(partial(_encode_words, tokenizer))
        for texts in iter_text_slices(batches):
            data, offsets = get_text_buffers(texts)
            words, group_offsets = split_words(
                data, offsets, _find_pre_token_starts(data, offsets)
            )
            ids = concat_lists(encode_cached(words), group_offsets)
            buffers = [
                None,
                pa.py_buffer(ids.offsets.to_numpy() * ID_BYTES),
                pa.py_buffer(ids.values.to_numpy()),
            ]
            yield pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    return encode(sanitise_text(text))


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_unsupported_steps = any(
        config.get(step) for step in ("normalizer", "truncation", "padding")
    )
    if (
        not is_standard_byte_level
        or pre_tokenizer["add_prefix_space"]
        or has_unsupported_steps
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer without normalizer, prefix space, truncation or padding"
        )


def _find_pre_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a pre-token, where splitting does not change the token ids."""
    is_start = np.zeros(len(data), bool)
    next_is_non_space = _IS_NON_SPACE_START[data[1:]]
    next_is_non_letter = _IS_ASCII_NON_LETTER[data[1:]]
    is_start[:-1] = (data[:-1] == ord(" ")) & next_is_non_space
    is_start[1:] |= _IS_LETTER[data[:-1]] & next_is_non_letter
    continuations = np.flatnonzero(data[:-2] == 0xC3) + 1
    is_start[continuations + 1] |= (
        _IS_LETTER_CONTINUATION[data[continuations]] & next_is_non_letter[continuations]
    )
    # Unlike a space, a line feed before a word is a separate pre-token.
    line_feeds = np.flatnonzero((data[:-1] == ord("\n")) & next_is_non_space)
    is_start[line_feeds] = is_start[line_feeds + 1] = True
    # Never split at a text's last byte, because the lookahead there reads from the next text.
    is_start[offsets[offsets > 0] - 1] = False
    return is_start


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token ids of each word. Only words that may contain several pre-tokens use the full, slower pipeline."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    plain_indices = np.flatnonzero(is_plain)
    mixed_indices = np.flatnonzero(~is_plain)
    plain_tokens = map(
        tokenizer.model.tokenize, _to_byte_level_strings(words.take(plain_indices))
    )
    plain_ids = _to_id_list_array(
        [token.id for token in tokens] for tokens in plain_tokens
    )
    encode = partial(tokenizer.encode, add_special_tokens=False)
    mixed_ids = _to_id_list_array(
        encode(word).ids for word in words.take(mixed_indices).to_pylist()
    )
    return pa.concat_arrays([plain_ids, mixed_ids]).take(
        np.argsort(np.append(plain_indices, mixed_indices), kind="stable")
    )


def _to_byte_level_strings(words: pa.Array) -> np.ndarray:
    """Convert words to the vocabulary's byte-level representation, with one character per byte."""
    data, offsets = get_text_buffers(words)
    characters = pa.LargeListArray.from_arrays(offsets, _BYTE_TO_CHAR.take(data))
    return pc.binary_join(characters, pa.scalar("", pa.large_string())).to_numpy(
        zero_copy_only=False
    )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = [], [0]
    for word_ids in id_lists:
        ids += word_ids
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.array(offsets, np.int32), np.array(ids, np.uint32)
    )
