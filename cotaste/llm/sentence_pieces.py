"""Column expressions for encoding and decoding with a SentencePiece model.

The `sentencepiece` library parses the model file and normalises text. Segmentation uses the batched search in
`viterbi` and runs once per distinct word in each task. Rows are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cotaste.llm.batches import (
    WordCache,
    concat_lists,
    get_text_buffers,
    split_words,
    iter_text_slices,
)
from cotaste.llm.rows import sanitise_text
from cotaste.llm.viterbi import Segmenter, Vocabulary

_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "


@dataclass(frozen=True)
class SentencePieceModel:
    """A unigram or BPE model without user-defined symbols. The model file is read once and serialised with the tasks.

    Results depend only on the input column, so row IDs may be null or duplicated and other columns are ignored.
    """

    serialized: bytes
    vocabulary: Vocabulary
    adds_prefix: bool

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a `.model` file from the machine that builds the query plan."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        return cls(
            serialized,
            _read_vocabulary(processor),
            processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER),
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text in full as an (ids, lossless) struct. Null or empty text produces no token IDs.

        `lossless` is true if the IDs decode to the original text. It is false if normalisation changes the text, or
        if the text contains an unsupported character or the word boundary marker U+2581, which decodes to a space.
        """

        @F.arrow_udf("struct<ids: array<int>, lossless: boolean>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=self.serialized)
            segmenter = Segmenter(self.vocabulary)
            decode = _build_decoder(self.vocabulary, self.adds_prefix)
            word_cache = WordCache(segmenter.encode_words)
            for texts in iter_text_slices(batches):
                normalised_texts = [
                    processor.normalize(text).replace(_WORD_BOUNDARY_MARKER, " ")
                    for text in texts.to_pylist()
                ]
                data, offsets = get_text_buffers(
                    pa.array(normalised_texts, pa.large_string())
                )
                words, text_boundaries = split_words(
                    data, offsets, segmenter.word_starts(data)
                )
                ids = concat_lists(word_cache(words), text_boundaries)
                yield pa.StructArray.from_arrays(
                    [ids, pc.equal(decode(ids), texts)], ["ids", "lossless"]
                )

        return encode(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token IDs to text. A null or empty array produces an empty string.

        Control IDs are skipped. Unknown, null and out-of-vocabulary IDs decode to " ⁇ ", and invalid UTF-8
        bytes decode to U+FFFD.
        """

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_build_decoder(self.vocabulary, self.adds_prefix), batches)

        return decode(F.coalesce(ids, F.array()))


def _read_vocabulary(processor: SentencePieceProcessor) -> Vocabulary:
    """Read the model's vocabulary. If all scores are integers, they are BPE merge ranks, not log probabilities."""
    special_token_checks = (
        processor.is_unknown,
        processor.is_control,
        processor.is_unused,
        processor.is_byte,
    )
    ids = range(processor.get_piece_size())
    pieces = {
        processor.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " "): (
            piece_id,
            processor.get_score(piece_id),
        )
        for piece_id in ids
        if not any(check(piece_id) for check in special_token_checks)
    }
    byte_ids = sorted(filter(processor.is_byte, ids), key=processor.id_to_piece)
    is_bpe = all(score.is_integer() for _, score in pieces.values())
    return Vocabulary(pieces, byte_ids, processor.unk_id(), len(ids), is_bpe)


def _build_decoder(
    vocabulary: Vocabulary, adds_prefix: bool
) -> Callable[[pa.ListArray], pa.Array]:
    bytes_by_id = [b""] * vocabulary.size
    bytes_by_id[vocabulary.unknown_id] = _UNKNOWN_TEXT.encode()
    for piece, (piece_id, _) in vocabulary.pieces.items():
        bytes_by_id[piece_id] = piece.encode()
    for byte, piece_id in enumerate(vocabulary.byte_ids):
        bytes_by_id[piece_id] = bytes([byte])
    lookup_table = pa.array(bytes_by_id)
    added_prefix = b" " if adds_prefix else b""

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(vocabulary.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown_id)
        pieces = pa.ListArray.from_arrays(
            pc.subtract(id_lists.offsets, id_lists.offsets[0]), lookup_table.take(ids)
        )
        utf8_texts = pc.binary_join(pieces, b"").to_pylist()
        return pa.array(
            [
                text.removeprefix(added_prefix).decode(errors="replace")
                for text in utf8_texts
            ],
            pa.string(),
        )

    return decode
