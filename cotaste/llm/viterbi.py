"""SentencePiece segmentation using a Viterbi search vectorized over batches of words.

For a unigram model, a path's score is the sum of its pieces' log probabilities. BPE scores are merge ranks, so
maximizing their sum does not reproduce the BPE encoding. However, a sequence is the BPE encoding of its text if and
only if the same holds for every adjacent pair (Berglund and van der Merwe, 2023). A BPE transition therefore scores
0 for a valid pair and negative infinity otherwise, leaving the model's encoding as the only path with a finite score.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from cotaste.llm.batches import batch_words_by_length

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = -1
_UNKNOWN_PENALTY = 10.0
_CELLS_PER_BATCH = 1 << 18
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Token ids and scores of a SentencePiece model.

    pieces: maps each normal piece, with word boundary markers replaced by spaces, to its id and score.
    byte_ids: the 256 byte-fallback ids for unknown characters, or empty if those characters map to `unknown_id`.
    merges: whether the scores are BPE merge ranks.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]
    unknown_id: int
    size: int
    merges: bool


class Segmenter:
    """Viterbi segmenter with task-local lookup tables."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._longest = max(map(len, vocabulary.pieces))
        ids, scores = (np.array(values) for values in zip(*vocabulary.pieces.values()))
        self._scores = np.full(vocabulary.size + 1, -np.inf)
        self._scores[ids] = scores
        self._unknown_score = (
            0.0 if vocabulary.merges else scores.min() - _UNKNOWN_PENALTY
        )

        hashes = np.zeros(len(ids), np.uint64)
        for indices, code_points in batch_words_by_length(
            pa.array(list(vocabulary.pieces)), _CELLS_PER_BATCH
        ):
            for column in code_points.T:
                hashes[indices] = _extend_hashes(hashes[indices], column)
        order = np.argsort(hashes)
        self._keys, self._ids = hashes[order], ids[order]

        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        for piece in vocabulary.pieces:
            for pair in pairwise(piece.encode()):
                self._inseparable[pair] = True
        self._may_follow = _build_merge_validator(vocabulary)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Flag UTF-8 bytes that no piece joins to the preceding byte. Every segmentation has a boundary there."""
        starts = np.ones(len(data), bool)
        starts[1:] = ~self._inseparable.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        return starts

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each word."""
        word_index_chunks = [np.zeros(0, np.int64)]
        id_chunks = [np.zeros(0, np.int64)]
        for indices, code_points in batch_words_by_length(words, _CELLS_PER_BATCH):
            piece_ids, is_end = self._best_paths(code_points)
            token_ids, counts = self._spell_unknown(
                piece_ids[is_end], code_points[is_end]
            )
            word_index_chunks.append(np.repeat(indices[np.nonzero(is_end)[0]], counts))
            id_chunks.append(token_ids)
        word_indices = np.concatenate(word_index_chunks)
        offsets = np.append(
            0, np.cumsum(np.bincount(word_indices, minlength=len(words)))
        )
        ordered_ids = np.concatenate(id_chunks)[np.argsort(word_indices, kind="stable")]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), ordered_ids.astype(np.int32)
        )

    def _best_paths(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For equal-length words, return the best piece ending at each position and whether it is on the best path."""
        num_words, length = code_points.shape
        rows = np.arange(num_words)
        best_scores = np.zeros((num_words, length + 1))
        last_piece = np.full((num_words, length + 1), _NO_ID)
        backpointers = np.zeros((num_words, length + 1), np.int64)
        # Column k holds the hash of the k + 1 characters that end at the current position.
        hashes = np.zeros((num_words, min(self._longest, length)), np.uint64)
        for end in range(1, length + 1):
            hashes[:, 1:], hashes[:, 0] = hashes[:, :-1].copy(), 0
            hashes = _extend_hashes(hashes, code_points[:, end - 1, None])
            starts = np.arange(end - 1, max(end - self._longest, 0) - 1, -1)
            piece_ids = self._find(hashes[:, : len(starts)])
            path_scores = best_scores[:, starts] + self._step_scores(
                last_piece[:, starts], piece_ids
            )
            best_indices = path_scores.argmax(axis=1)
            best_scores[:, end], last_piece[:, end] = (
                path_scores[rows, best_indices],
                piece_ids[rows, best_indices],
            )
            backpointers[:, end] = starts[best_indices]

        is_end = np.zeros((num_words, length + 1), bool)
        position = np.full(num_words, length)
        while position.any():
            is_end[rows, position] = True
            position = backpointers[rows, position]
        return last_piece[:, 1:], is_end[:, 1:]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self._keys, hashes), len(self._keys) - 1)
        return np.where(self._keys[indices] == hashes, self._ids[indices], _NO_ID)

    def _step_scores(
        self, previous_ids: np.ndarray, piece_ids: np.ndarray
    ) -> np.ndarray:
        scores = self._scores[piece_ids]
        if self._vocabulary.merges:
            is_known = piece_ids != _NO_ID
            pair_keys, inverse_indices = np.unique(
                (previous_ids * self._vocabulary.size + piece_ids)[is_known],
                return_inverse=True,
            )
            is_valid = np.fromiter(
                map(self._may_follow, pair_keys.tolist()), bool, len(pair_keys)
            )
            scores[is_known] = np.where(is_valid, 0.0, -np.inf)[inverse_indices]
        scores[piece_ids[:, 0] == _NO_ID, 0] = self._unknown_score
        return scores

    def _spell_unknown(
        self, piece_ids: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a path's token ids and the id count per step. Unknown characters use byte fallback if available."""
        counts = np.ones(len(piece_ids), np.int64)
        is_unknown = piece_ids == _NO_ID
        if not self._vocabulary.byte_ids:
            return np.where(is_unknown, self._vocabulary.unknown_id, piece_ids), counts
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[is_unknown], side="right"
        )
        utf8_bytes = np.frombuffer(
            code_points[is_unknown].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(piece_ids, counts)
        ids[ids == _NO_ID] = np.take(self._vocabulary.byte_ids, utf8_bytes)
        return ids, counts


def _build_merge_validator(vocabulary: Vocabulary) -> Callable[[int], bool]:
    """Build a predicate that checks whether BPE-encoding two concatenated pieces reproduces those pieces.

    The highest-scoring merge is applied first, leftmost on ties. Pairs are keyed as `left_id * vocabulary.size + right_id`.
    """
    pieces_by_id = {
        piece_id: piece for piece, (piece_id, _) in vocabulary.pieces.items()
    }
    scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}

    @lru_cache(_PAIR_CACHE_SIZE)
    def is_valid_pair(pair_key: int) -> bool:
        expected = [
            pieces_by_id[piece_id]
            for piece_id in divmod(pair_key, vocabulary.size)
            if piece_id != _NO_ID
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            merge_scores = [
                scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -np.inf:
                break
            merge_index = merge_scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == expected

    return is_valid_pair


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes + code_points + np.uint64(1)) * _HASH_BASE
