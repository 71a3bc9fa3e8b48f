"""Memory-bounded helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 4 << 20
_MAX_CACHE_BYTES = 32 << 20


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) ranges of consecutive items totalling about `target_size`. Oversized items are not split."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def iter_text_slices(
    batches: Iterable[pa.Array], slice_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield the input texts in slices of about `slice_bytes`. The texts must not be null."""
    for texts in batches:
        for start, stop in chunk_by_size(
            pc.binary_length(texts).to_numpy(), slice_bytes
        ):
            yield texts[start:stop]
            pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the bytes flagged in `is_start` (zero-copy). Return the words and each text's offsets into them."""
    is_boundary = np.append(is_start, True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, offsets)


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each group delimited by `group_offsets`."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def batch_words_by_length(
    words: pa.Array, max_cells: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, code point matrix) for batches of equal-length words, with up to about `max_cells` per matrix."""
    code_points = np.frombuffer(
        get_text_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == length)
        batch_size = max(max_cells // length, 1)
        for batch_start in range(0, len(indices), batch_size):
            batch_indices = indices[batch_start : batch_start + batch_size]
            yield batch_indices, code_points[
                starts[batch_indices, None] + np.arange(length)
            ]


class WordCache:
    """Memoises an expensive function per distinct word. The cache is cleared when it exceeds its size limit."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_string())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > _MAX_CACHE_BYTES:
            self._words, self._values = self._words[:0], self._values[:0]
        encoded = words.dictionary_encode()
        cache_indices = (
            pc.index_in(encoded.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_new = cache_indices < 0
        new_words = encoded.dictionary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        return self._values.take(cache_indices[encoded.indices.to_numpy()])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so that no group spans two batches. Yield each batch with its group offsets.

    This avoids the per-group round trip of a grouped map. The caller is responsible for bounding the group size.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_offsets = np.append(0, np.flatnonzero(key_changed) + 1)
        pending = batch[group_offsets[-1] :]
        if len(group_offsets) > 1:
            yield batch[: group_offsets[-1]], group_offsets
    if pending:
        yield pending, np.array([0, len(pending)])
