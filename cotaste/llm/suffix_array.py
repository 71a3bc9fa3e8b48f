"""Two-stage suffix sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003) of a task-local byte buffer."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all non-empty suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (smaller than their successors) are sorted by comparison. The rest are induced in one
    scan over the first-byte buckets: each is queued in its bucket when the scan reaches its successor.
    """
    is_s_type = _is_s_type_suffix(data)
    # Reverse so that the stable sort puts the shorter suffix first when zero padding causes a tie.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(
            _get_suffix_prefixes(data, depth)[s_suffixes].view(f"S{depth}").ravel(),
            kind="stable",
        )
    ]
    s_buckets = np.split(
        s_suffixes, np.searchsorted(data[s_suffixes], np.arange(1, 256))
    )

    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[data[-1]].append(np.array([len(data) - 1]))
    has_l_type_predecessor = np.append(False, ~is_s_type[:-1])
    sorted_chunks = []

    def scan(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        induced = suffixes[has_l_type_predecessor[suffixes]] - 1
        if len(induced):
            induced = induced[np.argsort(data[induced], kind="stable")]
            for bucket in np.split(induced, np.flatnonzero(np.diff(data[induced])) + 1):
                queues[data[bucket[0]]].append(bucket)

    for byte in np.flatnonzero(np.bincount(data)):
        while queues[byte]:
            pending, queues[byte] = np.concatenate(queues[byte]), []
            scan(pending)
        scan(s_buckets[byte])
    return np.concatenate(sorted_chunks)


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair in `suffixes`, capped at `depth` bytes."""
    prefixes = _get_suffix_prefixes(data, depth)[suffixes]
    mismatches = prefixes[:-1] != prefixes[1:]
    lcp_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    return np.minimum(lcp_lengths, len(data) - np.maximum(suffixes[:-1], suffixes[1:]))


def _is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Flag suffixes whose next differing byte is larger. The last run precedes the empty suffix, so it is L-type."""
    run_ends = np.flatnonzero(data[:-1] != data[1:])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))


def _get_suffix_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth - 1)), depth)
