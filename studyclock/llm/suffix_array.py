"""Build suffix arrays by two-stage sorting, and their longest common prefix (LCP) arrays.

Based on Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays" (SPIRE
1999), with the suffix types of Ko and Aluru (CPM 2003). The text is treated as zero-padded.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from studyclock.llm.batches import iter_run_slices

_ROWS_PER_CHUNK = 4096


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes, sorted by their first `depth` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted directly. L-type suffixes
    precede them in each first-byte bucket and are ordered by their successors, which are smaller
    and therefore already placed. A single scan over the buckets thus induces the L-type order.
    """
    if not len(text):
        return np.empty(0, np.int64)
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    run_is_s_type = np.append(text[run_ends + 1] > text[run_ends], False)
    is_s_type = np.repeat(
        run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1)
    )
    sorted_s_suffixes = _sort_suffixes_directly(text, np.flatnonzero(is_s_type), depth)
    bucket_offsets = np.searchsorted(text[sorted_s_suffixes], np.arange(257))

    prev_is_l_type = np.append(False, ~is_s_type[:-1])
    sorted_chunks: list[np.ndarray] = []
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))

    def append_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[prev_is_l_type[suffixes]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        first_bytes = text[predecessors]
        for run in iter_run_slices(first_bytes):
            induced[first_bytes[run.start]].append(predecessors[run])

    for byte in np.flatnonzero(np.bincount(text)).tolist():
        while induced[byte]:
            pending, induced[byte] = induced[byte], []
            append_and_induce(np.concatenate(pending))
        append_and_induce(
            sorted_s_suffixes[bucket_offsets[byte] : bucket_offsets[byte + 1]]
        )
    return np.concatenate(sorted_chunks)


def compute_lcp_array(
    text: np.ndarray, sorted_suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous suffix, capped at `depth` bytes."""
    prefixes = _prefix_view(text, depth + 1)
    lcp = np.zeros(len(sorted_suffixes), np.int64)
    for chunk_start in range(1, len(sorted_suffixes), _ROWS_PER_CHUNK):
        chunk = prefixes[
            sorted_suffixes[chunk_start - 1 : chunk_start + _ROWS_PER_CHUNK]
        ]
        mismatches = chunk[1:] != chunk[:-1]
        mismatches[:, depth] = True
        lcp[chunk_start : chunk_start + _ROWS_PER_CHUNK] = mismatches.argmax(axis=1)
    return lcp


def _sort_suffixes_directly(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by their first eight bytes as an integer, breaking ties by string comparison."""
    prefix_keys = _prefix_view(text, 8).view(">u8")[starts, 0].astype(np.uint64)
    order = np.argsort(prefix_keys)
    starts = starts[order]
    equals_next = np.diff(prefix_keys[order]) == 0
    tie_indices = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    tied_prefixes = (
        _prefix_view(text, depth)[starts[tie_indices]].view(f"S{depth}").ravel()
    )
    starts[tie_indices] = starts[tie_indices[np.argsort(tied_prefixes, kind="stable")]]
    return starts


def _prefix_view(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)
