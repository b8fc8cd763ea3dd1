"""Split texts into spans so that identical byte windows always fall in spans with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). It depends only on the
window's bytes and is usually shared by adjacent windows, so a whole span can be shuffled as one record.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from studyclock.llm.batches import changes

# Bound span length in periodic text by splitting any span that would cover a whole cell of this many windows.
_CELL_SIZE = 128
_BLOCK_SIZE = 256 * _CELL_SIZE
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowSpans(NamedTuple):
    """Spans of `windows` consecutive windows, starting at byte offset `start` of the text at index `row`.

    A span is `periodic` if its anchor occurs more than once. Only these can contain duplicate windows.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def compute_window_spans(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> WindowSpans:
    """Assign each `length`-byte window of the texts delimited by `offsets` to exactly one span."""
    block_spans = [(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))]
    split_points = np.union1d(offsets, offsets - length + 1)
    for block_start in range(0, len(data) - length + 1, _BLOCK_SIZE):
        hashes = _hash_substrings(
            data[block_start : block_start + _BLOCK_SIZE + length - 1], anchor_length
        )
        anchors = _sliding_reduce(hashes, length - anchor_length + 1, np.minimum)
        is_start = changes(anchors)
        is_start[::_CELL_SIZE] |= ~np.logical_or.reduceat(
            is_start, np.arange(0, len(is_start), _CELL_SIZE)
        )
        is_start[
            split_points[
                slice(
                    *np.searchsorted(
                        split_points, [block_start, block_start + len(anchors)]
                    )
                )
            ]
            - block_start
        ] = True
        starts = np.flatnonzero(is_start)
        anchor_repeats = np.append(
            (hashes[: len(anchors)] == anchors)[:-1] & ~is_start[1:], False
        )
        rows = np.searchsorted(offsets, block_start + starts, side="right") - 1
        columns = (
            rows,
            block_start + starts - offsets[rows],
            np.diff(starts, append=len(anchors)),
            anchors[starts].view(np.int64),
            np.logical_or.reduceat(anchor_repeats, starts),
        )
        in_bounds = block_start + starts + length <= offsets[rows + 1]
        block_spans.append(tuple(column[in_bounds] for column in columns))
    return WindowSpans(*map(np.concatenate, zip(*block_spans)))


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, reading 64-bit words when `length` exceeds 8."""
    width = 8 if length > 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    return _mix_hash(
        _sliding_reduce(
            words, length, lambda left, right: _mix_hash(left) + right, width
        )
    )


def _sliding_reduce(
    values: np.ndarray, length: int, combine, width: int = 1
) -> np.ndarray:
    """Reduce sliding windows of size `length` by doubling. Each input value covers `width` positions."""
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)
