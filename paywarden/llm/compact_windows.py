"""NumPy kernels for passage search: compact windows, interval arithmetic and passage comparison.

Intervals are half-open. Multiple documents are processed at once by giving them widely spaced offsets on one axis.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_LOW_32_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


class CompactWindows(NamedTuple):
    """Windows in which every subrange of ``left .. right`` that includes ``centre`` has its minimum hash there."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Return the Cartesian tree nodes of each text whose subtree spans at least ``width`` tokens (Peng et al., 2023).

    All trees are built top-down, one level at a time: a span's minimum hash becomes its node and splits it into the
    child spans. About ``2 / (width + 1)`` of the tokens become nodes. Ties are broken by hashed position, so a text
    that repeats one phrase still produces a shallow tree.
    """
    positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    keys = np.append(
        (hashes & ~_LOW_32_MASK)
        | (positions.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER)),
        np.uint64(0),
    )
    text_starts = offsets[:-1]
    left = offsets[:-1]
    right = offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := right - left >= width).any():
        text_starts = text_starts[is_wide]
        left = left[is_wide]
        right = right[is_wide]
        min_keys = np.minimum.reduceat(keys[: right[-1] + 1], _interleave(left, right))[
            ::2
        ]
        centre = text_starts + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        levels.append(np.stack([left, centre, right]))
        text_starts = np.repeat(text_starts, 2)
        left = _interleave(left, centre + 1)
        right = _interleave(centre, right)
    return CompactWindows(*np.concatenate(levels, axis=1))


def find_covered_intervals(
    starts: np.ndarray, stops: np.ndarray, min_coverage: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal intervals whose points are all covered by at least ``min_coverage`` input intervals."""
    lows = np.sort(starts)[min_coverage - 1 :]
    highs = np.sort(stops)[: len(lows)]
    lows, highs = lows[lows < highs], highs[lows < highs]
    gap_indices = np.flatnonzero(lows[1:] > highs[:-1])
    return np.concatenate([lows[:1], lows[gap_indices + 1]]), np.concatenate(
        [highs[gap_indices], highs[-1:]]
    )


def overlaps_any(
    starts: np.ndarray, stops: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return whether each interval overlaps any of the sorted, disjoint intervals ``lows .. highs``."""
    return np.searchsorted(highs, starts, "right") < np.searchsorted(lows, stops)


def compare_windows(
    passage: np.ndarray, source: np.ndarray, offset: int, width: int, tolerance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return near-duplicate and exact-duplicate masks for a passage's windows, aligned with ``source[offset:]``.

    A token matches if it occurs in the source within ``tolerance`` positions, which allows for insertions and
    deletions. A near duplicate starts and ends with a matching token and has at most ``tolerance`` unmatched tokens.
    """
    padded = np.full(len(passage) + 2 * tolerance, 2**32)
    padded[tolerance - offset : tolerance - offset + len(source)] = source
    is_equal = sliding_window_view(padded, len(passage)) == passage
    return (
        _is_near_duplicate(is_equal.any(axis=0), width, tolerance),
        _count_in_windows(is_equal[tolerance], width) == width,
    )


def find_near_duplicate_windows(
    passage: np.ndarray,
    source: np.ndarray,
    anchor_token: int,
    width: int,
    tolerance: int,
) -> np.ndarray:
    """Flag passage windows that are near duplicates of the source at any offset where ``anchor_token`` can match.

    An offset is only considered for a window if it aligns at least one of the window's tokens exactly.
    """
    padding = np.full(len(passage) + 2 * tolerance, 2**32)
    padded = np.concatenate([padding, source, padding])
    passage_hits = np.flatnonzero(passage == anchor_token)
    source_hits = np.flatnonzero(padded == anchor_token)
    min_offset = source_hits[0] - passage_hits[-1] - tolerance
    max_offset = source_hits[-1] - passage_hits[0] + tolerance
    is_equal = (
        sliding_window_view(
            padded[min_offset - tolerance : max_offset + tolerance + len(passage)],
            len(passage),
        )
        == passage
    )
    num_offsets = max_offset - min_offset + 1
    matches = np.logical_or.reduce(
        [is_equal[shift : shift + num_offsets] for shift in range(2 * tolerance + 1)]
    )
    candidates = np.flatnonzero(matches.sum(axis=1) >= width - tolerance)
    has_aligned_token = _count_in_windows(is_equal[candidates + tolerance], width) > 0
    return (
        _is_near_duplicate(matches[candidates], width, tolerance) & has_aligned_token
    ).any(axis=0)


def _is_near_duplicate(matches: np.ndarray, width: int, tolerance: int) -> np.ndarray:
    has_enough_matches = _count_in_windows(matches, width) >= width - tolerance
    return (
        has_enough_matches
        & matches[..., : has_enough_matches.shape[-1]]
        & matches[..., width - 1 :]
    )


def _count_in_windows(mask: np.ndarray, width: int) -> np.ndarray:
    prefix_sums = np.zeros((*mask.shape[:-1], mask.shape[-1] + 1), np.int32)
    np.cumsum(mask, axis=-1, out=prefix_sums[..., 1:])
    return prefix_sums[..., width:] - prefix_sums[..., :-width]


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()
