"""Suffix merge sort that compares by polynomial hash and verifies the result byte by byte."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.text_arrays import PrefixHashes, run_start_mask

VERIFY_BATCH_SIZE = 1 << 14


def common_prefix_lengths(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Binary search the longest common prefix (LCP) length of each suffix pair, up to ``depth``."""
    lcp_lengths = np.full(len(left), depth)
    mismatches = np.flatnonzero(
        hashes.of(left, left + depth) != hashes.of(right, right + depth)
    )
    left = left[mismatches]
    right = right[mismatches]
    matched = np.zeros(len(mismatches), np.int64)
    remaining = depth
    while remaining > 1:
        step = remaining // 2
        length = matched + step
        matched += step * (
            hashes.of(left, left + length) == hashes.of(right, right + length)
        )
        remaining -= step
    lcp_lengths[mismatches] = matched
    return lcp_lengths


def _mergesort(
    data: np.ndarray,
    hashes: PrefixHashes,
    suffixes: np.ndarray,
    groups: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Return the stable sort order of each group's suffixes, vectorizing the merges per level."""

    def is_less(lhs: np.ndarray, rhs: np.ndarray) -> np.ndarray:
        mismatch_pos = np.minimum(
            common_prefix_lengths(hashes, lhs, rhs, depth), depth - 1
        )
        return data[lhs + mismatch_pos] < data[rhs + mismatch_pos]

    order = np.arange(len(suffixes))
    group_pos = order - np.maximum.accumulate(
        np.where(run_start_mask(groups), order, 0)
    )
    width = 1
    while len(right := np.flatnonzero(group_pos & width)):
        # Binary search each right-run suffix's rank in its left run, which is always full.
        left_start = right - group_pos[right] % (2 * width)
        right_suffixes = suffixes[order[right]]
        ranks = np.zeros(len(right), np.int64)
        remaining = width + 1
        while remaining > 1:
            step = remaining // 2
            ranks += step * ~is_less(
                right_suffixes, suffixes[order[left_start + ranks + step - 1]]
            )
            remaining -= step
        is_target = np.zeros(len(order), bool)
        is_target[right - width + ranks] = True
        order[is_target], order[~is_target] = order[right], np.delete(order, right)
        width *= 2
    return order


def _verify_prefix_lengths(
    data: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    lcp_lengths: np.ndarray,
    depth: int,
) -> bool:
    """Check against the raw bytes that each pair has the given LCP length and is in order."""
    windows = sliding_window_view(data, depth)
    for start in range(0, len(left), VERIFY_BATCH_SIZE):
        batch = slice(start, start + VERIFY_BATCH_SIZE)
        is_mismatch = windows[left[batch]] != windows[right[batch]]
        mismatch_pos = is_mismatch.argmax(axis=1)
        left_byte = data[left[batch] + mismatch_pos]
        right_byte = data[right[batch] + mismatch_pos]
        actual_lengths = np.where(left_byte == right_byte, depth, mismatch_pos)
        if np.any(left_byte > right_byte) or np.any(
            actual_lengths != lcp_lengths[batch]
        ):
            return False
    return True


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    groups: np.ndarray,
    depth: int,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``suffixes`` by their first ``depth`` bytes within each run of equal ``groups``.

    Returns the stable sort order and each suffix's LCP length with its predecessor in the group.
    Both are verified against the raw bytes. If a hash collision corrupts the sort, it is retried
    with the next of ``bases``, which must be odd, so the result is always exact.
    """
    successors = np.flatnonzero(~run_start_mask(groups))
    for base in bases or count(0x9E3779B97F4A7C15, 0x632BE59BD9B4E018):
        hashes = PrefixHashes(data, base % (1 << 64))
        order = _mergesort(data, hashes, suffixes, groups, depth)
        left = suffixes[order[successors - 1]]
        right = suffixes[order[successors]]
        lcp_lengths = np.zeros(len(order), np.int64)
        lcp_lengths[successors] = common_prefix_lengths(hashes, left, right, depth)
        if _verify_prefix_lengths(data, left, right, lcp_lengths[successors], depth):
            return order, lcp_lengths
    raise ArithmeticError("Every hash base that was offered led to a collision.")
