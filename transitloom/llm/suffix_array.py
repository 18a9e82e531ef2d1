"""Depth-limited suffix arrays and longest previous factor (LPF) arrays over a single task's bytes."""

import numpy as np

_WORD_BYTES = 8
_BYTE_PLACE_VALUES = np.uint64(256) ** np.arange(_WORD_BYTES, dtype=np.uint64)


def suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes, breaking ties by position.

    `starts` must be ascending, and every suffix must have at least `depth` bytes. Each pass reads eight more bytes
    of the suffixes that are still tied and sorts only the groups in which those bytes differ.

    Returns the sorted start positions and the longest common prefix (LCP) array. The LCP array holds the prefix
    length each suffix shares with its predecessor, capped at `depth`, followed by a sentinel 0.
    """
    words = np.ndarray(
        len(data),
        ">u8",
        np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)]),
        strides=1,
    ).astype(np.uint64)
    suffixes = starts.copy()
    tied_idx = np.arange(len(starts))
    lcp = np.full(len(starts) + 1, depth, np.int32)
    lcp[[0, -1]] = 0
    for offset in range(0, depth, _WORD_BYTES):
        keys = words[suffixes[tied_idx] + offset]
        if (excess_bytes := offset + _WORD_BYTES - depth) > 0:
            keys &= ~(_BYTE_PLACE_VALUES[excess_bytes] - np.uint64(1))
        is_group_start = lcp[tied_idx] < depth
        mismatch_idx = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:])
        if not len(mismatch_idx):
            continue
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(group_ids[-1] + 1, bool)
        needs_sort[group_ids[mismatch_idx]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])
        order = unsorted_idx[np.lexsort((keys[unsorted_idx], group_ids[unsorted_idx]))]
        suffixes[tied_idx[unsorted_idx]] = suffixes[tied_idx[order]]

        diff_bits = keys[order[1:]] ^ keys[order[:-1]]
        is_split = (diff_bits != 0) & ~is_group_start[unsorted_idx[1:]]
        lcp[tied_idx[unsorted_idx[1:][is_split]]] = (
            offset
            + _WORD_BYTES
            - np.searchsorted(_BYTE_PLACE_VALUES, diff_bits[is_split], side="right")
        )
        tied_idx = tied_idx[(lcp[tied_idx] == depth) | (lcp[tied_idx + 1] == depth)]
    return suffixes, lcp


def longest_previous_factors(
    suffixes: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of each suffix's longest match at an earlier position, in suffix array order.

    Matches shorter than `min_length` are reported as 0. The longest match is with the nearest preceding or
    following suffix that has a smaller position (Crochemore and Ilie, 2008).
    """
    previous_lcp = _lcp_with_previous_smaller(suffixes, lcp[:-1], min_length)
    next_lcp = _lcp_with_previous_smaller(suffixes[::-1], lcp[:0:-1], min_length)[::-1]
    return np.maximum(previous_lcp, next_lcp)


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    # Use pointer jumping to find each suffix's nearest predecessor with a smaller position.
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.arange(len(positions))
    while len(active):
        active = active[
            (match_lengths[active] >= min_length)
            & (positions[pointers[active]] > positions[active])
        ]
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
    return np.where(match_lengths >= min_length, match_lengths, 0)
