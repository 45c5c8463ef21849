"""Align two tokenizations of the same bytes using their token end offsets.

Where the tokenizations match one to one, their end offsets are equal at a constant index shift,
called a diagonal. A galloping search follows each diagonal. On a mismatch, both sides advance to
their next shared boundary, which starts the next diagonal. Each step is vectorized across segments.
"""

import numpy as np


def find_group_ends(
    a_ends: np.ndarray, b_ends: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> list[np.ndarray]:
    """Return a mask per side of the tokens that end a group, i.e. share an end offset with a token on the other side.

    Segment ``k`` holds the tokens from ``bounds[k]`` up to ``bounds[k + 1]``, which span the same bytes on both sides.
    """
    group_end_masks = [np.ones(len(a_ends), bool), np.ones(len(b_ends), bool)]
    a = a_bounds[:-1]
    b = b_bounds[:-1]
    stop = a_bounds[1:]
    while len(a):
        run_lengths = diagonal_run_lengths(a_ends, b_ends, a, b, stop)
        has_mismatch = a + run_lengths < stop
        a = (a + run_lengths)[has_mismatch]
        b = (b + run_lengths)[has_mismatch]
        stop = stop[has_mismatch]
        active = np.arange(len(a))
        while len(active):
            delta = a_ends[a[active]] - b_ends[b[active]]
            for mask, index, lagging in zip(
                group_end_masks,
                (a, b),
                (active[delta < 0], active[delta > 0]),
                strict=True,
            ):
                mask[index[lagging]] = False
                index[lagging] += 1
            active = active[delta != 0]
        a, b = a + 1, b + 1
    return group_end_masks


def diagonal_run_lengths(
    a_ends: np.ndarray,
    b_ends: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """For each segment, count the consecutive matching tokens from ``a`` and ``b``, until ``a`` reaches ``stop``.

    Each step compares its whole window, not just the last offset: offsets can diverge and realign on the same diagonal.
    """
    run_lengths = np.zeros(len(a), np.int64)
    active = np.flatnonzero(a < stop)
    window_size = 1
    while len(active):
        steps = run_lengths[active, None] + np.arange(window_size)
        a_idx = a[active, None] + steps
        b_idx = b[active, None] + steps
        matches = (a_idx < stop[active, None]) & (
            a_ends.take(a_idx, mode="clip") == b_ends.take(b_idx, mode="clip")
        )
        is_full_match = matches.all(axis=1)
        run_lengths[active] += np.where(
            is_full_match, window_size, matches.argmin(axis=1)
        )
        active = active[is_full_match]
        window_size = 2 * window_size
    return run_lengths


def find_token_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, a_is_group_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's indices for all token pairs with overlapping byte ranges, in byte order."""
    last_overlap = np.searchsorted(b_ends, a_ends)
    # A token's first overlap is the previous token's last overlap, unless the previous token ended a group.
    overlap_counts = last_overlap + 1 - np.append(0, last_overlap + a_is_group_end)[:-1]
    a_idx = np.repeat(np.arange(len(a_ends)), overlap_counts)
    return (
        a_idx,
        np.arange(len(a_idx)) + (last_overlap + 1 - np.cumsum(overlap_counts))[a_idx],
    )
