"""Find repeated windows in a size-limited block of byte strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the
longest common prefix array based on the Burrows-Wheeler transform" (2013). Values are computed in
increasing order, so the search can stop early at the window width.
"""

from collections.abc import Sequence

import numpy as np

END, SEPARATOR, FIRST_BYTE = 0, 1, 2


def find_repeated_runs(
    chunks: Sequence[bytes], copy_counts: Sequence[int], width: int
) -> tuple[np.ndarray, ...]:
    """Return the chunk index, start and end of each run of repeated ``width``-byte windows, counting chunk copies."""
    sizes = np.array([len(chunk) + 1 for chunk in chunks])
    ends = np.cumsum(sizes)
    symbols = (
        np.frombuffer(b" ".join([*chunks, b""]), np.uint8).astype(np.uint16)
        + FIRST_BYTE
    )
    symbols[ends - 1] = SEPARATOR
    symbols[-1] = END

    suffixes = suffix_array(symbols)
    is_group_start = bounded_lcp_array(symbols[suffixes - 1], width) < width
    weights = np.repeat(np.minimum(copy_counts, 2).astype(np.int32), sizes)[suffixes]
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = (
        (weights > 1) | ~is_group_start | ~np.append(is_group_start[1:], True)
    )
    is_repeated &= np.arange(len(symbols)) + width < np.repeat(ends, sizes)

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    chunk_indices = np.searchsorted(ends, run_starts, "right")
    chunk_offsets = (ends - sizes)[chunk_indices]
    return (
        chunk_indices,
        run_starts - chunk_offsets,
        run_stops - 1 + width - chunk_offsets,
    )


def bounded_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, capped at ``limit``.

    This is a breadth-first search whose frontier holds the suffix intervals of equal-length strings.
    Each interval is extended backwards by every symbol in its BWT range. An extension that ends at an
    unvisited row sets that row's LCP value and enters the next frontier; the rest are redundant and pruned.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_same_symbol = np.diff(bwt[symbol_order]) == 0
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    lows, highs = np.array([[0], [size]], np.int32)
    for length in range(limit):
        widths = highs - lows
        rows = np.repeat(highs - np.cumsum(widths), widths) + np.arange(widths.sum())
        first_rows = rows.compress(prev_occurrence.take(rows) < np.repeat(lows, widths))
        last_rows = rows.compress(
            next_occurrence.take(rows) >= np.repeat(highs, widths)
        )
        # The new intervals are disjoint, so sorting pairs each start with its end.
        lows = np.sort(lf_mapping.take(first_rows))
        highs = np.sort(lf_mapping.take(last_rows)) + 1
        is_unvisited = lcp.take(highs) == limit
        lows = lows.compress(is_unvisited)
        highs = highs.compress(is_unvisited)
        if not len(highs):
            break
        lcp[highs] = length
    return lcp[:-1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be strictly smaller than all others."""
    size = len(symbols)
    rank_bits = len(symbols).bit_length()
    codes = (np.cumsum(np.bincount(symbols) > 0) - 1).take(symbols)
    code_bits = max(int(codes.max()).bit_length(), 1)
    prefix_length = (63 - rank_bits) // code_bits
    keys = np.zeros(size, np.int64)
    padded = np.append(codes, np.zeros(prefix_length, np.int64))
    for shift in range(prefix_length):
        keys <<= code_bits
        keys |= padded[shift : shift + size]

    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        keys, order = _sort_with_indices(keys)
        suffixes[tied] = starts = suffixes.take(tied).take(order)
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[starts] = np.maximum.accumulate(tied * is_group_start)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied.compress(is_tied)
        starts = starts.compress(is_tied)
        keys = ranks.take(starts) << rank_bits | ranks.take(starts + prefix_length)
        prefix_length *= 2
    return suffixes


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Packing indices into spare bits is much faster than argsort."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (2**index_bits - 1)
