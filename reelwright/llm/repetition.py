"""Quality filters for within-document repetition, computed from a word-level suffix array.

Suffixes with a common prefix are adjacent in the array and form nested longest common prefix (LCP)
intervals. The deepest interval containing a suffix gives the longest repeat starting at that word.
The union of those spans covers the repeated text for any repeat length or period, whereas an
n-gram filter checks only one length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from reelwright.llm.runtime import map_text_batches
from reelwright.llm.words import split_words

SYMBOLS = b"#*$%&|<>"
# Maximum word comparisons per vectorized step, in addition to one per suffix pair.
MAX_COMPARISONS = 2**18
METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,"
    " covered_chars BIGINT, longest_repeat BIGINT, repeats ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filters.

    The base rule requires at least ``min_words`` words, with at most ``max_repeat_percent`` of them in repeats
    of ``short_repeat`` or more words. In addition, repeats of ``long_repeat`` or more words may cover at most
    ``max_covered_fraction`` of the word characters, and no repeat may exceed ``max_longest_repeat`` words.
    """

    min_words: int = 50
    short_repeat: int = 3
    max_repeat_percent: int = 50
    long_repeat: int = 10
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return doc_id, the ``METRICS_SCHEMA`` columns, covered_fraction, base_failed and kept per (doc_id, text) row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts characters in ``SYMBOLS``, and
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. A repeat's first occurrence
    is included, and occurrences may overlap. ``repeats`` lists the word ranges covered by long repeats.

    Null or blank texts score 0 on every metric and fail the base rule. Values exactly at a threshold
    pass. Rows are processed independently, so ids may be null or duplicated.
    Texts are read in full regardless of length, using under 100 bytes per word however repetitive they are.
    Other columns are ignored, and empty input yields empty output.
    """
    metrics = map_text_batches(
        docs.sparkSession, lambda texts: _compute_metrics(texts, limits), METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < limits.min_words) | (
        col("n_repeat_words") * 100 > n_words * limits.max_repeat_percent
    )
    is_within_limits = (col("covered_fraction") <= limits.max_covered_fraction) & (
        col("longest_repeat") <= limits.max_longest_repeat
    )
    return (
        docs.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .withColumn(
            "covered_fraction", col("covered_chars") / greatest("word_chars", lit(1))
        )
        .withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & is_within_limits}
        )
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its LCP array (prefix length shared with the previous suffix) in linear memory."""
    order = _sort_suffixes(symbols)
    return order, _permuted_lcp_array(symbols, order)[order]


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return, for each position, the length of the longest substring starting there that also occurs elsewhere."""
    order, lcp = suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.roll(lcp, -1))
    return lengths


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied in each pass."""
    size, prefix_length = len(symbols), 1
    order = np.argsort(symbols).astype(np.int32)
    tied = np.arange(size, dtype=np.int32)
    keys = symbols[order]
    ranks = np.full(size + 1, -1, np.int32)
    while len(tied):
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start[:-1])
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        suffixes = order[tied]
        keys = ranks[suffixes] * np.int64(size + 1)
        keys += ranks.take(suffixes + prefix_length, mode="clip")
        order[tied], prefix_length = suffixes[np.argsort(keys)], 2 * prefix_length
        keys.sort()
    return order


def _permuted_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the preceding suffix in sorted order.

    If both suffixes follow the same symbol, their match ends where the previous position's match ends. Only the
    remaining (irreducible) pairs are compared, in doubling strides (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    padded = np.append(symbols, symbols.min(initial=0) - 1)
    predecessors = np.full(size, size, np.int32)
    match_ends = np.arange(size, dtype=np.int32)
    predecessors[order[1:]] = order[:-1]
    active = np.flatnonzero(
        (padded[match_ends - 1] != padded[predecessors - 1]) & (predecessors < size)
    )
    stride = 1
    while len(active):
        indices = match_ends[active, None] + np.arange(stride, dtype=np.int32)
        predecessor_indices = indices + (predecessors[active] - active)[:, None]
        is_equal = padded.take(indices, mode="clip") == padded.take(
            predecessor_indices, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        match_ends[active] += np.where(all_equal, stride, is_equal.argmin(axis=1))
        active = active[all_equal]
        stride = min(2 * stride, 1 + MAX_COMPARISONS // (len(active) + 1))
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _compute_metrics(texts: pa.Array, limits: RepetitionLimits) -> Iterator[tuple]:
    """Compute metrics for a batch using one suffix array. Each symbol is a (text, word) pair, so repeats never span texts."""
    words, offsets = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    repeat_lengths = longest_repeat_lengths(
        text_indices * len(words) + words.dictionary_encode().indices.to_numpy()
    )
    short_repeat_mask = _repeat_coverage_mask(repeat_lengths, limits.short_repeat)
    long_repeat_mask = _repeat_coverage_mask(repeat_lengths, limits.long_repeat)
    word_lengths = pc.utf8_length(words).to_numpy()
    for text, (start, end) in zip(
        texts.cast(pa.binary()).to_pylist(), pairwise(offsets.tolist()), strict=True
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        longest_repeat = repeat_lengths[start:end].max(initial=0)
        repeats = (
            _find_runs(long_repeat_mask[start:end])
            if longest_repeat >= limits.long_repeat
            else []
        )
        yield (
            end - start,
            word_lengths[start:end].sum(),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            np.count_nonzero(short_repeat_mask[start:end]),
            word_lengths[start:end][long_repeat_mask[start:end]].sum(),
            longest_repeat,
            repeats,
        )


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any repeat of at least ``min_length``."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _find_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [
        (start, end - start)
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
