"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A corpus-wide suffix array does not fit on one machine, so it is built in blocks, with equal windows
always assigned to the same block. A window's *anchor* is its minimizer: the minimum hash of its k-grams
(substrings of a shorter, fixed length). A *chunk* is a run of windows that share an anchor. Equal windows
have equal anchors, so a chunk whose anchor occurs only once contains no repeats. The remaining chunks are
deduplicated, counted and partitioned into blocks by anchor, where ``burrows_wheeler`` finds the repeated windows.

A skewed anchor with too many distinct chunks for one block, such as at the boundary of a frequently
quoted passage, is split recursively: its chunks are reprocessed as texts, using longer k-grams.
In the base case the k-gram is the whole window. No window is ever skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    struct,
)
from xxhash import xxh3_128_digest

from reelwright.llm.burrows_wheeler import find_repeated_runs
from reelwright.llm.documents import text_key
from reelwright.llm.runtime import flat_map_rows, with_memory_release, rows_in, staged

BLOCK_BYTES = 2**18
# Long texts are hashed in segments of this many windows to bound memory usage.
WINDOWS_PER_CHUNK = 2**16
# The number of k-grams per window (``rivals``) is divided by this factor each time a skewed anchor is split.
NARROWING = 16
# Odd multiplier for the rolling hash: 2^64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)

CHUNK_SCHEMA = "text_key BINARY, start BIGINT, size INT, anchor BIGINT, digest BINARY, copies BIGINT, recurs BOOLEAN"
SPAN_SCHEMA = "text_key BINARY, start BIGINT, end BIGINT"


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated substrings from each (doc_id, text) row.

    Returns doc_id, n_bytes, the maximal removed ``spans`` (start, end) and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also occurs
    at another position, in the same text or another. All occurrences are removed, including overlapping
    ones, and matches never cross text boundaries. A span may split a character, so ``kept`` is binary.

    Null text is treated as empty. IDs may be null or duplicated, and duplicate rows count as repeats of each
    other. Texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``block_bytes`` bounds task memory and does not affect the result. Chunks with equal 128-bit digests
    are assumed to be identical.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = docs.select(
        "doc_id", text_key(), expr("binary(coalesce(text, '')) AS content")
    )
    weighted_texts = texts.selectExpr("text_key", "content", "1L AS copies")
    spans = _find_repeated_spans(
        weighted_texts, min_bytes, min_bytes - min_bytes // 4, block_bytes
    )
    text_spans = staged(
        spans.groupBy("text_key").agg(
            collect_set(array("start", "end")).alias("spans")
        ),
        "spans",
    )
    schema = docs.select("doc_id").schema.toDDL()
    schema += (
        ", n_bytes BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    )
    texts_with_spans = texts.join(text_spans, "text_key", "left").select(
        "doc_id", "content", "spans"
    )
    return flat_map_rows(texts_with_spans, _remove_spans, schema)


def _find_repeated_spans(
    texts: DataFrame, width: int, rivals: int, block_bytes: int
) -> DataFrame:
    """Return spans, possibly overlapping, that cover all repeated windows in the (text_key, content, copies) rows.

    ``width`` is the window length in bytes, and ``rivals`` is the number of k-grams per window.
    """
    chunks = staged(
        flat_map_rows(
            texts, partial(_split_into_chunks, width=width, rivals=rivals), CHUNK_SCHEMA
        ),
        "pieces",
    )
    shared = (
        chunks.groupBy("anchor")
        .agg(expr("sum(copies) > 1 OR bool_or(recurs) AS is_shared"))
        .filter("is_shared")
    )
    candidates = staged(
        chunks.join(staged(shared.select("anchor"), "anchors"), "anchor"), "candidates"
    )
    deduped = _deduplicate_chunks(candidates, texts, block_bytes)

    needs_split = col("is_crowded") & lit(rivals > 1)
    partitioned = (
        deduped.filter(~needs_split)
        .select("anchor", "digest", "content", "copies")
        .repartition("anchor")
    )
    search = partial(_search_blocks, width=width, block_bytes=block_bytes)
    repeats = partitioned.sortWithinPartitions("anchor").mapInArrow(search, SPAN_SCHEMA)
    skewed_chunks = deduped.filter(needs_split).selectExpr(
        "digest AS text_key", "content", "copies"
    )
    if not skewed_chunks.isEmpty():
        repeats = repeats.union(
            _find_repeated_spans(
                skewed_chunks, width, max(rivals // NARROWING, 1), block_bytes
            )
        )
    chunk_spans = staged(repeats.toDF("digest", "low", "high"), "repeats")
    return candidates.join(chunk_spans, "digest").selectExpr(
        "text_key", "start + low AS start", "start + high AS end"
    )


def _deduplicate_chunks(
    candidates: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Return each distinct chunk with its total ``copies``, its ``content`` and a skew flag, ``is_crowded``."""
    first_location = F.min(struct("text_key", "start", "size")).alias("place")
    counts = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_location
    )
    counts = staged(counts.select("anchor", "digest", "copies", "place.*"), "counted")
    skewed = (
        counts.groupBy("anchor")
        .agg((F.sum("size") > block_bytes).alias("is_crowded"))
        .filter("is_crowded")
    )
    chunks_by_text = (
        counts.join(staged(skewed, "crowded"), "anchor", "left")
        .groupBy("text_key")
        .agg(
            collect_list(
                struct("anchor", "digest", "copies", "is_crowded", "start", "size")
            ).alias("wanted")
        )
    )
    exploded = texts.join(chunks_by_text, "text_key").select(
        "content", inline("wanted")
    )
    content = expr("substring(content, int(start + 1), size) AS content")
    return staged(
        exploded.select("anchor", "digest", "copies", "is_crowded", content).fillna(
            False
        ),
        "contents",
    )


def _split_into_chunks(
    key: bytes, content: bytes, copies: int, width: int, rivals: int
) -> Iterator[tuple]:
    """Yield a text's chunks. ``recurs`` flags an anchor that repeats within a run, so the chunk may match itself."""
    for offset in range(0, len(content) - width + 1, WINDOWS_PER_CHUNK):
        segment = content[offset : offset + WINDOWS_PER_CHUNK + width - 1]
        for start, stop, anchor, recurs in _minimizer_runs(
            _rolling_hashes(segment, width - rivals + 1), rivals
        ):
            chunk = segment[start : stop - 1 + width]
            yield key, offset + start, len(chunk), anchor, xxh3_128_digest(
                chunk
            ), copies, recurs


def _rolling_hashes(content: bytes, length: int) -> np.ndarray:
    """Return the polynomial hash of every substring of ``length`` bytes."""
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    count = len(content) - length + 1
    powers = np.full(len(content) + 1, HASH_BASE, np.uint64).cumprod()
    np.cumsum(np.frombuffer(content, np.uint8) * powers[1:], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:count]) * np.full(
        count, HASH_BASE_INVERSE, np.uint64
    ).cumprod()


def _minimizer_runs(
    hashes: np.ndarray, rivals: int
) -> Iterator[tuple[int, int, int, bool]]:
    """Yield (start, stop, anchor, recurs) for each run of at most ``rivals`` windows with the same minimum hash."""
    # The mask must not depend on the text length, or equal windows could get different anchors.
    position_mask = np.uint64(2 ** (WINDOWS_PER_CHUNK + rivals).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < rivals:
        step = min(window_size, rivals - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    change_points = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1]]))
    anchors = hashes[minima[change_points] & position_mask].view(np.int64).tolist()
    bounds = [*change_points.tolist(), len(minima)]
    index = 0
    for anchor, occurrences in groupby(anchors):
        count = len(list(occurrences))
        run_start = bounds[index]
        run_stop = bounds[index + count]
        index = index + count
        for start in range(run_start, run_stop, rivals):
            yield start, min(start + rivals, run_stop), anchor, count > 1


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for block in _pack_blocks(
        chain.from_iterable(map(rows_in, with_memory_release(batches))), block_bytes
    ):
        chunk_indices, starts, ends = find_repeated_runs(
            *zip(*block.values(), strict=True), width
        )
        yield pa.record_batch(
            {
                "text_key": pa.array(list(block)).take(chunk_indices),
                "start": starts,
                "end": ends,
            }
        )


def _pack_blocks(
    chunks: Iterator[tuple], block_bytes: int
) -> Iterator[dict[bytes, tuple[bytes, int]]]:
    """Pack chunks sorted by anchor into blocks of at most twice ``block_bytes``, never splitting an anchor."""
    block, size = {}, 0
    for _, group in groupby(chunks, itemgetter(0)):
        for _, digest, content, copies in group:
            block[digest], size = (content, copies), size + len(content)
        if size >= block_bytes:
            yield block
            block, size = {}, 0
    if block:
        yield block


def _remove_spans(
    doc_id: int | None, content: bytes, spans: list[list[int]] | None
) -> Iterator[tuple]:
    merged_spans, kept_parts, cursor = [], [], 0
    for start, end in sorted(spans or []):
        if merged_spans and start <= cursor:
            start = merged_spans.pop()[0]
        else:
            kept_parts.append(content[cursor:start])
        cursor = max(cursor, end)
        merged_spans.append((start, cursor))
    yield doc_id, len(content), merged_spans, b"".join([*kept_parts, content[cursor:]])
