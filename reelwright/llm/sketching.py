"""Word shingles and their similarity sketches, as columns computed from ``text``.

Implements the sketch from Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Two sets
match in a coordinate with probability equal to their Jaccard similarity, and the number of matching
coordinates satisfies the same Chernoff bounds as independent MinHashes, at about one hash per shingle.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from reelwright.llm.runtime import map_text_batches, prepare_workers

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# The round number is stored above this many random bits, so values from earlier rounds always compare lower.
VALUE_BITS = 48
EMPTY_SLOT = np.iinfo(np.uint64).max
# This many placements per coordinate fill almost every sketch, so the rounds they need run as one vectorized pass.
PLACEMENTS_PER_PASS = 8
COLUMNS_PER_PRODUCT = 4096


def sketch_column(
    spark: SparkSession, shingle_words: int, bands: int, band_rows: int
) -> Column:
    """Return a struct of ``n_shingles``, a ``fingerprint`` of the shingle set and LSH ``buckets``, one per band."""
    weights = _mix64(np.arange(1, bands * band_rows + 1, dtype=np.uint64)) | np.uint64(
        1
    )

    def compute_sketches(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.cast(pa.binary()).to_pylist():
            shingles = shingle_hashes(text, shingle_words)
            if len(shingles):
                buckets = (
                    (similarity_sketch(shingles, len(weights)) * weights)
                    .reshape(bands, -1)
                    .sum(axis=1)
                )
                yield len(shingles), xxh3_128_digest(shingles), buckets.view(np.int64)
            else:
                yield 0, None, None

    return map_text_batches(
        spark,
        compute_sketches,
        "n_shingles BIGINT, fingerprint BINARY, buckets ARRAY<BIGINT>",
    )


def shingle_column(spark: SparkSession, shingle_words: int) -> Column:
    """Return a column with the hashes of each text's distinct shingles."""

    def hash_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [
            shingle_hashes(text, shingle_words).view(np.int64)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_text_batches(spark, hash_shingles, "ARRAY<BIGINT>")


def are_similar(
    spark: SparkSession, left: str, right: str, shingle_words: int, min_percent: int
) -> Column:
    """Check whether two text columns meet the Jaccard threshold, comparing exact shingles rather than hashes."""
    prepare_workers(spark)

    @arrow_udf("boolean")
    def compare(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        cached_set = lru_cache(maxsize=4)(lambda text: shingle_set(text, shingle_words))
        results = []
        for first, second in zip(
            map(cached_set, lefts.to_pylist()),
            map(cached_set, rights.to_pylist()),
            strict=True,
        ):
            overlap = len(first & second)
            results.append(
                overlap > 0
                and 100 * overlap >= min_percent * (len(first) + len(second) - overlap)
            )
        return pa.array(results, pa.bool_())

    return compare(col(left).cast("binary"), col(right).cast("binary"))


def link_matrix(
    lefts: list[bytes], rights: list[bytes], width: int, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of the (left, right) text pairs that meet the Jaccard threshold.

    Intersection sizes are exact, computed as a product of shingle incidence matrices.
    """
    sets = [[shingle_set(text, width) for text in texts] for texts in (lefts, rights)]
    vocab = {
        shingle: index
        for index, shingle in enumerate(set().union(*sets[0]) & set().union(*sets[1]))
    }
    encoded = [
        [
            np.sort([vocab[shingle] for shingle in doc if shingle in vocab])
            for doc in side
        ]
        for side in sets
    ]

    def build_incidence(side: list[np.ndarray], start: int, end: int) -> np.ndarray:
        matrix = np.zeros((len(side), end - start), np.float32)
        for row, indices in zip(matrix, side, strict=True):
            row[
                indices[slice(*indices.searchsorted([start, end]))].astype(int) - start
            ] = 1
        return matrix

    overlap = np.zeros((len(lefts), len(rights)), np.int64)
    for start, end in pairwise(
        [*range(0, len(vocab), COLUMNS_PER_PRODUCT), len(vocab)]
    ):
        overlap += (
            build_incidence(encoded[0], start, end)
            @ build_incidence(encoded[1], start, end).T
        ).astype(np.int64)
    union = np.add.outer(*[[len(doc) for doc in side] for side in sets]) - overlap
    return (overlap > 0) & (100 * overlap >= min_percent * union)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``width``-word shingles, with ASCII letters lowercased.

    A text with fewer than ``width`` words has a single shingle, and a blank text has none.
    """
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the shingles defined by ``shingle_set``."""
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return word_hashes
    n_shingles = max(len(words) - width, 0) + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * GOLDEN_GAMMA + word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def similarity_sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Compute a sketch with ``size`` coordinates for a non-empty set.

    Each round hashes every element to a coordinate and a value, and each coordinate keeps its
    minimum value. Round ``size + i`` assigns all elements to coordinate ``i``, so none can stay empty.
    """
    sketch = np.full(size, EMPTY_SLOT, np.uint64)
    rounds_per_pass = -(-PLACEMENTS_PER_PASS * size // len(elements))
    for first_round in range(0, 2 * size, rounds_per_pass):
        rounds = np.arange(
            first_round, min(first_round + rounds_per_pass, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = _mix64(elements + (rounds + 1) * GOLDEN_GAMMA)
        coordinates = np.where(
            rounds < size,
            (hashes >> VALUE_BITS) * size >> (64 - VALUE_BITS),
            rounds - size,
        )
        values = rounds << VALUE_BITS | hashes & (2**VALUE_BITS - 1)
        np.minimum.at(sketch, coordinates.ravel().view(np.int64), values.ravel())
        if sketch.max() < EMPTY_SLOT:
            break
    return sketch


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_MULTIPLIER_1
    values = (values ^ values >> 27) * MIX_MULTIPLIER_2
    return values ^ values >> 31
