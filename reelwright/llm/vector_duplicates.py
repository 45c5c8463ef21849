"""Cluster near-duplicate embeddings using a pivot-permutation index.

Each vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting
lists of the first few. Vectors that share a posting list and enough pivots are verified by exact cosine
similarity (see Tellez, Chávez and Navarro, "Succinct Nearest Neighbor Search", 2011). Very long posting
lists are split on a second shared pivot, and every list is partitioned into blocks and searched one tile
(block pair) at a time. Each extra block replicates the list's vectors again, so blocks are as large as a
task can hold and are processed in chunks. A tile emits one row per vector rather than per pair, which
bounds task memory even for large clusters of near-duplicates.

Many embedding models produce vectors with a common mean direction, so vectors are centred before pivots
are selected and ranked. Centring makes matches harder to separate from random pairs, so the index is
widened until it reaches the target recall on synthetic pairs.

Posting lists store int8-quantised vectors, which prune most candidates without false negatives.
Full-precision vectors are shuffled only to the tiles in which they still have a candidate.

A pivot's ``core`` is the set of vectors nearest to it that lie within half the threshold angle. By the
triangle inequality, every pair in a core matches. Core members are therefore counted without pairwise
comparison, so the cost of a tight cluster of near-duplicates is linear rather than quadratic in its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    md5,
    pmod,
    unhex,
    when,
    xxhash64,
)

from reelwright.llm.runtime import prepare_workers, staged
from reelwright.llm.tiles import TILE_KEY, deal_into_tiles, min_component_ids, sides
from reelwright.operators.graphs import connected_components
from reelwright.operators.skew import skew_join

IS_COMPARABLE = (
    "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
# Maximum number of elements in the pivot sample, which also bounds the size of the pivot broadcast.
MAX_PIVOT_VALUES = 2**24
# Pivot ids are stored as int16.
MAX_PIVOTS = 2**15
# Maximum number of elements per block, so blocks of high-dimensional vectors have fewer rows.
MAX_BLOCK_VALUES = 2**22
# Above roughly this many blocks, tiling a whole posting list is slower than splitting it.
MAX_UNSPLIT_BLOCKS = 4
# Smaller cores do not justify dedicated tiles.
MIN_HOST_ROWS = 256
# Safety margin on the cosine threshold for core membership, since pivots are single precision.
CORE_MARGIN = 1e-5
# Number of sampled vectors used to estimate the centre and to tune recall.
TRIAL_ROWS = 512
# Identifies a posting list; ``second`` is -1 unless the list was split.
POSTING_LIST_KEY = ["length", "pivot", "second"]


@dataclass(frozen=True)
class PivotIndexConfig:
    """Pivot index settings. Only pivot selection uses a sample, of at most ``max_pivots`` vectors.

    Each vector has a signature of ``described_by`` pivots and is indexed under the nearest ``listed_under``.
    Both are increased until recall on synthetic pairs at the threshold reaches ``min_recall``. A pair is
    verified if it shares at least ``min_shared`` pivots. A tile holds about twice ``block_rows`` vectors,
    compared in chunks of ``strip_rows`` per side. Neither of these two sizes affects the result.
    """

    max_pivots: int = 16_384
    described_by: int = 16
    listed_under: int = 6
    min_shared: int = 4
    min_recall: float = 0.94
    block_rows: int = 16_384
    strip_rows: int = 1024

    def blocks_for(self, row_count: Column) -> Column:
        """Return the number of blocks needed for ``row_count`` vectors of the dimension in column ``length``."""
        return ceil(
            row_count
            / least(lit(self.block_rows), ceil(MAX_BLOCK_VALUES / col("length")))
        )


@dataclass(frozen=True)
class Pivots:
    """The pivot unit vectors (``units``) and the component common to all vectors (``centre``)."""

    units: np.ndarray
    centre: np.ndarray

    def nearness(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return vector-by-pivot cosine similarities, and scores that rank pivots by centred cosine similarity."""
        cosines = unit_vectors @ self.units.T
        pivot_dot_centre = self.units @ self.centre
        centre_sq_norm = self.centre @ self.centre
        scores = cosines - pivot_dot_centre
        scores -= (unit_vectors @ self.centre - centre_sq_norm)[:, None]
        scores /= np.sqrt(1 - 2 * pivot_dot_centre + centre_sq_norm)
        return cosines, scores


def find_vector_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. Every link is
    verified in double precision, but the index may miss a few near the threshold. ``component_id``
    is the smallest id in the connected component, and the vector with that id is marked ``kept``.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links. Rows
    with a null id have no links and a null component, and are kept. Vectors of different lengths
    are never linked. Duplicate rows count as links of each other. Other columns are ignored, and
    empty input produces empty output.
    """
    prepare_workers(vectors.sparkSession)
    key = when(expr(IS_COMPARABLE), unhex(md5(col("embedding").cast("string"))))
    keyed = vectors.select("vec_id", "embedding", key.alias("key"))
    distinct_vectors = (
        keyed.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    distinct_vectors = staged(distinct_vectors, "vectors")
    matches = staged(
        _search_neighbours(distinct_vectors, min_cosine, index), "vector-links"
    )

    partial_counts = distinct_vectors.selectExpr(
        "key", "node", "copies - 1 AS n_links"
    ).unionByName(matches.drop("neighbour"))
    link_counts = (
        partial_counts.filter("n_links > 0")
        .groupBy("key", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_counts = staged(
        skew_join(keyed.drop("embedding"), link_counts, "key", "left").drop("key"),
        "link-counts",
    )
    components = connected_components(
        matches.select("node", "neighbour").union(with_counts.select("vec_id", "node"))
    )
    return skew_join(
        with_counts, components.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "root IS NULL AS kept",
    )


def _search_neighbours(
    distinct_vectors: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> DataFrame:
    """Return each linked vector's link count and component representative (``neighbour``) per tile or core."""
    pivots = _select_pivots(distinct_vectors, min_cosine, index)
    index = _tune_index_for_recall(index, pivots, min_cosine)
    signatures = staged(
        _assign_pivots(distinct_vectors, pivots, min_cosine, index), "pivot-orders"
    )
    tiles = _assign_tiles(signatures.drop("node", "copies"), index)
    candidates = tiles.groupBy(*POSTING_LIST_KEY, *TILE_KEY).applyInArrow(
        lambda tile: _retrieve_candidates(tile, min_cosine, index),
        tiles.drop("rounded").schema,
    )
    candidate_tiles = skew_join(
        distinct_vectors, staged(candidates, "vector-candidates"), "key"
    ).groupBy(*POSTING_LIST_KEY, *TILE_KEY)
    core_links = _core_links(signatures)
    return core_links.union(
        candidate_tiles.applyInArrow(
            lambda tile: _verify_candidates(tile, min_cosine, index), core_links.schema
        )
    )


def _core_links(signatures: DataFrame) -> DataFrame:
    members = signatures.filter("core IS NOT NULL")
    core_stats = members.groupBy("length", "core").agg(
        F.min("node").alias("neighbour"),
        F.sum("copies").alias("total"),
        F.count("*").alias("members"),
    )
    linked = skew_join(members, core_stats.filter("members > 1"), ["length", "core"])
    return linked.selectExpr("key", "node", "neighbour", "total - copies AS n_links")


def _assign_tiles(signatures: DataFrame, index: PivotIndexConfig) -> DataFrame:
    """Replicate each vector to the tiles it is compared in, for each of its posting lists.

    Host blocks are never compared with each other, so their size can shrink with the guest count. This
    spreads a large cluster over many tasks while adding no more guest replicas than the host has members.
    """
    postings = signatures.withColumn(
        "pivot", explode(F.slice("pivots", 1, index.listed_under))
    )
    postings = _split_long_posting_lists(postings, index)
    is_guest = col("is_guest")
    guest_count = count_if(is_guest)
    host_count = count_if(~is_guest)
    block_counts = postings.groupBy(*POSTING_LIST_KEY).agg(
        index.blocks_for(guest_count).alias("guest_blocks"),
        greatest(
            index.blocks_for(host_count),
            ceil(host_count / greatest(guest_count, lit(MIN_HOST_ROWS))),
        ).alias("own_blocks"),
    )
    with_block_counts = skew_join(
        postings,
        block_counts.filter("guest_blocks > 1 OR own_blocks > 0"),
        POSTING_LIST_KEY,
        "left",
    )
    with_block_counts = with_block_counts.fillna(
        {"guest_blocks": 1, "own_blocks": 0}
    ).filter("guest_blocks > 0")
    return deal_into_tiles(with_block_counts, "key", is_guest).drop("is_guest")


def _split_long_posting_lists(
    postings: DataFrame, index: PivotIndexConfig
) -> DataFrame:
    """Split oversized posting lists on a second pivot, adding the ``is_guest`` and ``second`` columns.

    A list's largest core is its host, provided it is large enough; all other vectors are guests.
    If the guests need too many blocks, each vector is also keyed by each of its other pivots.
    No pairs are lost, because a candidate pair must share more than one pivot anyway.
    """
    host_filter = f"FILTER (WHERE core IS NOT NULL AND count > {min(MIN_HOST_ROWS, index.block_rows):d})"
    list_stats = (
        postings.groupBy("length", "pivot", "core")
        .count()
        .groupBy("length", "pivot")
        .agg(
            expr(f"max_by(core, struct(count, core)) {host_filter} AS host"),
            expr(f"sum(count) - coalesce(max(count) {host_filter}, 0) AS guests"),
        )
    )
    is_oversized = index.blocks_for(col("guests")) > MAX_UNSPLIT_BLOCKS
    should_split = is_oversized & (least(F.size("pivots"), lit(index.min_shared)) > 1)
    second_pivots = when(should_split, expr("array_remove(pivots, pivot)")).otherwise(
        expr("array(-1)")
    )
    return (
        skew_join(
            postings,
            list_stats.filter(is_oversized | col("host").isNotNull()),
            ["length", "pivot"],
            "left",
        )
        .withColumns(
            {
                "is_guest": expr("coalesce(core != host, true)"),
                "second": explode(second_pivots),
            }
        )
        .drop("host", "guests")
    )


def _select_pivots(
    distinct_vectors: DataFrame, min_cosine: float, index: PivotIndexConfig
) -> Pivots:
    """Select unit-length pivots from a hash sample, more than twice the threshold angle apart after centring.

    Multiple pivots in one near-duplicate cluster would give its members different signatures. Each
    cluster therefore gets one pivot, moved to the mean of its sampled members so they fall in its core.
    """
    vector_count, length = distinct_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not vector_count:
        return Pivots(np.ones((1, 1), np.float32), np.zeros(1, np.float32))
    sample_size = max(
        1,
        min(
            index.max_pivots,
            MAX_PIVOTS,
            MAX_PIVOT_VALUES // length,
            4 * math.isqrt(vector_count),
        ),
    )
    oversample = distinct_vectors.filter(
        pmod(xxhash64("key"), lit(vector_count)) < 2 * sample_size + 50
    )
    sample = (
        oversample.orderBy("key")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    unit_vectors = _unit_rows(sample, length).astype(np.float32)
    pivot_count = 0
    centre = _estimate_centre(unit_vectors[:TRIAL_ROWS], min_cosine)
    cluster_sums = np.zeros_like(unit_vectors)
    centred_vectors = _l2_normalise(unit_vectors - centre)
    for candidate, centred in zip(unit_vectors, centred_vectors, strict=True):
        cosines = unit_vectors[:pivot_count] @ candidate
        if pivot_count and cosines.max() > max(min_cosine, 0):
            cluster_sums[cosines.argmax()] += candidate
        elif (
            not pivot_count
            or (centred_vectors[:pivot_count] @ centred).max() < 2 * min_cosine**2 - 1
        ):
            (
                unit_vectors[pivot_count],
                cluster_sums[pivot_count],
                centred_vectors[pivot_count],
            ) = (candidate, candidate, centred)
            pivot_count += 1
    return Pivots(_l2_normalise(cluster_sums[:pivot_count]), centre)


def _estimate_centre(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the mean direction of the deduplicated vectors, scaled so its squared norm is their mean pairwise cosine."""
    deduplicated = unit_vectors[
        ~np.triu(unit_vectors @ unit_vectors.T >= min_cosine - CORE_MARGIN, 1).any(
            axis=0
        )
    ]
    total = deduplicated.sum(axis=0)
    count = len(deduplicated)
    mean_cosine = (total @ total - count) / (count * (count - 1)) if count > 1 else 0
    return (
        total * math.sqrt(mean_cosine / (total @ total))
        if mean_cosine > 0
        else np.zeros_like(total)
    )


def _tune_index_for_recall(
    index: PivotIndexConfig, pivots: Pivots, min_cosine: float
) -> PivotIndexConfig:
    """Return the index config with enough pivots per vector to reach ``min_recall``.

    Each trial pairs a pivot with a copy rotated towards another pivot by the threshold angle. Both pivots are excluded from its ranking.
    """
    pivot_count = len(pivots.units)
    if pivot_count - 2 <= index.listed_under:
        return replace(
            index,
            listed_under=max(index.listed_under, pivot_count),
            described_by=max(index.described_by, pivot_count),
        )
    trials = np.arange(TRIAL_ROWS)
    source_ids = trials % pivot_count
    target_ids = (trials + 1 + trials // pivot_count % (pivot_count - 1)) % pivot_count
    sources = pivots.units[source_ids]
    targets = pivots.units[target_ids]
    orthogonal = _l2_normalise(
        targets - sources * (sources * targets).sum(axis=1, keepdims=True)
    )
    ranks = []
    for unit_vectors in (
        sources,
        min_cosine * sources + math.sqrt(1 - min_cosine**2) * orthogonal,
    ):
        _, scores = pivots.nearness(unit_vectors)
        scores[trials, source_ids] = scores[trials, target_ids] = -np.inf
        ranks.append([np.argsort(np.argsort(-row)).astype(np.int16) for row in scores])
    # For each trial, the signature length at which its two vectors share 1, 2, ... pivots.
    depths = 1 + np.sort(np.maximum(*ranks), axis=1)[:, : index.min_shared]
    required_scales = np.maximum(
        depths[:, 0] / index.listed_under, depths[:, -1] / index.described_by
    )
    scale = max(np.quantile(required_scales, index.min_recall), 1)
    overrides = {
        name: math.ceil(scale * getattr(index, name))
        for name in ("listed_under", "described_by")
    }
    return replace(index, **overrides)


def _assign_pivots(
    distinct_vectors: DataFrame,
    pivots: Pivots,
    min_cosine: float,
    index: PivotIndexConfig,
) -> DataFrame:
    """Replace each embedding with its ``length``, ordered nearest ``pivots``, ``core`` if any, and int8 form (``rounded``)."""
    core_cosine = math.cos(math.acos(min_cosine) / 2) + CORE_MARGIN
    shape = pivots.units.shape
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    top_k = min(index.described_by, shape[0])
    length = shape[1]
    batch_size = max(1, 2**21 // max(shape))

    def encode_batch(embeddings: pa.Array) -> pa.Array:
        unit_vectors = _unit_rows(embeddings, length)
        cosines, scores = broadcast_pivots.value.nearness(unit_vectors)
        nearest = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k]
        signatures = np.take_along_axis(
            nearest, np.argsort(-np.take_along_axis(scores, nearest, 1), axis=1), 1
        )
        quantised = np.rint(
            127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        sizes = pc.list_value_length(embeddings).to_pylist()
        fields = {
            "pivots": pa.FixedSizeListArray.from_arrays(signatures.ravel(), top_k).cast(
                pa.list_(pa.int16())
            ),
            "core": pa.array(
                cosines.argmax(axis=1),
                pa.int16(),
                mask=cosines.max(axis=1) < core_cosine,
            ),
            "rounded": pa.array(
                [
                    row[:size].tobytes()
                    for row, size in zip(quantised, sizes, strict=True)
                ]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("pivots ARRAY<SMALLINT>, core SMALLINT, rounded BINARY")
    def encode(embeddings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_batch(embeddings[start : start + batch_size])
                for start in range(0, len(embeddings), batch_size)
            ]
        )

    encoded = distinct_vectors.withColumns(
        {"length": F.size("embedding"), "description": encode("embedding")}
    )
    return encoded.select("key", "node", "copies", "length", "description.*")


def _retrieve_candidates(
    tile: pa.Table, min_cosine: float, index: PivotIndexConfig
) -> pa.Table:
    """Return the rows of a tile that still have a candidate match after pruning on the quantised vectors."""
    quantised = (
        np.frombuffer(b"".join(tile["rounded"].to_pylist()), np.int8)
        .reshape(len(tile), -1)
        .astype(float)
    )
    # Rounding changes each element by at most 0.5, which bounds the angular error of each vector.
    angle_errors = np.arcsin(
        np.minimum(
            math.sqrt(quantised.shape[1]) / 2 / np.linalg.norm(quantised, axis=1), 1
        )
    )
    has_candidate = np.zeros(len(tile), bool)
    for left_idx, right_idx, cosines in _candidate_pairs(tile, quantised, index):
        may_match = np.arccos(cosines.clip(-1, 1)) - angle_errors[
            left_idx
        ] - angle_errors[right_idx] <= math.acos(min_cosine)
        has_candidate[left_idx[may_match]] = has_candidate[right_idx[may_match]] = True
    return tile.drop_columns("rounded").filter(has_candidate)


def _verify_candidates(
    tile: pa.Table, min_cosine: float, index: PivotIndexConfig
) -> pa.Table:
    """Verify a tile's candidate pairs on the full-precision vectors and return the rows that have links."""
    vectors = _scaled_rows(
        tile["embedding"].combine_chunks(), tile["length"][0].as_py()
    )
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile))
    row_idx = components = np.arange(len(tile))
    for left_idx, right_idx, cosines in _candidate_pairs(tile, vectors, index):
        left_idx = left_idx[cosines >= min_cosine]
        right_idx = right_idx[cosines >= min_cosine]
        n_links += np.bincount(left_idx, copies[right_idx], len(tile)) + np.bincount(
            right_idx, copies[left_idx], len(tile)
        )
        components = min_component_ids(
            pa.chunked_array([row_idx]), components[left_idx], components[right_idx]
        ).to_numpy()[components]
    neighbours = min_component_ids(tile["node"], row_idx, components)
    columns = {
        "key": tile["key"],
        "node": tile["node"],
        "neighbour": neighbours,
        "n_links": n_links.astype(np.int64),
    }
    return pa.table(columns).filter(n_links > 0)


def _candidate_pairs(
    tile: pa.Table, vectors: np.ndarray, index: PivotIndexConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, in chunks, the row indices and cosines of the pairs that belong to this tile and share enough pivots."""
    _, pivot, second_pivot, low_block, high_block = (
        tile[name][0].as_py() for name in POSTING_LIST_KEY + TILE_KEY
    )
    signatures = pc.list_flatten(tile["pivots"]).to_numpy().reshape(len(tile), -1)
    list_ids = signatures[:, : index.listed_under]
    norms = np.linalg.norm(vectors, axis=1)
    # Rows without a core get NaN, which compares unequal to everything, including itself.
    cores = tile["core"].cast(pa.float64()).fill_null(math.nan).to_numpy()
    left_chunks, right_chunks = (
        np.split(side, range(index.strip_rows, len(side), index.strip_rows))
        for side in sides(tile)
    )

    for left, right in (
        combinations_with_replacement(left_chunks, 2)
        if low_block == high_block
        else product(left_chunks, right_chunks)
    ):
        # Deduplicate pairs that share several posting lists by assigning them to the lowest pivot id.
        is_candidate = (
            _count_shared_pivots(
                np.where(list_ids[left] < pivot, list_ids[left], -1), list_ids[right]
            )
            == 0
        )
        if second_pivot >= 0:
            lower_pivots = np.where(
                (signatures[left] < second_pivot) & (signatures[left] != pivot),
                signatures[left],
                -1,
            )
            is_candidate &= _count_shared_pivots(lower_pivots, signatures[right]) == 0
        is_candidate &= _count_shared_pivots(
            signatures[left], signatures[right]
        ) >= min(index.min_shared, signatures.shape[1])
        is_candidate &= cores[left, None] != cores[right]
        if low_block == high_block:
            is_candidate &= left[:, None] < right
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left, right = left[left_mask], right[right_mask]

        rows, columns = np.nonzero(is_candidate[left_mask][:, right_mask])
        left_idx, right_idx = left[rows], right[columns]
        yield left_idx, right_idx, (vectors[left] @ vectors[right].T)[rows, columns] / (
            norms[left_idx] * norms[right_idx]
        )


def _count_shared_pivots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the pivots each left row shares with each right row, using an inverted index of the right rows."""
    pivots, pivot_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    inverted_index = np.zeros(
        (len(pivots), len(right)), np.min_scalar_type(left.shape[1])
    )
    inverted_index[pivot_idx[len(left) :], np.arange(len(right))[:, None]] = 1
    return sum(inverted_index[column] for column in pivot_idx[: len(left)].T)


def _scaled_rows(embeddings: pa.ListArray, length: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, with each row scaled by a power of two so that squaring cannot overflow."""
    matrix = np.zeros((len(embeddings), length))
    matrix[np.arange(length) < pc.list_value_length(embeddings).to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_rows(embeddings: pa.ListArray, length: int) -> np.ndarray:
    return _l2_normalise(_scaled_rows(embeddings, length))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(
        np.finfo(vectors.dtype).tiny
    )
