import numpy as np
import pytest
from pyspark.sql.functions import lit

from reelwright.llm import vector_duplicates
from reelwright.llm.queries import embedding_groups
from reelwright.llm.vector_duplicates import PivotIndexConfig, find_vector_duplicates
from reelwright.session import create_small_df
from tests.comparison import source_rows, values
from tests.llm.corpus import (
    collect_sorted_by_id,
    reference_connected_components,
    with_clashing_columns,
)


def collect_vector_duplicates(
    spark, rows, element_type="FLOAT", **options
) -> list[dict]:
    rows = [{"vec_id": vec_id, "embedding": embedding} for vec_id, embedding in rows]
    vectors_df = with_clashing_columns(
        create_small_df(spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>")
    )
    return collect_sorted_by_id(find_vector_duplicates(vectors_df, **options), "vec_id")


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = unit(vectors.astype(float))
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def rotate_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


@pytest.fixture
def tiles(monkeypatch) -> list:
    """Capture the tile assignments returned by each `deal_into_tiles` call during the test."""
    captured = []
    original = vector_duplicates.deal_into_tiles
    monkeypatch.setattr(
        vector_duplicates,
        "deal_into_tiles",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    return captured


def test_stored_embedding_link_counts_match_brute_force(spark, source_dir):
    rows = sorted(source_rows(source_dir, "embeddings"), key=lambda row: row["vec_id"])
    adjacency = reference_adjacency_matrix(
        np.array([row["embedding"] or [np.nan] * 64 for row in rows], float)
    )
    assert [
        row["n_links"]
        for row in collect_sorted_by_id(embedding_groups(spark, source_dir), "vec_id")
    ] == list(adjacency.sum(axis=1))


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(0)
    unit_vectors = unit(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            7 * rotate_to_cosine(unit_vectors[:2000], 0.9001, rng),
            rotate_to_cosine(unit_vectors[2000:], 0.8999, rng),
        ]
    )
    actual = np.array(
        [
            row["n_links"]
            for row in collect_vector_duplicates(spark, enumerate(vectors.tolist()))
        ]
    )
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


def test_index_scales_for_vectors_with_a_common_direction(spark, tiles):
    rng = np.random.default_rng(4)
    replication_factors = []
    for count in (1500, 3000):
        residuals = unit(rng.normal(size=(count, 63)))
        residuals = np.vstack(
            [residuals, rotate_to_cosine(residuals[: count // 3], 0.601, rng)]
        )
        vectors = np.column_stack([np.full(len(residuals), 0.75**0.5), residuals / 2])
        actual = collect_vector_duplicates(
            spark, enumerate(vectors.tolist()), index=PivotIndexConfig(block_rows=500)
        )
        assert (
            sum(row["n_links"] for row in actual)
            >= 0.9 * reference_adjacency_matrix(vectors).sum()
        )
        assert (
            tiles[-1].select("pivot").distinct().count()
            >= 0.95 * 4 * len(vectors) ** 0.5
        )
        replication_factors.append(tiles[-1].count() / len(vectors))
    assert replication_factors[1] < 1.3 * replication_factors[0] < 25


@pytest.mark.parametrize(
    "index",
    [
        PivotIndexConfig(),
        PivotIndexConfig(block_rows=50),
        PivotIndexConfig(described_by=6, min_shared=2, block_rows=50),
    ],
    ids=["whole lists", "tiles", "divided lists"],
)
def test_large_cluster_links_are_counted_once_across_lists_and_tiles(spark, index):
    rng = np.random.default_rng(1)
    unit_vectors = unit(rng.normal(size=(600, 32)))
    cluster = rotate_to_cosine(unit_vectors[[0] * 300], 0.995, rng)
    exact_duplicates = unit_vectors[[0] * 40 + [1] * 60]
    chain = [
        np.cos(angle) * unit_vectors[2] + np.sin(angle) * unit_vectors[3]
        for angle in np.arange(0, 3, 0.25)
    ]
    vectors = rng.permutation(
        np.vstack([unit_vectors, cluster, exact_duplicates, chain])
    ).astype(np.float32)
    actual = collect_vector_duplicates(spark, enumerate(vectors.tolist()), index=index)
    adjacency = reference_adjacency_matrix(vectors)
    assert [row["n_links"] for row in actual] == list(adjacency.sum(axis=1))
    assert [row["component_id"] for row in actual] == reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in actual)


@pytest.mark.parametrize(
    ("block_rows", "is_tiled", "is_divided"),
    [(1000, False, False), (150, True, False), (70, True, True)],
)
def test_finds_all_loose_cluster_links_regardless_of_list_partitioning(
    spark, tiles, block_rows, is_tiled, is_divided
):
    rng = np.random.default_rng(3)
    unit_vectors = unit(rng.normal(size=(200, 64)))
    vectors = rng.permutation(
        np.vstack([unit_vectors, rotate_to_cosine(unit_vectors[[0] * 200], 0.93, rng)])[
            1:
        ]
    ).astype(np.float32)
    # Every vector is assigned to every pivot, so the index has perfect recall.
    index = PivotIndexConfig(max_pivots=6, block_rows=block_rows, strip_rows=40)
    actual = collect_vector_duplicates(spark, enumerate(vectors.tolist()), index=index)
    adjacency = reference_adjacency_matrix(vectors)
    assert [row["n_links"] for row in actual] == list(adjacency.sum(axis=1))
    assert [row["component_id"] for row in actual] == reference_connected_components(
        len(vectors), np.argwhere(adjacency).tolist()
    )
    assert tiles[0].selectExpr("max(high) > 0", "max(second) >= 0").first() == (
        is_tiled,
        is_divided,
    )


def test_block_size_shrinks_as_vector_dimension_grows(spark):
    lengths_df = create_small_df(
        spark, [{"length": length} for length in (64, 1024, 2**23)], "length INT"
    )
    assert values(
        lengths_df.select(PivotIndexConfig().blocks_for(lit(16_384)).alias("blocks")),
        "blocks",
    ) == [1, 4, 16_384]


@pytest.mark.parametrize("fringe", [0, 60])
def test_tight_cluster_self_joins_at_most_one_block(spark, tiles, fringe):
    rng = np.random.default_rng(2)
    unit_vectors = unit(rng.normal(size=(100, 64)))
    cluster = rotate_to_cosine(unit_vectors[[0] * 2000], 0.98, rng)
    fringe_vectors = rotate_to_cosine(unit_vectors[[0] * fringe], 0.92, rng)
    vectors = np.vstack([unit_vectors, cluster, cluster[:30], fringe_vectors]).astype(
        np.float32
    )
    index = PivotIndexConfig(block_rows=100)
    actual = collect_vector_duplicates(spark, enumerate(vectors.tolist()), index=index)
    assert [row["n_links"] for row in actual] == list(
        reference_adjacency_matrix(vectors).sum(axis=1)
    )
    assert [row["component_id"] for row in actual] == [
        *range(100),
        *[0] * (len(vectors) - 100),
    ]
    self_join_counts_df = (
        tiles[0]
        .filter("core IS NOT NULL AND low = high")
        .groupBy("pivot", "core")
        .count()
    )
    assert self_join_counts_df.filter(f"count > {index.block_rows}").isEmpty()
    # Each of the 6 lists pairs the cluster with two blocks of other vectors. Full tiling would emit 120 rows per vector.
    assert tiles[0].count() < 6 * 2 * 2 * len(vectors)


def test_vectors_on_opposite_sides_of_cluster_link_only_within_threshold(spark):
    half_angle = np.arccos(0.9) / 2
    angles = [
        0,
        *(
            sign * (half_angle + offset)
            for offset in (-1e-3, -1e-7, 2e-7, 2e-3)
            for sign in (1, -1)
        ),
    ]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    actual = collect_vector_duplicates(spark, enumerate(vectors.tolist()), "DOUBLE")
    assert [row["n_links"] for row in actual] == list(
        reference_adjacency_matrix(vectors).sum(axis=1)
    )


def test_finds_links_that_int8_quantization_would_lose(spark):
    vectors = np.array(
        [
            [1, component, *[0.0039] * 8000]
            for component in (-0.24, 0.24, 0.2401, 0.2402)
        ]
    )
    assert (
        reference_adjacency_matrix(vectors)[0, 1:].all()
        and not reference_adjacency_matrix(np.rint(127 * vectors))[0].any()
    )
    assert [
        row["n_links"]
        for row in collect_vector_duplicates(spark, enumerate(vectors.tolist()))
    ] == [3] * 4


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.0, 0.0]),
    ]
    rows += [(23, [-1.0, 0.0]), (23, [-1.0, 0.0]), (None, [1.0, 2.0])]
    actual = [
        tuple(row.values()) for row in collect_vector_duplicates(spark, rows, "DOUBLE")
    ]
    assert actual[:14] == [(vec_id, 0, vec_id, True) for vec_id in range(14)]
    assert actual[14:17] == [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert actual[17:] == [(23, 1, 23, True), (23, 1, 23, True), (None, 0, None, True)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert collect_vector_duplicates(spark, rows) == [
        {"vec_id": 1, "n_links": 0, "component_id": 1, "kept": True}
    ] * len(rows)
