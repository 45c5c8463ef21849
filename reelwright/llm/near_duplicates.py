"""Group near-duplicate texts using similarity sketches, LSH banding, exact verification and connected components.

Documents with identical shingle sets are linked up front, and only one representative is processed further.
Documents that share a small bucket are compared pairwise. For an oversized bucket that would be quadratic,
and truncating it would lose links, so its members go through an exact prefix filter on their rarest shingles
instead (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This prunes passages
common to many documents, and a large cluster of near duplicates is compared against its most central members.
The few remaining documents that could still link two components are compared exactly, tile by tile.
"""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelwright.llm.documents import deduplicate_by_key, text_hash, pack_rows
from reelwright.llm.runtime import staged, sanitize_text
from reelwright.llm.sketching import (
    are_similar,
    link_matrix,
    shingle_column,
    sketch_column,
)
from reelwright.llm.tiles import TILE_KEY, deal_into_tiles, min_component_ids, sides
from reelwright.operators.graphs import connected_components
from reelwright.operators.skew import skew_join, materialize_with_size
from reelwright.session import materialize

# Minimum shingle count charged to a document when sizing blocks. This bounds the number of rows per tile.
MIN_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent``. With the default bands, a pair at exactly 75% is missed with a probability of
    about five in a million. ``max_bucket`` only selects the search strategy for a bucket, and
    ``block_shingles`` only controls how much data a task holds at once; neither drops any candidates.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    max_bucket: int = 8
    block_shingles: int = 100_000

    def is_within_reach(self, overlap: Column, size: str, other_size: str) -> Column:
        """Check whether sets of these sizes meet the Jaccard threshold if they share ``overlap`` shingles."""
        return (
            overlap * (100 + self.min_percent)
            >= (col(size) + col(other_size)) * self.min_percent
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each (doc_id, text) row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is ``kept``.
    A text shorter than a shingle counts as one shingle. Null or blank texts have no shingles and are never
    linked. Rows with a null id are never linked either; they get a null component and are kept. Rows with the
    same id are treated as one document, with the links of all their texts. The threshold is inclusive.
    Texts are read in full regardless of length, other columns are ignored, and empty input yields empty output.
    """
    sketch = sketch_column(
        docs.sparkSession,
        similarity.shingle_words,
        similarity.bands,
        similarity.band_rows,
    )
    sketches = staged(
        docs.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*"),
        "sketches",
    )
    representatives, duplicate_links = _collapse_exact_duplicates(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )
    bucket_members = _find_candidate_buckets(representatives)
    texts = _fetch_candidate_texts(docs, bucket_members, similarity)
    prefix_index = _build_prefix_index(texts.filter("is_crowded"), similarity)

    leader_pairs = prefix_index.selectExpr("doc_id AS node", "leader AS neighbour")
    candidate_pairs = (
        _small_bucket_pairs(bucket_members, similarity).union(leader_pairs).distinct()
    )
    components = connected_components(
        duplicate_links.union(_verified(candidate_pairs, texts, similarity))
    )
    cross_candidates = materialize_with_size(
        _find_cross_component_candidates(prefix_index, components)
    )
    if not cross_candidates.is_empty:
        cross_links = materialize_with_size(
            _links_between_components(cross_candidates.rows, texts, similarity)
        )
        if not cross_links.is_empty:
            components = connected_components(cross_links.rows.union(components))

    labelled = _with_component_id(sketches.select("doc_id", "n_shingles"), components)
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Rows that share its id are deduplicated to one."""
    row_counts = (
        find_near_duplicates(docs, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize_with_size(
        row_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )
    packed_rows = pack_rows(docs, "doc_id")
    retained_rows = packed_rows.join(duplicate_ids.join_side, "doc_id", "left_anti")
    repeated_ids = duplicate_ids.rows.filter("kept")
    if not repeated_ids.isEmpty():
        retained_rows = retained_rows.union(
            deduplicate_by_key(
                skew_join(packed_rows, repeated_ids, "doc_id", "left_semi"), ["doc_id"]
            )
        )
    return retained_rows.select("row.*")


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct shingle set, and links from its duplicates to it."""
    groups = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    with_original = skew_join(
        sketches, groups.filter("copies > 1").drop("copies"), "fingerprint", "left"
    )
    links = with_original.filter("doc_id != original").selectExpr(
        "doc_id AS node", "original AS neighbour"
    )
    return with_original.filter("original IS NULL OR doc_id = original"), links


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, n_shingles, count) for buckets with more than one document."""
    bucket_members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    return materialize(
        skew_join(
            bucket_members,
            bucket_members.groupBy("bucket").count().filter("count > 1"),
            "bucket",
        )
    )


def _fetch_candidate_texts(
    docs: DataFrame, bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Stage the texts of documents with at least one candidate match. No other text is read again."""
    candidate_ids = bucket_members.groupBy("doc_id").agg(
        (F.max("count") > similarity.max_bucket).alias("is_crowded")
    )
    return staged(
        skew_join(
            docs.select("doc_id", sanitize_text().alias("text")),
            candidate_ids,
            "doc_id",
        ).distinct(),
        "candidates",
    )


def _small_bucket_pairs(
    bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    small_buckets = bucket_members.filter(col("count") <= similarity.max_bucket)
    neighbours = small_buckets.selectExpr(
        "bucket", "doc_id AS neighbour", "n_shingles AS other_size"
    )
    size_filter = similarity.is_within_reach(
        least("n_shingles", "other_size"), "n_shingles", "other_size"
    )
    pairs = (
        small_buckets.join(neighbours, "bucket")
        .filter("doc_id > neighbour")
        .filter(size_filter)
    )
    return pairs.selectExpr("doc_id AS node", "neighbour")


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each document by every shingle that could be the rarest one it shares with a near duplicate.

    ``reach`` counts the document's shingles from this one onward, rarest first, so it is an upper bound
    on the overlap. A shingle's ``leader`` is the document that could match the largest shingle sets, which
    in a cluster of near duplicates is the least edited copy. The leader's own entry is excluded.
    """
    shingle_hashes = shingle_column(texts.sparkSession, similarity.shingle_words)
    shingle_sets = materialize(
        texts.select("doc_id", text_hash(), shingle_hashes.alias("shingles"))
    )
    shingles = shingle_sets.selectExpr(
        "doc_id",
        "text_hash",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    shared_shingles = skew_join(
        shingles, shingles.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    max_overlap_expr = "bigint(row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY count DESC, shingle)) AS reach"
    ranked = shared_shingles.selectExpr(
        "shingle", "doc_id", "n_shingles", max_overlap_expr
    )
    prefix_index = materialize(
        ranked.filter(col("reach") * 100 >= col("n_shingles") * similarity.min_percent)
    )
    max_match_size = col("reach") * (
        100 + similarity.min_percent
    ) / similarity.min_percent - col("n_shingles")
    leaders = prefix_index.groupBy("shingle").agg(
        F.min("n_shingles").alias("least_size"),
        F.max(max_match_size).alias("greatest_size"),
        min_by("doc_id", struct(-max_match_size, "doc_id")).alias("leader"),
    )
    is_candidate = (max_match_size >= col("least_size")) & expr(
        "n_shingles <= greatest_size AND doc_id != leader"
    )
    return skew_join(prefix_index, leaders, "shingle").filter(is_candidate)


def _find_cross_component_candidates(
    prefix_index: DataFrame, components: DataFrame
) -> DataFrame:
    """Find documents indexed under shingles that span several components. ``host`` is the shingle's largest one."""
    labelled = _with_component_id(prefix_index, components)
    component_sizes = labelled.groupBy("shingle", "component_id").count()
    hosts = component_sizes.groupBy("shingle").agg(
        max_by("component_id", struct("count", "component_id")).alias("host"),
        count("*").alias("parts"),
    )
    candidates = skew_join(labelled, hosts.filter("parts > 1").drop("parts"), "shingle")
    return candidates.select("host", "component_id", "doc_id", "n_shingles").distinct()


def _links_between_components(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare candidates outside each ``host`` component with its members and with each other.

    Pairs within the host component are skipped.
    """
    is_external = expr("component_id != host")
    weight = greatest("n_shingles", lit(MIN_WEIGHT))

    def count_blocks(condition: Column) -> Column:
        return least(
            count_if(condition),
            ceil(F.sum(when(condition, weight)) / similarity.block_shingles),
        )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        left, right = sides(tile)
        side_texts = [
            tile["text"].take(indices).cast(pa.binary()).to_pylist()
            for indices in (left, right)
        ]
        rows, columns = link_matrix(
            *side_texts, similarity.shingle_words, similarity.min_percent
        ).nonzero()
        min_ids = min_component_ids(tile["component_id"], left[rows], right[columns])
        links = pa.table({"node": tile["component_id"], "neighbour": min_ids})
        return links.filter(pc.not_equal(tile["component_id"], min_ids))

    block_counts = candidates.groupBy("host").agg(
        count_blocks(is_external).alias("guest_blocks"),
        count_blocks(~is_external).alias("own_blocks"),
    )
    with_texts = skew_join(candidates, block_counts, "host").join(
        texts.select("doc_id", "text"), "doc_id"
    )
    tiles = deal_into_tiles(with_texts, "doc_id", is_external)
    output_schema = candidates.selectExpr(
        "component_id AS node", "component_id AS neighbour"
    ).schema
    return tiles.groupBy("host", *TILE_KEY).applyInArrow(find_tile_links, output_schema)


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that meet the similarity threshold.

    ``neighbour`` may be a hot key, so it is joined last, where Spark can split skewed partitions.
    """
    with_node_text = pairs.join(texts.selectExpr("doc_id AS node", "text"), "node")
    with_both_texts = with_node_text.join(
        texts.selectExpr("doc_id AS neighbour", "text AS other"), "neighbour"
    )
    is_similar = are_similar(
        texts.sparkSession,
        "text",
        "other",
        similarity.shingle_words,
        similarity.min_percent,
    )
    return with_both_texts.filter(is_similar).select("node", "neighbour")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(
        df, components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
