"""Measure vocabulary divergence between the sources of a language, and find each source's distinctive terms.

The distance is the triangular discrimination of smoothed term probabilities, in exact integer arithmetic.
A term's contribution depends only on its count in the two sources, and most terms have one of a few small
counts, so each source stores one bitmap of term ids per count. The popcount of the AND of two bitmaps is the
number of terms with that pair of counts. Terms absent from a source are the complement of its bitmaps' union.

Term ids are partitioned into blocks and sources into tiles, which bounds the work per task at any scale.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from reelwright.llm.runtime import (
    with_memory_release,
    prepare_workers,
    staged,
    sanitize_text,
)
from reelwright.llm.words import split_words
from reelwright.operators.keyed import get_top_n_rows
from reelwright.operators.ordering import row_number_by_ranges

GROUP_KEY = ["lang", "source"]
# Probabilities are fixed-point values in parts per billion, with SMOOTHING added to every term's count.
SCALE, SMOOTHING = 10**9, 2
BLOCK_WORDS = 8
BLOCK_TERMS = 64 * BLOCK_WORDS
# Lowercases ASCII letters and maps all other ASCII characters to spaces.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


def audit_sources(
    docs: DataFrame, min_docs: int = 10, top_terms: int = 10, tile_sources: int = 32
) -> DataFrame:
    """Compare the sources in (text, lang, source) rows, returning (lang, source, part, item, value, rank).

    A term is a run of lowercased ASCII letters and non-ASCII characters. Each language keeps the terms that
    appear in at least ``min_docs`` of its documents. When part is ``pair``, item is another source in the same
    language and value is the distance to it, from 0 to about twice ``SCALE``. When part is ``term``, item is one
    of the source's ``top_terms`` most overrepresented terms relative to its language. Rows are ranked by value
    descending, then by item.

    A null text, language or source is treated as an empty string. Sources with no retained terms are still
    compared, and if a language has none, all its distances are 0. Duplicate rows are counted separately. Texts
    are never truncated, other columns are ignored, and empty input produces empty output. ``tile_sources``
    does not affect the result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        *[sanitize_text(name).alias(name) for name in (*GROUP_KEY, "text")]
    )
    counts = count_frequent_terms(texts, min_docs)
    groups = _build_group_stats(texts, counts, tile_sources)
    probs = counts.join(groups.drop("n_terms"), GROUP_KEY).withColumns(
        {
            "p": _smoothed_probability("count", "total"),
            "q": _smoothed_probability("in_lang", "lang_total"),
        }
    )
    overrepresented = probs.filter("p > q").selectExpr(
        *GROUP_KEY, "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )

    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*GROUP_KEY).orderBy(*order))
    pairs = _pairwise_distances(build_count_bitmaps(counts), groups).withColumns(
        {"place": rank, "part": lit("pair")}
    )
    terms = get_top_n_rows(overrepresented, GROUP_KEY, order, top_terms).withColumn(
        "part", lit("term")
    )
    return pairs.unionByName(terms).selectExpr(
        *GROUP_KEY, "part", "item", "value", "place AS rank"
    )


def count_frequent_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Return ``count`` per group and frequent term, with its language-wide count ``in_lang``, ``term_id`` and ``n_terms``."""
    partials = texts.mapInArrow(
        _count_terms,
        "lang STRING, source STRING, term STRING, count BIGINT, n_docs BIGINT",
    )
    counts = partials.groupBy(*GROUP_KEY, "term").agg(
        F.sum("count").alias("count"), F.sum("n_docs").alias("n_docs")
    )
    # Skew is not a concern here: after aggregation, even the most frequent term has only one row per source.
    term_window = Window.partitionBy("term", "lang")
    totals = {
        "in_lang": F.sum("count").over(term_window),
        "n_docs": F.sum("n_docs").over(term_window),
    }
    frequent = staged(
        counts.withColumns(totals).filter(col("n_docs") >= min_docs).drop("n_docs"),
        "terms",
    )
    # Assign ids in hash order to spread common terms evenly across blocks, since each needs its own bitmap.
    vocabulary = frequent.select("lang", "term").distinct()
    ids = row_number_by_ranges(
        vocabulary, ["lang"], [xxhash64("term"), "term"], total="n_terms"
    )
    return staged(
        frequent.join(ids, ["term", "lang"])
        .withColumn("term_id", col("place") - 1)
        .drop("place"),
        "counts",
    )


def build_count_bitmaps(counts: DataFrame) -> DataFrame:
    """For each group, count and ``block`` of term ids, build a bitmap ``bits`` of the terms with exactly that count."""
    bitmap_words = [
        expr(
            f"bit_or(if(term_id DIV 64 % {BLOCK_WORDS} = {word_index}, shiftleft(1L, int(term_id % 64)), 0L))"
        )
        for word_index in range(BLOCK_WORDS)
    ]
    block = expr(f"term_id DIV {BLOCK_TERMS} AS block")
    return counts.groupBy(*GROUP_KEY, "count", block).agg(
        array(*bitmap_words).alias("bits")
    )


def _build_group_stats(
    texts: DataFrame, counts: DataFrame, tile_sources: int
) -> DataFrame:
    """Return each group's ``total`` term count and ``tile``, plus its language's total, vocabulary size and last tile."""
    padded = texts.selectExpr(*GROUP_KEY, "0L AS count", "0L AS n_terms").union(
        counts.select(*GROUP_KEY, "count", "n_terms")
    )
    totals = padded.groupBy(*GROUP_KEY).agg(
        F.sum("count").alias("total"), F.max("n_terms").alias("n_terms")
    )
    stats = totals.selectExpr(
        *GROUP_KEY,
        "total",
        "sum(total) OVER (PARTITION BY lang) AS lang_total",
        "max(n_terms) OVER (PARTITION BY lang) AS n_terms",
        f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) DIV {tile_sources:d} AS tile",
        f"(count(*) OVER (PARTITION BY lang) - 1) DIV {tile_sources:d} AS last_tile",
    )
    return staged(stats, "groups")


def _smoothed_probability(count: str, total: str) -> Column:
    smoothed_total = f"greatest({total} + {SMOOTHING} * n_terms, 1)"
    return expr(
        f"1 + CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {SCALE} DIV {smoothed_total}"
    )


def _pairwise_distances(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """Return (lang, source, item, value) for every pair of sources in a language, in both directions."""
    level = struct(_smoothed_probability("count", "total").alias("p"), "bits")
    levels = (
        bitmaps.join(groups, GROUP_KEY)
        .groupBy(*GROUP_KEY, "block")
        .agg(collect_list(level).alias("levels"))
    )
    blocks = groups.withColumn(
        "block",
        explode(expr(f"sequence(0, greatest(n_terms - 1, 0) DIV {BLOCK_TERMS})")),
    )
    other_tile = expr("explode(sequence(0, last_tile))")
    replicated = blocks.join(levels, [*GROUP_KEY, "block"], "left").withColumn(
        "other", other_tile
    )
    tile_pairs = replicated.select(
        *GROUP_KEY,
        "block",
        "tile",
        "levels",
        least("tile", "other").alias("low"),
        greatest("tile", "other").alias("high"),
        _smoothed_probability("0", "total").alias("absent_p"),
        expr(f"least(n_terms - block * {BLOCK_TERMS}, {BLOCK_TERMS}) AS width"),
    )
    output_schema = "lang STRING, source STRING, item STRING, value BIGINT"
    partial_distances = tile_pairs.groupBy("lang", "block", "low", "high").applyInArrow(
        _compare_tiles, output_schema
    )
    distances = partial_distances.groupBy(*GROUP_KEY, "item").agg(
        F.sum("value").alias("value")
    )
    return distances.selectExpr(
        "lang", "stack(2, source, item, item, source) AS (source, item)", "value"
    )


def _compare_tiles(groups: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the distance of each source pair across two tiles, or within one."""
    groups = groups.sort_by("source")
    metadata = groups.select(["width", "low", "high"]).slice(0, 1).to_pylist()[0]
    all_terms_mask = np.packbits(
        np.arange(BLOCK_TERMS) < metadata["width"], bitorder="little"
    ).view("<u8")
    probs, bitmaps = [], []
    for levels, absent_p in zip(
        groups["levels"].fill_null([]), groups["absent_p"].to_pylist(), strict=True
    ):
        bits = (
            levels.values.field("bits")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, BLOCK_WORDS)
        )
        bitmaps.append(np.vstack([bits, all_terms_mask & ~np.bitwise_or.reduce(bits)]))
        probs.append(np.append(levels.values.field("p").to_numpy(), absent_p))

    offsets = np.cumsum([0, *map(len, probs)])
    all_probs = np.concatenate(probs)
    all_words = np.vstack(bitmaps).T.copy()
    low_tile_size = groups["tile"].to_pylist().count(metadata["low"])
    left_indices = []
    right_indices = []
    distances = []
    for left in range(min(low_tile_size, len(probs) - 1)):
        right = left + 1 if metadata["low"] == metadata["high"] else low_tile_size
        word_pairs = zip(bitmaps[left].T, all_words[:, offsets[right] :], strict=True)
        joint_counts = sum(
            np.bitwise_count(lhs[:, None] & rhs).astype(np.int16)
            for lhs, rhs in word_pairs
        )
        p = probs[left][:, None]
        q = all_probs[offsets[right] :]
        level_distances = (joint_counts * ((p - q) ** 2 // (p + q))).sum(axis=0)
        distances += np.add.reduceat(
            level_distances, offsets[right:-1] - offsets[right]
        ).tolist()
        left_indices += [left] * (len(probs) - right)
        right_indices += range(right, len(probs))
    pairs = groups.select(GROUP_KEY).take(pa.array(left_indices, pa.int32()))
    items = groups["source"].take(pa.array(right_indices, pa.int32()))
    return pairs.append_column("item", items).append_column(
        "value", pa.array(distances, pa.int64())
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the term frequency and document frequency for each batch, group and term."""
    for batch in with_memory_release(batches):
        indexed = pa.table(batch.select(GROUP_KEY)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        for group in (
            indexed.group_by(GROUP_KEY, use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group["row_list"]).cast(pa.binary()).to_pylist()
            words, bounds = split_words(
                pa.array(
                    [text.translate(TERM_TRANSLATION_TABLE) for text in texts]
                ).view(pa.string())
            )
            terms = words.dictionary_encode()
            n_terms, codes = len(terms.dictionary), terms.indices.to_numpy()
            doc_term_keys = np.sort(
                np.repeat(np.arange(len(texts)) << 32, np.diff(bounds)) | codes
            )
            deduped_codes = doc_term_keys[np.diff(doc_term_keys, prepend=-1) > 0] & (
                2**32 - 1
            )
            counts = {
                "count": np.bincount(codes, minlength=n_terms),
                "n_docs": np.bincount(deduped_codes, minlength=n_terms),
            }
            key_columns = {name: pa.repeat(group[name], n_terms) for name in GROUP_KEY}
            yield pa.record_batch(key_columns | {"term": terms.dictionary} | counts)
