"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks with a fixed word count. Each schedule slot gets a van der Corput point, which is
mapped to a source by cumulative weight; a source's n-th slot is then assigned its n-th block. As a
result, any contiguous range of the schedule approximates the target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    explode,
    expr,
    greatest,
    least,
    lit,
    lpad,
    monotonically_increasing_id,
    reverse,
    struct,
    when,
    xxhash64,
)

from reelwright.llm.documents import (
    deduplicate_by_key,
    text_hash,
    unpack_rows,
    pack_rows,
)
from reelwright.llm.words import first_words, word_count
from reelwright.operators.keyed import null_safe_join
from reelwright.operators.ordering import row_number_by_ranges, running_agg_by_ranges
from reelwright.session import collect_small, create_small_df, materialize

# Weights are set per source, so the source table should be small. Exceeding this limit raises instead of truncating.
MAX_SOURCES = 100_000
DOCUMENT_KEY = ["doc_id", "source", "text_hash"]
SOURCE_PLAN_SCHEMA = (
    "source STRING, source_no INT, source_size BIGINT, target DOUBLE, quota BIGINT"
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Per-document statistics and the sampling schedule for a source mix.

    ``documents`` has one row per input row: doc_id, size, source_size, target, taken, source and a
    nullable first_slot.

    ``pieces`` is the schedule, to be read in order of ``position`` (a word offset, with gaps). Each row
    covers ``n_words`` words of a document starting at ``first_word``, for a given ``epoch`` and ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of (doc_id, source, text) rows totalling ``share`` times the input word count.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a sequence that is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed to the other sources by weight. Each source contributes
    exactly its target, rounded to a whole word, so its last block may be partial and its last document truncated.

    Null sources and ids are treated as regular values. Null or blank texts have size 0 and are never
    sampled. Duplicate rows are counted separately. Ties are broken by id and text, so results are deterministic.
    Texts are read in full regardless of length, other columns are ignored, and empty input yields empty output.
    """
    doc_sizes = docs.select(
        "doc_id", "source", text_hash(), word_count(col("text")).alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_no", monotonically_increasing_id())
    )
    plan = _plan_sources(doc_sizes, weights, share, max_epochs)
    planned_docs = null_safe_join(
        doc_sizes,
        broadcast(create_small_df(docs.sparkSession, plan, SOURCE_PLAN_SCHEMA)),
        ["source"],
    )

    slots = schedule(
        docs.sparkSession, [-(-source["quota"] // block_words) for source in plan]
    )
    pieces = _split_into_blocks(planned_docs, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    sample_stats = pieces.groupBy("row_no").agg(
        F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
    )
    position = (col("slot") * block_words + col("offset")).alias("position")
    documents = planned_docs.join(sample_stats, "row_no", "left").fillna(0, "taken")
    return MixPlan(
        documents.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        ),
        pieces.select(
            "slot",
            position,
            *DOCUMENT_KEY,
            "row_no",
            "epoch",
            "first_word",
            "n_words",
            "size",
        ),
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of ``docs`` sampled by ``mix``, with all their columns plus ``mix_position``.

    Sort by that column to get schedule order; the output is unsorted because any later shuffle would lose the order.
    A document appears once per epoch that samples it, with its text truncated if it is only partly sampled.
    Rows with the same id, source and text share one representative row. An existing ``mix_position`` is overwritten.
    """
    samples = mix.pieces.groupBy(*DOCUMENT_KEY, "row_no", "epoch", "size").agg(
        F.min("position").alias("position"), F.sum("n_words").alias("n_words")
    )
    unique_rows = deduplicate_by_key(
        pack_rows(docs, "doc_id", "source", text_hash()).select(
            _document_key_column(), "row"
        ),
        ["key"],
    )
    sampled_rows = unique_rows.join(
        samples.select(_document_key_column(), "position", "n_words", "size"), "key"
    )
    with_position = sampled_rows.withColumn(
        "row", col("row").withField("mix_position", col("position"))
    )
    text = col("row.text")
    return unpack_rows(
        with_position,
        when(expr("n_words < size"), first_words(text, col("n_words"))).otherwise(text),
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the remaining entries."""
    targets = [Fraction(0)] * len(caps)
    positive_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight > 0
    }
    remaining_total = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for index in sorted(
        positive_weights, key=lambda index: caps[index] / positive_weights[index]
    ):
        targets[index] = min(
            Fraction(caps[index]),
            remaining_total * positive_weights[index] / remaining_weight,
        )
        remaining_total -= targets[index]
        remaining_weight -= positive_weights[index]
    return targets


def schedule(spark: SparkSession, block_counts: Sequence[int]) -> DataFrame:
    """Build the (slot, source_no, block) schedule from the number of blocks per source.

    A slot's point is its bit-reversed index. Bit reversal is a permutation of a power-of-two range,
    so each source gets exactly as many slots as it has blocks.
    """
    active_sources = [
        source_no for source_no, count in enumerate(block_counts) if count
    ]
    if not active_sources:
        return create_small_df(spark, [], "slot BIGINT, source_no INT, block BIGINT")
    cumulative = [
        0,
        *accumulate(block_counts[source_no] for source_no in active_sources),
    ]
    n_bits = cumulative[-1].bit_length()
    point = conv(reverse(lpad(F.bin("id"), n_bits, "0")), 2, 10).cast("double")
    points = spark.range(2**n_bits).select(
        col("id").alias("slot"), point.alias("point")
    )
    bucketed = Bucketizer(
        splits=[*cumulative, float("inf")], inputCol="point", outputCol="part"
    ).transform(points)
    source_lookup = [
        {"part": float(bucket), "source_no": source_no}
        for bucket, source_no in enumerate(active_sources)
    ]
    slots = bucketed.join(
        broadcast(create_small_df(spark, source_lookup, "part DOUBLE, source_no INT")),
        "part",
    )
    ranked = row_number_by_ranges(
        slots.select("slot", "source_no"), ["source_no"], ["slot"]
    )
    return ranked.selectExpr("slot", "source_no", "place - 1 AS block")


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> list[dict]:
    totals = collect_small(
        doc_sizes.groupBy("source").agg(F.sum("size")), MAX_SOURCES, "sources"
    )
    source_sizes = dict(
        sorted(totals, key=lambda row: (row.source is None, row.source))
    )
    if isinstance(weights, Mapping):
        weights = [weights.get(source, 0) for source in source_sizes]
    caps = [max_epochs * size for size in source_sizes.values()]
    targets = allocate_capped_targets(
        list(islice(cycle(weights), len(caps))),
        caps,
        Fraction(share) * sum(source_sizes.values()),
    )
    return [
        {
            "source": source,
            "source_no": source_no,
            "source_size": size,
            "target": float(target),
            "quota": round(target),
        }
        for source_no, ((source, size), target) in enumerate(
            zip(source_sizes.items(), targets, strict=True)
        )
    ]


def _split_into_blocks(
    planned_docs: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per document, epoch and overlapping block, up to each source's quota."""
    doc_epochs = planned_docs.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(expr("sequence(0, int((quota - 1) div source_size))"))
    )
    shuffled = doc_epochs.withColumn(
        "lot", xxhash64(lit(seed), "epoch", "doc_id", "text_hash")
    )
    order_cols = ["epoch", "lot", "doc_id", "text_hash", "row_no"]
    with_offsets = running_agg_by_ranges(
        shuffled.drop("source_size", "target"),
        ["source_no"],
        order_cols,
        "sum",
        "size",
        "stop",
    )
    return (
        with_offsets.withColumns(
            {"start": expr("stop - size"), "stop": least("stop", "quota")}
        )
        .filter("start < stop")
        .withColumn(
            "block",
            explode(
                expr(
                    f"sequence(start div {block_words:d}, (stop - 1) div {block_words:d})"
                )
            ),
        )
        .withColumn("piece_start", greatest("start", col("block") * block_words))
        .withColumns(
            {
                "offset": col("piece_start") % block_words,
                "first_word": expr("piece_start - start"),
                "n_words": least("stop", (col("block") + 1) * block_words)
                - col("piece_start"),
            }
        )
    )


def _document_key_column() -> Column:
    """Return the document key as a null-safe struct, so a join can reuse the partitioning of a groupBy."""
    return struct(*DOCUMENT_KEY).alias("key")
