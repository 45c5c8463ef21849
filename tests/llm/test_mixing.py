from collections import Counter

import pytest

from reelwright.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    apply_mix,
    schedule,
)
from reelwright.llm.queries import source_mix
from tests.comparison import collect_dicts, source_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_texts,
)


def reference_mixing_targets(
    weights: list[int], caps: list[int], total: int
) -> list[float]:
    """Compute targets by iteratively redistributing the excess from capped sources."""
    capped = set()
    while True:
        remaining = total - sum(caps[index] for index in capped)
        uncapped_weight = sum(weights) - sum(weights[index] for index in capped)
        targets = [
            (
                caps[index]
                if index in capped
                else remaining * weights[index] / uncapped_weight
            )
            for index in range(len(caps))
        ]
        over_cap = {
            index for index, target in enumerate(targets) if target > caps[index]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def assert_meets_targets(actual: list[dict], input_rows: list[dict]) -> None:
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in actual
    ) == Counter(
        (row["doc_id"], row["source"], count_words(row["text"])) for row in input_rows
    )
    sources = sorted(
        {row["source"] for row in input_rows},
        key=lambda source: (source is None, source),
    )
    sizes = [
        sum(row["size"] for row in actual if row["source"] == source)
        for source in sources
    ]
    targets = reference_mixing_targets(
        ([5, 2, 1] * len(sources))[: len(sources)],
        [3 * size for size in sizes],
        sum(sizes),
    )
    for source, size, target in zip(sources, sizes, targets, strict=True):
        source_docs = [row for row in actual if row["source"] == source]
        assert all(
            row["source_size"] == size and row["target"] == pytest.approx(target)
            for row in source_docs
        )
        assert abs(sum(row["taken"] for row in source_docs) - target) <= 0.5
        assert all(
            (row["first_slot"] is None) == (row["taken"] == 0) for row in source_docs
        )
        full_epochs = int(target // size) if size else 0
        assert all(
            full_epochs * row["size"]
            <= row["taken"]
            <= min(full_epochs + 1, 3) * row["size"]
            for row in source_docs
        )


def test_corpus_mix_meets_targets(spark, source_dir):
    assert_meets_targets(
        collect_dicts(source_mix(spark, source_dir)),
        source_rows(source_dir, "documents"),
    )


def test_mix_with_edge_cases_and_skewed_source_is_independent_of_partitioning(
    spark, settings
):
    rows = [
        {"source": "hot", "text": " ".join(generate_texts(seed, 5 + seed))}
        for seed in range(60)
    ]
    rows += [
        {"source": source, "text": text}
        for source in ("A", None)
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        {"source": "blank", "text": ""},
        {"source": "é", "text": " ".join(generate_texts(1, 900))},
    ]
    rows = [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
    rows += [rows[3], rows[3], rows[4] | {"doc_id": None}]
    docs_df = documents(spark, rows)
    allocations = collect_dicts(
        mix_sources(docs_df, (5, 2, 1), block_words=16).documents
    )
    assert_meets_targets(allocations, rows)

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    mix = mix_sources(docs_df.repartition(5), (5, 2, 1), block_words=16)
    assert sorted(map(str, collect_dicts(mix.documents))) == sorted(
        map(str, allocations)
    )
    block_sizes = Counter()
    for piece in collect_dicts(mix.pieces):
        block_sizes[piece["slot"], piece["source"]] += piece["n_words"]
    assert len({slot for slot, _ in block_sizes}) == len(block_sizes)
    assert max(block_sizes.values()) == 16
    assert (
        max(
            Counter(
                source for (_, source), n_words in block_sizes.items() if n_words < 16
            ).values()
        )
        == 1
    )

    mixed_df = apply_mix(docs_df, mix)
    assert mixed_df.columns == [*docs_df.columns, "mix_position"]
    assert mixed_df.select("mix_position").distinct().count() == mixed_df.count()
    words_by_doc = Counter()
    for row in collect_dicts(mixed_df):
        words_by_doc[row["doc_id"]] += count_words(row["text"])
        assert row["n_chars"] == len(row["text"])
        assert rows[4 if row["doc_id"] is None else row["doc_id"]]["text"].startswith(
            row["text"]
        )
    for row in allocations:
        words_by_doc[row["doc_id"]] -= row["taken"]
    assert not any(words_by_doc.values())


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = [500, 0, 200, 100, 3]
    slots = collect_dicts(schedule(spark, block_counts).orderBy("slot"))
    scheduled_counts = Counter()
    for prefix_length, slot in enumerate(slots, 1):
        assert slot["block"] == scheduled_counts[slot["source_no"]]
        scheduled_counts[slot["source_no"]] += 1
        assert all(
            abs(
                scheduled_counts[source_no]
                - prefix_length * n_blocks / sum(block_counts)
            )
            < 4
            for source_no, n_blocks in enumerate(block_counts)
        )
    assert [scheduled_counts[source_no] for source_no in range(5)] == block_counts


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = documents(
        spark, [{"source": source, "text": "a b c d"} for source in "xyz"]
    )
    assert [
        row["taken"]
        for row in collect_sorted_by_id(
            mix_sources(docs_df, {"x": 1, "z": 2}, share=0.5).documents
        )
    ] == [2, 0, 4]


def test_targets_do_not_exceed_caps():
    assert allocate_capped_targets([5, 2, 1], [3, 30, 300], 100) == [3, 30, 67]
    assert allocate_capped_targets([1, 1], [3, 4], 100) == [3, 4]


@pytest.mark.parametrize("rows", [[], [None, " "]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), (5, 2, 1))
    assert [(row["target"], row["taken"]) for row in collect_dicts(mix.documents)] == [
        (0, 0)
    ] * len(rows)
    assert mix.pieces.isEmpty()
