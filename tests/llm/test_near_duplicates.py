import random
import re
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelwright.llm import near_duplicates
from reelwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from reelwright.llm.queries import near_duplicate_groups
from reelwright.llm.sketching import EMPTY_SLOT, similarity_sketch
from tests.comparison import source_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    reference_connected_components,
    generate_texts,
)


def shingles(text: str | None) -> set[tuple]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_near_duplicates(texts: list[str | None]) -> list[dict]:
    shingle_sets = list(map(shingles, texts))
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in enumerate(reference_connected_components(len(texts), edges))
    ]


def edited(words: list[str], seed: int, num_edits: int) -> list[str]:
    edit_positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


def make_adversarial_corpus() -> list[str | None]:
    cluster = [edited(generate_texts(1, 120), seed, seed % 6) for seed in range(90)]
    without_original = [edited(generate_texts(2, 130), seed, 2) for seed in range(60)]
    chain = [generate_texts(3, 400)[start : start + 60] for start in range(0, 300, 7)]
    with_shared_passage = [
        generate_texts(4, 60) + generate_texts(100 + seed, seed // 2)
        for seed in range(80)
    ]
    at_threshold = [
        generate_texts(5, 34),
        generate_texts(5, 44),
        generate_texts(6, 33),
        generate_texts(6, 44),
    ]
    texts = [
        " ".join(words)
        for words in cluster
        + without_original
        + chain
        + with_shared_passage
        + at_threshold
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d",
        "A\nb  c\td",
        "a b c d e",
        "la " * 9000,
        "la " * 6,
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_corpus_groups_match_brute_force_reference(spark, source_dir):
    texts = [
        row["text"]
        for row in sorted(
            source_rows(source_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_by_id(
        near_duplicate_groups(spark, source_dir)
    ) == reference_near_duplicates(texts)


@pytest.mark.parametrize("max_bucket", [1, 8, 1000])
def test_finds_all_duplicates_regardless_of_bucket_size_limit(
    spark, settings, max_bucket
):
    if max_bucket == 8:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = make_adversarial_corpus()
    result_df = find_near_duplicates(
        documents(spark, texts),
        SimilarityConfig(max_bucket=max_bucket, block_shingles=2000),
    )
    assert collect_sorted_by_id(result_df) == reference_near_duplicates(texts)


def test_large_clusters_and_shared_passages_produce_few_candidate_pairs(
    spark, monkeypatch
):
    cluster = [edited(generate_texts(1, 200), seed, 1) for seed in range(600)]
    with_shared_passage = [
        generate_texts(2, 100) + generate_texts(1000 + seed, 22) for seed in range(600)
    ]
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    result_df = find_near_duplicates(
        documents(spark, [" ".join(words) for words in cluster + with_shared_passage])
    )
    assert values(result_df.filter("kept"), "doc_id") == [0, *range(600, 1200)]
    assert sum(pair_counts) < 3 * 1200


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = " ".join(generate_texts(1, 50))
    other_text = " ".join(generate_texts(2, 50))
    rows = [
        (5, text),
        (5, text),
        (7, text),
        (None, text),
        (8, None),
        (9, None),
        (7, other_text),
        (11, other_text),
    ]
    docs_df = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert [
        row["component_id"]
        for row in collect_sorted_by_id(find_near_duplicates(docs_df))
    ] == [5, 5, 5, 5, 8, 9, 5, None]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "kept") == [
        (None, "extra"),
        (5, "extra"),
        (8, "extra"),
        (9, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted_by_id(find_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("union", [4, 40, 4000])
def test_sketches_fill_all_slots_and_estimate_jaccard_similarity(union):
    estimates = []
    for elements in np.random.default_rng(0).integers(
        2**64, size=(300, union), dtype=np.uint64
    ):
        full_sketch = similarity_sketch(elements, 128)
        subset_sketch = similarity_sketch(elements[: union * 3 // 4], 128)
        assert (
            max(full_sketch.max(), similarity_sketch(elements[:1], 128).max())
            < EMPTY_SLOT
        )
        estimates.append((full_sketch == subset_sketch).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.1 * (0.75 * 0.25 / 128) ** 0.5
