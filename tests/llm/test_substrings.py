import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from reelwright.llm import substrings
from reelwright.llm.burrows_wheeler import bounded_lcp_array, suffix_array
from reelwright.llm.queries import repeated_substring_report
from reelwright.llm.substrings import remove_repeated_substrings
from tests.comparison import assert_same_rows, collect_dicts, source_rows, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts


def reference_duplicate_substrings(rows: list[dict], width: int) -> list[dict]:
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        hash(text[start : start + width])
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for row, text in zip(rows, texts, strict=True):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[hash(text[start : start + width])] > 1:
                removal_mask[start : start + width] = b"x" * width
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(text),
                "spans": spans,
                "kept": kept_bytes,
            }
        )
    return results


def make_documents(texts: list[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def test_corpus_report_matches_sliding_window_reference(spark, source_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_duplicate_substrings(
            source_rows(source_dir, "documents"), 400
        )
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(
        collect_dicts(repeated_substring_report(spark, source_dir)), expected
    )


def test_handles_edge_case_rows_and_repeats_at_length_threshold(spark):
    passage, other_passage, long_text = (
        " ".join(generate_texts(seed, count))
        for seed, count in [(1, 200), (2, 400), (3, 30_000)]
    )
    chunk_boundary = substrings.WINDOWS_PER_CHUNK
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
        f"<{passage[500:899]}>",
        f"[{passage[500:899]}]",
    ]
    texts += [
        "y" * 400,
        "z" * 401,
        "ab" * 201,
        other_passage[:300],
        other_passage[300:600],
        other_passage[:600],
        f"{other_passage[700:1200]}|" * 2,
    ]
    texts += [
        f"é{other_passage[1300:1800]}é",
        f"©{other_passage[1300:1800]}è",
        long_text,
        long_text[chunk_boundary - 150 : chunk_boundary + 450],
    ]
    rows = make_documents(texts)
    duplicate_row = {"doc_id": 90, "text": " ".join(generate_texts(4, 100))}
    rows += [duplicate_row, duplicate_row, {"doc_id": 90, "text": "short"}]
    rows += [{"doc_id": None, "text": long_text[:450]}, {"doc_id": None, "text": None}]
    assert_same_rows(
        collect_dicts(remove_repeated_substrings(documents(spark, rows))),
        reference_duplicate_substrings(rows, 400),
    )


def test_finds_passage_with_near_colliding_hashes_regardless_of_text_length(spark):
    # These synthetic suffixes make the two smallest hashes differ only in their lowest 17 bits.
    prefix = "to and fro a " * 7
    passage = f"{prefix}51n3rykjh2 {prefix}jdpo5pxepy {prefix * 3}"[:400]
    assert substrings._rolling_hashes(passage.encode(), 101)[[0, 102]].tolist() == [
        115_519,
        4022,
    ]
    rows = make_documents([passage, " ".join([passage, *generate_texts(5, 15_000)])])
    assert_same_rows(
        collect_dicts(remove_repeated_substrings(documents(spark, rows))),
        reference_duplicate_substrings(rows, 400),
    )


def test_splitting_skewed_anchors_preserves_all_windows(spark):
    quote = " ".join(generate_texts(0, 16))
    texts = [
        " ".join(
            [
                *generate_texts(seed, 12, 4),
                quote[seed % 7 :],
                *generate_texts(-seed, 12, 4),
            ]
        )
        for seed in range(1, 200)
    ]
    rows = make_documents(
        [
            *texts,
            *(
                "".join(random.Random(seed).choices("aaaaaaaab", k=300))
                for seed in range(20)
            ),
        ]
    )
    result_df = remove_repeated_substrings(
        documents(spark, rows), min_bytes=60, block_bytes=500
    )
    assert_same_rows(collect_dicts(result_df), reference_duplicate_substrings(rows, 60))


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_corpus_and_null_text(spark, texts):
    result_df = remove_repeated_substrings(documents(spark, texts))
    assert values(result_df, "n_bytes", "spans", "kept") == [(0, [], b"")] * len(texts)


@pytest.mark.parametrize("seed", range(20))
def test_bounded_lcp_array_matches_brute_force_up_to_limit(seed):
    text = [*random.Random(seed).choices(range(1, 2 + seed % 4), k=seed * 15), 0]
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:], strict=False)
    ]
    symbols = np.array(text, np.uint16)
    assert suffix_array(symbols).tolist() == suffix_order
    for limit in (1, 5, 1000):
        actual = bounded_lcp_array(symbols[np.array(suffix_order) - 1], limit)
        assert actual.tolist() == [0, *(min(length, limit) for length in lcp_lengths)]
