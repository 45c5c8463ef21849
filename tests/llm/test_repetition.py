import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from reelwright.llm.queries import quality_report
from reelwright.llm.repetition import (
    evaluate_repetition,
    longest_repeat_lengths,
    suffix_array,
)
from tests.comparison import source_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_texts,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_base_metrics(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def assert_base_metrics(actual: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(actual, texts, strict=True):
        assert row.items() >= reference_base_metrics(text).items()
        assert not (row["base_failed"] and row["kept"])


def test_corpus_metrics_match_reference_and_high_quality_documents_are_kept(
    spark, source_dir
):
    actual = collect_sorted_by_id(quality_report(spark, source_dir))
    rows = sorted(source_rows(source_dir, "documents"), key=lambda row: row["doc_id"])
    assert_base_metrics(actual, [row["text"] for row in rows])
    high_quality_ids = {
        row["doc_id"]
        for row in source_rows(source_dir, "labels")
        if row["quality"] == 1
    }
    assert (
        np.mean(
            [
                row["kept"]
                for row in actual
                if row["doc_id"] in high_quality_ids and not row["base_failed"]
            ]
        )
        > 0.99
    )


def test_edge_case_and_duplicate_rows_are_evaluated_independently(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "a b",
        "c a b c",
        "a a a a",
        "x #\n\n \nx #\n \nx #\r",
        "la " * 300_000,
    ]
    texts += [
        " ".join(generate_texts(seed, 80, vocabulary=2 + seed)) for seed in range(12)
    ]
    duplicate_row = {"doc_id": None, "text": texts[-1]}
    actual = collect_sorted_by_id(
        evaluate_repetition(documents(spark, [*texts, duplicate_row, duplicate_row]))
    )
    assert_base_metrics(actual, [*texts, texts[-1], texts[-1]])
    assert [
        row["n_words"]
        for row in collect_sorted_by_id(evaluate_repetition(documents(spark, [None])))
    ] == [0]
    assert evaluate_repetition(documents(spark, [])).isEmpty()


def test_rejects_documents_with_long_repeats_that_pass_base_rule(spark):
    def make_text(num_repeated: int, num_unique: int) -> str:
        words = [f"{i:05d}" for i in range(num_repeated + num_unique)]
        return " ".join(words + words[:num_repeated])

    actual = collect_sorted_by_id(
        evaluate_repetition(
            documents(
                spark,
                [
                    make_text(20, 60),
                    make_text(20, 59),
                    make_text(200, 2000),
                    make_text(201, 2000),
                ],
            )
        )
    )
    assert not any(row["base_failed"] for row in actual)
    assert [row["kept"] for row in actual] == [True, False, True, False]
    assert (actual[0]["covered_fraction"], actual[0]["longest_repeat"]) == (0.4, 20)
    assert actual[0]["repeats"] == [
        {"first_word": 0, "n_words": 20},
        {"first_word": 80, "n_words": 20},
    ]


@pytest.mark.parametrize("alphabet", [1, 2, 3, 50])
def test_suffix_array_and_repeat_lengths_match_brute_force(alphabet):
    for size in range(70):
        symbols = np.random.default_rng(size).integers(alphabet, size=size)
        suffixes = [symbols[start:].tolist() for start in range(size)]
        assert suffix_array(symbols)[0].tolist() == sorted(
            range(size), key=suffixes.__getitem__
        )
        lcp_lengths = [
            [len(os.path.commonprefix([a, b])) for b in suffixes if b is not a]
            for a in suffixes
        ]
        assert longest_repeat_lengths(symbols).tolist() == [
            max(lengths, default=0) for lengths in lcp_lengths
        ]


@pytest.mark.parametrize("period", [1, 7, 100_000])
def test_long_repeats_use_linear_memory(period):
    symbols = np.arange(400_000) % period
    tracemalloc.start()
    longest_repeat = longest_repeat_lengths(symbols).max()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert longest_repeat == len(symbols) - period
    assert peak_bytes < 48 * len(symbols)
