import random
import re
from collections import Counter, defaultdict

import pytest

from reelwright.llm.divergence import audit_sources
from reelwright.llm.queries import source_divergence
from tests.comparison import assert_same_rows, collect_dicts, source_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_divergence(rows: list[dict], min_docs: int) -> list[dict]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for row in rows:
        text, lang, source = (
            row.get(name) or "" for name in ("text", "lang", "source")
        )
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))

    def smoothed_distribution(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] for term in vocabulary) + 2 * len(vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    results = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_docs
        ]
        lang_dist = smoothed_distribution(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        source_dists = {
            source: smoothed_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in source_dists.items():
            pairs = {
                other: sum(term_divergence(p[t], q[t]) for t in vocabulary)
                for other, q in source_dists.items()
                if other != source
            }
            terms = {
                t: term_divergence(p[t], lang_dist[t])
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > lang_dist[t]
            }
            for part, items, limit in [("pair", pairs, None), ("term", terms, 10)]:
                ranked = sorted(
                    items.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                results += [
                    {
                        "lang": lang,
                        "source": source,
                        "part": part,
                        "item": item,
                        "value": value,
                        "rank": rank,
                    }
                    for rank, (item, value) in enumerate(ranked, 1)
                ]
    return results


def test_corpus_divergence_matches_reference(spark, source_dir):
    expected = reference_divergence(source_rows(source_dir, "documents"), 10)
    assert_same_rows(collect_dicts(source_divergence(spark, source_dir)), expected)


@pytest.mark.parametrize("tile_sources", [3, 32])
def test_edge_cases_and_ties_match_reference_across_blocks_and_tiles(
    spark, tile_sources
):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcXYZéÉ語😀￮", k=4)) for _ in range(1500)]
    sources = [None, "", "a", "B", "é", "😀", "￮", "z"]
    rows = [
        {
            "lang": rng.choice(["en", "en", None, ""]),
            "source": rng.choice(sources),
            "text": text,
        }
        for text in [
            *EDGE_CASE_TEXTS,
            *("_1 ".join(rng.choices(words, k=90)) for _ in range(150)),
        ]
    ]
    rows += [
        rows[20],
        rows[20],
        rows[7],
        {"lang": "en", "source": "silent", "text": None, "doc_id": None},
    ]
    rows += [
        {"lang": "en", "source": source, "text": " ".join(words[:30])}
        for source in ("twin", "Twin")
    ]
    rows += [
        {"lang": "rare", "source": source, "text": source} for source in ("one", "two")
    ]
    rows += [{"lang": "alone", "source": "only", "text": "same words"}] * 3
    result_df = audit_sources(
        documents(spark, rows), min_docs=2, tile_sources=tile_sources
    )
    assert_same_rows(collect_dicts(result_df), reference_divergence(rows, 2))


@pytest.mark.parametrize("texts", [[], [None]])
def test_corpus_without_terms_yields_empty_result_with_expected_types(spark, texts):
    result_df = audit_sources(documents(spark, texts))
    assert [dtype for _, dtype in result_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    assert collect_dicts(result_df) == []
