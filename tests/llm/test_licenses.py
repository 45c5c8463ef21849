"""License detection tests. The misspelled and corrupted notices are synthetic."""

import random
import re

import pytest

from reelwright.llm.licenses import Notice, scan_licenses
from reelwright.llm.queries import license_report
from tests.comparison import source_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

LICENSE_KEYWORDS = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_license_matches(text: str | None) -> dict:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    starts = range(len(words))
    matches = [
        (n, label)
        for n in starts
        for label, keywords in LICENSE_KEYWORDS.items()
        if words[n : n + len(keywords)] == keywords
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": matches[0][0] if matches else None,
        "last_word": matches[-1][0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


def assert_license_matches(actual: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(actual, texts, strict=True):
        assert row.items() >= reference_license_matches(text).items()
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (0.8 < row["score"] <= 1) if row["labels"] else row["score"] == 0


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_corpus_report_matches_reference(spark, source_dir):
    texts = [
        row["text"]
        for row in sorted(
            source_rows(source_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    actual = collect_sorted_by_id(license_report(spark, source_dir))
    assert_license_matches(actual, texts)
    for row, text in zip(actual, texts, strict=True):
        assert not row["labels"] or re.search("(?i)licen|rights reserved|cc by", text)
        assert "CC BY-NC 4.0" not in (text or "") or "cc-by-nc" in row["labels"].split(
            ","
        )


def test_edge_cases_match_reference(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT_license mit\nLICENSE",
        "permit license",
        "mit licensed",
        "émit license",
        "mit licenseé",
    ]
    texts += ["😀 general-public-license;apache license", "mit license " * 20_000]
    duplicate_row = {"doc_id": None, "text": texts[-2]}
    documents(spark, [*texts, duplicate_row, duplicate_row]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_license_matches(
        collect_sorted_by_id(license_report(spark, str(tmp_path))),
        [*texts, texts[-2], texts[-2]],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_fuzzy_matches_are_reported_with_spans(spark):
    cases = [
        ("under the  MIT Licence", "mit", 1),
        ("Mozila Pub1ic\nLicense", "mpl", 2),
        ("GNU Lesser Genral Public Licence", "lgpl", 2),
        ("under CC BY-NC", "cc-by-nc", 0),
        ("Allrights réserved", "proprietary", 2),
    ]
    texts = [f"😀 See: {notice}, thanks." for notice, _, _ in cases]
    for row, text, case in zip(
        collect_sorted_by_id(scan_licenses(documents(spark, texts))),
        texts,
        cases,
        strict=True,
    ):
        assert [
            (text[match["start"] : match["end"]], match["label"], match["edits"])
            for match in row["notices"]
        ] == [case]
        assert row["notices"][0]["first_word"] == 2


def test_distinguishes_similar_notices(spark):
    cases = {
        "Released under the BSL License": [],
        "Released under the MIX License": [],
        "Released under the BSD Licence": ["bsd"],
        "Creative Commons Attribution-NoDerivs 3.0": ["cc-by-nd"],
        "Creative Commons Attribution Non-Commercial Share Alike": ["cc-by-nc-sa"],
        "under CC BY-NC-ND 4.0": ["cc-by-nc-nd"],
        "License: CC BY-NC 4.0": ["cc-by-nc"],
        "License: CC BY 3.0": ["cc-by"],
        "Send me a cc by mail": [],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "We have all flights reserved": [],
    }
    actual = collect_sorted_by_id(scan_licenses(documents(spark, list(cases))))
    assert [[match["label"] for match in row["notices"]] for row in actual] == list(
        cases.values()
    )


def test_seeded_search_matches_brute_force(spark):
    notice = Notice("made-up", "free to share alike", 3)
    texts = []
    for seed in range(1500):
        rng = random.Random(seed)
        chars = list(notice.text)
        for _ in range(seed % 6):
            position = rng.randrange(len(chars) + 1)
            chars[position : position + rng.randrange(2)] = rng.choices(
                "aefx ", k=rng.randrange(2)
            )
        texts.append(
            rng.choice(["", "a ", "lorem "])
            + "".join(chars)
            + rng.choice(["", " e", " ipsum"])
        )
    for row, text in zip(
        collect_sorted_by_id(scan_licenses(documents(spark, texts), [notice])),
        texts,
        strict=True,
    ):
        words = text.split()
        candidates = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        min_edits = min(
            edit_distance(candidate, notice.text) for candidate in candidates
        )
        assert [match["edits"] for match in row["notices"]] == (
            [min_edits] if min_edits <= 3 else []
        ), text


def test_rejects_notice_too_short_for_allowed_edits(spark):
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(documents(spark, []), [Notice("short", "ab", 2)])
