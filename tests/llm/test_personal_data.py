"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from reelwright.llm.personal_data import PII_KINDS, find_personal_data, find_spans
from reelwright.llm.queries import personal_data_report
from tests.comparison import source_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[1::2]]
        return 12 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_pii_spans(text: str) -> list[tuple]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def test_corpus_report_matches_regex_reference(spark, source_dir):
    rows = sorted(source_rows(source_dir, "documents"), key=lambda row: row["doc_id"])
    for actual, row in zip(
        collect_sorted_by_id(personal_data_report(spark, source_dir)), rows, strict=True
    ):
        spans = reference_pii_spans(row["text"] or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PII_KINDS
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert actual == {
            "doc_id": row["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }


def test_unobfuscated_spans_match_regex_reference_on_random_texts():
    fragments = [
        *"a@@...-+_ ()1٣é😀",
        "0",
        "25",
        "256",
        "4111 1111",
        "0000",
        "b.c",
        " dot ",
        "[at]",
        " one",
        "\xad",
    ]
    for seed in range(20_000):
        text = "".join(random.Random(seed).choices(fragments, k=seed % 40))
        spans = find_spans(text)
        assert [
            span[:3] for span in spans if not span.is_disguised
        ] == reference_pii_spans(text), text
        assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "Jane DOT Doe AT mail DOT example DOT com"),
        ("email", "jane(at)example.com"),
        ("email", "jаne＠exаmple．cоm"),
        ("email", "ja\N{ZERO WIDTH SPACE}ne@\N{SOFT HYPHEN}example.com"),
        ("email", "&#106;ane&commat;ex&#x41;mple&period;co&#1052;"),
        ("email", "j\N{COMBINING LOW LINE}ane\N{COMBINING ACUTE ACCENT}@example.com"),
        ("email", "jane -at- example _dot_ com"),
        ("email", "jane @ example . org"),
        ("ip", "192 . 0 . 2 . 17"),
        ("ip", "two oh three dot zero dot double one three dot seven"),
        ("phone", "plus one triple five double five five-oh one double oh"),
        (
            "phone",
            "+1\N{VARIATION SELECTOR-16}\N{COMBINING ENCLOSING KEYCAP} 555&nbsp;555&nbsp;0100",
        ),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "𝟜𝟙𝟙𝟙 １１１１ ١١١١ 1111"),
        ("phone", "plus one (five five five) 555-zero one zero zero"),
        ("phone", "+49 fünf fünf fünf null eins null null"),
        ("phone", "+33 cinq cinq un un zéro un deux trois"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    text = f"😀 One (dot) two\xad, look at {disguise}; that is all."
    assert [
        (span.kind, text[span.start : span.end], span.is_disguised)
        for span in find_spans(text)
    ] == [(kind, disguise, True)]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.com at noon.",
        "One, two, three, go.",
        "At six on the dot we left.",
        "Un jour, plus 5.",
        "We met at noon . Oh , one-at-a-time.html was created_at_utc.year &#1114112; &nothing; .",
    ],
)
def test_ordinary_prose_has_no_false_positives(text):
    assert find_spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1.",
        "a@",
        "1 ",
        " ",
        "+1",
        "one ",
        " at a",
        "a dot ",
        "0",
        "&#49;",
        "1oh oh ",
        "1 . ",
    ],
)
def test_long_repetitive_input_runs_in_linear_time(unit):
    start_time = time.process_time()
    find_spans("1.1.1." + unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    row = {"doc_id": None, "text": "😀 mail a.b@192.0.2.1 or c [at] example.org."}
    actual = collect_sorted_by_id(
        find_personal_data(documents(spark, [*EDGE_CASE_TEXTS, row, row]), redact=True)
    )
    assert [row["text"] for row in actual] == [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *["😀 mail [EMAIL] or [EMAIL]."] * 2,
    ]
    assert [tuple(span.values()) for span in actual[-1]["spans"]] == [
        ("email", 7, 20, False),
        ("ip", 11, 20, False),
        ("email", 24, 42, True),
    ]
    assert find_personal_data(documents(spark, [])).isEmpty()
